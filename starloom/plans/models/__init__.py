"""Models trained on warehouse data: customer segmentation, category seasonality and product demand."""
