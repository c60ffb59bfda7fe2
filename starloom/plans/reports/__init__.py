"""Sales reports. Each returns the data for a chart; rendering is left to the dashboard."""
