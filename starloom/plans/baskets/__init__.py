"""Market-basket analysis: frequent itemsets, association rules and product co-occurrence."""
