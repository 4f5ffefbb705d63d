"""Column expressions and the depot-SKU key layout."""
