"""Generic operators Spark lacks: connected components, range joins, similarity matching."""
