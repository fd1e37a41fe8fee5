"""Column expressions. Large expressions take column names and are memoized per name."""
