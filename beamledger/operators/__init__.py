"""General-purpose DataFrame operators that produce exact results under heavy key skew."""
