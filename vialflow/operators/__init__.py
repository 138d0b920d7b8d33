"""Domain-independent DataFrame operators that stay parallel under data skew."""
