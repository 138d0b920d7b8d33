"""Business analytics queries, each returning a DataFrame built from the source tables."""
