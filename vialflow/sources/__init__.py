"""Source table readers for Parquet folders, relational databases and text dumps."""
