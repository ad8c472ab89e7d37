"""Column-level helpers implemented with built-in Spark expressions."""
