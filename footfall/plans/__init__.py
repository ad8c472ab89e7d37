"""Helpers that keep Spark plans safe at scale: skewed joins, lineage and size checks."""
