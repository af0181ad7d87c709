"""Column -> Column building blocks; all are native Spark expressions."""
