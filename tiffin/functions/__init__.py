"""Row-level calculations implemented as Spark column expressions."""
