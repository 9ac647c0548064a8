"""Models trained and applied with Spark ML or as distributed lookup tables."""
