"""Models over rides, trained and applied with Spark MLlib (distributed)."""
