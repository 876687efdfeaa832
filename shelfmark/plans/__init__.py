"""Ready-to-run jobs: each takes a SparkSession and a catalog folder and returns a DataFrame."""
