"""Season-pass retention analytics on Spark: from raw visit files to churn scores."""

__version__ = "0.1.0"
