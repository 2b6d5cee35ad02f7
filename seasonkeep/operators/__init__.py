"""DataFrame-to-DataFrame transformations: features, data quality checks, metrics and reports."""
