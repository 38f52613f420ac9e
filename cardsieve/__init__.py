"""Payment-fraud analytics on Spark: per-user features, boosted trees, scoring and case export."""

__version__ = "0.1.0"
