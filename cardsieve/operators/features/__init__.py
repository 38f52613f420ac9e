"""Per-user behavioural features, computed by family or as the full feature table."""
