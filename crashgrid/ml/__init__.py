"""Risk-tier models on the per-cell training table (Spark ML pipelines)."""
