"""Per-symbol models: many small models trained in parallel across the Spark cluster."""
