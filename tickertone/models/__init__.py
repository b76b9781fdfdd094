"""Training, persistence and inference for text models, per-symbol models and models pooled across symbols."""
