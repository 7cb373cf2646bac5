"""Models trained on the star schema, each evaluated against a simple baseline."""
