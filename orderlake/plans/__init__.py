"""The batch layers of the lakehouse (replay, bronze, silver and gold) and the pipelines that orchestrate them."""
