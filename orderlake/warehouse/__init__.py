"""Warehouse table definitions, constraints, and full and incremental loads."""
