"""Data sources and sinks: topics, CSV exports, lake tables and relational databases."""
