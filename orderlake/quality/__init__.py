"""Data quality checks, the quality gate, and audits of the topics and exports."""
