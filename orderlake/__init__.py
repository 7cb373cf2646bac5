"""A PySpark order lakehouse that builds a validated star schema from message topics and CSV exports."""

__version__ = "0.1.0"
