"""Column expressions for CSV fields, JSON payloads, timestamps and monetary amounts. None use Python UDFs."""
