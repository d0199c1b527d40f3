"""Column expressions for time handling, calendar features and strict parsing. No Python UDFs."""
