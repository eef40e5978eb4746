"""Column expressions for addresses, amounts, timestamps, keys and JSON strings."""
