"""Column expressions for money, time, text and JSON payloads, using only built-in Spark functions."""
