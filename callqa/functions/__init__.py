"""Column expressions shared by the operators: exact half-up rounding, path and text
helpers, tolerant readers of JSON model replies, and SQL function registration."""
