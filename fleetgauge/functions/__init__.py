"""Column expressions for time arithmetic, string parsing and formatting, and JSON access."""
