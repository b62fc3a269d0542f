"""Column expressions for parsing dirty text, handling non-finite numbers and formatting results."""
