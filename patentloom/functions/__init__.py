"""Column expressions for cleaning text, parsing dates and computing percentages."""
