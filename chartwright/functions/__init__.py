"""Column expressions for dates, text, credits and scores."""
