"""Column expressions for the text, lists, dates and numbers found in registry records."""
