"""Column expressions for dates, money, text and labels."""
