"""Column expressions for numeric, date and string fields in orders."""
