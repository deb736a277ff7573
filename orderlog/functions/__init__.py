"""Column expressions for type conversions, date and time arithmetic, and business rules."""
