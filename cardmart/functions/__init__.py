"""Column expressions: parsing, calendar attributes, business rules and measures."""
