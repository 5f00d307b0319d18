"""Column expressions for string parsing, money arithmetic, dates, CSV and JSON."""
