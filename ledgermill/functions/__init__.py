"""Column expressions for missing values, dates, amounts and CSV parsing."""
