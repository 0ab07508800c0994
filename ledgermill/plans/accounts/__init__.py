"""Activity, balances, behavior patterns and outliers per account."""
