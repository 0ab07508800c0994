"""Row-level joins between the bank's tables."""
