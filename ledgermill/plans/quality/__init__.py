"""Data quality audits for records that the reports exclude or double-count."""
