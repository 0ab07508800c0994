"""Exports that are read back to verify their integrity."""
