"""Ingestion jobs for branch office CSV files."""
