"""Readers for files, catalog tables, databases and the raw CSV export."""
