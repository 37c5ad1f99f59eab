"""Audits that diagnose failed data quality checks and detect issues the standard checks miss."""
