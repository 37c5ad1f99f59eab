"""Reusable DataFrame transformations: commission rules and skew-safe joins and scans."""
