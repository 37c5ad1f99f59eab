"""Earnmark: sales commissions, quality gates and pay reporting on Apache Spark."""

__version__ = "0.1.0"
