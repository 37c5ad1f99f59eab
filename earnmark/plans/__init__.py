"""Batch jobs for the commission pipeline: ingest, transform, validate, publish, report and federate."""
