"""Batch jobs that ingest source data and write or maintain output datasets."""
