"""Batch jobs that read from the warehouse and write tables, files or models."""
