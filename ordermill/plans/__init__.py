"""Batch jobs that read one stored dataset and write another."""
