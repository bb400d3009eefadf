"""Readers and writers: landing files, Parquet datasets, zones and the catalog."""
