"""Readers and writers: review files, CSV outputs, Parquet tables and scratch space."""
