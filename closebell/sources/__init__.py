"""Readers and writers for landing files, the Parquet store and text exports."""
