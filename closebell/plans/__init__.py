"""Batch jobs that read landed files, update the store and write exports."""
