"""Batch jobs that read and write tables and take their as-of time as an argument."""
