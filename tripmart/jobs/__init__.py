"""Batch jobs that read and write the data lake's tables."""
