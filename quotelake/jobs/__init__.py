"""Batch jobs that read and write tables at paths given by the caller."""
