"""Batch jobs that combine sources and operators and write the results."""
