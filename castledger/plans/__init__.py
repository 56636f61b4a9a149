"""Transformations from raw inputs to table rows, and the batch jobs that load and maintain the tables."""
