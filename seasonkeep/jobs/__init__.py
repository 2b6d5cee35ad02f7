"""Batch jobs that write to the warehouse: build, refresh, train, evaluate and score."""
