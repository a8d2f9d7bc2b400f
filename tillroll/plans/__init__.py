"""Batch jobs: each runs analyses in order and stores their results in an output folder."""
