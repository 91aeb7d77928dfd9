"""Batch jobs: each takes DataFrames and settings and answers one business question."""
