"""Batch jobs that read caller-supplied DataFrames or locations and write their results to output locations."""
