"""Batch jobs. Each takes its input DataFrames and output paths as arguments."""
