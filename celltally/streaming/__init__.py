"""Structured Streaming jobs for the live feed.

Each `run_` function starts a job for a `Consumer` and returns its streaming query. Functions that take a data
directory replay its stored feed through the same job and return the job's output.
"""
