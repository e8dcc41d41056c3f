"""Batch jobs that build and maintain persistent tables. Each job is safe to interrupt and rerun."""
