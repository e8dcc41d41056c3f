"""Subscriber-level history and behaviour reports."""
