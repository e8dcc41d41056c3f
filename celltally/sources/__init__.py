"""Readers for the live feed, its archive, lookup tables and stored tables."""
