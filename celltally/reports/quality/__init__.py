"""Data quality reports for the feed, the archive and the lookup tables."""
