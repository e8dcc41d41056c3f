"""Individual steps of the main jobs, run over a data directory for exports or to trace a metric to its source."""
