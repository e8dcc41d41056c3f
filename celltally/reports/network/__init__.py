"""Tower load and subscriber mobility reports."""
