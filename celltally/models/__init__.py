"""Models trained on the CDR history. Features are Spark aggregates, and scoring is a column expression or a join."""
