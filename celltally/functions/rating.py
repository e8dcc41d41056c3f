"""Pricing expressions for data usage."""

from pyspark.sql import Column

from celltally.functions.records import as_column

# Billing defines one "MB" as this many units of a record's `bytes` field. Offers are priced per billing MB.
BYTES_PER_MB = 1024


def volume(total_bytes: Column | str, bytes_per_unit: int = BYTES_PER_MB) -> Column:
    """Convert a byte count to fractional billing units."""
    if bytes_per_unit <= 0:
        raise ValueError(f"the billing unit must be positive, not {bytes_per_unit}")
    return as_column(total_bytes) / bytes_per_unit


def uri_cost(
    total_bytes: Column | str, rate: Column | str, bytes_per_unit: int = BYTES_PER_MB
) -> Column:
    """Return the cost of `total_bytes` at `rate` per billing unit, or null if the rate is null."""
    return volume(total_bytes, bytes_per_unit) * as_column(rate)
