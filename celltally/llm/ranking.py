"""Running totals over groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

# High enough to hash-partition a large group evenly, and low enough for a single task to sum its slice totals.
SLICES_PER_PARTITION = 4


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    id_cols: Sequence[str],
    within: Sequence[str] = (),
    tier_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running total of `weight` per `within` group. A weight of 1 gives zero-based row numbers.

    Rows are ordered by `tier_cols`, which must have low cardinality, and then by a hash of `id_cols`. The hash's
    leading bits split each group into slices that are summed and sorted independently, so the result doesn't depend
    on the number of slices. `df` is scanned twice, and the `within` and `tier_cols` columns must not contain nulls.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64(lit(output_col), *id_cols)
    sliced = df.withColumn(
        "_slice",
        shiftright(sort_key, 64 - (SLICES_PER_PARTITION * n_partitions).bit_length()),
    )
    slice_keys = [*within, *tier_cols, "_slice"]

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum(weight).alias("_weight"))
    slice_offset = sum_preceding(
        col("_weight"), Window.partitionBy(*within).orderBy(*tier_cols, "_slice")
    )
    row_offset = sum_preceding(
        weight, Window.partitionBy(*slice_keys).orderBy(sort_key, *id_cols)
    )
    joined = sliced.join(
        slice_totals.select(*slice_keys, slice_offset.alias(output_col)), slice_keys
    )
    return joined.withColumn(output_col, col(output_col) + row_offset).drop("_slice")
