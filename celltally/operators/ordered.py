"""Skew-resistant window functions that never sort a hot key in a single task.

A plain window partitioned by subscriber would put all of a gateway's records in one task. Instead, hot keys are
range-partitioned into slices of roughly equal size. The bounds come from a sample, so bursts and repeated timestamps
are split evenly too. Each slice is aggregated to one summary row, and a small window over those summaries computes
the state carried over from preceding slices. That state is prepended to each slice as a seed row, so a window per
key and slice gives the same result as a window per key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from celltally.functions.records import as_column
from celltally.operators.decode import prevent_inlining
from celltally.storage import materialize

# Target sample size per shuffle partition. The sampling rate is capped at one row in `_MIN_SAMPLE_SPACING`.
_SAMPLES_PER_PARTITION = 32
_SAMPLES_PER_SLICE = 4
_MIN_SAMPLE_SPACING = 16
MAX_SLICES = 65_536


class WindowCalculation(NamedTuple):
    """A window calculation over the rows preceding the current row."""

    value: Column
    of_slice: Callable[[Column, Column], Column]
    of_earlier: Callable[[Column, WindowSpec], Column]


def lag_value(value: Column | str) -> WindowCalculation:
    """Build a calculation for the previous row's value, which is null on a key's first row."""
    return WindowCalculation(
        as_column(value), max_by, lambda column, window: lag(column).over(window)
    )


def latest(value: Column | str) -> WindowCalculation:
    """Build a calculation for the last non-null value in the preceding rows."""
    return WindowCalculation(
        as_column(value),
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
    )


def sum_before(value: Column | str) -> WindowCalculation:
    """Build a running sum over the preceding rows, which is null on a key's first row."""
    return _build_running_aggregate(F.sum, value)


def max_before(value: Column | str) -> WindowCalculation:
    """Build a running maximum over the preceding rows, which is null on a key's first row."""
    return _build_running_aggregate(F.max, value)


def _build_running_aggregate(
    agg_func: Callable[[Column], Column], value: Column | str
) -> WindowCalculation:
    return WindowCalculation(
        as_column(value),
        lambda column, _: agg_func(column),
        lambda column, window: agg_func(column).over(_preceding_rows_frame(window)),
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **calculations: WindowCalculation,
) -> DataFrame:
    """Add one column per calculation, computed over the preceding rows with the same key.

    Null keys form their own group. Ties in `order_by` are broken by a hash of all columns.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: calc.of_earlier(col(name), window)
            for name, calc in calculations.items()
        }

    # The generator blocks pushdown of the sampling filter, so all branches of the plan share one scan of `df`.
    hashed = df.withColumn("_tie", prevent_inlining(xxhash64(*df.columns)))
    sort_key = struct(*order_by, "_tie")
    sliced = _slice_hot_keys(hashed, keys, sort_key).withColumns(
        {"_own": lit(True), **{name: calc.value for name, calc in calculations.items()}}
    )
    seed_rows = (
        sliced.filter("_busy")
        .groupBy("_slice", *keys)
        .agg(
            *(
                calc.of_slice(col(name), sort_key).alias(name)
                for name, calc in calculations.items()
            )
        )
        .withColumns(
            {
                **build_window_columns(Window.partitionBy(*keys).orderBy("_slice")),
                "_own": lit(False),
            }
        )
    )
    # Lead with a hash: Spark sorts on an eight-byte prefix where it can, and phone numbers share that prefix.
    slice_window = Window.partitionBy(
        xxhash64(*keys, "_slice"), *keys, "_slice"
    ).orderBy("_own", *order_by, "_tie")
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(build_window_columns(slice_window))
        .filter("_own")
        .drop("_busy", "_own", "_slice", "_tie")
    )


def _slice_hot_keys(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Add the hot key flag `_busy` and the index `_slice`, the number of the key's bounds at or below `sort_key`."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        num_partitions * _SAMPLES_PER_PARTITION // _SAMPLES_PER_SLICE, MAX_SLICES
    )
    candidates = df.filter(col("_tie") % _MIN_SAMPLE_SPACING == 0).select(
        *keys, sort_key.alias("_position")
    )
    # An approximate count is enough to size the sample, and avoids shuffling the candidates just to count them.
    distinct_count = approx_count_distinct("_position._tie", 0.1)
    spacing = candidates.agg(
        ceil((distinct_count + 1) / (num_slices * _SAMPLES_PER_SLICE))
    ).scalar()
    sample = candidates.filter(
        col("_position._tie") % (spacing * _MIN_SAMPLE_SPACING) == 0
    ).distinct()
    sorted_samples = sort_array(collect_list("_position"))
    split_points = F.filter(
        sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    group_key = struct(*keys).alias("_group")
    bounds = (
        sample.groupBy(group_key)
        .agg(split_points.alias("_bounds"))
        .filter(size("_bounds") > 0)
    )

    # Safe to broadcast: there are about `num_slices` bounds across all keys, regardless of input size.
    sliced = (
        df.select("*", group_key)
        .join(broadcast(bounds), "_group", "left")
        .drop("_group")
    )
    sliced = sliced.withColumns({"_busy": isnotnull("_bounds"), "_slice": lit(0)})
    # Unroll the binary search so that it uses codegen and the bounds aren't copied into every row.
    for step in (1 << bit for bit in reversed(range((num_slices - 1).bit_length()))):
        candidate_slice = col("_slice") + step
        reaches_bound = get("_bounds", candidate_slice - 1) <= sort_key
        sliced = sliced.withColumn(
            "_slice", when(reaches_bound, candidate_slice).otherwise(col("_slice"))
        )
    return sliced.drop("_bounds")


def collapse_runs(
    df: DataFrame, key_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with the same key and value into one row (gaps and islands).

    The first column in `order_by` must be a timestamp. A null value ends a run, but null runs are neither numbered
    nor returned.

    Output columns: the key, run_no (1-based), value, previous_value, first_time, last_time, next_time (the start of
    the next run) and rows.
    """
    time_col = order_by[0]
    calculations = {
        "previous_value": lag_value(value_col),
        "last_time": lag_value(time_col),
        "position": sum_before(lit(1)),
    }
    windowed = with_window_columns(df, [key_col], order_by, **calculations).fillna(
        0, ["position"]
    )
    is_run_start = (col("position") == 0) | ~col("previous_value").eqNullSafe(
        col(value_col)
    )
    run_start = when(
        is_run_start,
        struct(
            col(value_col).alias("value"), col(time_col).alias("time"), *calculations
        ),
    )
    # Rows that don't start a run are reduced to a row count and latest timestamp per key.
    aggregated = materialize(
        windowed.groupBy(key_col, run_start.alias("opens")).agg(
            count("*").alias("rows"), F.max(time_col).alias("latest")
        )
    )
    starts = aggregated.filter(col("opens").isNotNull()).select(
        key_col, "opens", "opens.position", "opens.last_time"
    )
    ends = aggregated.groupBy(key_col).agg(
        F.sum("rows").alias("position"), F.max("latest").alias("last_time")
    )
    # Each boundary ends the run that started at the previous boundary.
    boundaries = with_window_columns(
        starts.unionByName(ends, allowMissingColumns=True),
        [key_col],
        ["position"],
        run=lag_value("opens"),
        run_no=sum_before(col("opens.value").isNotNull().cast("int")),
    )
    return boundaries.filter(col("run.value").isNotNull()).select(
        key_col,
        col("run_no").cast("int"),
        "run.value",
        "run.previous_value",
        col("run.time").alias("first_time"),
        "last_time",
        col("opens.time").alias("next_time"),
        (col("position") - col("run.position")).alias("rows"),
    )
