"""Split large Zstandard archives at frame boundaries, so that several tasks can read one file.

A frame boundary found in the middle of a file is only a candidate, since a payload may contain nested frames. Each
task therefore scans the frames from its candidate offset to the next split offset, without decompressing them. A
candidate is valid only if the previous scan ended at exactly that offset. Ranges with a mismatched candidate are
rescanned from the previous scan's end offset.
"""

from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lag, lead, lit, sequence, when

from celltally.llm.runtime import Batches, map_partitions, open_shared, workspace
from celltally.llm.warc_format import skip_frames
from celltally.storage import materialize


def split_archives(
    files: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Convert rows of `path` and `length` into frame-aligned splits, with as many partitions as splits.

    Each split has a `path`, a `start` and an `end`, which is null for a file's last split. A file smaller than twice
    `split_bytes` becomes a single split and is not opened.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    starts = files.select("path", lit(0).cast("long").alias("start"))
    large_files = files.filter(col("length") >= 2 * split_bytes)
    if not large_files.isEmpty():
        starts = starts.union(
            _find_split_offsets(large_files, split_bytes, max_record_bytes)
        ).distinct()
    return _repartition_by_row_count(
        starts.withColumn(
            "end", lead("start").over(Window.partitionBy("path").orderBy("start"))
        )
    )


def _repartition_by_row_count(df: DataFrame) -> DataFrame:
    return df.repartition(max(df.count(), 1))


def _find_split_offsets(
    files: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Return the `path` and offset (`cut`) of the first frame at or after each `goal`, a multiple of `split_bytes`."""
    scan_partition = partial(
        _scan_frame_boundaries,
        split_bytes=split_bytes,
        max_record_bytes=max_record_bytes,
    )

    def scan_ranges(df: DataFrame) -> DataFrame:
        return map_partitions(
            _repartition_by_row_count(df),
            scan_partition,
            "path string, goal long, origin long, cut long",
        )

    step = lit(split_bytes).cast("long")
    target_offsets = files.select(
        "path", explode(sequence(step, col("length") - step, step)).alias("goal")
    )
    previous_end = lag("cut", default=0).over(
        Window.partitionBy("path").orderBy("goal")
    )
    with workspace(files.sparkSession) as work:
        scans = work.write(
            scan_ranges(
                target_offsets.withColumn("origin", when(col("goal") == step, 0))
            )
        )
        while not (
            mismatched := scans.withColumn("arrival", previous_end).filter(
                "origin != arrival"
            )
        ).isEmpty():
            rescanned = scan_ranges(
                mismatched.select("path", "goal", col("arrival").alias("origin"))
            )
            scans = work.replace(
                scans,
                scans.join(mismatched, ["path", "goal"], "left_anti").union(rescanned),
            )
        return materialize(scans.select("path", "cut"))


def _scan_frame_boundaries(
    batches: Batches, split_bytes: int, max_record_bytes: int
) -> Batches:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_shared(row["path"]) as file:
            if (start_offset := row["origin"]) is None:
                previous_target = row["goal"] - split_bytes
                start_offset = skip_frames(
                    file, previous_target, previous_target, max_record_bytes
                )
            end_offset = skip_frames(file, start_offset, row["goal"], max_record_bytes)
        yield pa.RecordBatch.from_pylist(
            [{**row, "origin": start_offset, "cut": end_offset}]
        )
