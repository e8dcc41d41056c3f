"""Utilities for running Python on executors: package distribution, batch size limits and shared file system I/O."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from celltally.session import configure
from celltally.storage import Storage, StagingTables, create_work_folder

# Intermediate arrays take roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 * 1024 * 1024

_PACKAGE_DIR = Path(__file__).parents[1]
_PACKAGE_ZIP = f"{_PACKAGE_DIR.name}-executors.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_PACKAGE_ZIP) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_work_folder(spark, 'package')}/{_PACKAGE_ZIP}"
        Storage(spark).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)


def iter_size_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about SLICE_BYTES each. Rows are never split."""
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(row_sizes)]
    ):
        yield slice(start, end)


def iter_byte_slices(values: pa.Array) -> Iterator[slice]:
    """Apply `iter_size_slices` to the byte lengths of a string or binary column."""
    return iter_size_slices(pc.binary_length(values).fill_null(0).to_numpy())


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split record batches by the size of their `text` column, using `iter_byte_slices`."""
    for batch in batches:
        for row_slice in iter_byte_slices(batch["text"]):
            yield batch[row_slice]


def apply_to_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
) -> Column:
    """Apply `func` to a string or binary column as an Arrow UDF, one slice at a time."""

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in iter_byte_slices(values)]
        )

    ship_package(spark)
    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again in a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(column)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[StagingTables]:
    """Provide staging tables for a multi-step job. Each step's shuffle files are deleted once its table is written."""
    previous_setting = configure(spark).conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with StagingTables(spark) as staging:
            yield staging
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def resolve_empty_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of a task output folder. Raise `FileExistsError` if it is not empty."""
    storage = Storage(spark)
    if storage.exists(folder) and next(storage.walk(folder), None):
        raise FileExistsError(f"{folder} is not empty")
    return storage.qualified(folder)


def open_shared(path: str) -> BinaryIO:
    """Open a file on the shared file system for reading from a task."""
    filesystem, file_path = _locate(path)
    return io.BufferedReader(filesystem.open_input_file(file_path), 256 * 1024)


@contextmanager
def create_shared(path: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file from a task and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, file_path = _locate(path)
    folder = file_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, file_path)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.removeprefix("file:"))
