"""Work directories and small metadata operations on any filesystem that Spark supports."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from celltally.session import is_local


class FileInfo(NamedTuple):
    path: str
    size: int
    modified_ms: int


class Storage:
    """Lists and moves files, and stores small JSON documents. Table data always goes through Spark."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._conf = self._context._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI for `path`, so it resolves to the same location outside Spark."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def walk(self, folder: str) -> Iterator[str]:
        """Lazily yield the paths of all files under `folder`, recursively."""
        fs, hadoop_path = self._locate(folder)
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            yield files.next().getPath().toString()

    def glob(self, pattern: str) -> list[FileInfo]:
        """Return the files and directories that match a glob pattern, sorted by path."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path) or []
        return sorted(
            FileInfo(s.getPath().toString(), s.getLen(), s.getModificationTime())
            for s in statuses
        )

    def read_bytes(self, path: str) -> bytes:
        """Read the contents of a small file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically, so readers never see partial content."""
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_path, path)

    def read_json(self, path: str, default: Any = None) -> Any:
        """Read the JSON document at `path`, or return `default` if it doesn't exist."""
        return json.loads(self.read_bytes(path)) if self.exists(path) else default

    def write_json(self, path: str, document: Any) -> None:
        """Write a JSON document atomically; see `write_bytes`."""
        self.write_bytes(path, json.dumps(document).encode())

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path. An existing file is overwritten."""
        fs, source = self._locate(staging_path)
        target = self._hadoop.Path(path)
        fs.mkdirs(target.getParent())
        if fs.getUri().getScheme() == "file":
            if not fs.rename(source, target):
                raise OSError(f"could not publish {path}")
            return
        options = self._context._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(
            source, target, options
        )

    def new_folder(self, parent: str, prefix: str) -> str:
        """Return a unique directory path under `parent`. Only paths generated here can be deleted by `release`."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._own_folders.add(folder)
        return folder

    def release(self, folder: str) -> None:
        """Delete a directory returned by this instance's `new_folder`. Any other path is ignored."""
        if folder in self._own_folders:
            self._own_folders.remove(folder)
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a hidden staging directory on the same filesystem as `parent`, and delete it on exit."""
        folder = self.new_folder(parent, "_staging")
        try:
            yield folder
        finally:
            self.release(folder)

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        if fs.getUri().getScheme() == "file":
            # The raw local filesystem renames atomically and leaves no checksum files next to published files.
            fs = fs.getRawFileSystem()
        return fs, hadoop_path


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors: `spark.checkpoint.dir` or, in local mode, a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="celltally-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new directory path under the shared root for the outputs and checkpoints of a one-off run."""
    storage = Storage(spark)
    return storage.new_folder(storage.qualified(get_shared_root(spark)), prefix)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared root, so downstream stages survive executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write `df` to a new directory under `base_dir` (default: the shared root) and read it back.

    Unlike a checkpoint, the result has an accurate size estimate and supports column pruning. The directory is not
    cleaned up, so use this for final results and `StagingTables` for intermediate ones.
    """
    spark = df.sparkSession
    return _write_and_reload(
        df, Storage(spark).new_folder(base_dir or get_shared_root(spark), "table")
    )


class StagingTables:
    """A context manager that stores a job's intermediate tables under the shared root and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._storage = Storage(spark)
        self._root = get_shared_root(spark)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize `df` for the duration of the `with` block."""
        folder = self._storage.new_folder(self._root, "work")
        staged_df = _write_and_reload(df, folder)
        self._folders[staged_df] = folder
        return staged_df

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Stage `new_df`, which may be derived from `old_df`, then delete the old table."""
        staged_df = self.write(new_df)
        self.release(old_df)
        return staged_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `write` without waiting for the `with` block to exit."""
        for table in tables:
            self._storage.release(self._folders.pop(table))


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
