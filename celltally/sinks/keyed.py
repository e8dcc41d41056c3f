"""A Parquet table with one current row per key, for frequently updated results."""

from collections import deque
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from celltally.operators.skew import MIB, estimate_size_bytes
from celltally.schemas import create_empty_df
from celltally.sinks.deliveries import discard_batch
from celltally.storage import Storage

# Retain superseded files for this many further rewrites so that in-flight queries can finish.
_GRACE_REWRITES = 20
# Appended rows are compacted into layers of at least this size, which are then excluded from compaction.
FULL_FOLDER_BYTES = 256 * MIB


class KeyedTable:
    """A single-writer, merge-on-read table whose upserts write only the changed rows.

    Each write creates a new directory (a layer) and is committed by updating `_current.json`, so an interrupted write
    has no effect. Reads return the latest row per key. Layers are compacted once there are `max_layers` (at least 2).
    Streaming queries pass the batch ID as `version`, which makes replaying a micro-batch idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_layers: int = 16,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._keys = list(keys)
        self._max_layers = max_layers
        self._storage = Storage(spark)
        self._superseded: deque[list[str]] = deque()

    def version(self) -> int | None:
        """Return the last committed version, or None before the first write."""
        return self._current()["version"]

    def note(self) -> Any:
        """Return the JSON value saved with the last commit, if any."""
        return self._current().get("note")

    def has_applied(self, version: int) -> bool:
        """Return whether `version` is already committed. Only the latest can be replayed; older versions raise."""
        last_version = self.version()
        if last_version is not None and version < last_version:
            raise ValueError(
                f"{self._path} is at version {last_version}, not {version}: it belongs to another checkpoint"
            )
        return version == last_version

    def snapshot(self) -> tuple[int, DataFrame]:
        """Return the current version and its rows. Later writes don't affect the returned DataFrame."""
        metadata = self._current()
        if metadata["version"] is None:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        rows = self._rows(metadata["layers"], metadata["schema"])
        if metadata["keys"] and len(metadata["layers"]) > 1:
            rows = _get_latest_rows(rows, metadata["keys"])
        return metadata["version"], rows.drop("_version")

    def read(self, default_schema: StructType | None = None) -> DataFrame:
        """Return the current rows. With `default_schema`, a table that was never written reads as empty."""
        if default_schema is not None and self.version() is None:
            return create_empty_df(self._spark, default_schema)
        return self.snapshot()[1]

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update rows. `rows` must have at most one row per key; null is a valid key."""
        if not self._keys:
            raise ValueError("an upsert needs the table's keys")
        metadata = self._current()
        retained_layers = layers = metadata["layers"]
        if len(layers) >= self._max_layers:
            # Rewrite the base layer only once the deltas reach its size, so large tables are rarely rewritten.
            base_df, delta_df = (
                self._rows(subset, metadata["schema"])
                for subset in (layers[:1], layers[1:])
            )
            retained_layers = (
                layers[:1]
                if estimate_size_bytes(base_df) > estimate_size_bytes(delta_df)
                else []
            )
            to_compact_df = delta_df if retained_layers else delta_df.union(base_df)
            combined_df = rows.withColumn(
                "_version", lit(metadata["version"] + 1)
            ).unionByName(to_compact_df)
            rows = _get_latest_rows(combined_df, self._keys).drop("_version")
        self._commit(rows, version, on_top_of=retained_layers)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows to a table without keys. Small layers are compacted, so the layer count scales with data size."""
        metadata = self._current()
        layers = metadata["layers"]
        num_full = metadata.get("note") or 0
        if len(layers) - num_full >= self._max_layers:
            while num_full < len(layers) and self._is_full(
                layers[num_full], metadata["schema"]
            ):
                num_full += 1
            if small_layers := layers[num_full:]:
                rows = rows.unionByName(
                    self._rows(small_layers, metadata["schema"]).drop("_version")
                )
                layers = layers[:num_full]
        self._commit(rows, version, on_top_of=layers, note=num_full)

    def replace(
        self, rows: DataFrame, version: int | None = None, note: Any = None
    ) -> None:
        """Overwrite the entire table with `rows`."""
        self._commit(rows, version, on_top_of=[], note=note)

    def _is_full(self, layer: str, schema: str) -> bool:
        return estimate_size_bytes(self._rows([layer], schema)) >= FULL_FOLDER_BYTES

    def _commit(
        self,
        rows: DataFrame,
        version: int | None,
        on_top_of: list[str],
        note: Any = None,
    ) -> None:
        metadata = self._current()
        if version is None:
            version = (metadata["version"] or 0) + 1
        elif self.has_applied(version):
            discard_batch(rows)
            return
        layer_dir = self._storage.new_folder(self._path, f"version-{version:010d}")
        versioned_df = rows.withColumn("_version", lit(version).cast("long"))
        versioned_df.write.parquet(layer_dir)
        layers = [*on_top_of, layer_dir.rpartition("/")[2]]
        self._storage.write_json(
            f"{self._path}/_current.json",
            {
                "version": version,
                "keys": self._keys,
                "layers": layers,
                "schema": versioned_df.schema.toDDL(),
                "note": note,
            },
        )
        if superseded := metadata["layers"][len(on_top_of) :]:
            self._retire(superseded)

    def _retire(self, layers: list[str]) -> None:
        self._superseded.append(layers)
        if len(self._superseded) > _GRACE_REWRITES:
            for layer in self._superseded.popleft():
                self._storage.release(f"{self._path}/{layer}")

    def _rows(self, layers: list[str], schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{layer}" for layer in layers)
        )

    def _current(self) -> dict:
        return self._storage.read_json(
            f"{self._path}/_current.json", {"version": None, "layers": []}
        )


def _get_latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Key columns stay outside the struct to allow predicate pushdown."""
    values = struct(*rows.drop(*keys).columns)
    latest_df = rows.groupBy(*keys).agg(max_by(values, "_version").alias("_values"))
    return latest_df.select(*keys, "_values.*").select(*rows.columns)
