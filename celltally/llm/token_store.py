"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

A token store is a folder containing:

- `dictionary.zdict`: the dictionary, trained on serialized token id arrays;
- `data/part-N.tokens`: MAGIC, the dictionary's SHA-256, and one frame of little-endian token ids per document;
- `index/`: Parquet rows with `doc_id`, `start`, `n_tokens`, and the frame's `part`, `offset` and `size`;
- `manifest.json`: the dictionary and tokenizer digests and the token id width, written last.

Reading a single short document therefore takes one index lookup and one small read.
"""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from celltally.llm.dictionaries import (
    create_compressor,
    create_decompressor,
    train_dictionary,
)
from celltally.llm.runtime import (
    Batches,
    apply_to_column,
    create_shared,
    map_partitions,
    resolve_empty_output_folder,
    open_shared,
    iter_size_slices,
    split_text_batches,
    workspace,
)
from celltally.llm.tokenizing import Encoding, widen_to_uint32
from celltally.storage import Storage

MAGIC = b"TOKZ0001"
SAMPLE_BYTES_PER_DOCUMENT = 8 * 1024

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, part int, offset long, size long"
)


def write_token_store(
    documents: DataFrame,
    folder: str,
    encoding: Encoding,
    dictionary_documents: int = 2_000,
) -> None:
    """Tokenize the full `text` of each row and write a new token store, sorted by ascending `doc_id`.

    The dictionary is trained on the first SAMPLE_BYTES_PER_DOCUMENT of at most `dictionary_documents` token id
    arrays, and is empty if there are too few samples. Null text is stored as empty text. Null ids sort first, and
    rows with duplicate ids are all stored, ordered by text hash. Other columns are ignored. Empty input produces an
    empty store.
    """
    spark = documents.sparkSession
    storage = Storage(documents.sparkSession)
    folder = resolve_empty_output_folder(spark, folder)
    texts_df = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(
        _collect_dictionary_samples(texts_df, encoding, dictionary_documents)
    )
    storage.write_bytes(f"{folder}/dictionary.zdict", dictionary)

    sort_keys = [col("doc_id"), xxhash64("text")]
    write_partition = partial(
        _write_part, folder=folder, encoding=encoding, dictionary=dictionary
    )
    with workspace(spark) as staging:
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            sort_keys
        )
        entries_df = staging.write(
            map_partitions(sorted_df, write_partition, _INDEX_SCHEMA)
        )
        parts_df = entries_df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        parts_df = parts_df.select(
            "part",
            (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias(
                "before"
            ),
        )
        index_df = entries_df.join(parts_df, "part").withColumn(
            "start", col("before") + col("start")
        )
        index_df.select(entries_df.columns).sortWithinPartitions("start").write.parquet(
            f"{folder}/index"
        )
        part_count = (entries_df.agg(F.max("part")).first()[0] or 0) + 1
    manifest = {
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": encoding.digest,
        "id_bytes": encoding.id_bytes,
        "end_id": encoding.end_id,
        "parts": part_count,
    }
    storage.write_json(f"{folder}/manifest.json", manifest)


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` from a token store, optionally filtered to `doc_ids`.

    `start` is the total token count of all preceding documents, and `ids` is packed as little-endian uint32.
    An incomplete store, a dictionary mismatch or a corrupt frame fails the job.
    """
    storage = Storage(spark)
    folder = storage.qualified(folder)
    if (manifest := storage.read_json(f"{folder}/manifest.json")) is None:
        raise FileNotFoundError(f"{folder} is not a finished token store")
    dictionary = storage.read_bytes(f"{folder}/dictionary.zdict")
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that the store was written with"
        )
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    if doc_ids is None:
        index_df = index_df.repartitionById(manifest["parts"], "part")
    else:
        index_df = index_df.filter(col("doc_id").isin(list(doc_ids))).repartition(
            "part"
        )
    read_partition = partial(
        _read_frames,
        folder=folder,
        dictionary=dictionary,
        id_bytes=manifest["id_bytes"],
    )
    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        index_df.sortWithinPartitions("start"), read_partition, output_schema
    )


def _collect_dictionary_samples(
    texts_df: DataFrame, encoding: Encoding, max_samples: int
) -> list[bytes]:
    def serialize(batch: pa.Array) -> pa.Array:
        return pa.array(
            [ids[:SAMPLE_BYTES_PER_DOCUMENT] for ids in encoding.encode(batch)],
            pa.binary(),
        )

    sample_df = texts_df.sample(
        min(0.9 * max_samples / max(texts_df.count(), 1), 1.0), seed=0
    )
    encoded_df = sample_df.select(
        apply_to_column(texts_df.sparkSession, serialize, "text", "binary")
    )
    return sorted(bytes(ids) for (ids,) in encoded_df.repartition(1).take(max_samples))


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + sha256(dictionary).digest()


def _part_path(folder: str, part: int) -> str:
    return f"{folder}/data/part-{part:06d}.tokens"


def _write_part(
    batches: Batches, folder: str, encoding: Encoding, dictionary: bytes
) -> Batches:
    """Write one partition to a part file and yield its index rows, with `start` relative to that part."""
    if (first_batch := next(batches, None)) is None:
        return
    part = TaskContext.get().partitionId()
    compress = create_compressor(dictionary).compress
    token_offset = 0
    with create_shared(_part_path(folder, part)) as file:
        byte_offset = file.write(_build_header(dictionary))
        for batch in split_text_batches(chain([first_batch], batches)):
            id_arrays = encoding.encode(batch["text"])
            frames = [compress(ids) for ids in id_arrays]
            token_counts = np.array(
                [len(ids) // encoding.id_bytes for ids in id_arrays], np.int64
            )
            frame_sizes = np.array([len(frame) for frame in frames], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": token_offset + np.cumsum(token_counts) - token_counts,
                    "n_tokens": token_counts,
                    "part": np.full(len(batch), part, np.int32),
                    "offset": byte_offset + np.cumsum(frame_sizes) - frame_sizes,
                    "size": frame_sizes,
                }
            )
            token_offset += int(token_counts.sum())
            byte_offset += file.write(b"".join(frames))


def _read_frames(
    batches: Batches, folder: str, dictionary: bytes, id_bytes: int
) -> Batches:
    decompress = create_decompressor(dictionary).decompress
    header = _build_header(dictionary)
    for entries in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_size_slices(batch["size"].to_numpy())
    ):
        id_arrays = []
        for part, part_entries in groupby(entries.to_pylist(), itemgetter("part")):
            with open_shared(path := _part_path(folder, part)) as file:
                if file.read(len(header)) != header:
                    raise ValueError(
                        f"{path} was not written with the store's dictionary"
                    )
                for entry in part_entries:
                    file.seek(entry["offset"])
                    ids = decompress(file.read(entry["size"]))
                    if len(ids) != entry["n_tokens"] * id_bytes:
                        raise ValueError(
                            f"{path} and the index disagree on document {entry['doc_id']}"
                        )
                    id_arrays.append(widen_to_uint32(ids, id_bytes))
        yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", pa.array(id_arrays, pa.binary())
        )
