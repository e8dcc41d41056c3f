"""Pack documents into training sequences by minimum bin slack.

Documents are split into full-length chunks and a remainder. Only the histogram of chunk lengths is collected to the
driver, where `bin_slack` plans the sequences. Each chunk is then placed by its rank among chunks of the same length.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from celltally.llm.bin_slack import PackingPattern, plan_packing_patterns
from celltally.llm.ranking import with_running_total
from celltally.llm.runtime import apply_to_column
from celltally.llm.tokenizing import Encoding, widen_to_uint32
from celltally.storage import materialize

_RUN_SCHEMA = pa.schema(
    dict.fromkeys(
        ("run_length", "first_rank", "end_rank", "per_window", "origin", "stride"),
        pa.int64(),
    )
)


def pack_documents(
    documents: DataFrame, encoding: Encoding, capacity: int = 2048, max_slack: int = 64
) -> DataFrame:
    """Return one row per packed chunk: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    `start` is the chunk's position in its document and `offset` its position in its sequence, which is filled
    contiguously from 0. `ids` are packed as little-endian unsigned 32-bit integers. Every token is in exactly one chunk.

    Documents of any length are split every `capacity` tokens. Chunks are concatenated and split again only when the best
    packing would leave more than `max_slack` unused positions in a sequence; `max_slack=capacity` disables this.

    A null or empty text encodes to just the end token. Every row is packed, even with a null or duplicate id, and chunks
    of equal length are placed in hash order. Other columns are ignored. Empty input produces no chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = documents.sparkSession
    id_bytes = encoding.id_bytes
    chunks = materialize(_chunk_documents(documents, encoding, capacity))
    patterns = plan_packing_patterns(
        dict(chunks.groupBy("length").count().collect()), capacity
    )
    runs = spark.createDataFrame(
        pa.Table.from_pylist(
            list(_iter_placement_runs(patterns, capacity, max_slack)), _RUN_SCHEMA
        )
    )

    ranked = with_running_total(
        chunks, "rank", lit(1), ["doc_id", "version", "start"], within=["length"]
    )
    join_condition = expr(
        "length = run_length AND first_rank <= rank AND rank < end_rank"
    )
    positioned = (
        ranked.join(broadcast(runs), join_condition)
        .withColumn("turn", col("rank") - col("first_rank"))
        .withColumn(
            "position",
            expr("origin + turn div per_window * stride + turn % per_window * length"),
        )
    )
    packed = _split_at_sequence_boundaries(positioned, capacity, id_bytes)

    def widen_token_ids(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [widen_to_uint32(ids, id_bytes) for ids in arrays.to_pylist()], pa.binary()
        )

    return packed.withColumn(
        "ids", apply_to_column(spark, widen_token_ids, "ids", "binary")
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity`, `n_tokens` and the chunk `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    return chunks.groupBy("sequence_id").agg(
        rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_chunks["offset"].alias("offsets"),
    )


def _chunk_documents(
    documents: DataFrame, encoding: Encoding, capacity: int
) -> DataFrame:
    chunk_bytes = capacity * encoding.id_bytes

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        rows = [
            (
                len(ids) // encoding.id_bytes,
                [
                    ids[offset : offset + chunk_bytes]
                    for offset in range(0, len(ids), chunk_bytes)
                ],
            )
            for ids in encoding.encode(texts)
        ]
        return pa.array(
            rows, pa.struct({"doc_tokens": pa.int64(), "pieces": pa.list_(pa.binary())})
        )

    chunked = apply_to_column(
        documents.sparkSession,
        encode_and_chunk,
        "text",
        "doc_tokens long, pieces array<binary>",
    )
    start = col("number").cast("long") * capacity
    return (
        documents.select(
            "doc_id", xxhash64("text").alias("version"), chunked.alias("cut")
        )
        .select(
            "doc_id",
            "version",
            "cut.doc_tokens",
            posexplode_outer("cut.pieces").alias("number", "ids"),
        )
        .withColumns(
            {"start": start, "length": least(col("doc_tokens") - start, lit(capacity))}
        )
        .drop("number")
    )


def _iter_placement_runs(
    patterns: Iterable[PackingPattern], capacity: int, max_slack: int
) -> Iterator[dict[str, int]]:
    """Yield the global placement of each rank range per chunk length. Patterns over `max_slack` come last, unpadded."""
    next_rank: dict[int, int] = {}
    global_offset = 0
    for pattern in sorted(patterns, key=lambda p: -p.tokens):
        stride = capacity if capacity - pattern.tokens <= max_slack else pattern.tokens
        run_offset = global_offset
        for length, count in pattern.counts.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * pattern.windows
            yield dict(
                zip(
                    _RUN_SCHEMA.names,
                    (length, first_rank, next_rank[length], count, run_offset, stride),
                )
            )
            run_offset += count * length
        global_offset += stride * pattern.windows


def _split_at_sequence_boundaries(
    chunks: DataFrame, capacity: int, id_bytes: int
) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting any chunk that crosses a sequence boundary."""
    chunk_start = col("position")
    chunk_end = col("position") + col("length")
    sequence_ids = expr(
        f"sequence(position div {capacity}, (position + length - 1) div {capacity})"
    )
    sequence_start = col("sequence_id") * capacity
    split_start = greatest(chunk_start, sequence_start)
    length = least(chunk_end, sequence_start + capacity) - split_start
    return chunks.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (col("start") + split_start - chunk_start).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (split_start - sequence_start).alias("offset"),
        substring(
            "ids",
            ((split_start - chunk_start) * id_bytes + 1).cast("int"),
            (length * id_bytes).cast("int"),
        ).alias("ids"),
    )
