"""Format conversations for training, using only built-in Spark functions.

A turn is rendered as `<|turn|>role<|content|>parts</s>`, with its parts separated by newlines. An attachment becomes a
placeholder such as `<|image_2|>`, numbered sequentially within the conversation.

A control string in a role or text is escaped by inserting a backslash after its first character. Text that already has
backslashes there gets one more, so escaping is lossless. All other text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from celltally.llm.content_parts import PartFlattener, content_part

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "</s>"

# Prefixes of the special tokens used by this template and by other common templates and tokenizers.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    """Escape every control string in `text`."""
    return regexp_replace(text, _build_control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return regexp_replace(text, _build_control_pattern(r"\\"), "$1")


def _build_control_pattern(escape_pattern: str) -> str:
    alternatives = (
        rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )
    return f"({'|'.join(alternatives)}){escape_pattern}"


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's `text` in a single text part."""
    return turns.withColumn("parts", array(content_part("text", text=col("text"))))


def format_conversations(
    turns: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    trained_role: str = "assistant",
    section_turns: int | None = None,
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `parts` into one row per conversation.

    - `formatted`: the full text, containing `n_turns` turns.
    - `loss_spans`: the zero-based `start` and the `length`, in UTF-8 bytes, of every text part of `trained_role`.
    - `attachments`: the `number`, `type`, `uri`, expanded `tokens` and `start` of each placeholder, in order.
    - `attachment_tokens`: the total token count of the attachments.

    Null turn numbers sort last, and ties are broken by role and content. Rows are not deduplicated. Null roles, texts
    and parts are treated as empty, and a turn without parts gets one empty text part. Rows with a null `conv_id` form
    one conversation. Other columns are ignored, and empty input returns no rows.

    Each conversation is formatted in linear time, but in a single task, and must fit in one row. If some are too long,
    set `section_turns` to split each at turn numbers that are multiples of it, producing one row per `section`.
    """
    keys = ["conv_id", "section"] if section_turns else ["conv_id"]
    section = floor(col("turn") / (section_turns or 1)).alias("section")
    parts = transform("parts", flattener.visit).alias("parts")
    turn_window = Window.partitionBy(*keys).orderBy(
        col("turn").asc_nulls_last(), "role", "parts"
    )
    exploded_parts = (
        turns.select(
            "conv_id", section, "turn", coalesce("role", lit("")).alias("role"), parts
        )
        .withColumn("turn", row_number().over(turn_window))
        .select(
            *keys,
            "turn",
            "role",
            array_size("parts").alias("n_parts"),
            posexplode_outer("parts"),
        )
        .withColumn("part", coalesce("col", flattener.visit(content_part("text"))))
        .withColumn("pos", coalesce("pos", lit(0)))
    )
    is_text = col("part.type") == "text"
    span = struct("start", octet_length("body").cast("long").alias("length"))
    attachment = struct("number", "part.type", "part.uri", "part.tokens", "start")

    def collect_sorted(value: Column) -> Column:
        return sort_array(collect_list(value))

    return (
        _with_segment_offsets(exploded_parts, keys, is_text)
        .groupBy(*keys)
        .agg(
            array_join(collect_sorted(struct("start", "segment"))["segment"], "").alias(
                "formatted"
            ),
            F.max("turn").cast("long").alias("n_turns"),
            collect_sorted(when(is_text & (col("role") == trained_role), span)).alias(
                "loss_spans"
            ),
            collect_sorted(when(~is_text, attachment)).alias("attachments"),
            F.sum("part.tokens").alias("attachment_tokens"),
        )
    )


def _with_segment_offsets(
    parts: DataFrame, keys: list[str], is_text: Column
) -> DataFrame:
    """Add each part's `body`, its `segment` (the body with its delimiters) and the body's `start` byte offset."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn", "pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placeholder = format_string("<|%s_%d|>", "part.type", "number")
    prefix = when(
        col("pos") == 0, concat(lit(TURN), escape(col("role")), lit(CONTENT))
    ).otherwise("\n")
    suffix = when(col("pos") + 1 < col("n_parts"), "").otherwise(END)
    end_offset = F.sum(octet_length("segment")).over(running_window)
    return (
        parts.withColumn("number", count_if(~is_text).over(running_window))
        .withColumn(
            "body", when(is_text, escape(col("part.text"))).otherwise(placeholder)
        )
        .withColumn("segment", concat(prefix, "body", suffix))
        .withColumn("start", end_offset - octet_length("body") - octet_length(suffix))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's `role` and unescaped `text`, leaving placeholders in place."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(substring_index(turn, CONTENT, side)) for side in (1, -1)
        )
        return struct(
            substr(role, lit(len(TURN) + 1)).alias("role"), text.alias("text")
        )

    return transform(array_remove(split(formatted, re.escape(END)), ""), parse_turn)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substring(
                text_bytes, span["start"].cast("int") + 1, span["length"].cast("int")
            )
            return unescape(span_bytes.cast("string"))

        return transform(loss_spans, extract_span)

    # Bind the text to a lambda variable so it is cast to binary once instead of once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]


def compute_round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of formatted conversations for validation against their source.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` covers the loss span
    texts, concatenated without a separator. Lengths are in code points.
    """
    formatted = col("formatted")
    parsed = conversations.withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": array_join(
                extract_loss_span_texts(formatted, col("loss_spans")), ""
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
