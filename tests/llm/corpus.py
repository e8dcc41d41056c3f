"""Builders for small test corpora. All texts in these tests are synthetic, generated from random syllables."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from celltally.llm.queries import TOKENIZER_FILE

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "A a  A\ta\nA a",
    "caf\u00e9 cafe\u0301 \u00c9\u00a0x \U0001f600\u2028y \x00\x1c\x7f \u03a3\u0391\u03a3",
    "<|endoftext|> it's x<|endoftext|>y 12 345",
    "z" * 5_000,
    "line\nline\n\n\n line\nline\r\nline",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "kept",
    "score",
    "version",
    "size",
    "start",
    "length",
    "count",
    "key",
    "_salt",
    "_group",
)

_SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "l\u00e9",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vo",
)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents from (id, text[, language]) rows, adding columns that collide with internal column names."""
    docs = table(spark, "doc_id long, text string, lang string", rows)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, quality int, toxic int", rows)


def reference_token_ids(
    texts: Iterable[str | None], eos_id: int, filename: str = TOKENIZER_FILE
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append `eos_id`."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
