import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from celltally.llm import tokenizing
from celltally.llm.queries import TOKENIZER_FILE, round_trip_token_store
from celltally.llm.tables import read_corpus_table
from celltally.llm.token_store import read_token_store, write_token_store
from celltally.llm.tokenizing import Encoding
from tests.builders import settings
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def encoding(spark):
    return Encoding.load(spark, TOKENIZER_FILE, end_id=2)


def expected_stored_rows(rows):
    token_ids = reference_token_ids([text for _, text in rows], 2)
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, token_ids)
    ]


@pytest.mark.parametrize(
    ("file", "end_id"),
    [(TOKENIZER_FILE, 2), (TOKENIZER_FILE, 70_000), ("byte_bpe_50k.json", 2)],
)
def test_token_ids_match_reference_across_word_cache_evictions(
    spark, monkeypatch, file, end_id
):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_WORDS", 200)
    rng = random.Random(0)
    encoder = Encoding.load(spark, file, end_id)
    characters = "aAb's 1\n\t\u00a0\u0301\u03a3\u0130\u4e2d.\x1f"
    for _ in range(8):
        texts = [
            random_text(rng, 60),
            *("".join(rng.choices(characters, k=30)) for _ in range(50)),
        ]
        for batch in (texts, texts[:3], EDGE_CASE_TEXTS, [], [None]):
            encoded = encoder.encode(pa.array(batch, pa.string()))
            actual = [
                np.frombuffer(ids, f"<u{encoder.id_bytes}").tolist() for ids in encoded
            ]
            assert actual == reference_token_ids(batch, end_id, file)


def test_documents_are_stored_in_order_and_support_lookup_by_id(
    spark, encoding, tmp_path
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 100_000),
        *(random_text(rng, 40) for _ in range(600)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((3 * i, text) for i, text in enumerate(texts)),
    ]
    with settings(spark, NO_COALESCE_CONF):
        write_token_store(
            documents(spark, rng.sample(rows, len(rows))), str(tmp_path), encoding
        )
    expected = expected_stored_rows(rows)
    assert len(list(tmp_path.glob("data/*"))) > 1
    assert_rows_equal(read_token_store(spark, str(tmp_path)), expected)
    assert_rows_equal(
        read_token_store(spark, str(tmp_path), [900, 901]),
        [row for row in expected if row[0] == 900],
    )


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, encoding, tmp_path
):
    rng = random.Random(2)
    docs = documents(spark, [(i, random_text(rng, 40)) for i in range(1500)])
    write_token_store(docs, str(tmp_path / "with"), encoding)
    write_token_store(docs, str(tmp_path / "without"), encoding, dictionary_documents=0)
    size_with_dict, size_without_dict = (
        sum(p.stat().st_size for p in tmp_path.glob(f"{name}/data/*"))
        for name in ("with", "without")
    )
    assert size_with_dict < 0.85 * size_without_dict

    # Deliberately corrupt and swap files to trigger the integrity checks.
    part_file = next(tmp_path.glob("with/data/*"))
    part_file.write_bytes(part_file.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_store(spark, str(tmp_path / "with")).collect()
    part_file.write_bytes((tmp_path / "without/data" / part_file.name).read_bytes())
    with pytest.raises(
        PythonException, match="not written with the store's dictionary"
    ):
        read_token_store(spark, str(tmp_path / "with")).collect()
    (tmp_path / "with/dictionary.zdict").write_bytes(b"other")
    with pytest.raises(ValueError, match="not the one"):
        read_token_store(spark, str(tmp_path / "with"))


def test_incomplete_store_raises_and_empty_store_returns_no_rows(
    spark, encoding, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))
    write_token_store(documents(spark, []), str(tmp_path), encoding)
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_corpus_round_trip(spark, data_dir):
    rows = sorted(
        rows_of(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    assert_rows_equal(
        round_trip_token_store(spark, data_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected_stored_rows(rows)],
    )
