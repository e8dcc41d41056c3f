import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltally.llm.bin_slack import plan_packing_patterns
from celltally.llm.packing import assemble_sequences, pack_documents
from celltally.llm.queries import TOKENIZER_FILE, get_packed_pieces
from celltally.llm.tables import read_corpus_table
from celltally.llm.tokenizing import Encoding
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)


@pytest.fixture(scope="module")
def encoding(spark):
    return Encoding.load(spark, TOKENIZER_FILE, end_id=1)


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that sequence IDs and offsets are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_minimizes_slack_given_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for pattern in plan_packing_patterns(remaining.copy(), 30):
        for _ in range(pattern.windows):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert Counter(pattern.counts) <= remaining and pattern.tokens == max(
                total for total in sums if total <= 30
            )
            remaining -= pattern.counts
    assert not remaining


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    patterns = list(plan_packing_patterns(histogram, 2048))
    assert len(patterns) < 3 * 2048
    assert sum(pattern.tokens * pattern.windows for pattern in patterns) == sum(
        size * n for size, n in histogram.items()
    )


@pytest.mark.parametrize("max_slack", [0, 128])
def test_pieces_and_sequences_contain_each_token_exactly_once(
    spark, encoding, max_slack
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 127,
        "a " * 128,
        random_text(rng, 20_000),
        *["a " * 70] * 400,
    ]
    texts += [random_text(rng, rng.randrange(60)) for _ in range(300)]
    packed = pack_documents(
        documents(spark, enumerate(texts)), encoding, 128, max_slack
    )
    pieces = packed.collect()
    by_document = defaultdict(list)
    by_sequence = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(by_document[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        by_document[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert by_document == dict(enumerate(reference_token_ids(texts, 1)))
    assert all(piece.doc_tokens == len(by_document[piece.doc_id]) for piece in pieces)

    lengths = get_sequence_lengths(pieces, 128)
    if max_slack == 0:
        assert len(lengths) == -(-lengths.total() // 128)
    else:
        assert all(piece.start % 128 == 0 for piece in pieces)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id] += piece.ids
    padded = [
        (seq_id, ids + b"\x07\0\0\0" * (128 - lengths[seq_id]))
        for seq_id, ids in by_sequence.items()
    ]
    assert_rows_equal(
        assemble_sequences(packed, 128, pad_id=7).select("sequence_id", "ids"), padded
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, encoding):
    pieces = pack_documents(
        documents(spark, [(None, "a"), (1, "a a"), (1, "a a"), (2, None)]), encoding
    ).collect()
    assert_rows_equal(
        [(piece.doc_id, piece.length) for piece in pieces],
        [(None, 2), (1, 3), (1, 3), (2, 1)],
    )
    assert get_sequence_lengths(pieces, 2048) == {0: 9}
    assert pack_documents(documents(spark, []), encoding).count() == 0


def test_corpus_is_packed_with_little_padding_and_few_splits(spark, data_dir):
    doc_ids, texts = zip(
        *rows_of(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    token_ids = dict(zip(doc_ids, reference_token_ids(texts, 1)))
    pieces = get_packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    lengths = get_sequence_lengths(pieces, 2048)
    assert (
        lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.995 * 2048 * len(lengths)
    )
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.05 * len(token_ids)
