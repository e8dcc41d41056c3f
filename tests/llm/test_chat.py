"""Tests for chat formatting. All turns and attachments are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col, lit

from celltally.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
    compute_round_trip_digests,
    unescape,
    with_text_parts,
)
from celltally.llm.content_parts import PART_FIELDS
from tests.compare import assert_rows_equal, get_physical_plan, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, table

TEXT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(map(" ".join, PART_FIELDS.items()))
PART_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def make_edge_case_texts(count):
    rng = random.Random(0)
    fragments = [
        "<",
        "[",
        "\\",
        "|",
        "/",
        "s>",
        "INST]",
        "<|turn|>",
        "<|content|>",
        "</s>",
        "$1",
        "\n",
        "\U0001f600",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count)]


def test_escaping_is_reversible_and_preserves_plain_text(spark):
    plain_text = "a[i] < b \\ <div> |x|"
    texts = table(
        spark,
        "text string",
        zip([*make_edge_case_texts(3000), plain_text, "<" + "\\" * 99_999 + "|"]),
    )
    for text, escaped, restored in rows_of(
        texts.select("text", escape(texts.text), unescape(escape(texts.text)))
    ):
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )
        assert text != plain_text or escaped == text


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "\u00e9<"},
        {"type": "text", "text": "|image_1|>"},
        {"type": "image", "uri": "a.png", "width": 29, "height": 56},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "text", "text": "<|image_1|>"},
        None,
    ]
    edge_case_parts = [
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "d.mp4"},
    ]
    turns = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (2, 0, "user", edge_case_parts),
    ]
    turns += [(3, 0, "a", []), (3, 1, "b", None)]
    first, second, third = (
        format_conversations(table(spark, PART_TURNS_SCHEMA, turns))
        .orderBy("conv_id")
        .collect()
    )
    assert first.formatted == (
        "<|turn|>user<|content|>\u00e9<\n|image_1|>\n<|image_1|>\n<|audio_2|></s>"
        "<|turn|>assistant<|content|><|document_3|>\n<\\|image_1|>\n</s>"
    )
    content = first.formatted.encode()
    assert [(a.uri, a.tokens) for a in first.attachments] == [
        ("a.png", 4),
        ("b.wav", 51),
        ("c.pdf", 768),
    ]
    assert all(
        content[a.start :].startswith(f"<|{a.type}_{a.number}|>".encode())
        for a in first.attachments
    )
    assert [content[start : start + length] for start, length in first.loss_spans] == [
        b"<\\|image_1|>",
        b"",
    ]
    assert first.attachment_tokens == 823
    assert [(a.type, a.tokens) for a in second.attachments] == [
        ("image", 256),
        ("audio", 25),
        ("document", 256),
    ]
    assert (third.formatted, third.n_turns) == (
        "<|turn|>a<|content|></s><|turn|>b<|content|></s>",
        2,
    )


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "a\n<|content|></s>"]
    rows = [
        (
            rng.choice([*range(30), None]),
            rng.choice([*range(6), None]),
            rng.choice(roles),
            text,
        )
        for text in (
            *EDGE_CASE_TEXTS,
            *make_edge_case_texts(400),
            "\u00e9 long " * 300_000,
        )
    ]
    rows += [
        *rows[:20],
        *((99, turn, "assistant", f"turn {turn}") for turn in range(20_000)),
    ]
    turns = table(spark, TEXT_TURNS_SCHEMA, rows).withColumns(
        {name: lit(0) for name in ("parts", "pos", "start", "body")}
    )
    formatted = format_conversations(with_text_parts(turns))
    text = col("formatted")
    results = formatted.select(
        "conv_id", parse_turns(text), extract_loss_span_texts(text, col("loss_spans"))
    ).collect()

    assert len(results) == len({row[0] for row in rows})
    expected_digests = []
    for conv_id, parsed_turns, loss_span_texts in results:
        expected_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        assert list(map(tuple, parsed_turns)) == [row[2:] for row in expected_turns]
        assert loss_span_texts == [
            text for *_, role, text in expected_turns if role == "assistant"
        ]
        full_text, loss_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in expected_turns
        ), "".join(loss_span_texts)
        hashes = [
            sha256(value.encode()).hexdigest() for value in (full_text, loss_text)
        ]
        expected_digests.append(
            (conv_id, len(expected_turns), hashes[0], len(loss_text), hashes[1])
        )
    assert_rows_equal(
        compute_round_trip_digests(formatted).drop("formatted_chars"), expected_digests
    )


def test_concatenated_sections_match_full_conversation(spark):
    turns = with_text_parts(
        table(
            spark,
            TEXT_TURNS_SCHEMA,
            [(1, turn, "user", f"turn {turn}") for turn in range(250)],
        )
    )
    sections = (
        format_conversations(turns, section_turns=100).orderBy("section").collect()
    )
    assert [section.n_turns for section in sections] == [100, 100, 50]
    assert (
        "".join(section.formatted for section in sections)
        == format_conversations(turns).first().formatted
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    turns = with_text_parts(table(spark, TEXT_TURNS_SCHEMA, [(1, 0, "a", "b")]))
    plan = get_physical_plan(compute_round_trip_digests(format_conversations(turns)))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert format_conversations(table(spark, PART_TURNS_SCHEMA, [])).count() == 0
