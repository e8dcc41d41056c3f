"""Task retry tests for jobs that write files from executors. All pages are synthetic."""

import os
import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from celltally.llm.queries import TOKENIZER_FILE
from celltally.llm.runtime import create_shared
from celltally.llm.token_store import read_token_store, write_token_store
from celltally.llm.tokenizing import Encoding
from celltally.llm.warc import read_archives, write_archives
from celltally.session import build_session
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, reference_token_ids, random_text

TEXTS = [random_text(random.Random(seed), 60) for seed in range(300)]
# Pages must be long enough for a task to train its dictionary and open its file before exhausting its input.
TEXTS_PER_PAGE = 80


def write_with_dying_tasks(folder):
    """Write with retries enabled, killing each task once while its file is open and again after it is committed."""
    conf = {"spark.ui.enabled": "false", "spark.checkpoint.dir": f"{folder}/work"}
    spark = build_session("dying tasks", "local[2,3]", conf)
    spark.sparkContext.setLogLevel("OFF")
    docs = documents(spark, enumerate(TEXTS)).repartition(2)
    pages = docs.selectExpr(
        "doc_id AS page_id", "'a:b' AS url", f"repeat(text, {TEXTS_PER_PAGE}) AS html"
    )
    map_in_arrow = type(docs).mapInArrow

    def map_with_failures(df, func, schema):
        def yield_then_crash(batches, attempt):
            yield from batches
            if TaskContext.get().attemptNumber() == attempt:
                os._exit(1)

        return map_in_arrow(
            df,
            lambda batches: yield_then_crash(func(yield_then_crash(batches, 0)), 1),
            schema,
        )

    with spark, patch.object(type(docs), "mapInArrow", map_with_failures):
        write_token_store(
            docs, f"{folder}/tokens", Encoding.load(spark, TOKENIZER_FILE, 2)
        )
        return write_archives(pages, f"{folder}/pages")


def test_retried_tasks_write_each_document_exactly_once(spark, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(write_with_dying_tasks, str(tmp_path)).result() == len(TEXTS)
    assert all(
        list((tmp_path / output).rglob("*.draft")) for output in ("tokens", "pages")
    )

    expected, start = [], 0
    for doc_id, ids in enumerate(reference_token_ids(TEXTS, 2)):
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                b"".join(token_id.to_bytes(4, "little") for token_id in ids),
            )
        )
        start += len(ids)
    assert_rows_equal(read_token_store(spark, f"{tmp_path}/tokens"), expected)
    pages = read_archives(spark, f"{tmp_path}/pages").selectExpr(
        "bigint(fields['page-id'])", "string(payload)"
    )
    assert_rows_equal(
        pages, [(page_id, text * TEXTS_PER_PAGE) for page_id, text in enumerate(TEXTS)]
    )


def test_failed_write_preserves_existing_file_and_removes_temp_file(tmp_path):
    with create_shared(f"{tmp_path}/part") as file:
        file.write(b"whole")
    with pytest.raises(InterruptedError), create_shared(f"{tmp_path}/part") as file:
        file.write(b"ha")
        raise InterruptedError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
