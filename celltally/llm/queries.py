"""Queries that run each operator on a data folder with production settings and return verdicts or digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, crc32, lit, sha2, size

from celltally.llm.bottom_k import SimilarityConfig
from celltally.llm.decontamination import find_contamination
from celltally.llm.near_duplicates import find_near_duplicates
from celltally.llm.packing import pack_documents
from celltally.llm.quality import QualityFilter, calibrate_quality
from celltally.llm.sharding import shard_documents
from celltally.llm.tables import read_corpus_table
from celltally.llm.token_store import read_token_store, write_token_store
from celltally.llm.tokenizing import Encoding
from celltally.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter, fit_toxicity
from celltally.llm.url_filter import UrlRule, classify_urls
from celltally.storage import create_work_folder

TOKENIZER_FILE = "word_bpe_49k.json"
STORED_END_ID = 2
PACKED_END_ID = 1

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the toxicity evaluation split, the third that is excluded from training."""
    return crc32(col(id_col).cast("string")) % 3 == 1


def build_quality_filter(spark: SparkSession, data_dir: str) -> QualityFilter:
    """Calibrate quality cutoffs on the labelled documents in a data folder."""
    return calibrate_quality(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def build_toxicity_filter(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Fit the toxicity classifier on the labelled documents in a data folder, excluding the held-out split."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def get_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes the base rules and its language's certified cutoffs."""
    verdicts = build_quality_filter(spark, data_dir).judge(
        _read_documents(spark, data_dir)
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select(
        "document.doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        failed_rules,
        "risk_bound"
    )


def get_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses the default threshold and `toxic` the per-language one."""
    scored = build_toxicity_filter(spark, data_dir).judge(
        _read_documents(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out("document.doc_id").alias("held_out")
    return scored.select(
        "document.doc_id", held_out, "score", predicted, "threshold", "toxic"
    )


def get_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(similarity=0.85)
    ).drop("version")


def get_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 13-grams, with a digest of the matching items."""
    overlap = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def get_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by URL_RULES, falling back to the default vocabulary."""
    verdicts = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    terms = array_join(concat("strict_terms", "soft_terms"), ",").alias("terms")
    return verdicts.select("page.page_id", "host", "path", "rule", "verdict", terms)


def round_trip_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    folder = create_work_folder(spark, "token-store")
    write_token_store(
        _read_documents(spark, data_dir),
        folder,
        Encoding.load(spark, TOKENIZER_FILE, STORED_END_ID),
    )
    return read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def get_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    return shard_documents(_read_documents(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def get_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and checksum."""
    return with_checksums(pack_for_training(_read_documents(spark, data_dir))).drop(
        "ids"
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Run `pack_documents` with the production tokenizer and sequence length."""
    return pack_documents(
        documents,
        Encoding.load(documents.sparkSession, TOKENIZER_FILE, PACKED_END_ID),
        2048,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
