"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory from which it loads labelled
examples or the benchmark. All stages but the last return documents with the input schema unchanged, regardless of
column names. Every stage processes texts of any length without truncation, accepts null ids, and returns no rows for
empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from celltally.llm.decontamination import drop_contaminated
from celltally.llm.near_duplicates import drop_near_duplicates
from celltally.llm.packing import assemble_sequences
from celltally.llm.queries import (
    build_quality_filter,
    build_toxicity_filter,
    pack_for_training,
    with_checksums,
)
from celltally.llm.tables import read_corpus_table
from celltally.session import build_session
from celltally.storage import StagingTables, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or their language's certified thresholds.

    Null and empty texts are dropped, a null language is treated as a separate language, and a ratio equal to its
    threshold passes. Duplicate rows are either all kept or all dropped.
    """
    return (
        build_quality_filter(spark, sf_dir)
        .judge(docs)
        .filter("kept")
        .select("document.*")
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold.

    Null text is scored as an empty string, and a null language is treated as a separate language. Duplicate rows are
    either all kept or all dropped.
    """
    return (
        build_toxicity_filter(spark, sf_dir)
        .judge(docs)
        .filter("NOT toxic")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words and rows with a null id are never treated as duplicates. Other identical rows are
    deduplicated to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words inside 13-word benchmark passages.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are either all kept or all
    dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their positions and token ids.

    A null or empty text yields only the EOS token, and a long text spans several sequences. Duplicate rows are all
    packed.
    """
    return with_checksums(pack_for_training(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet for the next stage to read."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    with StagingTables(spark) as staging:
        for _, stage in filter_stages:
            docs = staging.write(stage(spark, docs, sf_dir))
            staging.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line. Cluster settings come from spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="data folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
