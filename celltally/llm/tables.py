"""Read and validate the corpus tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from celltally.session import configure

# Columns required by the operators. Extra columns are allowed.
CORPUS_TABLES = {
    "documents": ("doc_id", "text", "lang"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns. Raise `ValueError` if a required column is missing."""
    df = configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")
    if missing_cols := set(CORPUS_TABLES[table_name]) - {
        column.lower() for column in df.columns
    }:
        raise ValueError(
            f"the table {table_name} lacks the columns {sorted(missing_cols)}"
        )
    return df
