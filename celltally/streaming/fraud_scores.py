"""Score phone numbers for fraud on the live feed, using a model trained on historical records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celltally.models.fraud import (
    BEHAVIOUR_FIELDS,
    aggregate_behaviour,
    build_ratio_features,
    build_labelled_behaviour,
    train_fraud_model,
)
from celltally.models.risk import RiskModel
from celltally.sinks.live import build_aggregate_view_writer
from celltally.sources.feed import Consumer, replay
from celltally.sources.tables import read_tables


def train_live_model(
    history: DataFrame, fraud_cases: DataFrame, model_path: str
) -> None:
    """Train and save a model on ratio features only, since the feed covers hours of activity rather than weeks."""
    train_fraud_model(
        build_labelled_behaviour(history, fraud_cases), build_ratio_features()
    ).save(history.sparkSession, model_path)


def run_fraud_scores(
    spark: SparkSession,
    consumer: Consumer,
    model_path: str,
    path: str,
    view: str = "fraud_scores",
) -> StreamingQuery:
    """Maintain each number's risk score in `view`, updating it as the number's records arrive."""
    risk = RiskModel.load(spark, model_path).risk(build_ratio_features())
    scores = aggregate_behaviour(consumer.records(spark, BEHAVIOUR_FIELDS)).select(
        "fromnumber", "records", risk.alias("risk")
    )
    return consumer.run(build_aggregate_view_writer(scores, view, path, ["fromnumber"]))


def live_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history in `data_dir`, replay its stored feed and return the final scores."""
    consumer, output = replay(spark, data_dir, "fraud-scores")
    train_live_model(
        *read_tables(spark, data_dir, "cdr_history", "fraud_cases"),
        f"{output}/model.json",
    )
    run_fraud_scores(
        spark, consumer, f"{output}/model.json", f"{output}/scores"
    ).awaitTermination()
    return spark.table("fraud_scores")
