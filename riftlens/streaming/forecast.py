"""Expected win rate of each match, minute by minute, as its documents stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.functions.columns import FEATURES
from riftlens.operators import model, winrates
from riftlens.operators.timeline import minute_timeline
from riftlens.plans.model import store_win_model
from riftlens.sources.tables import work_dir
from riftlens.streaming.documents_stream import document_stream, run_match_rows

COLUMNS = ["cohort", "match_id", "minute", *FEATURES, "objective_score", "predicted_winrate"]
SCHEMA = ("cohort string, match_id string, minute int, " + ", ".join(f"{c} bigint" for c in FEATURES)
          + ", objective_score double, predicted_winrate double")


def minute_forecast(minutes: DataFrame, scaling: DataFrame, params: DataFrame) -> DataFrame:
    """The eleven leads of each minute row, with the score and win rate that a fitted model gives them."""
    return model.with_forecast(winrates.oriented_features(minutes), scaling, params).select(*COLUMNS)


def run_live_forecast(spark: SparkSession, stream: DataFrame, store_dir: str, model_dir: str) -> DataFrame:
    """Keep every match's forecast current with the model stored in ``model_dir``; return all minutes.

    The final rows equal those of one pass over all documents, in whatever order they arrived; see ``run_match_rows``.
    """
    scaling, params = (spark.read.parquet(f"{model_dir.rstrip('/')}/{t}") for t in ("scaling", "parameters"))
    return run_match_rows(spark, stream, store_dir, "forecast", SCHEMA, lambda state: minute_forecast(minute_timeline(state), scaling, params))


def live_win_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the win model on the stored documents, then stream them all through the forecast."""
    folder = work_dir(spark, "live-forecast")
    store_win_model(spark, tables_dir, f"{folder}/model")
    return run_live_forecast(spark, document_stream(spark, tables_dir), f"{folder}/matches", f"{folder}/model")
