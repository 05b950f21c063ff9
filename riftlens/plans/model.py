"""Model queries and the model job.

Queries that need a fitted model fit it on all feature rows unless they are
part of the model job, which fits on the training split only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.operators import deciles, model, tier_models, turning
from riftlens.plans import inputs
from riftlens.plans.reports import ORIENTED_MINUTES_SQL
from riftlens.sources import files
from riftlens.sources.tables import keyed_dir, source_digest, stored, work_dir


def _build_features(spark: SparkSession, tables_dir: str, minutes: DataFrame | None = None) -> DataFrame:
    return model.timebin_features(inputs.labelled_minutes(spark, tables_dir) if minutes is None else minutes)


def timebin_features(spark: SparkSession, tables_dir: str, minutes: DataFrame | None = None) -> DataFrame:
    """Mean oriented features per match, 5-minute bin and tier over minutes 10..35.

    The table is stored under the shared work folder, keyed by its source and
    build parameters, and read from there when it is already present.  Every
    model query reads it from there, so the documents are parsed at most once
    however often a query reads its features. A caller that has stored the labelled minute table passes it as ``minutes``.
    """
    path = keyed_dir(spark, "features", tables_dir, lo=10, hi=35, width=5, pad=False)
    return files.cached_table(spark, path, lambda: _build_features(spark, tables_dir, minutes))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 70/30 split by match, stratified by outcome."""
    return model.stratified_split(timebin_features(spark, tables_dir))


def feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over all feature rows."""
    return model.feature_scaling(timebin_features(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights over all feature rows."""
    return model.class_weights(timebin_features(spark, tables_dir))


def _fit(spark: SparkSession, feats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scaling and parameters of the model fitted on ``feats``."""
    scaling = spark.createDataFrame(model.feature_scaling(feats).collect(), "feature string, mean double, scale double")
    weights = spark.createDataFrame(model.class_weights(feats).collect(), "win int, rows bigint, weight double")
    return scaling, model.fit_win_model(feats, scaling, weights)


def store_win_model(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Fit the model on all feature rows and store its ``scaling`` and ``parameters`` in ``model_dir``."""
    for name, table in zip(("scaling", "parameters"), _fit(spark, timebin_features(spark, tables_dir))):
        table.write.mode("overwrite").parquet(f"{model_dir.rstrip('/')}/{name}")


def fit_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted logistic regression fitted on all feature rows: intercept and 11 coefficients."""
    return _fit(spark, timebin_features(spark, tables_dir))[1]


def predict_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows scored with the model fitted on all rows."""
    feats = timebin_features(spark, tables_dir)
    return model.predict_win(feats, *_fit(spark, feats))


def turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute that turned each match: the largest change in forecast win rate, with the gold and objectives behind it."""
    # Both the model's features and the forecasts come from the minutes, so the documents are parsed once for both.
    minutes = stored(inputs.labelled_minutes(spark, tables_dir), "turning-minutes")
    scaling, params = _fit(spark, timebin_features(spark, tables_dir, minutes))
    return turning.turning_points(minutes, scaling, params)


def cross_tier_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the same leads decide games in every tier: each tier's model judged on all tiers."""
    feats = timebin_features(spark, tables_dir)
    return tier_models.cross_tier_results(feats, tier_models.fit_tier_models(feats))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split classification report of the model job's fit."""
    return run_train_win_model(spark, tables_dir, work_dir(spark, "win-model"), report="metrics")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the model fitted on all rows, ranked by |coefficient|."""
    return model.feature_importance(fit_win_model(spark, tables_dir))


def objective_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-weight objective score of each feature row."""
    return model.objective_score(timebin_features(spark, tables_dir))


def score_deciles(spark: SparkSession, tables_dir: str, min_rows: int = 1000) -> DataFrame:
    """Exact per-tier deciles of the objective score."""
    return deciles.score_deciles(objective_score(spark, tables_dir), min_rows=min_rows)


def score_deciles_approx(spark: SparkSession, tables_dir: str, min_rows: int = 1000) -> DataFrame:
    """Per-tier deciles of the objective score from approximate quantiles."""
    return deciles.score_deciles_approx(objective_score(spark, tables_dir), min_rows=min_rows)


def score_heatmap(spark: SparkSession, tables_dir: str, min_rows: int = 1000) -> DataFrame:
    """Mean win per tier, score decile and time bin."""
    return deciles.score_heatmap(score_deciles(spark, tables_dir, min_rows=min_rows))


def run_train_win_model(spark: SparkSession, tables_dir: str, out_dir: str, test: float = 0.3,
                        seed: int = 42, report: str = "importance") -> DataFrame:
    """The model job.

    Builds (or reuses) the feature table stored under ``out_dir`` keyed by its
    build parameters, splits by match stratified by outcome, fits scaling and
    class weights on the training split only, fits the model, scores the test
    split and writes its scored rows, its classification report and the fitted
    parameters.  Returns feature importance (``report="importance"``), the test report
    (``report="metrics"``) or the scored test rows (``report="scores"``).
    """
    out = out_dir.rstrip("/")
    feats = files.cached_table(spark, f"{out}/features/source={source_digest(spark, tables_dir)}/lo=10_hi=35_width=5_pad=false",
                               lambda: _build_features(spark, tables_dir))
    split = model.stratified_split(feats, test=test, seed=seed)
    files.write_partitioned(split, f"{out}/split", by="split")
    split = spark.read.parquet(f"{out}/split")
    tagged = feats.join(split.select("match_id", "split"), "match_id")
    train = tagged.where("split = 'train'").drop("split")
    test_rows = tagged.where("split = 'test'").drop("split")
    scaling, params = _fit(spark, train)
    params.write.mode("overwrite").parquet(f"{out}/parameters")
    scaling.write.mode("overwrite").parquet(f"{out}/scaling")
    model.predict_win(test_rows, scaling, params).write.mode("overwrite").parquet(f"{out}/test_scores")
    scores = spark.read.parquet(f"{out}/test_scores")
    if report == "scores":
        return scores
    files.write_report(model.classification_metrics(scores), f"{out}/test_report")
    if report == "metrics":
        return files.read_report(spark, f"{out}/test_report",
                                 "label string, precision double, recall double, f1 double, support bigint")
    return model.feature_importance(spark.read.parquet(f"{out}/parameters"))


def train_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the model job into a fresh folder of the shared work area."""
    return run_train_win_model(spark, tables_dir, work_dir(spark, "win-model"))


def scored_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and expected win rate of every feature row held out for testing, as the model job stores them."""
    return run_train_win_model(spark, tables_dir, work_dir(spark, "win-model"), report="scores")


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# feature table and the statistics taken from it.
TIMEBIN_FEATURES_SQL = f"""
WITH rows AS (
    SELECT *, CAST(floor(minute / 5) * 5 AS INTEGER) AS time_bin
    FROM ({ORIENTED_MINUTES_SQL}) WHERE minute BETWEEN 10 AND 35 AND minute <= max_minute
), first_cohort AS (
    SELECT tier, match_id, min(cohort) AS cohort FROM rows GROUP BY tier, match_id
)
SELECT match_id, time_bin, tier,
       coalesce(avg(goldDiff), 0) AS goldDiff, coalesce(avg(totalKillDiff), 0) AS totalKillDiff,
       coalesce(avg(dragonDiff), 0) AS dragonDiff, coalesce(avg(elderDiff), 0) AS elderDiff,
       coalesce(avg(heraldDiff), 0) AS heraldDiff, coalesce(avg(baronDiff), 0) AS baronDiff,
       coalesce(avg(atakhanDiff), 0) AS atakhanDiff, coalesce(avg(grubDiff), 0) AS grubDiff,
       coalesce(avg(outerTowerDiff), 0) AS outerTowerDiff, coalesce(avg(innerTowerDiff), 0) AS innerTowerDiff,
       coalesce(avg(baseTowerDiff), 0) AS baseTowerDiff, CAST(min(win) AS INTEGER) AS win
FROM rows JOIN first_cohort USING (tier, match_id, cohort)
GROUP BY match_id, time_bin, tier
"""

# The published fixed weights of the objective score, on raw oriented features.
OBJECTIVE_SCORE_SQL = f"""
SELECT match_id, time_bin, tier, win,
       1.966382 * goldDiff - 0.123464 * totalKillDiff + 0.453609 * dragonDiff + 0.007325 * elderDiff
       + 0.007904 * heraldDiff - 0.023188 * baronDiff + 0.269063 * atakhanDiff + 0.076683 * grubDiff
       + 0.021663 * outerTowerDiff + 0.211389 * innerTowerDiff - 0.049228 * baseTowerDiff AS objective_score
FROM ({TIMEBIN_FEATURES_SQL})
"""

CLASS_WEIGHTS_SQL = f"""
WITH f AS ({TIMEBIN_FEATURES_SQL})
SELECT win, count(*) AS rows, (SELECT count(*) FROM f) / (2.0 * count(*)) AS weight FROM f GROUP BY win
"""

FEATURE_SCALING_SQL = f"""
SELECT feature, avg(value) AS mean,
       CASE WHEN coalesce(stddev_pop(value), 0) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM (UNPIVOT ({TIMEBIN_FEATURES_SQL})
      ON goldDiff, totalKillDiff, dragonDiff, elderDiff, heraldDiff, baronDiff, atakhanDiff, grubDiff,
         outerTowerDiff, innerTowerDiff, baseTowerDiff
      INTO NAME feature VALUE value)
GROUP BY feature
"""
