"""Checkpoints and win-rate reports.

Every report reads one labelled minute table.  Features are unpivoted once
into (metric, value) rows so that all metrics and tiers share a single scan
and a single partial-then-final aggregation, instead of one pass per metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import FEATURES, TIERS, TOWER_FEATURES, floor_bin, major_tier, tier_rank

KEY = ["cohort", "match_id"]

# Bin width and inclusive bounds on a bin's lower edge for the pooled
# win-rate-by-lead report, per feature.
METRIC_BINS = {
    "goldDiff": (500, -8000, 8000),
    "totalKillDiff": (1, -20, 20),
    "dragonDiff": (1, -4, 4),
    "elderDiff": (1, -2, 2),
    "heraldDiff": (1, -2, 2),
    "baronDiff": (1, -3, 3),
    "atakhanDiff": (1, -1, 1),
    "grubDiff": (1, -3, 3),
    "outerTowerDiff": (1, -3, 3),
    "innerTowerDiff": (1, -3, 3),
    "baseTowerDiff": (1, -3, 3),
}
# Features whose lead is limited to -3..3 in the tier pivots and curves.
NARROW_RANGE = {"baronDiff": (-3, 3), "grubDiff": (-3, 3)}
# Objective features of the by-minute curves and their masking thresholds.
CURVE_METRICS = ["dragonDiff", "elderDiff", "heraldDiff", "baronDiff", "atakhanDiff", "grubDiff",
                 "outerTowerDiff", "innerTowerDiff", "baseTowerDiff"]
CURVE_THRESHOLDS = {"elderDiff": 2}
CURVE_DEFAULT_THRESHOLD = 20

CHECKPOINT_COLUMNS = ["tier", "cohort", "match_id", "minute", "max_minute"] + FEATURES + ["win"]


def oriented_features(minutes: DataFrame) -> DataFrame:
    """Add ``tier`` and orient tower features so that positive favours team 100."""
    return minutes.withColumns({"tier": major_tier("cohort")} |
                               {c: -F.col(c) for c in TOWER_FEATURES})


def checkpoint_rows(labelled: DataFrame, start: int = 15, step: int = 5) -> DataFrame:
    """Labelled, oriented features at minutes start, start+step, ... up to max_minute.

    ``labelled`` is the minute table with a ``win`` column.
    """
    m = F.col("minute")
    rows = labelled.where((m >= start) & (F.pmod(m - start, F.lit(step)) == 0) & (m <= F.col("max_minute")))
    return oriented_features(rows).select(*CHECKPOINT_COLUMNS)


def last_checkpoint(checkpoints: DataFrame) -> DataFrame:
    """Latest checkpoint per match_id across cohorts; ties take the smallest cohort."""
    w = Window.partitionBy("match_id").orderBy(F.col("minute").desc(), F.col("cohort").asc())
    return (checkpoints.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*CHECKPOINT_COLUMNS))


def metric_rows(rows: DataFrame, metrics: list[str] | None = None, max_minute: int | None = 40) -> DataFrame:
    """One row per match, minute and metric with a non-null value.

    ``rows`` holds oriented features plus tier, cohort, match_id, minute and win
    (checkpoint rows, or ``oriented_features`` of a labelled minute table).
    """
    metrics = metrics or FEATURES
    if max_minute is not None:
        rows = rows.where(F.col("minute") <= max_minute)
    long = rows.select("tier", "cohort", "match_id", "minute", "win", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics])))
    return (long.where(F.col("value").isNotNull())
            .select("tier", "cohort", "match_id", "minute", "metric", "value", "win"))


def winrate_by_minute(checkpoints: DataFrame) -> DataFrame:
    """Team 100 win rate per checkpoint minute, pooling all cohorts."""
    return checkpoints.groupBy("minute").agg(
        F.avg("win").alias("win_rate"), F.count(F.lit(1)).alias("num_samples"))


def winrate_by_tier_minute(checkpoints: DataFrame) -> DataFrame:
    """Team 100 win rate per tier and checkpoint minute."""
    return checkpoints.groupBy("tier", "minute").agg(
        F.avg("win").alias("win_rate"), F.count(F.lit(1)).alias("num_samples"))


def _binned(checkpoints: DataFrame, bins: dict[str, tuple[int, int, int]]) -> DataFrame:
    """(metric, bin, win) rows with each feature floored to its bin width."""
    rows = checkpoints.select("tier", "win", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), floor_bin(F.col(m), size).alias("bin"),
                 F.lit(lo).cast("bigint").alias("lo"), F.lit(hi).cast("bigint").alias("hi"))
        for m, (size, lo, hi) in bins.items()])))
    return rows.where(F.col("bin").isNotNull())


def winrate_by_metric(checkpoints: DataFrame, min_samples: int = 50,
                      bins: dict[str, tuple[int, int, int]] | None = None) -> DataFrame:
    """Win rate by binned lead per feature, pooling all checkpoints.

    A bin is kept when its lower edge lies within the feature's bounds and it
    holds at least ``min_samples`` rows.  ``std_win`` is the sample deviation.
    """
    rows = _binned(checkpoints, bins or METRIC_BINS)
    rows = rows.where(F.col("bin").between(F.col("lo"), F.col("hi")))
    return (rows.groupBy("metric", "bin")
            .agg(F.avg("win").alias("win_rate"), F.count(F.lit(1)).alias("num_samples"),
                 F.stddev_samp("win").alias("std_win"))
            .where(F.col("num_samples") >= min_samples))


def final_state_means(checkpoints: DataFrame) -> DataFrame:
    """Mean of each feature at each match's last checkpoint, per ``win`` value."""
    last = last_checkpoint(checkpoints)
    return last.groupBy("win").agg(*[F.avg(c).alias(c) for c in FEATURES])


def winrate_by_tier_metric(checkpoints: DataFrame, min_samples: int = 10) -> DataFrame:
    """Win rate per tier, feature and lead bin (500 for gold, 1 otherwise), no bounds."""
    bins = {m: (500 if m == "goldDiff" else 1, 0, 0) for m in FEATURES}
    rows = _binned(checkpoints.withColumn("tier", major_tier("cohort")), bins)
    return (rows.groupBy("tier", "metric", F.col("bin").alias("diff_bin"))
            .agg(F.avg("win").alias("win_rate"), F.count(F.lit(1)).alias("num_samples"))
            .where(F.col("num_samples") >= min_samples))


def tier_pivot(tier_rates: DataFrame, metric: str) -> DataFrame:
    """Tier by lead-bin matrix of win rate for one feature, tiers ordered by skill.

    Columns are ``tier`` then one DOUBLE column per bin present, ascending,
    named by the bin value.  The bin list is read from the (small) aggregated
    report; baron and grub leads are limited to -3..3.
    """
    rows = tier_rates.where(F.col("metric") == metric)
    if metric in NARROW_RANGE:
        lo, hi = NARROW_RANGE[metric]
        rows = rows.where(F.col("diff_bin").between(lo, hi))
    bins = sorted(r[0] for r in rows.select("diff_bin").distinct().collect())
    pivot = (rows.groupBy("tier").pivot("diff_bin", bins).agg(F.first("win_rate"))
             if bins else rows.select("tier").distinct())
    named = pivot.select("tier", *[F.col(f"`{b}`").cast("double").alias(str(b)) for b in bins])
    return named.orderBy(F.coalesce(tier_rank("tier"), F.lit(len(TIERS) + 1)), "tier")


def _thresholded(samples: Column, rate: Column, threshold: Column) -> Column:
    return F.when(samples >= threshold, rate)


def objective_curves(metric_long: DataFrame, thresholds: dict[str, int] | None = None,
                     default_threshold: int = CURVE_DEFAULT_THRESHOLD) -> DataFrame:
    """Win rate by exact lead per tier, metric and minute; thin cells keep a NULL rate.

    ``metric_long`` is ``metric_rows`` over minutes 0..40.  Baron and grub
    leads outside -3..3 are dropped.
    """
    thresholds = CURVE_THRESHOLDS if thresholds is None else thresholds
    rows = metric_long.where(F.col("metric").isin(*CURVE_METRICS))
    for metric, (lo, hi) in NARROW_RANGE.items():
        rows = rows.where((F.col("metric") != metric) | F.col("value").between(lo, hi))
    threshold = F.lit(default_threshold)
    for metric, n in thresholds.items():
        threshold = F.when(F.col("metric") == metric, F.lit(n)).otherwise(threshold)
    cells = rows.groupBy("tier", "metric", F.col("value").alias("diff"), "minute").agg(
        F.avg("win").alias("_rate"), F.count(F.lit(1)).alias("samples"))
    return cells.select("tier", "metric", "diff", "minute",
                        _thresholded(F.col("samples"), F.col("_rate"), threshold).alias("win_rate"),
                        "samples")


def gold_lead_by_outcome(oriented: DataFrame, max_minute: int = 40) -> DataFrame:
    """Mean gold lead of team 100 per tier, minute and result over minutes 0..max_minute."""
    return (oriented.where(F.col("minute") <= max_minute)
            .groupBy("tier", "minute", "win")
            .agg(F.avg("goldDiff").alias("mean_gold_diff"), F.count(F.lit(1)).alias("rows")))


def objective_lead_by_outcome(oriented: DataFrame, max_minute: int = 40) -> DataFrame:
    """Mean lead of each of the eleven oriented features per tier, minute and result.

    The same statistic as ``gold_lead_by_outcome`` for every feature at once:
    one unpivot and one partial-then-final aggregation over minutes
    0..max_minute.  NULL leads are left out of the mean and the row count.
    """
    long = metric_rows(oriented, FEATURES, max_minute=max_minute)
    return (long.groupBy("tier", "minute", "win", "metric")
            .agg(F.avg("value").alias("mean_diff"), F.count(F.lit(1)).alias("rows")))


def first_objective_winrate(firsts: DataFrame) -> DataFrame:
    """Per tier and objective: how often the team that took it first won the match.

    ``firsts`` is ``timeline.first_objectives``.  ``matches`` counts stored
    (cohort, match) rows in which the objective was taken, ``wins`` those won
    by the first taker; ``team100_first`` counts those where team 100 was first.
    """
    return (firsts.withColumn("tier", major_tier("cohort"))
            .groupBy("tier", "objective")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum("first_team_won").cast("bigint").alias("wins"),
                 F.avg("first_team_won").alias("win_rate"),
                 F.sum(F.when(F.col("team") == 100, 1).otherwise(0)).cast("bigint").alias("team100_first")))


def comeback_rate(labelled: DataFrame, minutes: tuple[int, ...] = (15, 20), deficit_bin: int = 1000) -> DataFrame:
    """Share of matches won by the team behind in gold, per tier, minute and deficit size.

    ``labelled`` is the labelled minute table with ``winner``.  At each given
    minute a match counts when it has a winner and one team trails in gold;
    ``deficit_bin`` is the trailing team's gold deficit floored to multiples of
    ``deficit_bin``.  ``comebacks`` counts matches the trailing team won.
    """
    lead = F.col("gold100") - F.col("gold200")
    rows = (labelled.where(F.col("minute").isin(*minutes) & F.col("winner").isNotNull())
            .select(major_tier("cohort").alias("tier"), "minute", lead.alias("lead"), "winner")
            .where(F.col("lead").isNotNull() & (F.col("lead") != 0)))
    trailing = F.when(F.col("lead") < 0, F.lit(100)).otherwise(F.lit(200))
    binned = rows.select("tier", "minute", floor_bin(F.abs(F.col("lead")), deficit_bin).alias("deficit_bin"),
                         F.when(F.col("winner") == trailing, 1).otherwise(0).alias("comeback"))
    return (binned.groupBy("tier", "minute", "deficit_bin")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("comeback").cast("bigint").alias("comebacks"),
                 F.avg("comeback").alias("comeback_rate")))
