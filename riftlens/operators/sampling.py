"""Repeatable player sampling and match-id collection.

Samples are top-n per cohort ordered by earliest ladder page, then a seeded
hash of the player id.  With a literal n Spark plans a partial group limit
before the shuffle, so at most n rows per cohort and map task are exchanged
even when one cohort holds most of the ladder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import DIVISIONS, TOP_TIERS, major_tier


def _ranked(players: DataFrame, seed: int):
    first = players.groupBy("cohort", "puuid").agg(F.min("page").alias("first_page"))
    order = Window.partitionBy("cohort").orderBy("first_page", F.xxhash64(F.lit(seed), "puuid"), "puuid")
    return first, order


def sample_players(entries: DataFrame, n: int = 300, seed: int = 42) -> DataFrame:
    """Up to ``n`` distinct players per cohort from the earliest ladder pages."""
    first, order = _ranked(entries, seed)
    return (first.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n)
            .select("cohort", "puuid", F.col("first_page").cast("int")))


def division_quota(cohort, n: int):
    """Players to sample for a cohort: top tiers take n; division k of I..IV takes
    n // 4, plus one for each of the first n % 4 divisions."""
    division = F.substring_index(cohort, "_", -1)
    pos = F.array_position(F.array(*[F.lit(d) for d in DIVISIONS]), division)
    return (F.when(major_tier(cohort).isin(*TOP_TIERS), F.lit(n))
            .otherwise(F.lit(n // 4) + F.when(pos <= n % 4, 1).otherwise(0))).cast("int")


def sample_with_quotas(entries: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Sample n players per tier split over its divisions; top tiers take n."""
    first, order = _ranked(entries, seed)
    ranked = first.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n)
    quota = division_quota(F.col("cohort"), n)
    return (ranked.withColumn("quota", quota).where(F.col("_r") <= F.col("quota"))
            .select("cohort", "puuid", F.col("first_page").cast("int"), "quota"))


def recent_ranked_matches(history: DataFrame, sample: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Each sampled player's first ``n`` listed solo-ranked matches (queue 420, type ranked).

    Identical repeated history rows count once.  Without ``sample`` every
    listed player is kept.
    """
    rows = history.select("cohort", "puuid", "position", "match_id", "queue_id", "game_type").dropDuplicates()
    if sample is not None:
        rows = rows.join(sample.select("cohort", "puuid"), ["cohort", "puuid"], "left_semi")
    rows = rows.where((F.col("queue_id") == 420) & (F.col("game_type") == "ranked"))
    w = Window.partitionBy("cohort", "puuid").orderBy("position", "match_id")
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("cohort", "puuid", "position", "match_id", F.col("rank").cast("int")))


def distinct_cohort_matches(recent: DataFrame) -> DataFrame:
    """Distinct (cohort, match_id) to fetch, with the number of players listing it."""
    return recent.groupBy("cohort", "match_id").agg(F.countDistinct("puuid").alias("found_by"))
