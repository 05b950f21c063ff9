"""Crawl health reports: coverage per cohort, cross-cohort overlap, approximate counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERAGE = ["players", "listed_ranked", "match_docs", "timelines", "paired", "rejected"]


def crawl_coverage(history: DataFrame, match_docs: DataFrame, timeline_docs: DataFrame,
                   pairing: DataFrame) -> DataFrame:
    """Per cohort: players, listed ranked matches, stored documents, usable pairs and rejects.

    ``pairing`` is ``matches.pairing_state``.  Each input is read once and
    turned into (cohort, measure, id) rows; one union and one distinct count
    per (cohort, measure) replace five joins on cohort.  A NULL id is not
    counted, so every cohort of any input gets a row, with zeros where it has
    nothing.
    """
    def measures(df: DataFrame, *pairs) -> DataFrame:
        return df.select("cohort", F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), c.cast("string").alias("id")) for m, c in pairs])))

    ranked = (F.col("queue_id") == 420) & (F.col("game_type") == "ranked")
    ids = reduce(DataFrame.unionByName, [
        measures(history, ("players", F.col("puuid")), ("listed_ranked", F.when(ranked, F.col("match_id")))),
        measures(match_docs, ("match_docs", F.when(F.col("body").isNotNull(), F.col("match_id")))),
        measures(timeline_docs, ("timelines", F.col("match_id"))),
        measures(pairing, ("paired", F.when(F.col("paired"), F.col("match_id"))),
                 ("rejected", F.when(F.size("reasons") > 0, F.col("match_id")))),
    ])
    counts = ids.groupBy("cohort").pivot("measure", COVERAGE).agg(F.countDistinct("id"))
    return counts.select("cohort", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COVERAGE])


def cohort_overlap(match_docs: DataFrame) -> DataFrame:
    """Matches stored (with a body) under two or more cohorts, with the sorted cohort list.

    At most one entry per cohort is collected per match, so the list is bounded
    by the number of cohorts.
    """
    pairs = match_docs.where(F.col("body").isNotNull()).select("match_id", "cohort").distinct()
    per_match = pairs.groupBy("match_id").agg(F.sort_array(F.collect_list("cohort")).alias("cohorts"))
    return (per_match.select("match_id", F.size("cohorts").cast("int").alias("n_cohorts"), "cohorts")
            .where(F.col("n_cohorts") >= 2))


def approx_distinct_players(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players and listed matches per cohort (HyperLogLog++).

    Sketches merge map-side, so the size per cohort stays fixed however many
    rows a cohort holds.
    """
    return history.groupBy("cohort").agg(
        F.approx_count_distinct("puuid", rsd).alias("players"),
        F.approx_count_distinct("match_id", rsd).alias("matches"))
