"""Per-tier quantile bins of a score.

``score_deciles`` is exact without sorting a tier in one task: approximate
quantiles cut a tier into many buckets, the buckets are counted, and only the
few that hold a needed order statistic are ranked.  ``score_deciles_approx`` stops at the approximate quantiles.  Both
keep tied scores in one bin: a row's decile is the number of inner edges
strictly below its score, so bins are right-closed with the minimum included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROBS = [i / 10 for i in range(11)]
# Buckets a tier is cut into, accuracy of their cuts, and cuts compared at a time.
GRID = 1024
ACCURACY = 20000
BLOCK = 32
SCORE = "objective_score"


def _eligible(scored: DataFrame, min_rows: int) -> DataFrame:
    counts = scored.groupBy("tier").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= min_rows)


def _assign(scored: DataFrame, edges: DataFrame) -> DataFrame:
    """Decile = number of inner edges (all but first and last) strictly below the score."""
    edges = edges.withColumn("_e", F.array_distinct("_e")).where(F.size("_e") > 1)
    inner = F.slice(F.col("_e"), 2, F.size("_e") - 2)
    # One row of at most 11 edges per tier: a proven-small broadcast side.
    out = scored.join(F.broadcast(edges), "tier", "inner")
    return out.select(*scored.columns,
                      F.size(F.filter(inner, lambda e: e < F.col(SCORE))).cast("int").alias("decile"))


def _bucket() -> Column:
    """How many of the sorted cuts ``_g`` are below the score: whole blocks by their ``_last`` cuts, then within one."""
    below = lambda cuts: F.size(F.filter(cuts, lambda g: g < F.col(SCORE)))
    blocks = below("_last") * BLOCK
    return blocks + below(F.slice("_g", blocks + 1, BLOCK))


def _order_statistics(scored: DataFrame, min_rows: int, probs: list[float]) -> DataFrame:
    """The scores at the ranks that the quantiles lie between: ``tier, n, rank, value``.

    Approximate quantiles cut each tier into buckets. Their exact row counts tell which buckets
    hold the wanted ranks, however good the cuts are, and only those are ordered. Tied scores are one
    row with a count.
    """
    rows = scored.select("tier", SCORE).where(F.col(SCORE).isNotNull()).join(F.broadcast(_eligible(scored, min_rows).select("tier")), "tier")
    cuts = rows.groupBy("tier").agg(F.percentile_approx(SCORE, [i / GRID for i in range(1, GRID + 1)], ACCURACY).alias("_g"))
    cuts = cuts.withColumn("_last", F.array(*[F.col("_g")[i] for i in range(BLOCK - 1, GRID, BLOCK)]))
    # One array of GRID numbers per tier: a small broadcast side.
    placed = rows.join(F.broadcast(cuts), "tier").select("tier", SCORE, _bucket().alias("bucket"))

    # At most GRID + 1 rows per tier from here to the wanted buckets.
    totals = placed.groupBy("tier", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    totals = totals.withColumn("upto", F.sum("rows").over(Window.partitionBy("tier").orderBy("bucket")))
    totals = totals.withColumn("n", F.sum("rows").over(Window.partitionBy("tier")))
    last = F.col("n") - 1
    ranks = F.array_distinct(F.array(*[F.least(F.floor(F.lit(p) * last) + up, last) for p in probs for up in (0, 1)]))
    ahead = F.col("upto") - F.col("rows")
    wanted = totals.select("tier", "bucket", "n", ahead.alias("ahead"), F.filter(ranks, lambda r: (r >= ahead) & (r < F.col("upto"))).alias("ranks"))

    counted = placed.join(F.broadcast(wanted.where(F.size("ranks") > 0)), ["tier", "bucket"])
    counted = counted.groupBy("tier", "bucket", SCORE, "n", "ahead", "ranks").agg(F.count(F.lit(1)).alias("rows"))
    upto = F.col("ahead") + F.sum("rows").over(Window.partitionBy("tier", "bucket").orderBy(SCORE))
    counted = counted.withColumn("upto", upto)
    here = F.filter("ranks", lambda r: (r >= F.col("upto") - F.col("rows")) & (r < F.col("upto")))
    return counted.select("tier", "n", F.explode(here).alias("rank"), F.col(SCORE).alias("value"))


def exact_quantile_edges(scored: DataFrame, min_rows: int = 1000, probs: list[float] | None = None) -> DataFrame:
    """Per tier (with at least ``min_rows`` rows): exact, linearly interpolated
    quantiles of the score at ``probs`` in column ``_e``."""
    probs = probs or PROBS
    tiers: dict[str, tuple[int, dict[int, float]]] = {}
    # Two rows per tier and quantile at most.
    for r in _order_statistics(scored, min_rows, probs).collect():
        tiers.setdefault(r["tier"], (r["n"], {}))[1][r["rank"]] = r["value"]
    edges = []
    for tier, (n, values) in tiers.items():
        at = [p * (n - 1) for p in probs]
        low, high = ([values[min(int(k) + up, n - 1)] for k in at] for up in (0, 1))
        edges.append((tier, [a + (k - int(k)) * (b - a) for k, a, b in zip(at, low, high)]))
    return scored.sparkSession.createDataFrame(edges, "tier string, _e array<double>")


def score_deciles(scored: DataFrame, min_rows: int = 1000) -> DataFrame:
    """Exact per-tier decile of each scored row; tiers under ``min_rows`` rows are skipped."""
    return _assign(scored, exact_quantile_edges(scored, min_rows))


def score_deciles_approx(scored: DataFrame, min_rows: int = 1000, accuracy: int = 1000) -> DataFrame:
    """Per-tier deciles from approximate quantiles (rank error at most n / accuracy)."""
    eligible = _eligible(scored, min_rows)
    edges = (scored.join(F.broadcast(eligible.select("tier")), "tier")
             .groupBy("tier").agg(F.percentile_approx(SCORE, PROBS, accuracy).cast("array<double>").alias("_e")))
    return _assign(scored, edges)


def score_heatmap(deciles: DataFrame) -> DataFrame:
    """Mean win per tier, score decile and time bin, with the row count."""
    return deciles.groupBy("tier", "decile", "time_bin").agg(
        F.avg("win").alias("win_rate"), F.count(F.lit(1)).alias("rows"))
