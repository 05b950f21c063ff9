"""Tier x lead-bin x minute win-rate grids, masked where thin and filled from neighbours.

Cells are aggregated from the minute table (partial, then final aggregation)
and read once: each tier's cells are gathered into a small map, and the dense
grid is generated from it with ``sequence`` over the fixed bin and minute
axes — at most tiers x bins x 41 rows, independent of the data size.  Thin
cells are filled from their four neighbours with ``lag`` / ``lead`` windows
over that small grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import cut_bin

GOLD_LO, GOLD_HI, GOLD_WIDTH = -5000, 5000, 200
KILL_LO, KILL_HI = -30, 30
MAX_MINUTE = 40
MIN_SAMPLES = 20


def _grid(cells: DataFrame, n_bins: int, bin_offset: int, max_minute: int, min_samples: int) -> DataFrame:
    # Each tier's cells are gathered into one map keyed by bin and minute: at
    # most (n_bins + 1) x (max_minute + 1) entries, whatever the data size.
    # Reading the cells once keeps the document parse to a single pass.
    key = lambda b, m: b.cast("bigint") * (max_minute + 1) + m
    entry = F.when(F.col("bin").isNotNull(),
                   F.struct(key(F.col("bin"), F.col("minute")).alias("k"),
                            F.struct("samples", "_rate").alias("v")))
    per_tier = cells.groupBy("tier").agg(F.map_from_entries(F.collect_list(entry)).alias("_cells"))
    grid = per_tier.select(
        "tier", "_cells",
        F.explode(F.sequence(F.lit(bin_offset), F.lit(bin_offset + n_bins - 1))).alias("bin"),
    ).select("tier", "_cells", "bin", F.explode(F.sequence(F.lit(0), F.lit(max_minute))).alias("minute"))
    cell = F.element_at(F.col("_cells"), key(F.col("bin"), F.col("minute")))
    dense = grid.select(
        "tier", "bin", "minute",
        F.coalesce(cell["samples"], F.lit(0).cast("bigint")).alias("samples"),
        F.when(cell["samples"] >= min_samples, cell["_rate"]).alias("raw_rate"))
    by_bin = Window.partitionBy("tier", "minute").orderBy("bin")
    by_minute = Window.partitionBy("tier", "bin").orderBy("minute")
    near = [F.lag("raw_rate").over(by_bin), F.lead("raw_rate").over(by_bin),
            F.lag("raw_rate").over(by_minute), F.lead("raw_rate").over(by_minute)]
    total = sum((F.coalesce(n, F.lit(0.0)) for n in near), F.lit(0.0))
    count = sum((F.when(n.isNotNull(), 1).otherwise(0) for n in near), F.lit(0))
    fill = F.when(count > 0, total / count)
    return dense.withColumn("win_rate", F.coalesce(F.col("raw_rate"), fill))


def _cells(rows: DataFrame, bin_col, max_minute: int) -> DataFrame:
    """Samples and mean win per (tier, bin, minute).

    Rows outside every bin are kept under a NULL bin, so every tier with rows
    in the minute range reaches the grid even if all its leads fall outside;
    the grid join never matches a NULL bin.
    """
    binned = rows.where(F.col("minute").between(0, max_minute)).withColumn("bin", bin_col)
    return (binned.groupBy("tier", "bin", "minute")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("win").alias("_rate")))


def gold_heatmap(oriented: DataFrame, min_samples: int = MIN_SAMPLES, max_minute: int = MAX_MINUTE) -> DataFrame:
    """Per tier: win rate over 50 right-closed gold-lead bins of 200 by minutes 0..40."""
    n_bins = (GOLD_HI - GOLD_LO) // GOLD_WIDTH
    cells = _cells(oriented, cut_bin(F.col("goldDiff"), GOLD_LO, GOLD_HI, GOLD_WIDTH), max_minute)
    grid = _grid(cells, n_bins, 0, max_minute, min_samples)
    low = (F.lit(GOLD_LO) + F.lit(GOLD_WIDTH) * F.col("bin")).cast("bigint")
    return grid.select("tier", F.col("bin").cast("int"), low.alias("bin_low"),
                       (low + GOLD_WIDTH).alias("bin_high"), F.col("minute").cast("int"),
                       "samples", "raw_rate", "win_rate")


def kill_heatmap(oriented: DataFrame, min_samples: int = MIN_SAMPLES, max_minute: int = MAX_MINUTE,
                 left_labels: bool = False) -> DataFrame:
    """Per tier: win rate per kill lead -30..30 by minutes 0..40.

    Bins are labelled by the true lead.  ``left_labels`` instead reproduces
    right-closed unit bins labelled by their left edge (a lead of 0 is
    labelled -1, and -30 shares a bin with -29).
    """
    v = F.col("totalKillDiff")
    if left_labels:
        label = F.when(v.between(KILL_LO, KILL_HI + 1), F.greatest(v - 1, F.lit(KILL_LO)))
    else:
        label = F.when(v.between(KILL_LO, KILL_HI), v)
    cells = _cells(oriented, label.cast("int"), max_minute)
    grid = _grid(cells, KILL_HI - KILL_LO + 1, KILL_LO, max_minute, min_samples)
    return grid.select("tier", F.col("bin").cast("int"), F.col("minute").cast("int"),
                       "samples", "raw_rate", "win_rate")
