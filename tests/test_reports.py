import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riftlens.functions.columns import FEATURES, cut_bin, expand_cohorts, floor_bin, kda, major_tier
from riftlens.operators import heatmaps, winrates
from riftlens.plans import inputs


def _one_col(spark, values, expr, typ="bigint"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_floor_bin_rounds_toward_minus_infinity(spark):
    assert _one_col(spark, [-501, -500, -1, 0, 499], lambda x: floor_bin(x, 500)) == [-1000, -500, -500, 0, 0]


def test_cut_bin_is_right_closed_with_lowest_edge_included(spark):
    values = [-5001, -5000, -4800, -4799, 0, 1, 5000, 5001]
    assert _one_col(spark, values, lambda x: cut_bin(x, -5000, 5000, 200)) == [None, 0, 0, 1, 24, 25, 49, None]
    inside = [v for v in values if -5000 <= v <= 5000]
    edges = list(range(-5000, 5001, 200))
    expected = list(pd.cut(inside, edges, right=True, include_lowest=True, labels=False))
    assert _one_col(spark, inside, lambda x: cut_bin(x, -5000, 5000, 200)) == expected


def test_kda_reads_zero_deaths_as_one(spark):
    df = spark.createDataFrame([(3, 0, 4), (2, 2, 2), (1, None, 1)], "k bigint, d bigint, a bigint")
    assert [r[0] for r in df.select(kda("k", "d", "a")).collect()] == [7.0, 2.0, None]


def test_cohort_helpers(spark):
    assert len(expand_cohorts("")) == 31
    assert expand_cohorts("g") == ["GOLD_I", "GOLD_II", "GOLD_III", "GOLD_IV"]
    assert expand_cohorts("G ii") == ["GOLD_II"]
    assert expand_cohorts("GM IV") == ["GRANDMASTER"]
    for bad in ("X", "G V", "G I extra"):
        with pytest.raises(ValueError):
            expand_cohorts(bad)
    df = spark.createDataFrame([("GOLD_II",), ("MASTER",)], "c string")
    assert [r[0] for r in df.select(major_tier("c")).collect()] == ["GOLD", "MASTER"]


def _checkpoints(spark, rows):
    cols = ["tier", "cohort", "match_id", "minute", "max_minute"] + FEATURES + ["win"]
    full = []
    for i, (gold, win) in enumerate(rows):
        full.append(("GOLD", "GOLD_I", f"m{i}", 15, 20, gold, *([0] * (len(FEATURES) - 1)), win))
    schema = ", ".join(f"{c} {'string' if c in ('tier', 'cohort', 'match_id') else 'bigint' if c in FEATURES else 'int'}"
                       for c in cols)
    return spark.createDataFrame(full, schema)


def test_winrate_by_metric_bounds_apply_to_bin_edge(spark):
    cps = _checkpoints(spark, [(8499, 1), (-8001, 0), (-1, 1), (-1, 0)])
    out = {(r.metric, r.bin): r for r in winrates.winrate_by_metric(cps, min_samples=1).collect()}
    assert ("goldDiff", 8000) in out and ("goldDiff", -8500) not in out
    assert out[("goldDiff", -500)].num_samples == 2 and out[("goldDiff", -500)].win_rate == 0.5
    assert out[("goldDiff", 8000)].std_win is None
    assert math.isclose(out[("goldDiff", -500)].std_win, math.sqrt(0.5))


def test_checkpoints_follow_max_minute(spark, sf_small):
    labelled = inputs.labelled_minutes(spark, sf_small)
    cps = winrates.checkpoint_rows(labelled)
    bad = cps.where((F.col("minute") < 15) | (F.pmod(F.col("minute") - 15, F.lit(5)) != 0)
                    | (F.col("minute") > F.col("max_minute")))
    assert bad.count() == 0
    want = labelled.where((F.col("minute") >= 15) & (F.col("minute") % 5 == 0)).count()
    assert cps.count() == want
    # Tower features are oriented: the checkpoint value is minus the raw difference.
    joined = cps.alias("c").join(labelled.alias("l"), ["cohort", "match_id", "minute"])
    assert joined.where(F.col("c.outerTowerDiff") != -F.col("l.outerTowerDiff")).count() == 0
    assert joined.where(F.col("c.goldDiff") != F.col("l.goldDiff")).count() == 0


def test_last_checkpoint_spans_cohorts(spark):
    cps = _checkpoints(spark, [(100, 1)]).unionByName(
        _checkpoints(spark, [(200, 1)]).withColumn("cohort", F.lit("GOLD_II")))
    cps = cps.unionByName(_checkpoints(spark, [(300, 1)]).withColumn("minute", F.lit(20)).withColumn(
        "cohort", F.lit("GOLD_III")))
    last = winrates.last_checkpoint(cps.withColumn("match_id", F.lit("same")))
    rows = last.collect()
    assert len(rows) == 1 and rows[0].minute == 20 and rows[0].cohort == "GOLD_III"
    tie = winrates.last_checkpoint(cps.where("minute = 15").withColumn("match_id", F.lit("same"))).collect()
    assert tie[0].cohort == "GOLD_I"


def test_tier_pivot_orders_tiers_and_limits_narrow_metrics(spark):
    rates = spark.createDataFrame(
        [("SILVER", "baronDiff", -4, 0.1, 10), ("SILVER", "baronDiff", 0, 0.5, 10), ("IRON", "baronDiff", 3, 0.9, 10),
         ("CHALLENGER", "baronDiff", -1, 0.2, 10)],
        "tier string, metric string, diff_bin bigint, win_rate double, num_samples bigint")
    pivot = winrates.tier_pivot(rates, "baronDiff")
    assert pivot.columns == ["tier", "-1", "0", "3"]
    rows = pivot.collect()
    assert [r.tier for r in rows] == ["IRON", "SILVER", "CHALLENGER"]
    assert rows[1]["0"] == 0.5 and rows[1]["3"] is None


def test_objective_curves_mask_thin_cells(spark):
    rows = [("GOLD", "GOLD_I", f"m{i}", 5, "elderDiff", 1, i % 2) for i in range(3)]
    rows += [("GOLD", "GOLD_I", f"m{i}", 5, "dragonDiff", 1, 1) for i in range(19)]
    rows += [("GOLD", "GOLD_I", "x", 5, "baronDiff", 4, 1)]
    long = spark.createDataFrame(rows, "tier string, cohort string, match_id string, minute int, metric string, "
                                       "value bigint, win int")
    out = {(r.metric, r.diff): r for r in winrates.objective_curves(long).collect()}
    assert ("baronDiff", 4) not in out
    assert out[("elderDiff", 1)].samples == 3 and out[("elderDiff", 1)].win_rate == pytest.approx(1 / 3)
    assert out[("dragonDiff", 1)].samples == 19 and out[("dragonDiff", 1)].win_rate is None


def test_heatmap_fill_uses_original_neighbours(spark):
    # Kill leads 0..4 at minute 0: rates 0.2, thin, thin, thin, 0.8 (each cell has 1 or 20+ rows).
    rows = []
    for diff, n, win in [(0, 20, 0.2), (1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 20, 0.8)]:
        wins = round(n * win)
        rows += [("GOLD", 0, diff, 1 if i < wins else 0) for i in range(n)]
    df = spark.createDataFrame(rows, "tier string, minute int, totalKillDiff bigint, win int")
    grid = {(r.bin, r.minute): r for r in heatmaps.kill_heatmap(df).collect()}
    assert len(grid) == 61 * 41
    got = [grid[(b, 0)].win_rate for b in range(5)]
    assert got[0] == pytest.approx(0.2) and got[1] == pytest.approx(0.2) and got[2] is None
    assert got[3] == pytest.approx(0.8) and got[4] == pytest.approx(0.8)
    assert grid[(0, 1)].win_rate == pytest.approx(0.2) and grid[(0, 1)].raw_rate is None


def test_kill_heatmap_left_labels(spark):
    df = spark.createDataFrame([("GOLD", 0, v, 1) for v in (-30, -29, 0, 31)],
                               "tier string, minute int, totalKillDiff bigint, win int")
    cells = {r.bin: r.samples for r in heatmaps.kill_heatmap(df, min_samples=1, left_labels=True).collect()
             if r.samples}
    assert cells == {-30: 2, -1: 1, 30: 1}


def test_gold_heatmap_bins(spark):
    df = spark.createDataFrame([("GOLD", 3, v, 1) for v in (-5001, -5000, 0, 5000)],
                               "tier string, minute int, goldDiff bigint, win int")
    cells = {(r.bin, r.bin_low, r.bin_high): r.samples for r in heatmaps.gold_heatmap(df, min_samples=1).collect()
             if r.samples}
    assert cells == {(0, -5000, -4800): 1, (24, -200, 0): 1, (49, 4800, 5000): 1}


def test_heatmap_grid_keeps_tiers_whose_leads_are_all_out_of_range(spark):
    # Made-up rows for the test: SILVER only ever leads by more than 5000 gold.
    rows = spark.createDataFrame(
        [("GOLD", 0, 100, 0, 1), ("SILVER", 0, 9000, 0, 1)],
        "tier string, minute int, goldDiff bigint, totalKillDiff bigint, win int")
    gold = heatmaps.gold_heatmap(rows, min_samples=1, max_minute=1)
    per_tier = {r.tier: r.n for r in gold.groupBy("tier").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_tier == {"GOLD": 100, "SILVER": 100}
    assert gold.where("tier = 'SILVER' AND samples > 0").count() == 0
    kills = heatmaps.kill_heatmap(rows.withColumn("totalKillDiff", F.lit(40).cast("bigint")), max_minute=0)
    assert sorted(r.tier for r in kills.select("tier").distinct().collect()) == ["GOLD", "SILVER"]
