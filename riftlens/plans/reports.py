"""Win-rate report queries and the report job.

The report job reads the stored minute tables written by the extraction job,
so the JSON documents are parsed once per crawl, not once per report.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import FEATURES
from riftlens.operators import heatmaps, lanes, timeline, winrates
from riftlens.plans import documents, inputs
from riftlens.plans import timeline as timeline_plans
from riftlens.sources import files
from riftlens.sources.tables import stored, work_dir
from riftlens.sources.versions import read_stored

WINRATE_BY_METRIC_SCHEMA = "metric string, bin bigint, win_rate double, num_samples bigint, std_win double"
WINRATE_SCHEMAS = {
    "winrate_by_minute": "minute int, win_rate double, num_samples bigint",
    "winrate_by_metric": "bin bigint, win_rate double, num_samples bigint, std_win double, metric string",
    "winrate_by_tier_metric": "tier string, metric string, diff_bin bigint, win_rate double, num_samples bigint",
}


def _checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return winrates.checkpoint_rows(inputs.labelled_minutes(spark, tables_dir))


def _oriented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return winrates.oriented_features(inputs.labelled_minutes(spark, tables_dir))


def checkpoint_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled, oriented features at minutes 15, 20, 25, ..."""
    return _checkpoints(spark, tables_dir)


def last_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest checkpoint of each match id across cohorts."""
    return winrates.last_checkpoint(_checkpoints(spark, tables_dir))


def metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(match, minute, metric) rows of the eleven oriented features over minutes 0..40."""
    return winrates.metric_rows(_oriented(spark, tables_dir))


def winrate_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team 100 win rate per checkpoint minute."""
    return winrates.winrate_by_minute(_checkpoints(spark, tables_dir))


def winrate_by_tier_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team 100 win rate per tier and checkpoint minute."""
    return winrates.winrate_by_tier_minute(_checkpoints(spark, tables_dir))


def winrate_by_metric(spark: SparkSession, tables_dir: str, min_samples: int = 50) -> DataFrame:
    """Win rate by binned lead per feature, pooling all checkpoints."""
    return winrates.winrate_by_metric(_checkpoints(spark, tables_dir), min_samples=min_samples)


def final_state_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean features at each match's last checkpoint, for won and lost matches."""
    return winrates.final_state_means(_checkpoints(spark, tables_dir))


def winrate_by_tier_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate per tier, feature and lead bin."""
    return winrates.winrate_by_tier_metric(_checkpoints(spark, tables_dir))


def tier_pivot(spark: SparkSession, tables_dir: str, metric: str = "goldDiff") -> DataFrame:
    """Tier x lead-bin win-rate matrix for one feature."""
    return winrates.tier_pivot(stored(winrate_by_tier_metric(spark, tables_dir), "tier-rates"), metric)


def objective_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate by exact objective lead per tier and minute, thin cells masked."""
    return winrates.objective_curves(winrates.metric_rows(_oriented(spark, tables_dir)))


def gold_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier x gold-lead bin x minute win rates, masked and filled."""
    return heatmaps.gold_heatmap(_oriented(spark, tables_dir))


def kill_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier x kill lead x minute win rates, masked and filled."""
    return heatmaps.kill_heatmap(_oriented(spark, tables_dir))


def gold_lead_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gold lead by tier, minute and result."""
    return winrates.gold_lead_by_outcome(_oriented(spark, tables_dir))


def objective_lead_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lead of every oriented feature by tier, minute and result."""
    return winrates.objective_lead_by_outcome(_oriented(spark, tables_dir))


def first_objective_winrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate of the team that takes each objective first, per tier."""
    return winrates.first_objective_winrate(timeline.first_objectives(inputs.state(spark, tables_dir)))


def comeback_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of matches won by the team trailing in gold at minutes 15 and 20."""
    return winrates.comeback_rate(timeline.labelled_minutes(inputs.state(spark, tables_dir)))


def lane_lead_winrate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the laner ahead in gold wins, per tier, lane and checkpoint minute."""
    return lanes.lane_lead_winrate(lanes.lane_leads(inputs.state(spark, tables_dir)))


def objective_gold_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean change of team 100's gold lead over the five minutes after it takes each objective, per tier."""
    return lanes.objective_gold_swing(inputs.state(spark, tables_dir))


def run_winrate_reports(spark: SparkSession, minutes_path: str, out_dir: str, selector: str = "") -> DataFrame:
    """Write every win-rate report from stored minute tables; return winrate_by_metric.

    ``minutes_path`` is the ``minutes`` table in the extraction job's folder.  Checkpoints are computed once, persisted
    and shared by all reports.  Writes, each as header-bearing UTF-8 CSV:
    ``winrate_by_minute``, ``winrate_by_metric`` (one folder per metric),
    ``final_state_means``, ``winrate_by_tier_metric`` and one
    ``tier_pivot/{metric}`` per feature. Lines are in reading order.
    """
    minutes = read_stored(spark, minutes_path, selector)
    checkpoints = winrates.checkpoint_rows(minutes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = out_dir.rstrip("/")
        files.write_report(winrates.winrate_by_minute(checkpoints), f"{out}/winrate_by_minute", order=["minute"])
        by_metric = winrates.winrate_by_metric(checkpoints)
        files.write_report(by_metric, f"{out}/winrate_by_metric", by="metric", order=["bin"])
        files.write_report(winrates.final_state_means(checkpoints), f"{out}/final_state_means", order=["win"])
        tier_rates = winrates.winrate_by_tier_metric(checkpoints)
        files.write_report(tier_rates, f"{out}/winrate_by_tier_metric", order=["metric", "tier", "diff_bin"])
        stored_rates = files.read_report(
            spark, f"{out}/winrate_by_tier_metric",
            WINRATE_SCHEMAS["winrate_by_tier_metric"])
        for metric in FEATURES:
            files.write_report(winrates.tier_pivot(stored_rates, metric), f"{out}/tier_pivot/{metric}")
    finally:
        checkpoints.unpersist()
    return files.read_report(spark, f"{out}/winrate_by_metric", WINRATE_BY_METRIC_SCHEMA).select(
        "metric", "bin", "win_rate", "num_samples", "std_win")


def winrate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract minute tables from the stored documents, then write all win-rate reports."""
    from riftlens.plans.extraction import run_extract_match_tables

    store = work_dir(spark, "match-tables")
    run_extract_match_tables(spark, tables_dir, store)
    return run_winrate_reports(spark, f"{store}/minutes", work_dir(spark, "winrate-reports"))


def run_minute_lead_reports(spark: SparkSession, minutes_path: str, out_dir: str, selector: str = "") -> DataFrame:
    """Write both heatmaps and the objective curves from a stored minute table; return all their rows.

    ``minutes_path`` is the ``minutes`` table in the extraction job's folder, so no document is read again. The
    heatmaps get one folder per tier, the curves one per tier and metric. Columns: metric,
    tier, lead, minute, samples, win_rate.
    """
    oriented = winrates.oriented_features(read_stored(spark, minutes_path, selector))
    made = {"gold_heatmap": (heatmaps.gold_heatmap(oriented), "bin_low", ["tier"]),
            "kill_heatmap": (heatmaps.kill_heatmap(oriented), "bin", ["tier"]),
            "objective_curves": (winrates.objective_curves(winrates.metric_rows(oriented)), "diff", ["tier", "metric"])}
    metric = {"gold_heatmap": F.lit("goldDiff"), "kill_heatmap": F.lit("totalKillDiff"), "objective_curves": F.col("metric")}
    parts = []
    for name, (report, lead, by) in made.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        files.write_report(report, path, by=by, order=[lead, "minute"])
        parts.append(files.read_report(spark, path, report.schema).select(
            metric[name].alias("metric"), "tier", F.col(lead).cast("bigint").alias("lead"), "minute", "samples", "win_rate"))
    return reduce(DataFrame.unionByName, parts)


def minute_lead_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract minute tables from the stored documents, then write the heatmaps and curves of every tier."""
    from riftlens.plans.extraction import run_extract_match_tables

    store = work_dir(spark, "match-tables")
    run_extract_match_tables(spark, tables_dir, store)
    return run_minute_lead_reports(spark, f"{store}/minutes", work_dir(spark, "minute-lead-reports"))


def ordered_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the player and win-rate reports in reading order; return their lines, numbered in that order.

    Columns: report, line (from 1 in each report), name (champion, lane or role), tier, metric, minute, lead, samples, win_rate.
    """
    from riftlens.plans.extraction import run_extract_match_tables
    from riftlens.plans.players import REPORT_SCHEMAS, run_player_reports

    store, out = work_dir(spark, "match-tables"), work_dir(spark, "ordered-reports")
    run_extract_match_tables(spark, tables_dir, store)
    run_player_reports(spark, f"{store}/players", out)
    run_winrate_reports(spark, f"{store}/minutes", out)
    people = {"lead": None, "samples": "games", "win_rate": "winrate"}
    kinds = {
        "champion_stats": ([F.desc("games"), "champion"], {"name": "champion", **people}), "lane_stats": ([F.desc("games"), "lane"], {"name": "lane", **people}),
        "role_stats": ([F.desc("games"), "role"], {"name": "role", **people}), "winrate_by_minute": (["minute"], {"minute": "minute"}),
        "winrate_by_metric": (["metric", "bin"], {"metric": "metric", "lead": "bin"}),
        "winrate_by_tier_metric": (["metric", "tier", "diff_bin"], {"metric": "metric", "tier": "tier", "lead": "diff_bin"})}
    types = {"name": "string", "tier": "string", "metric": "string", "minute": "int", "lead": "bigint", "samples": "bigint", "win_rate": "double"}
    schemas, parts = REPORT_SCHEMAS | WINRATE_SCHEMAS, []
    for report, (order, columns) in kinds.items():
        columns = {"samples": "num_samples", "win_rate": "win_rate"} | columns
        line = F.row_number().over(Window.orderBy(*order)).cast("bigint")  # a report has few lines
        parts.append(files.read_report(spark, f"{out}/{report}", schemas[report]).select(
            F.lit(report).alias("report"), line.alias("line"),
            *[(F.col(columns[c]) if columns.get(c) else F.lit(None)).cast(t).alias(c) for c, t in types.items()]))
    return reduce(DataFrame.unionByName, parts)


def report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write winrate_by_metric as CSV, one folder per metric, and read it back."""
    folder = work_dir(spark, "report-csv")
    report = winrate_by_metric(spark, tables_dir)
    files.write_report(report, folder, by="metric")
    back = files.read_report(spark, folder, WINRATE_BY_METRIC_SCHEMA)
    return back.select("metric", "bin", "win_rate", "num_samples", "std_win")




# Reference SQL (DuckDB dialect, tables as views under their names) for the
# win-rate reports, built on the minute table and match outcome statements:
# every minute row labelled with the match outcome, tower leads oriented so
# that positive favours team 100.
ORIENTED_MINUTES_SQL = f"""
WITH minutes AS ({timeline_plans.MINUTE_TIMELINE_SQL}), outcomes AS ({documents.MATCH_OUTCOMES_SQL})
SELECT split_part(m.cohort, '_', 1) AS tier, m.cohort, m.match_id, m.minute, m.max_minute,
       m.goldDiff, m.totalKillDiff, m.dragonDiff, m.elderDiff, m.heraldDiff, m.baronDiff, m.atakhanDiff,
       m.grubDiff, -m.outerTowerDiff AS outerTowerDiff, -m.innerTowerDiff AS innerTowerDiff,
       -m.baseTowerDiff AS baseTowerDiff, coalesce(o.win, 0) AS win
FROM minutes m LEFT JOIN outcomes o USING (cohort, match_id)
"""

CHECKPOINT_ROWS_SQL = f"""
SELECT * FROM ({ORIENTED_MINUTES_SQL})
WHERE minute >= 15 AND (minute - 15) % 5 = 0 AND minute <= max_minute
"""

LAST_CHECKPOINT_SQL = f"""
SELECT * FROM ({CHECKPOINT_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY minute DESC, cohort ASC) = 1
"""

WINRATE_BY_MINUTE_SQL = f"""
SELECT minute, avg(win) AS win_rate, count(*) AS num_samples FROM ({CHECKPOINT_ROWS_SQL}) GROUP BY minute
"""

WINRATE_BY_TIER_MINUTE_SQL = f"""
SELECT tier, minute, avg(win) AS win_rate, count(*) AS num_samples
FROM ({CHECKPOINT_ROWS_SQL}) GROUP BY tier, minute
"""

FINAL_STATE_MEANS_SQL = f"""
SELECT win, avg(goldDiff) AS goldDiff, avg(totalKillDiff) AS totalKillDiff, avg(dragonDiff) AS dragonDiff,
       avg(elderDiff) AS elderDiff, avg(heraldDiff) AS heraldDiff, avg(baronDiff) AS baronDiff,
       avg(atakhanDiff) AS atakhanDiff, avg(grubDiff) AS grubDiff, avg(outerTowerDiff) AS outerTowerDiff,
       avg(innerTowerDiff) AS innerTowerDiff, avg(baseTowerDiff) AS baseTowerDiff
FROM ({LAST_CHECKPOINT_SQL}) GROUP BY win
"""

GOLD_LEAD_BY_OUTCOME_SQL = f"""
SELECT tier, minute, win, avg(goldDiff) AS mean_gold_diff, count(*) AS rows
FROM ({ORIENTED_MINUTES_SQL}) WHERE minute <= 40 GROUP BY tier, minute, win
"""

_CHECKPOINT_LEADS_SQL = f"""
UNPIVOT ({CHECKPOINT_ROWS_SQL})
ON goldDiff, totalKillDiff, dragonDiff, elderDiff, heraldDiff, baronDiff, atakhanDiff, grubDiff,
   outerTowerDiff, innerTowerDiff, baseTowerDiff
INTO NAME metric VALUE value
"""

# Bin width and inclusive bounds on the bin's lower edge per feature.
WINRATE_BY_METRIC_SQL = f"""
WITH leads AS ({_CHECKPOINT_LEADS_SQL}), bins(metric, size, lo, hi) AS (VALUES
    ('goldDiff', 500, -8000, 8000), ('totalKillDiff', 1, -20, 20), ('dragonDiff', 1, -4, 4),
    ('elderDiff', 1, -2, 2), ('heraldDiff', 1, -2, 2), ('baronDiff', 1, -3, 3), ('atakhanDiff', 1, -1, 1),
    ('grubDiff', 1, -3, 3), ('outerTowerDiff', 1, -3, 3), ('innerTowerDiff', 1, -3, 3),
    ('baseTowerDiff', 1, -3, 3)
), binned AS (
    SELECT l.metric, CAST(floor(l.value / b.size) * b.size AS BIGINT) AS bin, b.lo, b.hi, l.win
    FROM leads l JOIN bins b USING (metric)
)
SELECT metric, bin, avg(win) AS win_rate, count(*) AS num_samples, stddev_samp(win) AS std_win
FROM binned WHERE bin BETWEEN lo AND hi
GROUP BY metric, bin HAVING count(*) >= 50
"""

WINRATE_BY_TIER_METRIC_SQL = f"""
WITH leads AS ({_CHECKPOINT_LEADS_SQL})
SELECT tier, metric,
       CAST(floor(value / CASE WHEN metric = 'goldDiff' THEN 500 ELSE 1 END)
            * CASE WHEN metric = 'goldDiff' THEN 500 ELSE 1 END AS BIGINT) AS diff_bin,
       avg(win) AS win_rate, count(*) AS num_samples
FROM leads GROUP BY ALL HAVING count(*) >= 10
"""

METRIC_ROWS_SQL = f"""
SELECT tier, cohort, match_id, minute, metric, value, win
FROM (UNPIVOT (SELECT * FROM ({ORIENTED_MINUTES_SQL}) WHERE minute <= 40)
      ON goldDiff, totalKillDiff, dragonDiff, elderDiff, heraldDiff, baronDiff, atakhanDiff, grubDiff,
         outerTowerDiff, innerTowerDiff, baseTowerDiff
      INTO NAME metric VALUE value)
"""

# Masking threshold: 2 rows for elder leads, 20 for the other objectives.
OBJECTIVE_CURVES_SQL = f"""
SELECT tier, metric, value AS diff, minute,
       CASE WHEN count(*) >= CASE WHEN metric = 'elderDiff' THEN 2 ELSE 20 END THEN avg(win) END AS win_rate,
       count(*) AS samples
FROM ({METRIC_ROWS_SQL})
WHERE metric IN ('dragonDiff', 'elderDiff', 'heraldDiff', 'baronDiff', 'atakhanDiff', 'grubDiff',
                 'outerTowerDiff', 'innerTowerDiff', 'baseTowerDiff')
  AND (metric NOT IN ('baronDiff', 'grubDiff') OR value BETWEEN -3 AND 3)
GROUP BY tier, metric, value, minute
"""

OBJECTIVE_LEAD_BY_OUTCOME_SQL = f"""
SELECT tier, minute, win, metric, avg(value) AS mean_diff, count(*) AS rows
FROM ({METRIC_ROWS_SQL}) GROUP BY tier, minute, win, metric
"""

# Comebacks at minutes 15 and 20, by the trailing team's gold deficit floored
# to 1000; ties in gold and matches without a winner are left out.
COMEBACK_RATE_SQL = f"""
WITH minutes AS ({timeline_plans.MINUTE_TIMELINE_SQL}), outcomes AS ({documents.MATCH_OUTCOMES_SQL}),
leads AS (
    SELECT split_part(m.cohort, '_', 1) AS tier, m.minute, m.goldDiff AS lead, o.winner,
           CASE WHEN o.winner = CASE WHEN m.goldDiff < 0 THEN 100 ELSE 200 END THEN 1 ELSE 0 END AS comeback
    FROM minutes m JOIN outcomes o USING (cohort, match_id)
    WHERE m.minute IN (15, 20) AND o.winner IS NOT NULL AND m.goldDiff <> 0
)
SELECT tier, minute, CAST(floor(abs(lead) / 1000) * 1000 AS BIGINT) AS deficit_bin, count(*) AS matches,
       CAST(sum(comeback) AS BIGINT) AS comebacks, avg(comeback) AS comeback_rate
FROM leads GROUP BY ALL
"""

# First taker of each objective (and of any tower) per extractable match, by
# timestamp, then frame and position in the frame.
FIRST_OBJECTIVE_WINRATE_SQL = f"""
WITH ev AS (
    SELECT e.* FROM ({timeline_plans.OBJECTIVE_EVENTS_SQL}) e
    JOIN ({timeline_plans.EXTRACTABLE_MATCHES_SQL}) k USING (cohort, match_id)
), grouped AS (
    SELECT cohort, match_id, objective, timestamp, frame, seq, team FROM ev
    UNION ALL
    SELECT cohort, match_id, 'tower', timestamp, frame, seq, team FROM ev
    WHERE objective IN ('outerTower', 'innerTower', 'baseTower', 'nexusTower')
), firsts AS (
    SELECT cohort, match_id, objective, team FROM grouped
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id, objective ORDER BY timestamp, frame, seq) = 1
), outcomes AS ({documents.MATCH_OUTCOMES_SQL})
SELECT split_part(f.cohort, '_', 1) AS tier, f.objective, count(*) AS matches,
       CAST(sum(CASE WHEN o.winner = f.team THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       avg(CASE WHEN o.winner = f.team THEN 1 ELSE 0 END) AS win_rate,
       CAST(sum(CASE WHEN f.team = 100 THEN 1 ELSE 0 END) AS BIGINT) AS team100_first
FROM firsts f JOIN outcomes o USING (cohort, match_id)
GROUP BY 1, 2
"""
