"""Player report queries and the player report job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.operators import player_reports, players
from riftlens.plans import inputs
from riftlens.plans.timeline import PLAYER_STAT_ROWS_SQL
from riftlens.sources import files
from riftlens.sources.tables import work_dir
from riftlens.sources.versions import read_stored


def _stat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_rows(inputs.state(spark, tables_dir), with_stats=True)


def champion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-champion games, wins, averages and win rate in percent."""
    return player_reports.champion_stats(_stat_rows(spark, tables_dir))


def lane_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-lane games, wins, win rate in percent, mean KDA and K/D/A."""
    return player_reports.lane_stats(_stat_rows(spark, tables_dir))


def role_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-role games, wins, win rate in percent and mean K/D/A."""
    return player_reports.role_stats(_stat_rows(spark, tables_dir))


def champion_tier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, wins and win rate in percent of each champion in each tier."""
    return player_reports.champion_tier_stats(_stat_rows(spark, tables_dir))


def champion_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion against opposing laner champion, per lane."""
    return player_reports.champion_matchups(_stat_rows(spark, tables_dir))


REPORT_SCHEMAS = {
    "champion_stats": "champion string, games bigint, wins bigint, avg_kills double, avg_deaths double, avg_assists double, avg_gold double, "
                      "avg_damage double, winrate double",
    "lane_stats": "lane string, games bigint, wins bigint, winrate double, avg_kda double, avg_kills double, avg_deaths double, avg_assists double",
    "role_stats": "role string, games bigint, wins bigint, winrate double, avg_kills double, avg_deaths double, avg_assists double",
}


def run_player_reports(spark: SparkSession, players_path: str, out_dir: str, selector: str = "") -> DataFrame:
    """Write champion, lane and role reports from stored player tables; return champion_stats."""
    rows = read_stored(spark, players_path, selector).persist(StorageLevel.MEMORY_AND_DISK)
    out = out_dir.rstrip("/")
    try:
        files.write_report(player_reports.champion_stats(rows), f"{out}/champion_stats", order=[F.desc("games"), "champion"])
        files.write_report(player_reports.lane_stats(rows), f"{out}/lane_stats", order=[F.desc("games"), "lane"])
        files.write_report(player_reports.role_stats(rows), f"{out}/role_stats", order=[F.desc("games"), "role"])
    finally:
        rows.unpersist()
    return files.read_report(spark, f"{out}/champion_stats", REPORT_SCHEMAS["champion_stats"])


def player_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract player tables from the stored documents, then write the player reports."""
    from riftlens.plans.extraction import run_extract_match_tables

    store = work_dir(spark, "match-tables")
    run_extract_match_tables(spark, tables_dir, store)
    return run_player_reports(spark, f"{store}/players", work_dir(spark, "player-reports"))


# Reference SQL (DuckDB dialect) for the player reports, over the player
# statistic rows stated in PLAYER_STAT_ROWS_SQL.
def _over_player_rows(select: str) -> str:
    return f"WITH rows AS ({PLAYER_STAT_ROWS_SQL})\n{select}"


CHAMPION_STATS_SQL = _over_player_rows("""
SELECT champion, count(*) AS games, sum(win) AS wins, avg(kills) AS avg_kills, avg(deaths) AS avg_deaths,
       avg(assists) AS avg_assists, avg(gold) AS avg_gold, avg(damage) AS avg_damage,
       100.0 * sum(win) / count(*) AS winrate
FROM rows WHERE champion IS NOT NULL GROUP BY champion
""")

LANE_STATS_SQL = _over_player_rows("""
SELECT lane, count(*) AS games, sum(win) AS wins, 100.0 * sum(win) / count(*) AS winrate,
       avg((kills + assists) / CASE WHEN deaths = 0 THEN 1 ELSE deaths END) AS avg_kda,
       avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assists) AS avg_assists
FROM rows WHERE lane IS NOT NULL GROUP BY lane
""")

ROLE_STATS_SQL = _over_player_rows("""
SELECT role, count(*) AS games, sum(win) AS wins, 100.0 * sum(win) / count(*) AS winrate,
       avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assists) AS avg_assists
FROM rows WHERE role IS NOT NULL GROUP BY role
""")

CHAMPION_MATCHUPS_SQL = _over_player_rows("""
SELECT lane, champion, enemy_lane_champion, count(*) AS games, sum(win) AS wins,
       sum(win) / count(*) AS win_rate
FROM rows WHERE enemy_lane_champion IS NOT NULL GROUP BY lane, champion, enemy_lane_champion
""")
