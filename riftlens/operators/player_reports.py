"""Champion, lane, role and lane-matchup reports over player rows.

Plain group-bys: Spark runs each as a map-side partial aggregate followed by
one shuffle of the (few) partial rows per group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.functions.columns import kda, major_tier


def _games(df_win: str = "win"):
    return [F.count(F.lit(1)).alias("games"), F.sum(df_win).cast("bigint").alias("wins")]


def _winrate_pct():
    return (F.lit(100.0) * F.col("wins") / F.col("games")).alias("winrate")


def champion_stats(players: DataFrame) -> DataFrame:
    """Per champion: games, wins, mean kills/deaths/assists/gold/damage and win rate in percent.

    Ordered by games descending, then champion.
    """
    agg = players.where(F.col("champion").isNotNull()).groupBy("champion").agg(
        *_games(), *[F.avg(c).alias(f"avg_{c}") for c in ("kills", "deaths", "assists", "gold", "damage")])
    return agg.select("champion", "games", "wins", "avg_kills", "avg_deaths", "avg_assists", "avg_gold",
                      "avg_damage", _winrate_pct()).orderBy(F.col("games").desc(), "champion")


def champion_tier_stats(players: DataFrame) -> DataFrame:
    """Per tier and champion: games, wins and win rate in percent."""
    agg = players.where(F.col("champion").isNotNull()).groupBy(major_tier("cohort").alias("tier"), "champion").agg(*_games())
    return agg.select("tier", "champion", "games", "wins", _winrate_pct())


def lane_stats(players: DataFrame) -> DataFrame:
    """Per lane: games, wins, win rate in percent, mean KDA and mean kills, deaths, assists."""
    agg = players.where(F.col("lane").isNotNull()).groupBy("lane").agg(
        *_games(), F.avg(kda("kills", "deaths", "assists")).alias("avg_kda"),
        *[F.avg(c).alias(f"avg_{c}") for c in ("kills", "deaths", "assists")])
    return agg.select("lane", "games", "wins", _winrate_pct(), "avg_kda", "avg_kills", "avg_deaths",
                      "avg_assists").orderBy(F.col("games").desc(), "lane")


def role_stats(players: DataFrame) -> DataFrame:
    """Per stated role (teamPosition): games, wins, win rate in percent and mean K/D/A."""
    agg = players.where(F.col("role").isNotNull()).groupBy("role").agg(
        *_games(), *[F.avg(c).alias(f"avg_{c}") for c in ("kills", "deaths", "assists")])
    return agg.select("role", "games", "wins", _winrate_pct(), "avg_kills", "avg_deaths",
                      "avg_assists").orderBy(F.col("games").desc(), "role")


def champion_matchups(players: DataFrame) -> DataFrame:
    """Win rate of each champion against each opposing laner champion, per lane."""
    agg = (players.where(F.col("enemy_lane_champion").isNotNull())
           .groupBy("lane", "champion", "enemy_lane_champion").agg(*_games()))
    return agg.select("lane", "champion", "enemy_lane_champion", "games", "wins",
                      (F.col("wins") / F.col("games")).alias("win_rate"))
