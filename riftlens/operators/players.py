"""Player rows: one row per participant, with lane and lane opponent.

Lanes come from a participant's position among its team's entries in list
order; the opponent is the other team's participant in the same lane.  Both
are computed inside the match row with higher-order functions, so no
self-join or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.functions.columns import LANES
from riftlens.operators import matches

PLAYER_COLUMNS = ["cohort", "match_id", "game_duration", "player_puuid", "participant_id", "team_id",
                  "win", "lane", "champion", "enemy_lane_champion"]
STAT_COLUMNS = ["kills", "deaths", "assists", "gold", "damage", "role"]


def with_lanes(parts):
    lanes = F.array(*[F.lit(x) for x in LANES])

    # Position within the team = number of earlier entries of the same team.
    def entry(p, i):
        earlier = F.filter(F.transform(parts, lambda q, j: F.struct(q["teamId"].alias("t"), j.alias("j"))),
                           lambda x: (x["j"] < i) & x["t"].eqNullSafe(p["teamId"]))
        return F.struct(p.alias("p"), F.try_element_at(lanes, F.size(earlier) + 1).alias("lane"))

    return F.transform(parts, entry)


def player_rows(state: DataFrame, with_stats: bool = False) -> DataFrame:
    """Participants of each extractable match.

    ``win`` is 1 when the participant's ``win`` is true, else 0.  With
    ``with_stats`` the per-player statistics of the match document are passed
    through: kills, deaths, assists, gold (goldEarned), damage
    (totalDamageDealtToChampions) and role (teamPosition, NULL when empty).
    """
    rows = matches.player_extractable(state).select(
        "cohort", "match_id", "game_duration", with_lanes(F.col("participants")).alias("laned"))
    rows = rows.select(
        "cohort", "match_id", "game_duration", "laned",
        F.explode("laned").alias("me"))
    me = F.col("me.p")
    opponent = F.try_element_at(
        F.filter("laned", lambda o: (o["p"]["teamId"] != me["teamId"]) & (o["lane"] == F.col("me.lane"))),
        F.lit(1))
    cols = [
        "cohort", "match_id", "game_duration",
        me["puuid"].alias("player_puuid"),
        me["participantId"].alias("participant_id"),
        me["teamId"].alias("team_id"),
        F.when(F.coalesce(me["win"], F.lit(False)), 1).otherwise(0).alias("win"),
        F.col("me.lane").alias("lane"),
        me["championName"].alias("champion"),
        opponent["p"]["championName"].alias("enemy_lane_champion"),
    ]
    if with_stats:
        cols += [
            me["kills"].alias("kills"), me["deaths"].alias("deaths"), me["assists"].alias("assists"),
            me["goldEarned"].alias("gold"), me["totalDamageDealtToChampions"].alias("damage"),
            F.when(me["teamPosition"] != "", me["teamPosition"]).alias("role"),
        ]
    return rows.select(*cols)
