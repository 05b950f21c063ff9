"""Leads that need a single player's or a later minute's gold, looked up inside the match row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.functions.columns import LANES, TOWER_OBJECTIVES, major_tier
from riftlens.operators import matches
from riftlens.operators.players import with_lanes
from riftlens.operators.timeline import frame_of, minute_states

#: Counted under the side that lost the building.
BUILDINGS = [*TOWER_OBJECTIVES.values(), "inhibitor"]


def lane_leads(state: DataFrame, start: int = 15, step: int = 5) -> DataFrame:
    """Per match, lane and minute start, start+step, ...: gold of team 100's laner minus team 200's.

    Columns: cohort, match_id, minute, lane, ``lead`` and, of the two laners,
    ``win100`` and ``win200``. A pair is left out where a laner is missing or has no gold value.
    """
    last = F.floor(F.col("game_duration") / 60).cast("int")
    ok = matches.timeline_extractable(state).withColumns({"n_frames": F.size("frames"), "laned": with_lanes(F.col("participants")), "last": last})

    def laner(lane: str, team: int) -> Column:
        return F.try_element_at(F.filter("laned", lambda x: (x["lane"] == lane) & (x["p"]["teamId"] == team)), F.lit(1))["p"]

    pairs = ok.withColumn("pairs", F.array(*[F.struct(F.lit(lane).alias("lane"), *[
        part.alias(f"{name}{team}") for team in (100, 200) for name, part in (
            ("id", laner(lane, team)["participantId"].cast("string")), ("win", F.coalesce(laner(lane, team)["win"], F.lit(False)).cast("int")))])
        for lane in LANES]))

    def leads(minute: Column) -> Column:
        players = F.try_element_at(F.col("frames"), frame_of(minute) + 1)["participantFrames"]
        gold = lambda key: F.try_element_at(players, key)["totalGold"]
        return F.transform("pairs", lambda p: F.struct(
            minute.alias("minute"), p["lane"].alias("lane"), (gold(p["id100"]) - gold(p["id200"])).alias("lead"), p["win100"].alias("win100"), p["win200"].alias("win200")))

    minutes = F.when(F.col("last") >= start, F.sequence(F.lit(start), F.col("last"), F.lit(step))).otherwise(F.array().cast("array<int>"))
    rows = pairs.select("cohort", "match_id", F.inline(F.flatten(F.transform(minutes, leads))))
    return rows.where(F.col("lead").isNotNull())


def lane_lead_winrate(leads: DataFrame) -> DataFrame:
    """Per tier, lane and minute: how often the laner ahead in gold wins, and the mean lead; equal gold is left out."""
    ahead = F.when(F.col("lead") > 0, F.col("win100")).otherwise(F.col("win200"))
    return (leads.where(F.col("lead") != 0).groupBy(major_tier("cohort").alias("tier"), "lane", "minute")
            .agg(F.count("*").alias("games"), F.avg(F.abs("lead")).alias("mean_lead"), F.avg(ahead).alias("win_rate")))


def objective_gold_swing(state: DataFrame, minutes_later: int = 5) -> DataFrame:
    """Per tier and objective: mean change of team 100's gold lead in the minutes after it takes one.

    A take counts from the first whole minute that isn't before it. Takes so late that the match ends before
    the later minute are left out.
    """
    def lead(minute: Column) -> Column:
        totals = F.try_element_at(F.col("frame_totals"), frame_of(minute) + 1)
        return totals["gold100"] - totals["gold200"]

    taker = F.when(F.col("take.objective").isin(BUILDINGS), 300 - F.col("take.team")).otherwise(F.col("take.team"))
    in_time = F.filter("obj", lambda x: x["minute"] + minutes_later <= F.col("max_minute"))
    swings = F.transform(in_time, lambda x: F.struct(x.alias("take"), (lead(x["minute"] + minutes_later) - lead(x["minute"])).alias("swing")))
    rows = minute_states(state).select("cohort", F.inline(swings)).where(taker == 100)
    return rows.groupBy(major_tier("cohort").alias("tier"), F.col("take.objective").alias("objective")).agg(
        F.count("swing").alias("takes"), F.avg("swing").alias("mean_gold_swing"))
