"""Checking that match documents and timelines tell the same story about every player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens import schemas
from riftlens.operators import matches
from riftlens.sources import documents

FIELDS = ["kills", "deaths", "assists", "gold", "puuid"]


def timeline_players(timeline_docs: DataFrame) -> DataFrame:
    """What current timelines say about players: ``frames`` with their gold, ``fights`` (champion kills) and ``listed`` ids."""
    def content(doc: Column) -> dict[str, Column]:
        frames = F.coalesce(doc["info"]["frames"], F.array())
        events = F.flatten(F.transform(frames, lambda f: F.coalesce(f["events"], F.array())))
        fights = F.transform(F.filter(events, lambda e: e["type"] == "CHAMPION_KILL"), lambda e: e.dropFields("type"))
        return {"frames": F.transform(frames, lambda f: F.struct(f["participantFrames"].alias("participantFrames"))),
                "fights": fights, "listed": F.coalesce(doc["info"]["participants"], F.array())}

    return documents.current_parsed(timeline_docs, schemas.TIMELINE_PLAYERS_SCHEMA, content).drop("fetched_at")


def player_checks(match_docs: DataFrame, timeline_docs: DataFrame) -> DataFrame:
    """One row per match with player rows and field: players ``compared`` and those ``differing``, with both values as text.

    Players are matched by participantId. Kills, deaths and assists are counted in the timeline's champion kills, gold is that of the last frame.
    A player counts as compared if both documents have a value; an empty id is none.
    """
    both = matches.match_rows(match_docs).join(timeline_players(timeline_docs), matches.KEY)
    # A bad frame interval doesn't matter here: it leaves a match its player rows.
    state = both.withColumn("reasons", matches.rejection_reasons(F.col("participants"), F.col("frames"), F.lit(True)))
    last = F.try_element_at(F.col("frames"), F.lit(-1))["participantFrames"]
    fights = lambda test: F.size(F.filter("fights", test))
    text = lambda value: F.nullif(value.cast("string"), F.lit(""))

    def values(p: Column) -> Column:
        me = p["participantId"]
        pairs = {
            "kills": (p["kills"], fights(lambda e: e["killerId"] == me)),
            "deaths": (p["deaths"], fights(lambda e: e["victimId"] == me)),
            "assists": (p["assists"], fights(lambda e: F.array_contains(e["assistingParticipantIds"], me))),
            "gold": (p["goldEarned"], F.try_element_at(last, me.cast("string"))["totalGold"]),
            "puuid": (p["puuid"], F.try_element_at(F.filter("listed", lambda x: x["participantId"] == me), F.lit(1))["puuid"]),
        }
        return F.struct(me.alias("participant_id"), *[F.struct(text(a).alias("match_value"), text(b).alias("timeline_value")).alias(f) for f, (a, b) in pairs.items()])

    players = matches.player_extractable(state).where(F.size("participants") > 0).select(*matches.KEY, F.transform("participants", values).alias("players"))

    def check(field: str) -> Column:
        known = F.filter("players", lambda p: p[field]["match_value"].isNotNull() & p[field]["timeline_value"].isNotNull())
        wrong = F.filter(known, lambda p: p[field]["match_value"] != p[field]["timeline_value"])
        return F.struct(F.lit(field).alias("field"), F.size(known).alias("compared"), F.transform(wrong, lambda p: F.struct(
            p["participant_id"].alias("participant_id"), p[field]["match_value"].alias("match_value"), p[field]["timeline_value"].alias("timeline_value"))).alias("differing"))

    return players.select(*matches.KEY, F.inline(F.array(*map(check, FIELDS))))


def differing_players(checks: DataFrame) -> DataFrame:
    """One row per player and field whose two values differ."""
    return checks.select(*matches.KEY, "field", F.inline("differing"))


def disagreement(checks: DataFrame) -> DataFrame:
    """Per cohort and field: how many players were compared and how many of them differ."""
    return checks.groupBy("cohort", "field").agg(F.sum("compared").alias("compared"), F.sum(F.size("differing")).alias("different"))
