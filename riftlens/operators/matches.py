"""Pairing match documents with timelines and checking what can be extracted.

Both document tables are reduced to current copies, which Spark leaves
hash-partitioned by (cohort, match_id).  The pairing join reuses that
partitioning, so a match and its timeline meet in one row after exactly one
shuffle per table; every later per-match step is narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.sources import documents

KEY = ["cohort", "match_id"]

# Rejection reasons that also remove a match's player rows; a bad frame
# interval only removes its timeline rows.
PLAYER_REASONS = ["team_size", "unknown_team", "unknown_frame_participant", "no_frames"]
# Types of the events that kill and objective counters read.
COUNTED_EVENTS = ["CHAMPION_KILL", "ELITE_MONSTER_KILL", "KILL_PREDEFINED_TARGET", "BUILDING_KILL"]
REASONS = PLAYER_REASONS + ["bad_interval"]


def match_rows(match_docs: DataFrame) -> DataFrame:
    """Current match copies: key, duration, participants and outcome."""
    parsed = documents.parsed_matches(match_docs)
    parts = F.coalesce(F.col("doc.info.participants"), F.array())
    return parsed.select(
        "cohort", "match_id",
        F.col("doc.info.gameDuration").alias("game_duration"),
        parts.alias("participants"),
    ).withColumns(outcome_columns(F.col("participants")))


def outcome_columns(parts: Column) -> dict[str, Column]:
    """``winner`` (100, 200 or NULL) and ``win`` (1 when team 100 won, else 0)."""
    won = lambda team: F.exists(parts, lambda p: (p["teamId"] == team) & F.coalesce(p["win"], F.lit(False)))
    winner = F.when(won(100), F.lit(100)).when(won(200), F.lit(200))
    return {"winner": winner, "win": F.when(winner == 100, 1).otherwise(0)}


def match_outcomes(match_docs: DataFrame) -> DataFrame:
    """One row per current match copy: ``winner`` and team 100's ``win`` label."""
    return match_rows(match_docs).select("cohort", "match_id", "winner", "win")


def paired_matches(match_docs: DataFrame, timeline_docs: DataFrame) -> DataFrame:
    """Every (cohort, match_id) in either table and whether it can be paired.

    Keys come from all stored rows, so a match whose every copy is unusable
    still gets a row.  Only the two key columns are read for them, and the
    key set shares the hash partitioning of the current copies it is joined
    with.
    """
    keys = match_docs.select(*KEY).unionByName(timeline_docs.select(*KEY)).distinct()
    m = documents.parsed_matches(match_docs).select(*KEY, F.lit(True).alias("has_match"))
    t = documents.parsed_timelines(timeline_docs).select(*KEY, F.lit(True).alias("has_timeline"),
                                                          "interval_ok")
    has_m = F.coalesce(F.col("has_match"), F.lit(False))
    has_t = F.coalesce(F.col("has_timeline"), F.lit(False))
    ok = F.coalesce(F.col("interval_ok"), F.lit(False))
    return keys.join(m, KEY, "left").join(t, KEY, "left").select(
        *KEY, has_m.alias("has_match"), has_t.alias("has_timeline"), ok.alias("interval_ok"),
        (has_m & has_t & ok).alias("paired"))


def pairing_state(match_docs: DataFrame, timeline_docs: DataFrame) -> DataFrame:
    """Every stored (cohort, match_id) with its pairing flags and rejection reasons in one row.

    Columns: key, ``has_match``, ``has_timeline``, ``interval_ok``, ``paired``
    and ``reasons`` (the rules a match with both current copies breaks; NULL
    when a copy is missing).  Reports that need both the pairing and the
    rejections read the documents once through it.
    """
    keys = match_docs.select(*KEY).unionByName(timeline_docs.select(*KEY)).distinct()
    m = match_rows(match_docs).select(*KEY, "participants", F.lit(True).alias("has_match"))
    t = documents.parsed_timelines(timeline_docs).select(*KEY, "frames", "interval_ok",
                                                          F.lit(True).alias("has_timeline"))
    has_m = F.coalesce(F.col("has_match"), F.lit(False))
    has_t = F.coalesce(F.col("has_timeline"), F.lit(False))
    ok = F.coalesce(F.col("interval_ok"), F.lit(False))
    reasons = F.when(has_m & has_t, rejection_reasons(F.col("participants"), F.col("frames"), ok))
    return keys.join(m, KEY, "left").join(t, KEY, "left").select(
        *KEY, has_m.alias("has_match"), has_t.alias("has_timeline"), ok.alias("interval_ok"),
        (has_m & has_t & ok).alias("paired"), reasons.alias("reasons"))


def rejection_reasons(parts: Column, frames: Column, interval_ok: Column) -> Column:
    team_ids = F.array_distinct(F.transform(parts, lambda p: p["teamId"]))
    team_size = F.exists(team_ids, lambda t: F.size(F.filter(parts, lambda p: p["teamId"].eqNullSafe(t))) > 5)
    unknown_team = F.exists(parts, lambda p: ~F.coalesce(p["teamId"].isin(100, 200), F.lit(False)))
    pid_text = F.transform(parts, lambda p: p["participantId"].cast("string"))
    in_frames = F.flatten(F.transform(frames, lambda f: F.coalesce(F.map_keys(f["participantFrames"]), F.array().cast("array<string>"))))
    unknown_frame = F.size(F.array_except(in_frames, pid_text)) > 0
    flags = [team_size, unknown_team, unknown_frame, F.size(frames) == 0, ~interval_ok]
    return F.filter(F.array(*[F.when(flag, F.lit(name)) for flag, name in zip(flags, REASONS)]),
                    lambda r: r.isNotNull())


def match_state(match_docs: DataFrame, timeline_docs: DataFrame) -> DataFrame:
    """One row per match with current copies of both documents.

    Columns: key, ``game_duration``, ``participants``, ``winner``, ``win``,
    ``frame_interval``, ``interval_ok``, ``frames`` and ``reasons`` (the
    rejection rules the match breaks, empty when it can be extracted).
    The frames hold only events that a counter reads.
    """
    m = match_rows(match_docs)
    t = documents.parsed_timelines(timeline_docs, COUNTED_EVENTS).drop("fetched_at")
    joined = m.join(t, KEY, "inner")
    return joined.withColumn(
        "reasons", rejection_reasons(F.col("participants"), F.col("frames"), F.col("interval_ok")))


def listed_state(listed: DataFrame, match_docs: DataFrame, timeline_docs: DataFrame) -> DataFrame:
    """``listed`` matches (one row per key) with what is stored of them: the columns of ``match_state``, ``has_match`` and ``has_timeline``.

    A match that lacks a current copy has NULL ``reasons``, and so is neither extracted nor rejected.
    """
    m = match_rows(match_docs).withColumn("has_match", F.lit(True))
    t = documents.parsed_timelines(timeline_docs, COUNTED_EVENTS).drop("fetched_at").withColumn("has_timeline", F.lit(True))
    both = F.col("has_match") & F.col("has_timeline")
    rows = listed.join(m, KEY, "left").join(t, KEY, "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(False)) for c in ("has_match", "has_timeline")})
    return rows.withColumn("reasons", F.when(both, rejection_reasons(F.col("participants"), F.col("frames"), F.col("interval_ok"))))


def rejected_matches(state: DataFrame) -> DataFrame:
    """One row per (cohort, match_id, reason) for each rule a paired match breaks."""
    return state.select(*KEY, F.explode("reasons").alias("reason"))


def player_extractable(state: DataFrame) -> DataFrame:
    """Matches whose player rows can be extracted (a bad interval is allowed)."""
    return state.where(~F.arrays_overlap(F.col("reasons"), F.array(*[F.lit(r) for r in PLAYER_REASONS])))


def timeline_extractable(state: DataFrame) -> DataFrame:
    """Matches that break no rule, so their minute rows can be extracted."""
    return state.where(F.col("reasons").isNotNull() & (F.size("reasons") == 0))
