"""Timeline flattening and minute-by-minute team state.

Two clocks drive the minute table: gold and champion kills are read from the
timeline frame a minute maps to, while objectives count every classified event
whose timestamp is at or before the end of the minute, whichever frame lists
it.  All per-match work runs inside the paired match row with built-in
higher-order functions; only the final ``inline`` turns it into minute rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens.functions.columns import OBJECTIVES, classify_objective, evaluated_once, objective_team
from riftlens.operators import matches
from riftlens.sources import documents

KEY = ["cohort", "match_id"]
MINUTE_MS = 60000

EVENT_FIELDS = [
    ("type", "type"), ("killerId", "killer_id"), ("killerTeamId", "killer_team_id"), ("teamId", "team_id"),
    ("monsterType", "monster_type"), ("monsterSubType", "monster_sub_type"), ("killType", "kill_type"),
    ("predefinedTargetId", "predefined_target_id"), ("buildingType", "building_type"),
    ("towerType", "tower_type"),
]

# Minute table columns: each counter for both teams and team 100 minus team 200.
MINUTE_COUNTERS = ["gold", "kill", "totalKill"] + OBJECTIVES
MINUTE_MEASURES = [f"{c}{s}" for c in MINUTE_COUNTERS for s in ("100", "200", "Diff")]
MINUTE_COLUMNS = ["cohort", "match_id", "game_duration", "max_minute", "minute"] + MINUTE_MEASURES


def _events(frames: Column) -> Column:
    return F.coalesce(frames, F.array())


def timeline_events(timelines: DataFrame) -> DataFrame:
    """One row per event object of each current timeline, with frame and seq indexes.

    ``timelines`` is the output of ``documents.parsed_timelines``; every
    timeline is flattened regardless of its frame interval.
    """
    framed = timelines.select(*KEY, F.posexplode("frames").alias("frame", "f"))
    ev = framed.select(*KEY, "frame", F.posexplode("f.events").alias("seq", "e"))
    return ev.select(
        *KEY, F.col("frame").cast("int"), F.col("seq").cast("int"),
        F.col("e.type").alias("type"),
        F.coalesce(F.col("e.timestamp"), F.lit(0).cast("bigint")).alias("timestamp"),
        *[F.col(f"e.{src}").alias(dst) for src, dst in EVENT_FIELDS[1:]],
    )


def objective_events(events: DataFrame) -> DataFrame:
    """Classified objective events: objective counter and the team it counts for."""
    as_event = F.struct(*[F.col(dst).alias(src) for src, dst in EVENT_FIELDS])
    return (events.select(*KEY, "frame", "seq", "timestamp",
                          classify_objective(as_event).alias("objective"),
                          objective_team(as_event).alias("team"))
            .where(F.col("objective").isNotNull()))


def _team_ids(parts: Column, team: int) -> Column:
    return F.transform(F.filter(parts, lambda p: p["teamId"] == team), lambda p: p["participantId"])


def attributed_kills(state: DataFrame) -> DataFrame:
    """CHAMPION_KILL events whose killer is a participant, with the killer's team."""
    framed = matches.timeline_extractable(state).select(
        *KEY, "participants", F.posexplode("frames").alias("frame", "f"))
    ev = framed.select(*KEY, "participants", "frame", F.explode("f.events").alias("e"))
    killer = F.try_element_at(
        F.filter("participants", lambda p: p["participantId"] == F.col("e.killerId")), F.lit(1))
    return (ev.where(F.col("e.type") == "CHAMPION_KILL")
            .select(*KEY, F.col("frame").cast("int"), F.col("e.seq").cast("int").alias("seq"),
                    F.coalesce(F.col("e.timestamp"), F.lit(0).cast("bigint")).alias("timestamp"),
                    F.col("e.killerId").alias("killer_id"), killer["teamId"].alias("team"))
            .where(F.col("team").isNotNull()))


def _frame_totals(parts: Column, frames: Column) -> Column:
    """Per frame: gold summed per team and champion kills listed in that frame."""
    zero = F.lit(0).cast("bigint")

    def gold(f, keys100, on_100: bool):
        def add(acc, k, v):
            mine = F.coalesce(F.array_contains(keys100, k), F.lit(False))
            return acc + F.when(mine if on_100 else ~mine, F.coalesce(v["totalGold"], zero)).otherwise(zero)
        entries = F.coalesce(F.map_entries(f["participantFrames"]),
                             F.array().cast("array<struct<key: string, value: struct<totalGold: bigint>>>"))
        return F.aggregate(entries, zero, lambda acc, e: add(acc, e["key"], e["value"]))

    def kills(f, ids):
        return F.size(F.filter(_events(f["events"]), lambda e: (e["type"] == "CHAMPION_KILL") & F.coalesce(
            F.array_contains(ids, e["killerId"]), F.lit(False)))).cast("bigint")

    ids100 = _team_ids(parts, 100)
    teams = F.struct(F.transform(ids100, lambda i: i.cast("string")).alias("keys100"), ids100.alias("ids100"),
                     _team_ids(parts, 200).alias("ids200"))
    return evaluated_once(teams, lambda t: F.transform(frames, lambda f, i: F.struct(
        i.alias("frame"), gold(f, t["keys100"], True).alias("gold100"), gold(f, t["keys100"], False).alias("gold200"),
        kills(f, t["ids100"]).alias("kill100"), kills(f, t["ids200"]).alias("kill200"))))


def _objective_minutes(frames: Column) -> Column:
    """Objective events as (objective, team, first minute that counts them)."""
    def one(e):
        ts = F.coalesce(e["timestamp"], F.lit(0).cast("bigint"))
        return F.struct(classify_objective(e).alias("objective"), objective_team(e).alias("team"),
                        F.greatest(F.ceil(ts / F.lit(MINUTE_MS)), F.lit(0)).alias("minute"))
    return F.flatten(F.transform(frames, lambda f: F.transform(
        F.filter(_events(f["events"]), lambda e: classify_objective(e).isNotNull()), one)))


def minute_states(state: DataFrame) -> DataFrame:
    """Per extractable match: frame totals, objective minutes and the minute grid.

    Adds ``max_minute`` = floor(game_duration / 60), ``frame_totals`` and, per
    objective and team, the sorted minutes at which each event starts to count.
    """
    ok = matches.timeline_extractable(state)
    max_minute = F.floor(F.col("game_duration") / 60).cast("int")
    obj = _objective_minutes(F.col("frames"))
    cols = {
        "max_minute": max_minute,
        "frame_totals": _frame_totals(F.col("participants"), F.col("frames")),
        "n_frames": F.size("frames"),
        "obj": obj,
    }
    out = ok.withColumns(cols)
    def minutes_of(o: str, t: int) -> Column:
        return F.transform(F.filter("obj", lambda x: (x["objective"] == o) & (x["team"] == t)),
                           lambda x: x["minute"])

    return out.withColumns({f"_{o}{t}": minutes_of(o, t) for o in OBJECTIVES for t in (100, 200)})


def _minutes(max_minute: Column) -> Column:
    return F.when(max_minute >= 0, F.sequence(F.lit(0), max_minute)).otherwise(F.array().cast("array<int>"))


def frame_of(minute: Column) -> Column:
    idx = F.floor(minute.cast("bigint") * F.lit(MINUTE_MS) / F.col("frame_interval")).cast("int")
    return F.least(idx, F.col("n_frames") - 1)


def minute_frame_map(state: DataFrame) -> DataFrame:
    """Every whole minute 0..max_minute of each match and the frame it reads."""
    ok = matches.timeline_extractable(state).withColumns({
        "max_minute": F.floor(F.col("game_duration") / 60).cast("int"), "n_frames": F.size("frames")})
    rows = ok.select(*KEY, "max_minute", "frame_interval", "n_frames",
                     F.explode(_minutes(F.col("max_minute"))).alias("minute"))
    return rows.select(*KEY, "max_minute", "minute", "frame_interval", frame_of(F.col("minute")).alias("frame"))


def frame_team_totals(state: DataFrame) -> DataFrame:
    """Per frame and team (100 and 200): summed total gold and kills listed in the frame."""
    rows = minute_states(state).select(*KEY, F.inline("frame_totals"))
    return rows.select(*KEY, F.col("frame").cast("int"), F.inline(F.array(
        F.struct(F.lit(100).alias("team"), F.col("gold100").alias("gold"), F.col("kill100").alias("kills")),
        F.struct(F.lit(200).alias("team"), F.col("gold200").alias("gold"), F.col("kill200").alias("kills")))))


def labelled_minutes(state: DataFrame) -> DataFrame:
    """Minute rows with raw per-frame kills and cumulative objectives, plus ``win`` and ``winner``.

    Running kill totals and differences are added by ``minute_timeline``.
    """
    s = minute_states(state)
    counters = [f"{o}{t}" for o in OBJECTIVES for t in (100, 200)]
    counted = F.struct("frame_totals", *[F.col(f"_{c}").alias(c) for c in counters])

    def minute_struct(m, match):
        frame = frame_of(m)
        totals = F.try_element_at(match["frame_totals"], frame + 1)
        fields = [m.alias("minute"), frame.alias("frame"),
                  totals["gold100"].alias("gold100"), totals["gold200"].alias("gold200"),
                  totals["kill100"].alias("kill100"), totals["kill200"].alias("kill200")]
        fields += [F.size(F.filter(match[c], lambda b: b <= m)).cast("bigint").alias(c) for c in counters]
        return F.struct(*fields)

    return s.select(*KEY, "game_duration", "max_minute", "frame_interval", "win", "winner",
                    F.inline(evaluated_once(counted, lambda match: F.transform(_minutes(F.col("max_minute")), lambda m: minute_struct(m, match)))))


def total_kills(minutes: DataFrame) -> DataFrame:
    """Replace ``totalKill*`` with running kill sums per match over minutes 0..minute.

    NULL kills count as 0.  Existing totals are dropped first, so applying it
    twice gives the same rows.
    """
    base = minutes.drop("totalKill100", "totalKill200", "totalKillDiff")
    w = Window.partitionBy(*KEY).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    t100 = F.sum(F.coalesce(F.col("kill100"), zero)).over(w)
    t200 = F.sum(F.coalesce(F.col("kill200"), zero)).over(w)
    return base.withColumns({"totalKill100": t100, "totalKill200": t200}).withColumn(
        "totalKillDiff", F.col("totalKill100") - F.col("totalKill200"))


def with_diffs(minutes: DataFrame) -> DataFrame:
    """Add ``{c}Diff = {c}100 - {c}200`` for every minute counter."""
    return minutes.withColumns(
        {f"{c}Diff": F.col(f"{c}100") - F.col(f"{c}200") for c in MINUTE_COUNTERS if c != "totalKill"}
        | {"totalKillDiff": F.col("totalKill100") - F.col("totalKill200")})


def minute_timeline(state: DataFrame, keep_label: bool = False) -> DataFrame:
    """Full team state per match and minute (see ``MINUTE_COLUMNS``).

    With ``keep_label`` the match's ``win`` label is kept as a last column.
    """
    rows = with_diffs(total_kills(labelled_minutes(state)))
    return rows.select(*MINUTE_COLUMNS, *(["win"] if keep_label else []))


def cumulative_objectives(state: DataFrame) -> DataFrame:
    """Per match, minute and objective: events each team has taken by the end of the minute."""
    rows = labelled_minutes(state)
    return rows.select(*KEY, "minute", F.inline(F.array(*[
        F.struct(F.lit(o).alias("objective"), F.col(f"{o}100").alias("team100"),
                 F.col(f"{o}200").alias("team200")) for o in OBJECTIVES])))


def timelines(timeline_docs: DataFrame) -> DataFrame:
    """Current, parsed timelines (alias of ``documents.parsed_timelines``)."""
    return documents.parsed_timelines(timeline_docs)


# Objective groups whose first taker is reported: each counter on its own,
# plus "tower" for the first tower of any kind.
FIRST_OBJECTIVES = {o: [o] for o in OBJECTIVES} | {
    "tower": ["outerTower", "innerTower", "baseTower", "nexusTower"]}


def _classified_events(frames: Column) -> Column:
    """Classified objective events of a timeline as (ts, frame, seq, team, objective) structs.

    ``ts`` is the event timestamp (missing read as 0); frame and position in the
    frame break ties, so the earliest struct is the first event in document order.
    """
    def per_frame(f, i):
        tagged = F.transform(_events(f["events"]), lambda e, j: F.struct(
            F.coalesce(e["timestamp"], F.lit(0).cast("bigint")).alias("ts"), i.alias("frame"), j.alias("seq"),
            objective_team(e).alias("team"), classify_objective(e).alias("objective")))
        return F.filter(tagged, lambda x: x["objective"].isNotNull())
    return F.flatten(F.transform(frames, per_frame))


def first_objectives(state: DataFrame) -> DataFrame:
    """Per extractable match and objective group taken at least once: who took it first.

    Columns: key, ``objective``, ``team`` (100 or 200), ``timestamp`` of the
    first event, ``winner`` and ``first_team_won`` (1 when the first taker won
    the match, else 0, also when nobody won).  Every event of the timeline
    counts, including those after the last whole minute.
    """
    ok = matches.timeline_extractable(state).select(
        *KEY, "winner", _classified_events(F.col("frames")).alias("ev"))
    firsts = F.array(*[
        F.struct(F.lit(name).alias("objective"),
                 F.array_min(F.filter("ev", lambda x: x["objective"].isin(*kinds))).alias("first"))
        for name, kinds in FIRST_OBJECTIVES.items()])
    rows = ok.select(*KEY, "winner", F.inline(firsts)).where(F.col("first").isNotNull())
    return rows.select(
        *KEY, "objective", F.col("first.team").alias("team"), F.col("first.ts").alias("timestamp"),
        "winner", F.when(F.col("winner") == F.col("first.team"), 1).otherwise(0).alias("first_team_won"))
