"""Wide per-minute interchange files and their inverse.

The canonical minute table is long.  ``wide_timeline`` builds the legacy
one-row-per-match layout by collecting each match's (bounded) minute rows into
an array and reading minute t from position t, so the wide select needs no
per-column aggregate.  ``wide_to_long`` turns such files back into minute rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftlens.operators.timeline import MINUTE_MEASURES
from riftlens.functions.columns import COUNTERS

WIDE_FIXED = ["cohort", "matchId", "gameDuration", "maxMinute"]


def wide_block() -> list[str]:
    """Measure names of one minute block, in column order.

    Counters in order, each as {c}100, {c}200, {c}Diff, except that the kill
    block interleaves running totals: kill100, totalKill100, kill200,
    totalKill200, killDiff, totalKillDiff.
    """
    names = []
    for c in COUNTERS:
        if c == "kill":
            names += ["kill100", "totalKill100", "kill200", "totalKill200", "killDiff", "totalKillDiff"]
        else:
            names += [f"{c}100", f"{c}200", f"{c}Diff"]
    return names


def wide_columns(max_minute: int) -> list[str]:
    """All column names of a wide table covering minutes 0..max_minute."""
    return WIDE_FIXED + [f"{m}_{t}" for t in range(max_minute + 1) for m in wide_block()]


def wide_timeline(minutes: DataFrame, max_minute: int | None = None) -> DataFrame:
    """One row per (cohort, match) with a 42-column block per minute 0..max_minute.

    ``max_minute`` defaults to the largest ``max_minute`` present, which takes a
    pass of its own over ``minutes``: give it where it is known.  Each match's (bounded) minute rows are gathered into one
    ``{measure}_{minute} -> value`` map, which a single JSON round trip turns
    into the wide struct; minutes after a match's end are absent keys and
    come out NULL.  This keeps the plan small however many columns it has.
    """
    if max_minute is None:
        max_minute = minutes.agg(F.max("max_minute")).collect()[0][0]
        max_minute = -1 if max_minute is None else int(max_minute)
    block = wide_block()
    minute = F.col("minute").cast("string")
    entries = F.array(*[F.struct(F.concat(F.lit(f"{m}_"), minute).alias("k"), F.col(m).alias("v")) for m in block])
    per_match = minutes.groupBy("cohort", "match_id").agg(
        F.first("game_duration").alias("gameDuration"), F.first("max_minute").alias("maxMinute"),
        F.map_from_entries(F.flatten(F.collect_list(entries))).alias("_m"))
    names = wide_columns(max_minute)[len(WIDE_FIXED):]
    schema = "struct<" + ", ".join(f"`{n}`: bigint" for n in names) + ">"
    wide = per_match.select("cohort", F.col("match_id").alias("matchId"), "gameDuration", "maxMinute",
                            F.from_json(F.to_json("_m"), schema).alias("_w"))
    return wide.select(*WIDE_FIXED, "_w.*")


_MEASURE = re.compile(r"^(.+)_(\d+)$")


def wide_to_long(wide: DataFrame) -> DataFrame:
    """Minute rows from a wide table, possibly with repeated matches and double columns.

    Names split at the last underscore; those without a numeric suffix are not
    measures.  A minute's columns become one struct and each wide row is
    unfolded by minute, not by cell, so a match gives as many rows as it has
    minutes.  Each measure takes the first non-null value among a match's
    repeated rows in input order; minutes with no value are left out.
    """
    minutes: dict[int, dict[str, list[str]]] = {}
    for c in wide.columns:
        hit = _MEASURE.match(c)
        if hit and hit.group(1) in MINUTE_MEASURES:
            minutes.setdefault(int(hit.group(2)), {}).setdefault(hit.group(1), []).append(c)

    def block(minute: int, columns: dict[str, list[str]]):
        # gold100_1 and gold100_01 name the same cell: the last one with a value counts.
        cells = {m: ", ".join(f"try_cast(`{c}` AS DOUBLE)" for c in reversed(columns.get(m, []))) or "CAST(NULL AS DOUBLE)"
                 for m in MINUTE_MEASURES}
        return F.expr(f"named_struct('minute', {minute}, " + ", ".join(f"'{m}', coalesce({v})" for m, v in cells.items()) + ")")

    fixed = {"gameDuration": "game_duration", "maxMinute": "max_minute"}
    ordered = wide.withColumn("_order", F.monotonically_increasing_id())
    # Without any measure there is one block of NULLs, which the next step leaves out.
    blocks = F.array(*[block(t, columns) for t, columns in (minutes or {0: {}}).items()])
    rows = ordered.select("cohort", "matchId", "_order",
                          *[F.col(c).cast("double").alias(c) for c in fixed if c in wide.columns], F.inline(blocks))
    rows = rows.where(F.coalesce(*MINUTE_MEASURES).isNotNull())

    def first_value(name: str):
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("_order")))

    aggs = [first_value(c).cast("bigint" if c == "gameDuration" else "int").alias(name)
            if c in wide.columns else F.lit(None).cast("bigint" if c == "gameDuration" else "int").alias(name)
            for c, name in fixed.items()]
    aggs += [first_value(m).cast("bigint").alias(m) for m in MINUTE_MEASURES]
    out = rows.groupBy("cohort", "matchId", "minute").agg(*aggs)
    return out.select("cohort", F.col("matchId").alias("match_id"), "game_duration", "max_minute", "minute", *MINUTE_MEASURES)
