"""Stored match and timeline documents: current copies, parsing and checks.

A document row is usable when its body is non-null and parses as a JSON
object.  The *current copy* of a (cohort, match_id) is its usable row with the
latest ``fetched_at``; ties take the smallest body text.  Repeated rows and late
refetches therefore collapse to one row, while the same match stored under two
cohorts stays twice.

Documents are parsed once, where they are read, and only what was parsed is
shuffled. A body's text travels along only where it may decide between copies
fetched at the same time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens import schemas

KEY = ["cohort", "match_id"]

#: Places in the bitmap of repeated fetches: at most 16 MB, however many documents there are.
PLACES = 1 << 27


def parses(body: Column) -> Column:
    """True when ``body`` is non-null and parses as a JSON object (not ``null``, an array or a scalar)."""
    check = F.from_json(body, schemas.PARSE_CHECK_SCHEMA, schemas.JSON_OPTIONS)
    return body.isNotNull() & check.isNotNull() & check[schemas.CORRUPT].isNull()


def current_copies(docs: DataFrame, key: list[str] | None = None, checked: bool = False) -> DataFrame:
    """One current copy per key among usable rows.

    Planned as a top-1 window: Spark inserts a partial group limit before the
    shuffle, so repeated copies are dropped map-side and only one row per key
    and map task crosses the network.  ``checked`` skips the JSON check for
    rows already known to parse.
    """
    key = key or KEY
    order = Window.partitionBy(*key).orderBy(F.col("fetched_at").desc(), F.col("body").asc())
    usable = F.col("body").isNotNull() if checked else parses(F.col("body"))
    return (docs.where(usable)
            .withColumn("_copy", F.row_number().over(order))
            .where(F.col("_copy") == 1)
            .drop("_copy"))


def with_tie_text(docs: DataFrame) -> DataFrame:
    """Add ``tie``: the body where another row may have the same cohort, match_id and fetched_at, else NULL.

    Such rows are found from the three narrow columns and marked in a bitmap of fixed size,
    which every task gets. Where two keys share a place in it, a body travels needlessly, but none that is needed is missing.
    """
    when = [*KEY, "fetched_at"]
    place = F.pmod(F.xxhash64(*when), F.lit(PLACES)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    repeated = docs.groupBy(*when).count().where("count > 1")
    marks = repeated.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    rows = docs.withColumns({"_part": part, "_bit": bit}).join(F.broadcast(marks), "_part", "left")
    byte = F.conv(F.hex(F.expr("substring(_marks, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = F.expr("_marks is not null") & (byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0)
    return rows.withColumn("tie", F.when(marked, F.col("body"))).select(*docs.columns, "tie")


def current_parsed(docs: DataFrame, schema: str, content: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Key, ``fetched_at`` and the columns that ``content`` takes from the parsed document, for each current copy.

    Like ``current_copies`` a top-1 window with a partial group limit before the shuffle. Unusable rows sort last instead of being
    filtered first, which would parse them twice.
    """
    doc = F.from_json("body", schema, schemas.JSON_OPTIONS)
    parsed = with_tie_text(docs.select(*KEY, "fetched_at", "body")).select(*KEY, "fetched_at", "tie", doc.alias("doc"))
    usable = F.col("doc").isNotNull() & F.col(f"doc.{schemas.CORRUPT}").isNull()
    rows = parsed.select(*KEY, "fetched_at", "tie", usable.alias("_usable"), *[c.alias(n) for n, c in content(F.col("doc")).items()])
    order = Window.partitionBy(*KEY).orderBy(F.col("_usable").desc(), F.col("fetched_at").desc(), F.col("tie").asc())
    return (rows.withColumn("_copy", F.row_number().over(order)).where((F.col("_copy") == 1) & F.col("_usable"))
            .drop("_copy", "_usable", "tie"))


def parsed_matches(match_docs: DataFrame) -> DataFrame:
    """Current match copies with the parsed document in column ``doc``."""
    return current_parsed(match_docs, schemas.MATCH_DOC_SCHEMA, lambda doc: {"doc": doc})


def parsed_timelines(timeline_docs: DataFrame, event_types: list[str] | None = None) -> DataFrame:
    """Current timeline copies with their frames.

    Adds ``frame_interval`` (absent key read as 60000, explicit null kept as
    NULL), ``interval_ok`` (absent or positive) and ``frames``. With
    ``event_types`` only such events are kept. Every event has its position in its frame as ``seq``.
    """
    def content(doc: Column) -> dict[str, Column]:
        raw = doc["info"]["frameInterval"]
        interval = (F.when(raw.isNull(), F.lit(60000).cast("bigint"))
                    .when(F.is_variant_null(raw), F.lit(None).cast("bigint"))
                    .otherwise(F.try_variant_get(raw, "$", "bigint")))

        def events(frame: Column) -> Column:
            placed = F.transform(frame["events"], lambda e, i: e.withField("seq", i))
            return placed if event_types is None else F.filter(placed, lambda e: e["type"].isin(event_types))

        frames = F.transform(doc["info"]["frames"], lambda f: F.struct(
            f["timestamp"].alias("timestamp"), f["participantFrames"].alias("participantFrames"), events(f).alias("events")))
        return {"frame_interval": interval, "frames": F.coalesce(frames, F.array())}

    rows = current_parsed(timeline_docs, schemas.TIMELINE_DOC_SCHEMA, content)
    return rows.select(*KEY, "fetched_at", "frame_interval", F.coalesce(F.col("frame_interval") > 0, F.lit(False)).alias("interval_ok"), "frames")


def parse_match_docs(match_docs: DataFrame) -> DataFrame:
    """One typed row per (cohort, match_id) with a current match copy."""
    parts = F.coalesce(F.col("doc.info.participants"), F.array())
    return parsed_matches(match_docs).select(
        "cohort", "match_id",
        F.timestamp_millis(F.col("doc.info.gameCreation")).alias("game_creation"),
        F.col("doc.info.gameDuration").alias("game_duration"),
        F.col("doc.info.gameVersion").alias("game_version"),
        F.col("doc.info.queueId").alias("queue_id"),
        F.size(parts).alias("n_participants"),
        F.size(F.filter(parts, lambda p: p["teamId"] == 100)).alias("team100_players"),
        F.size(F.filter(parts, lambda p: p["teamId"] == 200)).alias("team200_players"),
    )


def parse_timeline_docs(timeline_docs: DataFrame) -> DataFrame:
    """One typed row per (cohort, match_id) with a current timeline copy."""
    frames = F.col("frames")
    n_frames = F.size(frames)
    n_events = F.aggregate(frames, F.lit(0).cast("bigint"),
                           lambda acc, f: acc + F.coalesce(F.size(f["events"]), F.lit(0)))
    return parsed_timelines(timeline_docs).select(
        "cohort", "match_id", "frame_interval",
        n_frames.alias("n_frames"),
        n_events.alias("n_events"),
        F.try_element_at(frames, F.lit(-1))["timestamp"].alias("last_frame_ms"),
        (F.coalesce(F.col("frame_interval") > 0, F.lit(False)) & (n_frames > 0)).alias("valid"),
    )


def validate_documents(match_docs: DataFrame, timeline_docs: DataFrame) -> DataFrame:
    """One row per stored row and issue: null_body, bad_json, id_mismatch or superseded.

    ``superseded`` marks a row when another usable row of the same kind,
    cohort and match_id is later, or equally late with a smaller body.
    Repeated identical rows are each reported.

    The best usable copy per key is a grouped minimum, so many copies of one
    match are first reduced map-side; joining it back is a left join that
    adaptive execution can split when one key holds a large share of rows.
    """
    def issues(docs: DataFrame, kind: str) -> DataFrame:
        # One parse per pass gives both the validity check and metadata.matchId.
        meta = F.from_json("body", f"struct<metadata: struct<matchId: string>, {schemas.CORRUPT}: string>",
                           schemas.JSON_OPTIONS)
        parsed = with_tie_text(docs.select(*KEY, "fetched_at", "body")).select(
            *KEY, "fetched_at", "tie", F.col("body").isNotNull().alias("has_body"), meta.alias("_meta"))
        rows = parsed.select(*KEY, "fetched_at", "has_body", F.col("_meta.metadata.matchId").alias("doc_match_id"),
                             (F.col("_meta").isNotNull() & F.col(f"_meta.{schemas.CORRUPT}").isNull()).alias("usable"),
                             F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("tie").alias("b")).alias("rank_key"))
        best = (rows.where("usable").groupBy(*KEY).agg(F.min("rank_key").alias("best_key")))
        flagged = rows.join(best, KEY, "left").select(
            "cohort", "match_id", "fetched_at",
            F.array(
                F.when(~F.col("has_body"), F.lit("null_body")),
                F.when(F.col("has_body") & ~F.col("usable"), F.lit("bad_json")),
                F.when(F.col("usable") & ~F.coalesce(F.col("doc_match_id") == F.col("match_id"),
                                                     F.lit(False)), F.lit("id_mismatch")),
                F.when(F.coalesce(F.col("best_key") < F.col("rank_key"), F.lit(False)), F.lit("superseded")),
            ).alias("issues"))
        return flagged.select(F.lit(kind).alias("kind"), "cohort", "match_id", "fetched_at",
                              F.explode(F.filter("issues", lambda i: i.isNotNull())).alias("issue"))

    return issues(match_docs, "match").unionByName(issues(timeline_docs, "timeline"))
