"""File sinks and sources: report CSVs, player lists, per-cohort tables and cached features.

Writers partition by cohort or metric and overwrite only the partitions they
produce (dynamic partition overwrite), so rerunning a cohort replaces just
that cohort and a job restarted after a stop leaves no duplicates.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlens.sources.tables import exists, list_files


def write_partitioned(df: DataFrame, path: str, by: str = "cohort", fmt: str = "parquet", **options) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions present in ``df``."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy(by).save(path))


#: Keep outer spaces, quotes, line breaks and empty text as they are. NULL is written as \N.
EXACT_TEXT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "nullValue": "\\N"}


def _texts(df: DataFrame, change) -> DataFrame:
    names = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: change(F.col(f"`{n}`")) for n in names}) if names else df


def write_report(df: DataFrame, path: str, by: str | list[str] | None = None, order: list | None = None) -> None:
    """Write a report as header-bearing UTF-8 CSV, optionally one folder per value of the ``by`` columns.

    With ``order`` its lines are sorted by these columns in a single file (per folder), so use that only for
    reports whose size doesn't grow with the matches. Text that starts with a backslash gets one more, so that none reads as NULL. A
    report is always rewritten whole, so the folder is replaced (static
    overwrite); an empty report still leaves a committed, empty folder.
    """
    by = [by] if isinstance(by, str) else by or []
    if order:
        df = df.repartition(1).sortWithinPartitions(*by, *order)
    writer = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)).write.mode("overwrite").options(**EXACT_TEXT)
    if by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*by)
    writer.csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV report written by ``write_report`` (files may start with a UTF-8 BOM).

    Partition folders such as ``metric=goldDiff`` come back as columns; the
    declared ``schema`` fixes the types, including those of partition columns.
    """
    schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    rows = spark.read.schema(schema).options(**EXACT_TEXT).option("multiLine", True).csv(path)
    return _texts(rows, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c))


def write_player_lists(players: DataFrame, path: str) -> None:
    """One text file set per cohort, one player id per line, no header."""
    write_partitioned(players.select("cohort", "puuid"), path, by="cohort", fmt="text")


def read_player_lists(spark: SparkSession, path: str) -> DataFrame:
    """(cohort, puuid) rows from lists written by ``write_player_lists``."""
    rows = spark.read.option("basePath", path).text(f"{path.rstrip('/')}/cohort=*")
    return rows.select(F.col("cohort").cast("string"), F.col("value").alias("puuid"))


_COHORT_FILE = re.compile(r"^(?P<cohort>[A-Z]+(?:_(?:I|II|III|IV))?)_(?P<kind>matches|timeline)\.csv$")


def cohort_files(spark: SparkSession, folder: str, kind: str) -> dict[str, str]:
    """Cohort name -> path of ``{cohort}_{kind}.csv`` files in ``folder`` (exact names only)."""
    found = {}
    for name in list_files(spark, folder):
        hit = _COHORT_FILE.match(name)
        if hit and hit.group("kind") == kind:
            found[hit.group("cohort")] = f"{folder.rstrip('/')}/{name}"
    return found


def read_cohort_csv(spark: SparkSession, folder: str, kind: str = "timeline",
                    cohorts: list[str] | None = None) -> DataFrame:
    """Per-cohort CSV files with differing headers, bound by header name and tagged by cohort.

    Files are grouped by header; each group is one multi-file scan, and the
    groups are unioned by column name, so a column absent from a file is NULL
    and reordered columns never shift.  Cohorts without a file are skipped.
    """
    files = cohort_files(spark, folder, kind)
    if cohorts is not None:
        files = {c: p for c, p in files.items() if c in set(cohorts)}
    by_header: dict[str, list[tuple[str, str]]] = {}
    for cohort, path in sorted(files.items()):
        header = spark.read.text(path).limit(1).collect()
        key = header[0][0].lstrip("﻿") if header else ""
        by_header.setdefault(key, []).append((cohort, path))
    out = None
    for header, items in by_header.items():
        names = [h.strip() for h in header.split(",")] if header else []
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        part = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
                .csv([p for _, p in items])
                .withColumn("cohort", F.regexp_extract(
                    F.col("_metadata.file_path"), rf"/([A-Z]+(?:_(?:I|II|III|IV))?)_{kind}\.csv(?:/|$)", 1)))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], "cohort string, matchId string")
    first = ["cohort", "matchId"] if "matchId" in out.columns else ["cohort"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def cached_table(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the table stored at ``path``, or build it with ``build()``, store it and read it back.

    Key ``path`` on the build parameters so that changed settings never reuse
    a stale table.  Reading back also cuts the lineage of the build.
    """
    if not exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_cohort_csv(rows: DataFrame, folder: str, kind: str = "timeline") -> list[str]:
    """Export legacy per-cohort CSVs named ``{cohort}_{kind}.csv`` under ``folder``.

    ``kind="timeline"`` takes minute rows and writes each cohort in the wide
    layout, as wide as that cohort's longest match, so headers differ between
    cohorts; ``kind="matches"`` writes player rows as they are.  One write per
    cohort present (at most one per cohort name).  Returns the cohorts written.
    """
    from pyspark import StorageLevel

    from riftlens.operators.reshape import wide_timeline

    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cohorts = sorted(r[0] for r in rows.select("cohort").distinct().collect())
        for cohort in cohorts:
            part = rows.where(F.col("cohort") == cohort)
            if kind == "timeline":
                part = wide_timeline(part)
            else:
                part = part.withColumnRenamed("match_id", "matchId")
            (part.write.mode("overwrite").option("header", True)
             .csv(f"{folder.rstrip('/')}/{cohort}_{kind}.csv"))
        return cohorts
    finally:
        rows.unpersist()
