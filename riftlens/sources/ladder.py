"""Stored ladder responses turned into listed players.

A division page is a JSON array of entries; a top-tier response is an object
listing them under ``entries``.  Both shapes become one row per listed player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riftlens import schemas
from riftlens.functions.columns import cohort_name


def ladder_entries(ladder_pages: DataFrame) -> DataFrame:
    """One row per listed entry with a puuid, from the latest good fetch of each page.

    The latest fetch with status 200 and a non-null body is used per (tier,
    division, page); ties take the smallest body.  ``entry_pos`` is the
    entry's index in the list, counting entries without a puuid.
    """
    good = ladder_pages.where((F.col("status") == 200) & F.col("body").isNotNull())
    w = Window.partitionBy("tier", "division", "page").orderBy(F.col("fetched_at").desc(), F.col("body").asc())
    latest = good.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    body = F.ltrim(F.col("body"))
    entries = F.when(body.startswith("["), F.from_json("body", schemas.LADDER_LIST_SCHEMA)).otherwise(
        F.from_json("body", schemas.LADDER_OBJECT_SCHEMA)["entries"])
    rows = latest.select(cohort_name("tier", "division").alias("cohort"), "page",
                         F.posexplode(entries).alias("entry_pos", "e"))
    return rows.where(F.col("e.puuid").isNotNull()).select(
        "cohort", "page", F.col("entry_pos").cast("int"), F.col("e.puuid").alias("puuid"),
        F.col("e.leaguePoints").alias("league_points"))
