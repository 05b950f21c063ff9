"""The extraction job: stored documents to per-cohort player, minute and reject tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riftlens.functions.columns import expand_cohorts
from riftlens.operators import matches, players, timeline
from riftlens.plans import inputs
from riftlens.sources.tables import work_dir
from riftlens.sources.versions import CohortTables


def run_extract_match_tables(spark: SparkSession, tables_dir: str, out_dir: str, selector: str = "",
                             longest: Observation | None = None) -> DataFrame:
    """Extract the selected cohorts and store their tables under ``out_dir``; return the player rows.

    Writes three tables (see ``CohortTables``; ``read_stored`` reads them):

    * ``players``: player rows with per-player statistics;
    * ``minutes``: the minute table with team 100's ``win`` label;
    * ``rejected``: matches that cannot be extracted, with the reason.

    All three change at once. Afterwards the selected cohorts hold exactly the
    rows of a clean run, so one without usable matches is empty; other cohorts stay as they are. A run that
    stops early changes nothing. Timelines with a null or zero frame interval give no minute rows but keep
    their player rows. The paired documents are parsed once and persisted for the three writes.
    ``longest`` gets ``max_minute``, the last minute of the longest match written (NULL without minute rows).
    """
    state = inputs.state(spark, tables_dir, selector).persist(StorageLevel.MEMORY_AND_DISK)
    tables = CohortTables(spark, out_dir)
    observed = {} if longest is None else {"minutes": (longest, F.max("max_minute").alias("max_minute"))}
    try:
        tables.replace({"rejected": matches.rejected_matches(state), "players": players.player_rows(state, with_stats=True),
                        "minutes": timeline.minute_timeline(state, keep_label=True)}, expand_cohorts(selector) if selector else None, observed)
    finally:
        state.unpersist()
    return tables.read("players", selector).select("cohort", "match_id", "participant_id", "player_puuid", "team_id", "win", "lane",
                                                   "champion", "enemy_lane_champion")


def extract_match_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the extraction job for all cohorts into a fresh folder of the shared work area."""
    return run_extract_match_tables(spark, tables_dir, work_dir(spark, "match-tables"))
