"""Crawl planning queries and the collection job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.functions.columns import expand_cohorts, select_cohorts
from riftlens.operators import crawl, matches, players, sampling, timeline
from riftlens.plans import documents, inputs
from riftlens.sources import files, ladder
from riftlens.sources.tables import read_table, stored, work_dir
from riftlens.sources.versions import CohortTables


def ladder_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed player of the latest good fetch of each ladder page."""
    return ladder.ladder_entries(read_table(spark, tables_dir, "ladder_pages"))


def sample_players(spark: SparkSession, tables_dir: str, n: int = 300, seed: int = 42) -> DataFrame:
    """Up to n players per cohort from the earliest ladder pages.

    The sample is also stored as one text list per cohort (one id per line)
    in a fresh folder of the shared work area.  The returned rows are stored
    too, so the ladder is parsed once.
    """
    sample = sampling.sample_players(ladder_entries(spark, tables_dir), n=n, seed=seed)
    path = work_dir(spark, "player-sample")
    sample.write.parquet(path)
    sample = spark.read.schema(sample.schema).parquet(path)
    files.write_player_lists(sample, work_dir(spark, "player-lists"))
    return sample


def sample_with_quotas(spark: SparkSession, tables_dir: str, n: int = 300, seed: int = 42) -> DataFrame:
    """n players per tier split over its divisions by fixed quotas."""
    return sampling.sample_with_quotas(ladder_entries(spark, tables_dir), n=n, seed=seed)


def player_list_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sampled players as per-cohort text lists and read them back."""
    folder = work_dir(spark, "player-lists")
    files.write_player_lists(sampling.sample_players(ladder_entries(spark, tables_dir)), folder)
    return files.read_player_lists(spark, folder)


def recent_ranked_matches(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each listed player's first n solo-ranked matches."""
    return sampling.recent_ranked_matches(read_table(spark, tables_dir, "match_history"), n=n)


def distinct_cohort_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct match ids to fetch per cohort."""
    return sampling.distinct_cohort_matches(recent_ranked_matches(spark, tables_dir))


def run_collect_match_ids(spark: SparkSession, tables_dir: str, out_dir: str, n_players: int = 300,
                          n_matches: int = 10, seed: int = 42, quotas: bool = False, selector: str = "") -> DataFrame:
    """The collection job: ladder pages to sampled players to match ids to fetch.

    ``selector`` chooses cohorts, e.g. ``"G II"`` (all by default).  Writes
    ``players`` (one text list per cohort) and ``match_ids`` (one per
    cohort), each replacing only the cohorts it produces.  Returns the
    distinct per-cohort match ids of this run; lists that earlier runs left
    for other cohorts stay as they are and aren't returned.
    """
    out = out_dir.rstrip("/")
    entries = select_cohorts(ladder_entries(spark, tables_dir), selector)
    sample = (sampling.sample_with_quotas(entries, n_players, seed) if quotas
              else sampling.sample_players(entries, n_players, seed)).persist()
    recent = sampling.recent_ranked_matches(read_table(spark, tables_dir, "match_history"), sample, n_matches)
    ids = sampling.distinct_cohort_matches(recent).persist()
    try:
        files.write_player_lists(sample, f"{out}/players")
        files.write_partitioned(ids, f"{out}/match_ids", by="cohort", fmt="csv", header=True)
        cohorts = [r["cohort"] for r in ids.select("cohort").distinct().collect()]
    finally:
        ids.unpersist()
        sample.unpersist()
    back = spark.read.schema("match_id string, found_by bigint, cohort string").option("header", True).csv(
        f"{out}/match_ids")
    return back.where(F.col("cohort").isin(cohorts)).select("cohort", "match_id", "found_by")


def collect_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collection job into a fresh folder of the shared work area."""
    return run_collect_match_ids(spark, tables_dir, work_dir(spark, "collection"))


def run_collect_cohorts(spark: SparkSession, tables_dir: str, out_dir: str, selector: str = "", n_players: int | None = None,
                        n_matches: int | None = None, seed: int = 42) -> DataFrame:
    """From ladder players to stored player and minute tables, for the cohorts that ``selector`` chooses (default: all).

    A cohort's matches are the solo-ranked ones that its ladder players list; ``n_players`` and ``n_matches`` may limit the
    players per cohort and the matches per player. Tables under ``out_dir`` (see ``CohortTables``), which change together and
    keep the rows of other cohorts: ``ladder_players``, ``players``, ``minutes``, ``rejected``, ``matches`` (the returned rows)
    and ``to_fetch`` (listed matches that lack a document, the work list of the next fetch).

    Returns cohort, match_id, found_by (players that list it), has_match, has_timeline, players and minutes (rows stored).
    """
    entries = select_cohorts(ladder_entries(spark, tables_dir), selector)
    sample = entries.select("cohort", "puuid").distinct() if n_players is None else sampling.sample_players(entries, n_players, seed)
    sample = stored(sample.select("cohort", "puuid"), "ladder-players")
    history = select_cohorts(read_table(spark, tables_dir, "match_history"), selector)
    if n_matches is None:
        ranked = history.where("queue_id = 420 and game_type = 'ranked'").join(sample, ["cohort", "puuid"])
    else:
        ranked = sampling.recent_ranked_matches(history, sample, n_matches)
    listed = sampling.distinct_cohort_matches(ranked)
    state = matches.listed_state(listed, inputs.match_docs(spark, tables_dir, selector), inputs.timeline_docs(spark, tables_dir, selector))
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    tables = CohortTables(spark, out_dir)
    try:
        has_players = F.coalesce(~F.arrays_overlap("reasons", F.array(*[F.lit(r) for r in matches.PLAYER_REASONS])), F.lit(False))
        has_minutes = F.coalesce((F.size("reasons") == 0) & F.col("reasons").isNotNull() & (F.col("game_duration") >= 0), F.lit(False))
        found = state.select("cohort", "match_id", "found_by", "has_match", "has_timeline",
                             F.when(has_players, F.size("participants")).otherwise(0).cast("bigint").alias("players"),
                             F.when(has_minutes, F.floor(F.col("game_duration") / 60) + 1).otherwise(0).cast("bigint").alias("minutes"))
        tables.replace({"ladder_players": sample, "players": players.player_rows(state, with_stats=True), "minutes": timeline.minute_timeline(state, keep_label=True),
                        "rejected": matches.rejected_matches(state), "matches": found,
                        "to_fetch": found.where("not (has_match and has_timeline)").select("cohort", "match_id", "has_match", "has_timeline")},
                       expand_cohorts(selector) if selector else None)
    finally:
        state.unpersist()
    return tables.read("matches", selector)


def collect_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect all cohorts into a fresh folder of the shared work area."""
    return run_collect_cohorts(spark, tables_dir, work_dir(spark, "cohorts"))


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort: players, listed matches, stored documents, usable pairs and rejects."""
    md, td = inputs.match_docs(spark, tables_dir), inputs.timeline_docs(spark, tables_dir)
    return crawl.crawl_coverage(read_table(spark, tables_dir, "match_history"), md, td,
                                matches.pairing_state(md, td))


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct players and listed matches per cohort."""
    return crawl.approx_distinct_players(read_table(spark, tables_dir, "match_history"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what recent_ranked_matches returns with its default n = 10.
RECENT_RANKED_MATCHES_SQL = """
WITH rows AS (
    SELECT DISTINCT cohort, puuid, position, match_id, queue_id, game_type FROM match_history
), ranked AS (
    SELECT cohort, puuid, position, match_id,
           row_number() OVER (PARTITION BY cohort, puuid ORDER BY position, match_id) AS rank
    FROM rows
    WHERE queue_id = 420 AND game_type = 'ranked'
)
SELECT cohort, puuid, position, match_id, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
"""

# Reference SQL (DuckDB) stating what distinct_cohort_matches returns.
DISTINCT_COHORT_MATCHES_SQL = f"""
SELECT cohort, match_id, count(DISTINCT puuid) AS found_by
FROM ({RECENT_RANKED_MATCHES_SQL})
GROUP BY cohort, match_id
"""

# Reference SQL (DuckDB) stating what ladder_entries returns.
LADDER_ENTRIES_SQL = """
WITH latest AS (
    SELECT tier, division, page, body
    FROM ladder_pages
    WHERE status = 200 AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tier, division, page ORDER BY fetched_at DESC, body ASC) = 1
), lists AS (
    SELECT CASE WHEN division IS NULL OR division = '' THEN upper(tier) ELSE upper(tier) || '_' || upper(division) END
               AS cohort,
           page,
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                ELSE json_extract(body, '$.entries[*]') END AS entries
    FROM latest
), entries AS (
    SELECT cohort, page, unnest(entries) AS e, unnest(range(len(entries))) AS entry_pos FROM lists
)
SELECT cohort, page, CAST(entry_pos AS INTEGER) AS entry_pos, json_extract_string(e, '$.puuid') AS puuid,
       CAST(json_extract(e, '$.leaguePoints') AS INTEGER) AS league_points
FROM entries
WHERE json_extract_string(e, '$.puuid') IS NOT NULL
"""

# Reference SQL (DuckDB) stating what crawl_coverage returns: distinct counts
# per cohort over every input, 0 where an input has nothing for the cohort.
CRAWL_COVERAGE_SQL = f"""
WITH ids AS (
    SELECT cohort, 'players' AS measure, puuid AS id FROM match_history
    UNION ALL
    SELECT cohort, 'listed_ranked', match_id FROM match_history WHERE queue_id = 420 AND game_type = 'ranked'
    UNION ALL
    SELECT cohort, 'match_docs', match_id FROM match_docs WHERE body IS NOT NULL
    UNION ALL
    SELECT cohort, 'match_docs', NULL FROM match_docs
    UNION ALL
    SELECT cohort, 'timelines', match_id FROM timeline_docs
    UNION ALL
    SELECT cohort, 'paired', match_id FROM ({documents.PAIRED_MATCHES_SQL}) WHERE paired
    UNION ALL
    SELECT cohort, 'rejected', match_id FROM ({documents.REJECTED_MATCHES_SQL})
)
SELECT cohort,
       count(DISTINCT id) FILTER (WHERE measure = 'players') AS players,
       count(DISTINCT id) FILTER (WHERE measure = 'listed_ranked') AS listed_ranked,
       count(DISTINCT id) FILTER (WHERE measure = 'match_docs') AS match_docs,
       count(DISTINCT id) FILTER (WHERE measure = 'timelines') AS timelines,
       count(DISTINCT id) FILTER (WHERE measure = 'paired') AS paired,
       count(DISTINCT id) FILTER (WHERE measure = 'rejected') AS rejected
FROM ids GROUP BY cohort
"""
