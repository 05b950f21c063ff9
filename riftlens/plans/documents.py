"""Document-level queries over the stored match and timeline tables.

Each function takes a Spark session and the folder holding the stored tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.operators import crawl, matches, reconcile
from riftlens.plans import inputs
from riftlens.sources import documents
from riftlens.sources.tables import read_table, work_dir


def parse_match_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary of each current match document."""
    return documents.parse_match_docs(inputs.match_docs(spark, tables_dir))


def parse_timeline_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary of each current timeline document, with the frame-interval rule."""
    return documents.parse_timeline_docs(inputs.timeline_docs(spark, tables_dir))


def paired_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which (cohort, match_id) have both usable documents, and why others do not."""
    return matches.paired_matches(inputs.match_docs(spark, tables_dir), inputs.timeline_docs(spark, tables_dir))


def rejected_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired matches that cannot be extracted, one row per broken rule."""
    return matches.rejected_matches(inputs.state(spark, tables_dir))


def run_reconcile_documents(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compare what both documents of each match say about its players; return the counts per cohort and field.

    Writes two Parquet tables below ``out_dir``: ``checks`` (one row per match and field) and
    ``differences`` (each player whose values differ, with both of them).
    """
    checks = reconcile.player_checks(inputs.match_docs(spark, tables_dir), inputs.timeline_docs(spark, tables_dir))
    checks.write.parquet(f"{out_dir}/checks")
    checks = spark.read.schema(checks.schema).parquet(f"{out_dir}/checks")
    reconcile.differing_players(checks).write.parquet(f"{out_dir}/differences")
    return reconcile.disagreement(checks)


def reconcile_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, how many players' kills, deaths, assists, gold and ids disagree between match documents and timelines."""
    return run_reconcile_documents(spark, tables_dir, work_dir(spark, "reconciled"))


def match_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner and team 100's win label of each current match document."""
    return matches.match_outcomes(inputs.match_docs(spark, tables_dir))


def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored document rows that cannot be used, with the reason."""
    return documents.validate_documents(inputs.match_docs(spark, tables_dir), inputs.timeline_docs(spark, tables_dir))


def cohort_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches stored under more than one cohort."""
    return crawl.cohort_overlap(read_table(spark, tables_dir, "match_docs"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what match_outcomes returns.
MATCH_OUTCOMES_SQL = """
WITH usable AS (
    SELECT cohort, match_id, fetched_at, body
    FROM match_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), cur AS (
    SELECT cohort, match_id, body
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), parts AS (
    SELECT cohort, match_id,
           CAST(json_extract(p, '$.teamId') AS INTEGER) AS team,
           coalesce(CAST(json_extract(p, '$.win') AS BOOLEAN), false) AS won
    FROM (SELECT cohort, match_id, unnest(json_extract(body, '$.info.participants[*]')) AS p FROM cur)
), winners AS (
    SELECT cohort, match_id,
           CASE WHEN bool_or(team = 100 AND won) THEN 100
                WHEN bool_or(team = 200 AND won) THEN 200 END AS winner
    FROM parts GROUP BY cohort, match_id
)
SELECT c.cohort, c.match_id, w.winner, CASE WHEN w.winner = 100 THEN 1 ELSE 0 END AS win
FROM cur c LEFT JOIN winners w USING (cohort, match_id)
"""

# Reference SQL (DuckDB) stating what cohort_overlap returns.
COHORT_OVERLAP_SQL = """
SELECT match_id, CAST(count(*) AS INTEGER) AS n_cohorts, list_sort(list(cohort)) AS cohorts
FROM (SELECT DISTINCT match_id, cohort FROM match_docs WHERE body IS NOT NULL)
GROUP BY match_id
HAVING count(*) >= 2
"""

# Reference SQL (DuckDB) stating what validate_documents returns: one row per
# stored row and issue, with the best usable copy per key found by
# latest fetched_at, then smallest body.
VALIDATE_DOCUMENTS_SQL = """
WITH stored AS (
    SELECT 'match' AS kind, cohort, match_id, fetched_at, body FROM match_docs
    UNION ALL
    SELECT 'timeline' AS kind, cohort, match_id, fetched_at, body FROM timeline_docs
), flagged AS (
    SELECT *, coalesce(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS usable
    FROM stored
), latest AS (
    SELECT kind, cohort, match_id, max(fetched_at) AS best_at
    FROM flagged WHERE usable GROUP BY kind, cohort, match_id
), best AS (
    SELECT f.kind, f.cohort, f.match_id, l.best_at, min(f.body) AS best_body
    FROM flagged f JOIN latest l USING (kind, cohort, match_id)
    WHERE f.usable AND f.fetched_at = l.best_at
    GROUP BY f.kind, f.cohort, f.match_id, l.best_at
)
SELECT kind, cohort, match_id, fetched_at, 'null_body' AS issue FROM flagged WHERE body IS NULL
UNION ALL
SELECT kind, cohort, match_id, fetched_at, 'bad_json' FROM flagged WHERE body IS NOT NULL AND NOT usable
UNION ALL
SELECT kind, cohort, match_id, fetched_at, 'id_mismatch' FROM flagged
WHERE usable AND NOT coalesce(json_extract_string(body, '$.metadata.matchId') = match_id, false)
UNION ALL
SELECT f.kind, f.cohort, f.match_id, f.fetched_at, 'superseded'
FROM flagged f JOIN best b USING (kind, cohort, match_id)
WHERE b.best_at > f.fetched_at OR (b.best_at = f.fetched_at AND f.body IS NOT NULL AND b.best_body < f.body)
"""

# Current copies of both document tables, shared by the reference SQL below.
_CURRENT_COPIES_SQL = """
match_cur AS (
    SELECT cohort, match_id, body FROM match_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), timeline_cur AS (
    SELECT cohort, match_id, body FROM timeline_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
)"""

# Reference SQL (DuckDB) stating what paired_matches returns.  An absent
# frameInterval means 60000; an explicit null, zero or negative one is bad.
PAIRED_MATCHES_SQL = f"""
WITH {_CURRENT_COPIES_SQL}, stored_keys AS (
    SELECT cohort, match_id FROM match_docs UNION SELECT cohort, match_id FROM timeline_docs
), flags AS (
    SELECT k.cohort, k.match_id, m.match_id IS NOT NULL AS has_match, t.match_id IS NOT NULL AS has_timeline,
           t.match_id IS NOT NULL AND (NOT json_exists(t.body, '$.info.frameInterval')
               OR coalesce(TRY_CAST(json_extract(t.body, '$.info.frameInterval') AS BIGINT) > 0, false))
               AS interval_ok
    FROM stored_keys k
    LEFT JOIN match_cur m ON m.cohort = k.cohort AND m.match_id = k.match_id
    LEFT JOIN timeline_cur t ON t.cohort = k.cohort AND t.match_id = k.match_id
)
SELECT cohort, match_id, has_match, has_timeline, interval_ok, has_match AND has_timeline AND interval_ok AS paired
FROM flags
"""

# Reference SQL (DuckDB) stating what rejected_matches returns: one row per
# rule a match with both current copies breaks.
REJECTED_MATCHES_SQL = f"""
WITH {_CURRENT_COPIES_SQL}, both_docs AS (
    SELECT m.cohort, m.match_id, m.body AS match_body, t.body AS timeline_body
    FROM match_cur m JOIN timeline_cur t USING (cohort, match_id)
), indexed AS (
    SELECT cohort, match_id, match_body,
           unnest(range(CAST(coalesce(json_array_length(match_body, '$.info.participants'), 0) AS BIGINT))) AS pos
    FROM both_docs
), people AS (
    SELECT cohort, match_id,
           CAST(json_extract(match_body, '$.info.participants[' || pos || '].participantId') AS INTEGER)
               AS participant_id,
           CAST(json_extract(match_body, '$.info.participants[' || pos || '].teamId') AS INTEGER) AS team_id
    FROM indexed
), frames AS (
    SELECT cohort, match_id, timeline_body,
           unnest(range(CAST(coalesce(json_array_length(timeline_body, '$.info.frames'), 0) AS BIGINT))) AS frame
    FROM both_docs
), frame_keys AS (
    SELECT cohort, match_id,
           unnest(coalesce(json_keys(timeline_body, '$.info.frames[' || frame || '].participantFrames'), [])) AS k
    FROM frames
)
SELECT cohort, match_id, 'team_size' AS reason FROM people GROUP BY cohort, match_id, team_id HAVING count(*) > 5
UNION
SELECT cohort, match_id, 'unknown_team' FROM people WHERE team_id IS NULL OR team_id NOT IN (100, 200)
UNION
SELECT f.cohort, f.match_id, 'unknown_frame_participant' FROM frame_keys f
WHERE NOT EXISTS (SELECT 1 FROM people q WHERE q.cohort = f.cohort AND q.match_id = f.match_id
                  AND CAST(q.participant_id AS VARCHAR) = f.k)
UNION
SELECT cohort, match_id, 'no_frames' FROM both_docs
WHERE coalesce(json_array_length(timeline_body, '$.info.frames'), 0) = 0
UNION
SELECT cohort, match_id, 'bad_interval' FROM both_docs
WHERE json_exists(timeline_body, '$.info.frameInterval')
  AND NOT coalesce(TRY_CAST(json_extract(timeline_body, '$.info.frameInterval') AS BIGINT) > 0, false)
"""

# Reference SQL (DuckDB) stating what parse_match_docs returns.
PARSE_MATCH_DOCS_SQL = f"""
WITH {_CURRENT_COPIES_SQL}, indexed AS (
    SELECT cohort, match_id,
           unnest(range(CAST(coalesce(json_array_length(body, '$.info.participants'), 0) AS BIGINT))) AS pos, body
    FROM match_cur
), teams AS (
    SELECT cohort, match_id,
           count(*) FILTER (WHERE CAST(json_extract(body, '$.info.participants[' || pos || '].teamId') AS INTEGER) = 100)
               AS team100_players,
           count(*) FILTER (WHERE CAST(json_extract(body, '$.info.participants[' || pos || '].teamId') AS INTEGER) = 200)
               AS team200_players
    FROM indexed GROUP BY cohort, match_id
)
SELECT m.cohort, m.match_id,
       epoch_ms(CAST(json_extract(m.body, '$.info.gameCreation') AS BIGINT)) AS game_creation,
       CAST(json_extract(m.body, '$.info.gameDuration') AS BIGINT) AS game_duration,
       json_extract_string(m.body, '$.info.gameVersion') AS game_version,
       CAST(json_extract(m.body, '$.info.queueId') AS INTEGER) AS queue_id,
       CAST(coalesce(json_array_length(m.body, '$.info.participants'), 0) AS INTEGER) AS n_participants,
       CAST(coalesce(t.team100_players, 0) AS INTEGER) AS team100_players,
       CAST(coalesce(t.team200_players, 0) AS INTEGER) AS team200_players
FROM match_cur m LEFT JOIN teams t USING (cohort, match_id)
"""

# Reference SQL (DuckDB) stating what parse_timeline_docs returns.
PARSE_TIMELINE_DOCS_SQL = f"""
WITH {_CURRENT_COPIES_SQL}, framed AS (
    SELECT cohort, match_id, body,
           CAST(coalesce(json_array_length(body, '$.info.frames'), 0) AS BIGINT) AS n_frames
    FROM timeline_cur
), indexed AS (
    SELECT cohort, match_id, body, unnest(range(n_frames)) AS frame FROM framed
), events AS (
    SELECT cohort, match_id,
           sum(coalesce(json_array_length(body, '$.info.frames[' || frame || '].events'), 0)) AS n_events
    FROM indexed GROUP BY cohort, match_id
), parsed AS (
    SELECT f.cohort, f.match_id, f.n_frames, coalesce(e.n_events, 0) AS n_events,
           CASE WHEN NOT json_exists(f.body, '$.info.frameInterval') THEN 60000
                ELSE TRY_CAST(json_extract(f.body, '$.info.frameInterval') AS BIGINT) END AS frame_interval,
           CASE WHEN f.n_frames > 0
                THEN CAST(json_extract(f.body, '$.info.frames[' || (f.n_frames - 1) || '].timestamp') AS BIGINT)
           END AS last_frame_ms
    FROM framed f LEFT JOIN events e USING (cohort, match_id)
)
SELECT cohort, match_id, frame_interval, CAST(n_frames AS INTEGER) AS n_frames, CAST(n_events AS BIGINT) AS n_events,
       last_frame_ms, coalesce(frame_interval > 0, false) AND n_frames > 0 AS valid
FROM parsed
"""
