"""Player and minute-level extraction queries over the stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from riftlens.operators import players, reshape, timeline
from riftlens.plans import documents as documents_plans
from riftlens.plans import inputs
from riftlens.sources import documents
from riftlens.sources.tables import work_dir
from riftlens.sources.versions import read_stored


def player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per participant of each extractable match."""
    return players.player_rows(inputs.state(spark, tables_dir)).select(*players.PLAYER_COLUMNS)


def player_stat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player rows with kills, deaths, assists, gold, damage and role."""
    rows = players.player_rows(inputs.state(spark, tables_dir), with_stats=True)
    return rows.select("cohort", "match_id", "participant_id", "player_puuid", *players.PLAYER_COLUMNS[5:],
                       *players.STAT_COLUMNS)


def timeline_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of every current timeline, flattened."""
    return timeline.timeline_events(documents.parsed_timelines(inputs.timeline_docs(spark, tables_dir)))


def objective_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monster, void grub and building events classified into objective counters."""
    return timeline.objective_events(timeline_events(spark, tables_dir))


def attributed_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion kills with the killer's team."""
    return timeline.attributed_kills(inputs.state(spark, tables_dir))


def frame_team_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frame and team: total gold and kills listed in the frame."""
    return timeline.frame_team_totals(inputs.state(spark, tables_dir))


def minute_frame_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole minute of each match and the frame it reads."""
    return timeline.minute_frame_map(inputs.state(spark, tables_dir))


def cumulative_objectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objectives each team has taken by the end of each minute."""
    return timeline.cumulative_objectives(inputs.state(spark, tables_dir))


def minute_timeline(spark: SparkSession, tables_dir: str, longest: Observation | None = None) -> DataFrame:
    """Full team state per match and minute, as stored by the extraction job.

    Runs the extraction job into a fresh folder of the shared work area (player,
    minute and reject tables partitioned by cohort) and returns the stored
    minute rows.  ``longest`` gets the last minute of the longest match on the way.
    """
    from riftlens.plans.extraction import run_extract_match_tables

    store = work_dir(spark, "match-tables")
    run_extract_match_tables(spark, tables_dir, store, longest=longest)
    return read_stored(spark, f"{store}/minutes").select(*timeline.MINUTE_COLUMNS)


def total_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running kill totals recomputed over the minute table (idempotent)."""
    rows = timeline.total_kills(timeline.minute_timeline(inputs.state(spark, tables_dir)))
    return rows.select("cohort", "match_id", "minute", "kill100", "kill200",
                       "totalKill100", "totalKill200", "totalKillDiff")


def wide_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute table in the wide one-row-per-match interchange layout."""
    longest = Observation()
    minutes = minute_timeline(spark, tables_dir, longest)
    return reshape.wide_timeline(minutes, longest.get["max_minute"])


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide interchange rows turned back into minute rows (a round trip of the minute table)."""
    return reshape.wide_to_long(wide_timeline(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# player rows with statistics and game duration: current copies of both
# documents, matches breaking a player rule left out, lanes by list position
# within the team and the other team's participant in the same lane.
_PLAYER_ROWS_BASE_SQL = """
WITH match_cur AS (
    SELECT cohort, match_id, body FROM match_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), timeline_cur AS (
    SELECT cohort, match_id, body FROM timeline_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), indexed AS (
    SELECT cohort, match_id, body,
           unnest(range(CAST(coalesce(json_array_length(body, '$.info.participants'), 0) AS BIGINT))) AS pos
    FROM match_cur
), parts AS (
    SELECT cohort, match_id, pos,
           CAST(json_extract(body, '$.info.gameDuration') AS BIGINT) AS game_duration,
           json_extract(body, '$.info.participants[' || pos || ']') AS p
    FROM indexed
), people AS (
    SELECT cohort, match_id, pos, game_duration,
           CAST(json_extract(p, '$.participantId') AS INTEGER) AS participant_id,
           json_extract_string(p, '$.puuid') AS player_puuid,
           CAST(json_extract(p, '$.teamId') AS INTEGER) AS team_id,
           CAST(json_extract(p, '$.win') AS BOOLEAN) AS won,
           json_extract_string(p, '$.championName') AS champion,
           CAST(json_extract(p, '$.kills') AS BIGINT) AS kills,
           CAST(json_extract(p, '$.deaths') AS BIGINT) AS deaths,
           CAST(json_extract(p, '$.assists') AS BIGINT) AS assists,
           CAST(json_extract(p, '$.goldEarned') AS BIGINT) AS gold,
           CAST(json_extract(p, '$.totalDamageDealtToChampions') AS BIGINT) AS damage,
           json_extract_string(p, '$.teamPosition') AS team_position
    FROM parts
), frames AS (
    SELECT cohort, match_id, body,
           unnest(range(CAST(coalesce(json_array_length(body, '$.info.frames'), 0) AS BIGINT))) AS frame
    FROM timeline_cur
), frame_keys AS (
    SELECT cohort, match_id,
           unnest(coalesce(json_keys(body, '$.info.frames[' || frame || '].participantFrames'), [])) AS k
    FROM frames
), broken AS (
    SELECT cohort, match_id FROM people GROUP BY cohort, match_id, team_id HAVING count(*) > 5
    UNION
    SELECT cohort, match_id FROM people WHERE team_id IS NULL OR team_id NOT IN (100, 200)
    UNION
    SELECT f.cohort, f.match_id FROM frame_keys f
    WHERE NOT EXISTS (SELECT 1 FROM people q WHERE q.cohort = f.cohort AND q.match_id = f.match_id
                      AND CAST(q.participant_id AS VARCHAR) = f.k)
    UNION
    SELECT cohort, match_id FROM timeline_cur WHERE coalesce(json_array_length(body, '$.info.frames'), 0) = 0
), kept AS (
    SELECT p.* FROM people p
    JOIN timeline_cur t USING (cohort, match_id)
    WHERE NOT EXISTS (SELECT 1 FROM broken b WHERE b.cohort = p.cohort AND b.match_id = p.match_id)
), laned AS (
    SELECT *, (['TOP', 'JUNGLE', 'MID', 'ADC', 'SUPPORT'])[
               row_number() OVER (PARTITION BY cohort, match_id, team_id ORDER BY pos)] AS lane
    FROM kept
)
SELECT a.cohort, a.match_id, a.participant_id, a.player_puuid, a.team_id,
       CASE WHEN a.won THEN 1 ELSE 0 END AS win, a.lane, a.champion,
       b.champion AS enemy_lane_champion,
       a.kills, a.deaths, a.assists, a.gold, a.damage,
       CASE WHEN a.team_position <> '' THEN a.team_position END AS role,
       a.game_duration
FROM laned a
LEFT JOIN laned b ON a.cohort = b.cohort AND a.match_id = b.match_id AND a.lane = b.lane
                 AND a.team_id <> b.team_id
"""

# Reference SQL (DuckDB) stating what player_rows returns.
PLAYER_ROWS_SQL = f"""
SELECT cohort, match_id, game_duration, player_puuid, participant_id, team_id, win, lane, champion,
       enemy_lane_champion
FROM ({_PLAYER_ROWS_BASE_SQL})
"""

# Reference SQL (DuckDB) stating what player_stat_rows returns.
PLAYER_STAT_ROWS_SQL = f"""
SELECT cohort, match_id, participant_id, player_puuid, team_id, win, lane, champion, enemy_lane_champion,
       kills, deaths, assists, gold, damage, role
FROM ({_PLAYER_ROWS_BASE_SQL})
"""

# Reference SQL (DuckDB) stating what minute_timeline returns.  Each body is
# split into frame and event lists once; gold and kills come from the frame a
# minute maps to, objectives from every classified event up to the minute's end.
MINUTE_TIMELINE_SQL = """
WITH match_cur AS (
    SELECT cohort, match_id, body FROM match_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), timeline_cur AS (
    SELECT cohort, match_id, body FROM timeline_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), both_docs AS (
    SELECT m.cohort, m.match_id,
           CAST(json_extract(m.body, '$.info.gameDuration') AS BIGINT) AS game_duration,
           coalesce(json_extract(m.body, '$.info.participants[*]'), []) AS parts,
           coalesce(json_extract(t.body, '$.info.frames[*]'), []) AS frames,
           CASE WHEN NOT json_exists(t.body, '$.info.frameInterval') THEN 60000
                ELSE TRY_CAST(json_extract(t.body, '$.info.frameInterval') AS BIGINT) END AS frame_interval
    FROM match_cur m JOIN timeline_cur t USING (cohort, match_id)
), people AS (
    SELECT cohort, match_id, CAST(json_extract(p, '$.participantId') AS INTEGER) AS participant_id,
           CAST(json_extract(p, '$.teamId') AS INTEGER) AS team_id
    FROM (SELECT cohort, match_id, unnest(parts) AS p FROM both_docs)
), framed AS (
    SELECT cohort, match_id, unnest(frames) AS f, unnest(range(CAST(len(frames) AS BIGINT))) AS frame
    FROM both_docs
), frame_entries AS (
    SELECT cohort, match_id, frame, k,
           CAST(json_extract(f, '$.participantFrames."' || k || '".totalGold') AS BIGINT) AS gold
    FROM (SELECT cohort, match_id, frame, f,
                 unnest(coalesce(json_keys(f, '$.participantFrames'), [])) AS k FROM framed)
), broken AS (
    SELECT cohort, match_id FROM people GROUP BY cohort, match_id, team_id HAVING count(*) > 5
    UNION
    SELECT cohort, match_id FROM people WHERE team_id IS NULL OR team_id NOT IN (100, 200)
    UNION
    SELECT e.cohort, e.match_id FROM frame_entries e
    WHERE NOT EXISTS (SELECT 1 FROM people q WHERE q.cohort = e.cohort AND q.match_id = e.match_id
                      AND CAST(q.participant_id AS VARCHAR) = e.k)
    UNION
    SELECT cohort, match_id FROM both_docs WHERE len(frames) = 0 OR NOT coalesce(frame_interval > 0, false)
), kept AS (
    SELECT *, CAST(floor(game_duration / 60) AS INTEGER) AS max_minute, len(frames) AS n_frames
    FROM both_docs b
    WHERE NOT EXISTS (SELECT 1 FROM broken x WHERE x.cohort = b.cohort AND x.match_id = b.match_id)
), events AS (
    SELECT cohort, match_id, frame, e,
           json_extract_string(e, '$.type') AS type,
           coalesce(CAST(json_extract(e, '$.timestamp') AS BIGINT), 0) AS ts
    FROM (SELECT x.cohort, x.match_id, x.frame, unnest(coalesce(json_extract(x.f, '$.events[*]'), [])) AS e
          FROM framed x JOIN kept k USING (cohort, match_id))
), fields AS (
    SELECT cohort, match_id, frame, type, ts,
           CAST(json_extract(e, '$.killerId') AS INTEGER) AS killer_id,
           CAST(json_extract(e, '$.killerTeamId') AS INTEGER) AS killer_team,
           CAST(json_extract(e, '$.teamId') AS INTEGER) AS team_id,
           json_extract_string(e, '$.monsterType') AS monster_type,
           json_extract_string(e, '$.monsterSubType') AS monster_sub_type,
           json_extract_string(e, '$.killType') AS kill_type,
           json_extract_string(e, '$.predefinedTargetId') AS target_id,
           json_extract_string(e, '$.buildingType') AS building_type,
           json_extract_string(e, '$.towerType') AS tower_type
    FROM events
), classified AS (
    SELECT cohort, match_id, ts,
           CASE WHEN type = 'ELITE_MONSTER_KILL' THEN
                    CASE WHEN monster_sub_type = 'ELDER_DRAGON' THEN 'elder'
                         WHEN monster_type = 'DRAGON' THEN 'dragon'
                         WHEN monster_type = 'RIFTHERALD' THEN 'herald'
                         WHEN monster_type = 'BARON_NASHOR' THEN 'baron'
                         WHEN monster_type = 'ATAKHAN' THEN 'atakhan'
                         WHEN monster_type = 'HORDE' THEN 'grub' END
                WHEN type = 'KILL_PREDEFINED_TARGET' THEN
                    CASE WHEN coalesce(nullif(kill_type, ''), target_id) IN ('VOID_GRUB', 'VOID_LARVA') THEN 'grub' END
                WHEN type = 'BUILDING_KILL' THEN
                    CASE WHEN building_type = 'TOWER_BUILDING' AND tower_type = 'OUTER_TURRET' THEN 'outerTower'
                         WHEN building_type = 'TOWER_BUILDING' AND tower_type = 'INNER_TURRET' THEN 'innerTower'
                         WHEN building_type = 'TOWER_BUILDING' AND tower_type = 'BASE_TURRET' THEN 'baseTower'
                         WHEN building_type = 'TOWER_BUILDING' AND tower_type = 'NEXUS_TURRET' THEN 'nexusTower'
                         WHEN building_type = 'INHIBITOR_BUILDING' THEN 'inhibitor' END
           END AS objective,
           CASE WHEN type = 'ELITE_MONSTER_KILL' THEN CASE WHEN killer_team = 100 THEN 100 ELSE 200 END
                WHEN type = 'KILL_PREDEFINED_TARGET' THEN
                    CASE WHEN (CASE WHEN killer_team IS NULL OR killer_team = 0 THEN team_id ELSE killer_team END) = 100
                         THEN 100 ELSE 200 END
                ELSE CASE WHEN team_id = 100 THEN 100 ELSE 200 END
           END AS team
    FROM fields
), frame_totals AS (
    SELECT k.cohort, k.match_id, x.frame,
           coalesce((SELECT sum(coalesce(g.gold, 0)) FROM frame_entries g JOIN people p
                     ON p.cohort = g.cohort AND p.match_id = g.match_id AND CAST(p.participant_id AS VARCHAR) = g.k
                     WHERE g.cohort = k.cohort AND g.match_id = k.match_id AND g.frame = x.frame
                       AND p.team_id = 100), 0) AS gold100,
           coalesce((SELECT sum(coalesce(g.gold, 0)) FROM frame_entries g
                     WHERE g.cohort = k.cohort AND g.match_id = k.match_id AND g.frame = x.frame
                       AND NOT EXISTS (SELECT 1 FROM people p WHERE p.cohort = g.cohort AND p.match_id = g.match_id
                                       AND CAST(p.participant_id AS VARCHAR) = g.k AND p.team_id = 100)), 0)
               AS gold200,
           (SELECT count(*) FROM fields e JOIN people p
                ON p.cohort = e.cohort AND p.match_id = e.match_id AND p.participant_id = e.killer_id
            WHERE e.cohort = k.cohort AND e.match_id = k.match_id AND e.frame = x.frame
              AND e.type = 'CHAMPION_KILL' AND p.team_id = 100) AS kill100,
           (SELECT count(*) FROM fields e JOIN people p
                ON p.cohort = e.cohort AND p.match_id = e.match_id AND p.participant_id = e.killer_id
            WHERE e.cohort = k.cohort AND e.match_id = k.match_id AND e.frame = x.frame
              AND e.type = 'CHAMPION_KILL' AND p.team_id = 200) AS kill200
    FROM kept k JOIN framed x USING (cohort, match_id)
), minutes AS (
    SELECT cohort, match_id, game_duration, max_minute, frame_interval, n_frames,
           unnest(range(CAST(greatest(max_minute + 1, 0) AS BIGINT))) AS minute
    FROM kept
), rows AS (
    SELECT m.cohort, m.match_id, m.game_duration, m.max_minute, CAST(m.minute AS INTEGER) AS minute,
           CAST(ft.gold100 AS BIGINT) AS gold100, CAST(ft.gold200 AS BIGINT) AS gold200,
           CAST(ft.kill100 AS BIGINT) AS kill100, CAST(ft.kill200 AS BIGINT) AS kill200,
           o.*
    FROM minutes m
    JOIN frame_totals ft ON ft.cohort = m.cohort AND ft.match_id = m.match_id
        AND ft.frame = least(CAST(floor(m.minute * 60000 / m.frame_interval) AS BIGINT), m.n_frames - 1)
    CROSS JOIN LATERAL (
        SELECT
            count(*) FILTER (WHERE objective = 'dragon' AND team = 100) AS dragon100,
            count(*) FILTER (WHERE objective = 'dragon' AND team = 200) AS dragon200,
            count(*) FILTER (WHERE objective = 'elder' AND team = 100) AS elder100,
            count(*) FILTER (WHERE objective = 'elder' AND team = 200) AS elder200,
            count(*) FILTER (WHERE objective = 'herald' AND team = 100) AS herald100,
            count(*) FILTER (WHERE objective = 'herald' AND team = 200) AS herald200,
            count(*) FILTER (WHERE objective = 'baron' AND team = 100) AS baron100,
            count(*) FILTER (WHERE objective = 'baron' AND team = 200) AS baron200,
            count(*) FILTER (WHERE objective = 'atakhan' AND team = 100) AS atakhan100,
            count(*) FILTER (WHERE objective = 'atakhan' AND team = 200) AS atakhan200,
            count(*) FILTER (WHERE objective = 'grub' AND team = 100) AS grub100,
            count(*) FILTER (WHERE objective = 'grub' AND team = 200) AS grub200,
            count(*) FILTER (WHERE objective = 'outerTower' AND team = 100) AS outerTower100,
            count(*) FILTER (WHERE objective = 'outerTower' AND team = 200) AS outerTower200,
            count(*) FILTER (WHERE objective = 'innerTower' AND team = 100) AS innerTower100,
            count(*) FILTER (WHERE objective = 'innerTower' AND team = 200) AS innerTower200,
            count(*) FILTER (WHERE objective = 'baseTower' AND team = 100) AS baseTower100,
            count(*) FILTER (WHERE objective = 'baseTower' AND team = 200) AS baseTower200,
            count(*) FILTER (WHERE objective = 'nexusTower' AND team = 100) AS nexusTower100,
            count(*) FILTER (WHERE objective = 'nexusTower' AND team = 200) AS nexusTower200,
            count(*) FILTER (WHERE objective = 'inhibitor' AND team = 100) AS inhibitor100,
            count(*) FILTER (WHERE objective = 'inhibitor' AND team = 200) AS inhibitor200
        FROM classified c
        WHERE c.cohort = m.cohort AND c.match_id = m.match_id AND c.objective IS NOT NULL
          AND c.ts <= m.minute * 60000
    ) o
), totals AS (
    SELECT *,
           sum(kill100) OVER (PARTITION BY cohort, match_id ORDER BY minute
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS totalKill100,
           sum(kill200) OVER (PARTITION BY cohort, match_id ORDER BY minute
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS totalKill200
    FROM rows
)
SELECT cohort, match_id, game_duration, max_minute, minute,
       gold100, gold200, gold100 - gold200 AS goldDiff,
       kill100, kill200, kill100 - kill200 AS killDiff,
       CAST(totalKill100 AS BIGINT) AS totalKill100, CAST(totalKill200 AS BIGINT) AS totalKill200,
       CAST(totalKill100 - totalKill200 AS BIGINT) AS totalKillDiff,
       dragon100, dragon200, dragon100 - dragon200 AS dragonDiff,
       elder100, elder200, elder100 - elder200 AS elderDiff,
       herald100, herald200, herald100 - herald200 AS heraldDiff,
       baron100, baron200, baron100 - baron200 AS baronDiff,
       atakhan100, atakhan200, atakhan100 - atakhan200 AS atakhanDiff,
       grub100, grub200, grub100 - grub200 AS grubDiff,
       outerTower100, outerTower200, outerTower100 - outerTower200 AS outerTowerDiff,
       innerTower100, innerTower200, innerTower100 - innerTower200 AS innerTowerDiff,
       baseTower100, baseTower200, baseTower100 - baseTower200 AS baseTowerDiff,
       nexusTower100, nexusTower200, nexusTower100 - nexusTower200 AS nexusTowerDiff,
       inhibitor100, inhibitor200, inhibitor100 - inhibitor200 AS inhibitorDiff
FROM totals
"""

# Reference SQL (DuckDB) stating what total_kills returns.
TOTAL_KILLS_SQL = f"""
SELECT cohort, match_id, minute, kill100, kill200, totalKill100, totalKill200, totalKillDiff
FROM ({MINUTE_TIMELINE_SQL})
"""

# Reference SQL (DuckDB) stating what timeline_events returns: every event of
# every current timeline, whatever its frame interval.
TIMELINE_EVENTS_SQL = """
WITH timeline_cur AS (
    SELECT cohort, match_id, body FROM timeline_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), frame_lists AS (
    SELECT cohort, match_id, coalesce(json_extract(body, '$.info.frames[*]'), []) AS frames FROM timeline_cur
), framed AS (
    SELECT cohort, match_id, unnest(frames) AS f, unnest(range(CAST(len(frames) AS BIGINT))) AS frame
    FROM frame_lists
), event_lists AS (
    SELECT cohort, match_id, frame, coalesce(json_extract(f, '$.events[*]'), []) AS ev FROM framed
), events AS (
    SELECT cohort, match_id, frame, unnest(ev) AS e, unnest(range(CAST(len(ev) AS BIGINT))) AS seq
    FROM event_lists
)
SELECT cohort, match_id, CAST(frame AS INTEGER) AS frame, CAST(seq AS INTEGER) AS seq,
       json_extract_string(e, '$.type') AS type,
       coalesce(CAST(json_extract(e, '$.timestamp') AS BIGINT), 0) AS timestamp,
       CAST(json_extract(e, '$.killerId') AS INTEGER) AS killer_id,
       CAST(json_extract(e, '$.killerTeamId') AS INTEGER) AS killer_team_id,
       CAST(json_extract(e, '$.teamId') AS INTEGER) AS team_id,
       json_extract_string(e, '$.monsterType') AS monster_type,
       json_extract_string(e, '$.monsterSubType') AS monster_sub_type,
       json_extract_string(e, '$.killType') AS kill_type,
       json_extract_string(e, '$.predefinedTargetId') AS predefined_target_id,
       json_extract_string(e, '$.buildingType') AS building_type,
       json_extract_string(e, '$.towerType') AS tower_type
FROM events
"""

# Reference SQL (DuckDB) stating what objective_events returns.
OBJECTIVE_EVENTS_SQL = f"""
WITH classified AS (
    SELECT cohort, match_id, frame, seq, timestamp,
           CASE WHEN type = 'ELITE_MONSTER_KILL' THEN
                    CASE WHEN monster_sub_type = 'ELDER_DRAGON' THEN 'elder'
                         WHEN monster_type = 'DRAGON' THEN 'dragon'
                         WHEN monster_type = 'RIFTHERALD' THEN 'herald'
                         WHEN monster_type = 'BARON_NASHOR' THEN 'baron'
                         WHEN monster_type = 'ATAKHAN' THEN 'atakhan'
                         WHEN monster_type = 'HORDE' THEN 'grub' END
                WHEN type = 'KILL_PREDEFINED_TARGET' THEN
                    CASE WHEN coalesce(nullif(kill_type, ''), predefined_target_id) IN ('VOID_GRUB', 'VOID_LARVA')
                         THEN 'grub' END
                WHEN type = 'BUILDING_KILL' THEN
                    CASE WHEN building_type = 'TOWER_BUILDING' AND tower_type = 'OUTER_TURRET' THEN 'outerTower'
                         WHEN building_type = 'TOWER_BUILDING' AND tower_type = 'INNER_TURRET' THEN 'innerTower'
                         WHEN building_type = 'TOWER_BUILDING' AND tower_type = 'BASE_TURRET' THEN 'baseTower'
                         WHEN building_type = 'TOWER_BUILDING' AND tower_type = 'NEXUS_TURRET' THEN 'nexusTower'
                         WHEN building_type = 'INHIBITOR_BUILDING' THEN 'inhibitor' END
           END AS objective,
           CASE WHEN type = 'ELITE_MONSTER_KILL' THEN CASE WHEN killer_team_id = 100 THEN 100 ELSE 200 END
                WHEN type = 'KILL_PREDEFINED_TARGET' THEN
                    CASE WHEN (CASE WHEN killer_team_id IS NULL OR killer_team_id = 0 THEN team_id
                                    ELSE killer_team_id END) = 100 THEN 100 ELSE 200 END
                ELSE CASE WHEN team_id = 100 THEN 100 ELSE 200 END
           END AS team
    FROM ({TIMELINE_EVENTS_SQL})
)
SELECT cohort, match_id, frame, seq, timestamp, objective, team FROM classified WHERE objective IS NOT NULL
"""

# Matches whose minute rows can be extracted: paired, breaking no rule.
EXTRACTABLE_MATCHES_SQL = f"""
SELECT cohort, match_id FROM ({documents_plans.PAIRED_MATCHES_SQL}) WHERE paired
EXCEPT
SELECT cohort, match_id FROM ({documents_plans.REJECTED_MATCHES_SQL})
"""

# Reference SQL (DuckDB) stating what attributed_kills returns; a killer id
# shared by two entries takes the first in list order.
ATTRIBUTED_KILLS_SQL = f"""
WITH match_cur AS (
    SELECT cohort, match_id, body FROM match_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), part_lists AS (
    SELECT cohort, match_id, coalesce(json_extract(body, '$.info.participants[*]'), []) AS parts FROM match_cur
), people AS (
    SELECT cohort, match_id, unnest(range(CAST(len(parts) AS BIGINT))) AS pos, unnest(parts) AS p FROM part_lists
), ids AS (
    SELECT cohort, match_id, pos, CAST(json_extract(p, '$.participantId') AS INTEGER) AS participant_id,
           CAST(json_extract(p, '$.teamId') AS INTEGER) AS team_id
    FROM people
), kills AS (
    SELECT e.* FROM ({TIMELINE_EVENTS_SQL}) e
    JOIN ({EXTRACTABLE_MATCHES_SQL}) k USING (cohort, match_id)
    WHERE e.type = 'CHAMPION_KILL'
)
SELECT k.cohort, k.match_id, k.frame, k.seq, k.timestamp, k.killer_id, arg_min(i.team_id, i.pos) AS team
FROM kills k JOIN ids i ON i.cohort = k.cohort AND i.match_id = k.match_id AND i.participant_id = k.killer_id
GROUP BY k.cohort, k.match_id, k.frame, k.seq, k.timestamp, k.killer_id
HAVING arg_min(i.team_id, i.pos) IS NOT NULL
"""

# Reference SQL (DuckDB) stating what minute_frame_map returns.
MINUTE_FRAME_MAP_SQL = f"""
WITH match_cur AS (
    SELECT cohort, match_id, body FROM match_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), timeline_cur AS (
    SELECT cohort, match_id, body FROM timeline_docs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY cohort, match_id ORDER BY fetched_at DESC, body ASC) = 1
), kept AS (
    SELECT k.cohort, k.match_id,
           CAST(floor(CAST(json_extract(m.body, '$.info.gameDuration') AS BIGINT) / 60) AS INTEGER) AS max_minute,
           CASE WHEN NOT json_exists(t.body, '$.info.frameInterval') THEN 60000
                ELSE TRY_CAST(json_extract(t.body, '$.info.frameInterval') AS BIGINT) END AS frame_interval,
           json_array_length(t.body, '$.info.frames') AS n_frames
    FROM ({EXTRACTABLE_MATCHES_SQL}) k
    JOIN match_cur m USING (cohort, match_id) JOIN timeline_cur t USING (cohort, match_id)
), minutes AS (
    SELECT *, unnest(range(CAST(greatest(max_minute + 1, 0) AS BIGINT))) AS minute FROM kept
)
SELECT cohort, match_id, max_minute, CAST(minute AS INTEGER) AS minute, frame_interval,
       CAST(least(floor(minute * 60000 / frame_interval), n_frames - 1) AS INTEGER) AS frame
FROM minutes
"""

# Reference SQL (DuckDB) stating what cumulative_objectives returns.
CUMULATIVE_OBJECTIVES_SQL = f"WITH m AS MATERIALIZED ({MINUTE_TIMELINE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT cohort, match_id, minute, '{o}' AS objective, {o}100 AS team100, {o}200 AS team200 FROM m"
    for o in timeline.OBJECTIVES)
