import datetime
import math

import duckdb
import pytest

from riftlens.plans import collection, documents, model, players, reports, timeline

TABLES = ["match_docs", "timeline_docs", "match_history", "ladder_pages"]
CASES = [
    ("match_outcomes", documents.match_outcomes, documents.MATCH_OUTCOMES_SQL),
    ("cohort_overlap", documents.cohort_overlap, documents.COHORT_OVERLAP_SQL),
    ("validate_documents", documents.validate_documents, documents.VALIDATE_DOCUMENTS_SQL),
    ("paired_matches", documents.paired_matches, documents.PAIRED_MATCHES_SQL),
    ("parse_match_docs", documents.parse_match_docs, documents.PARSE_MATCH_DOCS_SQL),
    ("parse_timeline_docs", documents.parse_timeline_docs, documents.PARSE_TIMELINE_DOCS_SQL),
    ("rejected_matches", documents.rejected_matches, documents.REJECTED_MATCHES_SQL),
    ("recent_ranked_matches", collection.recent_ranked_matches, collection.RECENT_RANKED_MATCHES_SQL),
    ("distinct_cohort_matches", collection.distinct_cohort_matches, collection.DISTINCT_COHORT_MATCHES_SQL),
    ("ladder_entries", collection.ladder_entries, collection.LADDER_ENTRIES_SQL),
    ("crawl_coverage", collection.crawl_coverage, collection.CRAWL_COVERAGE_SQL),
    ("player_rows", timeline.player_rows, timeline.PLAYER_ROWS_SQL),
    ("minute_timeline", timeline.minute_timeline, timeline.MINUTE_TIMELINE_SQL),
    ("checkpoint_rows", reports.checkpoint_rows, reports.CHECKPOINT_ROWS_SQL),
    ("last_checkpoint", reports.last_checkpoint, reports.LAST_CHECKPOINT_SQL),
    ("winrate_by_minute", reports.winrate_by_minute, reports.WINRATE_BY_MINUTE_SQL),
    ("winrate_by_tier_minute", reports.winrate_by_tier_minute, reports.WINRATE_BY_TIER_MINUTE_SQL),
    ("final_state_means", reports.final_state_means, reports.FINAL_STATE_MEANS_SQL),
    ("gold_lead_by_outcome", reports.gold_lead_by_outcome, reports.GOLD_LEAD_BY_OUTCOME_SQL),
    ("winrate_by_metric", reports.winrate_by_metric, reports.WINRATE_BY_METRIC_SQL),
    ("winrate_by_tier_metric", reports.winrate_by_tier_metric, reports.WINRATE_BY_TIER_METRIC_SQL),
    ("metric_rows", reports.metric_rows, reports.METRIC_ROWS_SQL),
    ("objective_lead_by_outcome", reports.objective_lead_by_outcome, reports.OBJECTIVE_LEAD_BY_OUTCOME_SQL),
    ("comeback_rate", reports.comeback_rate, reports.COMEBACK_RATE_SQL),
    ("first_objective_winrate", reports.first_objective_winrate, reports.FIRST_OBJECTIVE_WINRATE_SQL),
    ("objective_curves", reports.objective_curves, reports.OBJECTIVE_CURVES_SQL),
    ("total_kills", timeline.total_kills, timeline.TOTAL_KILLS_SQL),
    ("timeline_events", timeline.timeline_events, timeline.TIMELINE_EVENTS_SQL),
    ("objective_events", timeline.objective_events, timeline.OBJECTIVE_EVENTS_SQL),
    ("attributed_kills", timeline.attributed_kills, timeline.ATTRIBUTED_KILLS_SQL),
    ("minute_frame_map", timeline.minute_frame_map, timeline.MINUTE_FRAME_MAP_SQL),
    ("cumulative_objectives", timeline.cumulative_objectives, timeline.CUMULATIVE_OBJECTIVES_SQL),
    ("timebin_features", model.timebin_features, model.TIMEBIN_FEATURES_SQL),
    ("objective_score", model.objective_score, model.OBJECTIVE_SCORE_SQL),
    ("class_weights", model.class_weights, model.CLASS_WEIGHTS_SQL),
    ("feature_scaling", model.feature_scaling, model.FEATURE_SCALING_SQL),
    ("player_stat_rows", timeline.player_stat_rows, timeline.PLAYER_STAT_ROWS_SQL),
    ("champion_stats", players.champion_stats, players.CHAMPION_STATS_SQL),
    ("lane_stats", players.lane_stats, players.LANE_STATS_SQL),
    ("role_stats", players.role_stats, players.ROLE_STATS_SQL),
    ("champion_matchups", players.champion_matchups, players.CHAMPION_MATCHUPS_SQL),
]


MAY_BE_EMPTY = {"winrate_by_metric", "winrate_by_tier_metric"}


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, query, sql):
    tables = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    got_df = query(spark, tables)
    cols = got_df.columns
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in got_df.collect())
    rel = con.sql(sql)
    want = sorted(tuple(_norm(v) for v in row) for row in rel.select(*cols).fetchall())
    assert len(got) == len(want)
    assert got == want
    # Thresholded reports can be empty on the smallest tables; the rest never are.
    assert got or name in MAY_BE_EMPTY
