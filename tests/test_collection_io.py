import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from docs import T0, docs_df, frame, match_doc, timeline_doc
from riftlens.operators import crawl, reshape, sampling, timeline
from riftlens.plans import inputs
from riftlens.plans import timeline as timeline_plans
from riftlens.sources import files, ladder
from riftlens.sources.tables import read_table

PAGE_SCHEMA = "tier string, division string, queue string, page int, fetched_at timestamp, status int, body string"


def _entry(puuid, lp=10):
    # Made-up ladder entries for the test.
    e = {"leagueId": "x", "leaguePoints": lp, "wins": 1, "losses": 1}
    if puuid is not None:
        e["puuid"] = puuid
    return e


def test_ladder_entries_both_shapes_and_latest_good_fetch(spark):
    from datetime import timedelta
    pages = [
        ("GOLD", "II", "RANKED_SOLO_5x5", 1, T0, 429, None),
        ("GOLD", "II", "RANKED_SOLO_5x5", 1, T0 + timedelta(seconds=1), 200,
         json.dumps([_entry("a"), _entry(None), _entry("b", 5)])),
        ("GOLD", "II", "RANKED_SOLO_5x5", 1, T0 - timedelta(days=1), 200, json.dumps([_entry("old")])),
        ("GOLD", "II", "RANKED_SOLO_5x5", 2, T0, 200, json.dumps([_entry("b")])),
        ("GOLD", "II", "RANKED_SOLO_5x5", 3, T0, 200, "[]"),
        ("MASTER", None, "RANKED_SOLO_5x5", 1, T0, 200, json.dumps({"tier": "MASTER", "entries": [_entry("m")]})),
    ]
    out = sorted(tuple(r) for r in ladder.ladder_entries(spark.createDataFrame(pages, PAGE_SCHEMA)).collect())
    assert out == [("GOLD_II", 1, 0, "a", 10), ("GOLD_II", 1, 2, "b", 5), ("GOLD_II", 2, 0, "b", 10),
                   ("MASTER", 1, 0, "m", 10)]


def test_sampling_is_repeatable_and_respects_pages_and_quotas(spark):
    rows = [("GOLD_I" if d == 0 else f"GOLD_{['I', 'II', 'III', 'IV'][d]}", p, i, f"p{d}-{p}-{i}", 0)
            for d in range(4) for p in (1, 2) for i in range(6)]
    rows += [("MASTER", 1, i, f"m{i}", 0) for i in range(12)] + [("GOLD_I", 2, 99, "p0-1-0", 0)]
    entries = spark.createDataFrame(rows, "cohort string, page int, entry_pos int, puuid string, league_points int")
    s1 = sampling.sample_players(entries, n=8, seed=5)
    s2 = sampling.sample_players(entries.repartition(5), n=8, seed=5)
    assert sorted(s1.collect()) == sorted(s2.collect())
    gold1 = [r for r in s1.collect() if r.cohort == "GOLD_I"]
    assert len(gold1) == 8 and sum(r.first_page == 1 for r in gold1) == 6
    assert [r.first_page for r in s1.collect() if r.puuid == "p0-1-0"] == [1]
    quotas = {r.cohort: r.quota for r in sampling.sample_with_quotas(entries, n=10).collect()}
    assert quotas == {"GOLD_I": 3, "GOLD_II": 3, "GOLD_III": 2, "GOLD_IV": 2, "MASTER": 10}
    counts = sampling.sample_with_quotas(entries, n=10).groupBy("cohort").count().collect()
    assert {r.cohort: r["count"] for r in counts} == quotas


def test_recent_ranked_matches_and_distinct(spark, sf_small):
    history = read_table(spark, sf_small, "match_history")
    recent = sampling.recent_ranked_matches(history, n=3)
    assert recent.groupBy("cohort", "puuid").count().where("count > 3").count() == 0
    pdf = history.toPandas().drop_duplicates()
    pdf = pdf[(pdf.queue_id == 420) & (pdf.game_type == "ranked")]
    want = pdf.sort_values(["position", "match_id"]).groupby(["cohort", "puuid"]).head(3)
    assert recent.count() == len(want)
    found = sampling.distinct_cohort_matches(recent)
    assert found.count() == found.select("cohort", "match_id").distinct().count()


def test_player_list_roundtrip(spark):
    players = spark.createDataFrame([("GOLD_I", "a"), ("GOLD_I", "b"), ("MASTER", "c")], "cohort string, puuid string")
    folder = tempfile.mkdtemp(prefix="lists-")
    files.write_player_lists(players, folder)
    assert sorted(files.read_player_lists(spark, folder).collect()) == sorted(players.collect())
    lines = open([os.path.join(folder, "cohort=MASTER", f) for f in os.listdir(f"{folder}/cohort=MASTER")
                  if f.startswith("part")][0]).read().splitlines()
    assert lines == ["c"]


def test_report_roundtrip_reads_bom_files(spark):
    report = spark.createDataFrame([("goldDiff", -500, 0.25, 60, 0.4), ("dragonDiff", 1, 0.75, 51, None)],
                                   "metric string, bin bigint, win_rate double, num_samples bigint, std_win double")
    folder = tempfile.mkdtemp(prefix="report-")
    files.write_report(report, folder, by="metric")
    schema = "metric string, bin bigint, win_rate double, num_samples bigint, std_win double"
    back = files.read_report(spark, folder, schema).select(*report.columns)
    assert sorted(back.collect()) == sorted(report.collect())
    bom = tempfile.mkdtemp(prefix="bom-")
    with open(f"{bom}/r.csv", "w", encoding="utf-8-sig") as fh:
        fh.write("metric,bin,win_rate,num_samples,std_win\ngoldDiff,0,0.5,70,0.5\n")
    row = files.read_report(spark, bom, schema).collect()[0]
    assert tuple(row) == ("goldDiff", 0, 0.5, 70, 0.5)


def test_cohort_csv_reader_binds_by_name_and_exact_cohort(spark):
    folder = tempfile.mkdtemp(prefix="cohort-csv-")
    with open(f"{folder}/MASTER_timeline.csv", "w") as fh:
        fh.write("matchId,gameDuration,gold100_0\nA,600,2500\n")
    with open(f"{folder}/GRANDMASTER_timeline.csv", "w") as fh:
        fh.write("gold100_0,gold100_1,matchId\n2400,2600,B\n2400,2600,B\n")
    with open(f"{folder}/notes.csv", "w") as fh:
        fh.write("matchId\nZ\n")
    df = files.read_cohort_csv(spark, folder, kind="timeline")
    rows = sorted((r.cohort, r.matchId, r.gameDuration, r.gold100_0, r.gold100_1) for r in df.collect())
    assert rows == [("GRANDMASTER", "B", None, "2400", "2600"), ("GRANDMASTER", "B", None, "2400", "2600"),
                    ("MASTER", "A", "600", "2500", None)]
    assert files.read_cohort_csv(spark, folder, kind="timeline", cohorts=["CHALLENGER"]).count() == 0


def test_wide_roundtrip_is_identity_with_duplicates_and_doubles(spark, sf_small):
    minutes = timeline.minute_timeline(inputs.state(spark, sf_small))
    wide = reshape.wide_timeline(minutes)
    assert wide.columns[:4] == ["cohort", "matchId", "gameDuration", "maxMinute"]
    assert wide.columns[4:10] == ["gold100_0", "gold200_0", "goldDiff_0", "kill100_0", "totalKill100_0", "kill200_0"]
    doubled = wide.select([F.col(f"`{c}`").cast("double").alias(c) if c not in ("cohort", "matchId") else F.col(c)
                           for c in wide.columns])
    back = reshape.wide_to_long(doubled.unionByName(doubled.limit(3)))
    cols = timeline.MINUTE_COLUMNS
    assert sorted(back.select(*cols).collect()) == sorted(minutes.select(*cols).collect())


def test_wide_to_long_unfolds_minutes_and_keeps_odd_rows(spark):
    wide = spark.createDataFrame(
        [("IRON", "m", None, 1, 5.0, None, None, "x"), ("IRON", "m", 90, 1, 6.0, None, 7.0, "x"), (None, "m", 60, 1, None, 8.0, 9.0, "x"),
         ("GOLD", None, 60, 1, None, 8.0, None, "x"), ("GOLD", "no values", 60, 1, None, None, None, "x")],
        "cohort string, matchId string, gameDuration bigint, maxMinute int, gold100_0 double, gold100_1 double, gold100_01 double, note_1 string")
    long = reshape.wide_to_long(wide)
    found = [(r.cohort, r.match_id, r.game_duration, r.minute, r.gold100, r.kill100) for r in long.collect()]
    assert sorted(found, key=str) == sorted([("IRON", "m", 90, 0, 5, None), ("IRON", "m", 90, 1, 7, None), (None, "m", 60, 1, 9, None),
                                             ("GOLD", None, 60, 1, 8, None)], key=str)
    # Rows are unfolded by minute: no text or map of single cells in between.
    assert not re.search("json|map<", long._jdf.queryExecution().optimizedPlan().toString())
    assert reshape.wide_to_long(wide.select("cohort", "matchId", "gameDuration", "maxMinute")).count() == 0
    text = wide.select("cohort", "matchId", F.col("gold100_0").cast("string"))
    assert sorted(r.gold100 for r in reshape.wide_to_long(text).collect()) == [5]


def test_wide_query_reads_the_stored_minutes_once(spark, monkeypatch):
    # Made-up documents: matches of 2 and 4 minutes, and one of 9 minutes whose timeline can't be used.
    rows = [("IRON", "short", 130, "60000"), ("GOLD", "long", 250, "60000"), ("GOLD", "rejected", 550, None)]
    given, build = [], reshape.wide_timeline
    monkeypatch.setattr(reshape, "wide_timeline", lambda minutes, max_minute=None: given.append(max_minute) or build(minutes, max_minute))
    for kept in (rows, rows[2:]):
        tables = tempfile.mkdtemp(prefix="wide-")
        docs_df(spark, [(c, m, match_doc(m, s)) for c, m, s, _ in kept]).write.parquet(f"{tables}/match_docs.parquet")
        docs_df(spark, [(c, m, timeline_doc(m, [frame(0)], i)) for c, m, _, i in kept]).write.parquet(f"{tables}/timeline_docs.parquet")
        wide = timeline_plans.wide_timeline(spark, tables)
        last = given[-1]
        assert wide.columns == reshape.wide_columns(-1 if last is None else last)
        assert sorted((r.matchId, r.maxMinute) for r in wide.collect()) == ([("long", 4), ("short", 2)] if kept is rows else [])
    assert given == [4, None]  # the last minute is known from writing the minutes; without any there is nothing to read


def test_crawl_reports(spark, sf_small):
    md = read_table(spark, sf_small, "match_docs")
    overlap = crawl.cohort_overlap(md).collect()
    pdf = md.toPandas()
    pdf = pdf[pdf.body.notna()][["match_id", "cohort"]].drop_duplicates()
    multi = pdf.groupby("match_id").cohort.apply(sorted)
    multi = multi[multi.map(len) >= 2]
    assert {r.match_id: r.cohorts for r in overlap} == multi.to_dict()
    hist = read_table(spark, sf_small, "match_history")
    approx = {r.cohort: (r.players, r.matches) for r in crawl.approx_distinct_players(hist).collect()}
    hp = hist.toPandas()
    for cohort, g in hp.groupby("cohort"):
        assert abs(approx[cohort][0] - g.puuid.nunique()) <= 0.05 * g.puuid.nunique()
        assert abs(approx[cohort][1] - g.match_id.nunique()) <= 0.05 * g.match_id.nunique()


def test_validate_documents_flags_each_stored_row(spark):
    from docs import docs_df, match_doc

    # Made-up rows for the test: a repeated current copy, an older copy, a
    # copy fetched at the same time with a larger body, a body that is not a
    # JSON object, a body naming another match and a failed fetch.
    from riftlens.sources import documents

    good = match_doc("M1", 600)
    bigger = match_doc("M1", 6000)
    rows = [("GOLD_I", "M1", good, 10), ("GOLD_I", "M1", good, 10), ("GOLD_I", "M1", good, 0),
            ("GOLD_I", "M1", bigger, 10), ("GOLD_I", "M1", "[1, 2]", 20), ("GOLD_I", "M1", "{broken", 30),
            ("GOLD_I", "M2", match_doc("OTHER", 600), 0), ("GOLD_I", "M3", None, 0)]
    df = docs_df(spark, rows)
    got = sorted((r.kind, r.match_id, r.fetched_at.minute, r.issue)
                 for r in documents.validate_documents(df, df.limit(0)).collect())
    want = sorted([("match", "M1", 0, "superseded"), ("match", "M1", 10, "superseded"),
                   ("match", "M1", 20, "bad_json"), ("match", "M1", 30, "bad_json"),
                   ("match", "M2", 0, "id_mismatch"), ("match", "M3", 0, "null_body")])
    assert got == want


def test_sample_players_stores_one_list_per_cohort(spark, sf_small):
    import os

    from riftlens.plans import collection
    from riftlens.sources import files
    from riftlens.sources.tables import local_path, shared_dir

    before = set(os.listdir(local_path(shared_dir(spark)))) if os.path.isdir(local_path(shared_dir(spark))) else set()
    sample = collection.sample_players(spark, sf_small)
    made = [d for d in os.listdir(local_path(shared_dir(spark))) if d.startswith("player-lists-") and d not in before]
    assert len(made) == 1
    stored = files.read_player_lists(spark, f"{shared_dir(spark)}/{made[0]}")
    assert sorted(map(tuple, stored.select("cohort", "puuid").collect())) == \
        sorted(map(tuple, sample.select("cohort", "puuid").collect()))


def test_timebin_features_are_stored_and_reused(spark, sf_small):
    from riftlens.plans import model
    from riftlens.sources.tables import keyed_dir

    first = model.timebin_features(spark, sf_small)
    path = keyed_dir(spark, "features", sf_small, lo=10, hi=35, width=5, pad=False)
    assert first.inputFiles() and all(path in f for f in first.inputFiles())
    rows = sorted(map(tuple, first.collect()))
    again = model.timebin_features(spark, sf_small)
    assert again.inputFiles() == first.inputFiles()
    assert sorted(map(tuple, again.collect())) == rows
    assert keyed_dir(spark, "features", sf_small + "/", lo=10, hi=35, width=5, pad=False) == path
    assert keyed_dir(spark, "features", sf_small, lo=10, hi=30, width=5, pad=False) != path


def test_crawl_coverage_lists_cohorts_whose_fetches_all_failed(spark):
    from docs import docs_df, frame, match_doc, timeline_doc
    from riftlens.operators import crawl, matches

    # Made-up rows for the test: SILVER_I holds only a failed match fetch.
    m = docs_df(spark, [("GOLD_I", "M1", match_doc("M1", 600)), ("SILVER_I", "M2", None)])
    t = docs_df(spark, [("GOLD_I", "M1", timeline_doc("M1", [frame(0)]))])
    history = spark.createDataFrame(
        [("GOLD_I", "p1", 0, "M1", 420, "ranked")],
        "cohort string, puuid string, position int, match_id string, queue_id int, game_type string")
    got = {r.cohort: tuple(r)[1:] for r in crawl.crawl_coverage(history, m, t, matches.pairing_state(m, t)).collect()}
    assert got == {"GOLD_I": (1, 1, 1, 1, 1, 0), "SILVER_I": (0, 0, 0, 0, 0, 0)}


def test_collection_for_chosen_cohorts_leaves_and_returns_no_others(spark, sf_small):
    from riftlens.plans import collection

    out = tempfile.mkdtemp(prefix="collect-")
    everything = sorted(map(tuple, collection.run_collect_match_ids(spark, sf_small, out).collect()))
    history = read_table(spark, sf_small, "match_history")
    players = sampling.sample_players(collection.ladder_entries(spark, sf_small))
    want = sampling.distinct_cohort_matches(sampling.recent_ranked_matches(history, players))
    assert everything == sorted(map(tuple, want.collect())) and everything
    tier = everything[0][0].split("_")[0]
    code = {"GRANDMASTER": "GM"}.get(tier, tier[0])
    chosen = sorted(map(tuple, collection.run_collect_match_ids(spark, sf_small, out, selector=code).collect()))
    assert chosen == [r for r in everything if r[0].split("_")[0] == tier]
    stored = spark.read.option("header", True).csv(f"{out}/match_ids")
    assert stored.count() == len(everything)
