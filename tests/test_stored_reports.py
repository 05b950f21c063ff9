"""Reading documents once, and the report and collection jobs; rows are made up for the tests or come from the small tables."""

import itertools
import re

import brute
import pytest
from docs import docs_df, match_doc
from pyspark.sql import functions as F

from riftlens.operators import deciles
from riftlens.plans import collection, documents, inputs, model, players, reports, timeline
from riftlens.sources import documents as sources
from riftlens.sources import files
from riftlens.sources.versions import CohortTables


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("places", [1 << 27, 40_000, 3])
def test_smallest_body_wins_among_copies_of_one_time(spark, monkeypatch, places):
    monkeypatch.setattr(sources, "PLACES", places)
    stored = [("GOLD_I", f"M{i}", match_doc(f"M{i}", 600 + 7 * (i * j % 5)), 5) for i in range(40) for j in range(4)]
    stored += [("GOLD_I", f"M{i}", match_doc(f"M{i}", 1), 2) for i in range(40)] + [("GOLD_I", f"M{i}", bad, 9) for i in range(9) for bad in ("{", None)]
    stored += [("IRON_I", "M1", match_doc("M1", 900), 5), ("IRON_I", "M2", "[1]", 5)]
    docs = docs_df(spark, stored).repartition(4)
    want = {k: d["info"]["gameDuration"] for k, d in brute.current([tuple(r) for r in docs.collect()]).items()}
    got = sources.parse_match_docs(docs).collect()
    assert {(r.cohort, r.match_id): r.game_duration for r in got} == want and len(got) == len(want) == 41
    flagged = sources.validate_documents(docs, docs.limit(0)).groupBy("issue").count().collect()
    latest = {}
    for cohort, match, body, at in stored:
        if body and body[0] == "{" and len(body) > 1:
            latest[cohort, match] = min(latest.get((cohort, match), (0, "")), (-at, body))
    old = sum((-at, body) > latest[c, m] for c, m, body, at in stored if body and len(body) > 3)
    assert {r["issue"]: r["count"] for r in flagged} == {"superseded": old, "bad_json": 10, "null_body": 9}


def test_no_document_text_is_shuffled(spark, sf_small):
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    for df in (inputs.state(spark, sf_small), documents.validate_documents(spark, sf_small), timeline.timeline_events(spark, sf_small)):
        plan = df._jdf.queryExecution().explainString(mode)
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
        assert shuffled and not [x for x in shuffled if "body#" in x]


def test_csv_keeps_empty_text_and_null_apart(spark, tmp_path):
    texts = [None, "", " ", "\\N", "\\", "\\\\N", '"', 'a"b,\nc ', "N"]
    report = spark.createDataFrame([(i, t, None if i % 2 else 1.5, f"m{i % 2}") for i, t in enumerate(texts)], "i int, t string, x double, metric string")
    for by in (None, "metric"):
        files.write_report(report, f"{tmp_path}/{by}", by=by, order=[F.desc("i")])
        back = files.read_report(spark, f"{tmp_path}/{by}", report.schema)
        assert rows(back.select(*report.columns)) == rows(report)


def test_reports_are_written_in_reading_order(spark, sf_small):
    got = reports.ordered_reports(spark, sf_small).collect()
    by = {name: sorted(lines, key=lambda r: r.line) for name, lines in itertools.groupby(sorted(got, key=lambda r: r.report), lambda r: r.report)}
    champions = [(r.champion, r.games, r.winrate) for r in players.champion_stats(spark, sf_small).collect()]
    assert [(r.name, r.samples, pytest.approx(r.win_rate)) for r in by["champion_stats"]] == sorted(champions, key=lambda c: (-c[1], c[0].encode()))
    tiers = [(r.metric, r.tier, r.lead) for r in by["winrate_by_tier_metric"]]
    assert tiers and tiers == sorted(tiers) and all([r.line for r in lines] == list(range(1, len(lines) + 1)) for lines in by.values())
    assert [r.minute for r in by["winrate_by_minute"]] == sorted(r.minute for r in by["winrate_by_minute"])


def test_minute_lead_reports_equal_their_queries(spark, sf_small):
    got = {}
    for r in reports.minute_lead_reports(spark, sf_small).collect():
        got[r.metric, r.tier, r.lead, r.minute] = r.samples, r.win_rate
    want = {("goldDiff", r.tier, r.bin_low, r.minute): (r.samples, r.win_rate) for r in reports.gold_heatmap(spark, sf_small).collect()}
    want |= {("totalKillDiff", r.tier, r.bin, r.minute): (r.samples, r.win_rate) for r in reports.kill_heatmap(spark, sf_small).collect()}
    want |= {(r.metric, r.tier, r["diff"], r.minute): (r.samples, r.win_rate) for r in reports.objective_curves(spark, sf_small).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_collection_reaches_the_stored_tables(spark, sf_small, tmp_path):
    found = collection.run_collect_cohorts(spark, sf_small, str(tmp_path)).collect()
    listed = {(r.cohort, r.match_id) for r in found}
    assert len(listed) == len(found) > 0
    paired = {(r.cohort, r.match_id): (r.has_match, r.has_timeline) for r in documents.paired_matches(spark, sf_small).collect()}
    stored = {t: [r for r in df.collect() if (r.cohort, r.match_id) in listed] for t, df in (
        ("players", timeline.player_rows(spark, sf_small)), ("minutes", inputs.labelled_minutes(spark, sf_small)))}
    tables = CohortTables(spark, str(tmp_path))
    for name, want in stored.items():
        assert tables.read(name).count() == len(want) == sum(r[name] for r in found)
        counts = {k: sum(1 for _ in g) for k, g in itertools.groupby(sorted((r.cohort, r.match_id) for r in want))}
        assert all(r[name] == counts.get((r.cohort, r.match_id), 0) for r in found)
    assert all((r.has_match, r.has_timeline) == paired.get((r.cohort, r.match_id), (False, False)) for r in found)
    assert {(r.cohort, r.match_id) for r in tables.read("to_fetch").collect()} == {(r.cohort, r.match_id) for r in found if not (r.has_match and r.has_timeline)}
    before = {t: rows(tables.read(t)) for t in tables.snapshot()}
    assert {r.cohort for r in collection.run_collect_cohorts(spark, sf_small, str(tmp_path), "E IV").collect()} <= {"EMERALD_IV"}
    assert {t: rows(tables.read(t)) for t in tables.snapshot()} == before


def test_frame_totals_match_brute_force(spark, odd_dir):
    docs = {t: brute.current(brute.load(odd_dir, t)) for t in ("match_docs", "timeline_docs")}
    want = set()
    for key in set(docs["match_docs"]) & set(docs["timeline_docs"]):
        match, tl = (docs[t][key] for t in ("match_docs", "timeline_docs"))
        if not brute.reasons(match, tl):
            team = {p["participantId"]: p["teamId"] for p in match["info"]["participants"]}
            for i, f in enumerate(tl["info"]["frames"]):
                for t in (100, 200):
                    gold = sum(v.get("totalGold") or 0 for k, v in (f.get("participantFrames") or {}).items() if team[int(k)] == t)
                    kills = sum(e["type"] == "CHAMPION_KILL" and team.get(e.get("killerId")) == t for e in f.get("events") or [])
                    want.add((*key, i, t, gold, kills))
    got = timeline.frame_team_totals(spark, odd_dir).select("cohort", "match_id", "frame", "team", "gold", "kills").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_score_heatmap_averages_deciles(spark, sf_small):
    binned = deciles.score_deciles(model.objective_score(spark, sf_small), min_rows=20)
    frame = binned.toPandas()
    got = deciles.score_heatmap(binned).toPandas()
    decile = next(c for c in got.columns if c in frame and c not in ("tier", "time_bin", "win"))
    want = frame.groupby(["tier", decile, "time_bin"])["win"].agg(["mean", "size"])
    mean = next(c for c in got.columns if c not in ("tier", decile, "time_bin") and got[c].dtype == float)
    assert len(got) == len(want) > 0
    assert got.set_index(["tier", decile, "time_bin"])[mean].sort_index().tolist() == pytest.approx(want["mean"].sort_index().tolist())


def test_champions_by_tier_add_up(spark, sf_small):
    by_tier = players.champion_tier_stats(spark, sf_small).toPandas()
    whole = players.champion_stats(spark, sf_small).toPandas().set_index("champion")
    assert not by_tier.duplicated(["tier", "champion"]).any()
    assert by_tier.groupby("champion")[["games", "wins"]].sum().sort_index().equals(whole[["games", "wins"]].sort_index())
    assert (by_tier.winrate - 100 * by_tier.wins / by_tier.games).abs().max() < 1e-9
