"""Stored cohort tables change all at once, and forecasts follow the documents; all rows are made up for the tests or come from the small tables."""

import json

import pytest
from docs import docs_df, frame, match_doc, timeline_doc
from pyspark.sql import functions as F

from riftlens.functions.columns import FEATURES
from riftlens.operators import matches, timeline
from riftlens.plans import extraction, inputs
from riftlens.sources.tables import read_table
from riftlens.sources.versions import CohortTables, Manifest
from riftlens.streaming import documents_stream, forecast

TABLES = ["players", "minutes", "rejected"]


def crawl(spark, folder, rows):
    """Store (cohort, match, match document, timeline, seconds) rows as a crawl."""
    for name, at in (("match_docs", 2), ("timeline_docs", 3)):
        docs_df(spark, [(r[0], r[1], r[at], r[4]) for r in rows if r[at]]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def contents(spark, folder):
    return {t: sorted(map(str, CohortTables(spark, folder).read(t).collect())) for t in TABLES}


def test_rerun_equals_clean_run(spark, tmp_path, monkeypatch):
    frames = [frame(i * 60000, {1: 500 + i}) for i in range(4)]
    good, bad = match_doc("M", 200), match_doc("M", 200, teams=(6, 4))
    old = [("GOLD_I", "M1", bad, timeline_doc("M1", frames), 0), ("GOLD_I", "M2", good, timeline_doc("M2", frames), 0),
           ("IRON_I", "M3", good, timeline_doc("M3", frames), 0)]
    new = [*old, ("GOLD_I", "M1", good, None, 9), ("IRON_I", "M3", bad, None, 9)]  # a refetch mends M1, another spoils M3
    store, first, second = f"{tmp_path}/store", crawl(spark, tmp_path / "a", old), crawl(spark, tmp_path / "b", new)
    extraction.run_extract_match_tables(spark, first, store)
    before = contents(spark, store)
    assert [len(before[t]) for t in TABLES] == [20, 8, 1]

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Manifest, "publish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        extraction.run_extract_match_tables(spark, second, store)
    with open(f"{store}/_manifests/0000000002.json", "w") as half:  # its writer stopped
        half.write('{"players": {')
    assert contents(spark, store) == before

    seen = CohortTables(spark, store).snapshot()
    extraction.run_extract_match_tables(spark, second, store, selector="G I")
    partly = contents(spark, store)
    assert [len(partly[t]) for t in TABLES] == [30, 12, 0]  # IRON_I is as before
    extraction.run_extract_match_tables(spark, second, store)
    extraction.run_extract_match_tables(spark, second, f"{tmp_path}/clean")
    assert contents(spark, store) == contents(spark, f"{tmp_path}/clean")
    assert not CohortTables(spark, store).read("players", "I I").count()
    assert sorted(map(str, CohortTables(spark, store).read("players", state=seen).collect())) == before["players"]
    assert json.loads(open(f"{store}/_manifests/0000000003.json").read()).keys() == set(TABLES)


def test_forecast_follows_arriving_documents(spark, sf_small, tmp_path):
    spark.createDataFrame([(c, 1.0, 2.0 + i) for i, c in enumerate(FEATURES)], "feature string, mean double, scale double").write.parquet(f"{tmp_path}/model/scaling")
    spark.createDataFrame([("intercept", 0.1), *[(c, 0.3 - i / 9) for i, c in enumerate(FEATURES)]], "parameter string, value double").write.parquet(f"{tmp_path}/model/parameters")
    live = tmp_path / "live"

    def arrive(part):
        # Later copies come first, and a match's two documents at different times.
        for kind, name in enumerate(("match_docs", "timeline_docs")):
            docs = read_table(spark, sf_small, name)
            late = F.pmod(F.xxhash64("match_id", F.lit(kind)), F.lit(2)) == part
            old = docs.withColumns({"fetched_at": F.col("fetched_at") - F.expr("interval 1 year"), "body": F.regexp_replace("body", '"totalGold": ?', '"totalGold":1')})
            docs.where(late).unionByName(old.where(~late)).coalesce(1).write.mode("append").parquet(f"{live}/{name}.parquet")

    def run():
        return forecast.run_live_forecast(spark, documents_stream.document_stream(spark, str(live)), f"{tmp_path}/store", f"{tmp_path}/model")

    def expected():
        state = matches.match_state(*[read_table(spark, str(live), t) for t in ("match_docs", "timeline_docs")])
        scaling, params = (spark.read.parquet(f"{tmp_path}/model/{t}") for t in ("scaling", "parameters"))
        return sorted(map(tuple, forecast.minute_forecast(timeline.minute_timeline(state), scaling, params).collect()))

    arrive(0)
    first = sorted(map(tuple, run().collect()))
    assert first and first == expected()
    arrive(1)
    last = sorted(map(tuple, run().collect()))
    assert last == expected() != first and len({r[:3] for r in last}) == len(last)
    assert sorted(map(tuple, run().collect())) == last  # nothing new has arrived
    assert len(last) == timeline.minute_timeline(inputs.state(spark, sf_small)).count()


def test_documents_arriving_during_compaction_survive(spark, tmp_path, monkeypatch):
    store = documents_stream.DocumentStore(spark, str(tmp_path))

    def arrive(number, rows, stream="documents"):
        store.upsert(docs_df(spark, rows).withColumn("kind", F.lit("match")), number, stream)
        everything.extend(r for r in rows if r not in everything)

    def current():
        return sorted((r.cohort, r.match_id, r.body) for r in store.read().collect())

    def expected():
        best = {}
        for cohort, match, body, at in everything:
            best[cohort, match] = min(best.get((cohort, match), (0, "~")), (-at, body))
        return sorted((*k, body) for k, (_, body) in best.items())

    everything = []
    arrive(0, [("GOLD_I", "M1", match_doc("M1", 600), 1), ("IRON_I", "M2", match_doc("M2", 600), 1)])
    arrive(1, [("GOLD_I", "M1", match_doc("M1", 700), 2)])
    arrive(0, [("GOLD_I", "M3", match_doc("M3", 100), 1)], "other")
    publish = Manifest.publish

    def late(self, number, content):
        if len(everything) == 4:  # a batch of each stream ends while the store is compacted
            arrive(2, [("GOLD_I", "M1", match_doc("M1", 800), 3), ("IRON_I", "M2", match_doc("M2", 50), 0)])
            arrive(1, [("GOLD_I", "M4", match_doc("M4", 100), 1)], "other")
        return publish(self, number, content)

    monkeypatch.setattr(Manifest, "publish", late)
    store.compact([("match", "GOLD_I")])
    assert len(everything) == 7 and current() == expected()
    assert store.rows().where("cohort = 'GOLD_I'").count() == 4  # M1 and M3 merged, M1 and M4 since
    store.compact()
    assert store.rows().count() == 4 and current() == expected()
    arrive(2, [("GOLD_I", "M1", match_doc("M1", 800), 3), ("IRON_I", "M2", match_doc("M2", 50), 0)])  # replayed
    arrive(3, [("IRON_I", "M2", match_doc("M2", 900), 9)])
    assert store.rows().count() == 5 and current() == expected()
