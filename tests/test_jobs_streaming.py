import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from riftlens.functions.columns import FEATURES
from riftlens.operators import winrates
from riftlens.plans import extraction, inputs, reports
from riftlens.sources import documents
from riftlens.sources.tables import read_table
from riftlens.sources.versions import CohortTables, read_stored
from riftlens.streaming import documents_stream


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_rerun_replaces_only_its_cohorts(spark, sf_small):
    out = tempfile.mkdtemp(prefix="extract-")
    first = extraction.run_extract_match_tables(spark, sf_small, out)
    n_players = first.count()
    n_minutes = read_stored(spark, f"{out}/minutes").count()
    cohort = first.select("cohort").first()[0]
    extraction.run_extract_match_tables(spark, sf_small, out, selector="")
    assert read_stored(spark, f"{out}/players").count() == n_players
    assert read_stored(spark, f"{out}/minutes").count() == n_minutes
    tier = cohort.split("_")[0]
    code = {"GRANDMASTER": "GM"}.get(tier, tier[0])
    division = cohort.split("_")[1] if "_" in cohort else ""
    extraction.run_extract_match_tables(spark, sf_small, out, selector=f"{code} {division}".strip())
    assert read_stored(spark, f"{out}/players").count() == n_players
    assert read_stored(spark, f"{out}/minutes").count() == n_minutes


def test_winrate_reports_write_every_report(spark, sf_small):
    out = tempfile.mkdtemp(prefix="reports-")
    store = tempfile.mkdtemp(prefix="tables-")
    extraction.run_extract_match_tables(spark, sf_small, store)
    returned = reports.run_winrate_reports(spark, f"{store}/minutes", out)
    cps = winrates.checkpoint_rows(inputs.labelled_minutes(spark, sf_small))
    assert sorted(returned.collect()) == sorted(winrates.winrate_by_metric(cps).collect())
    for name in ("winrate_by_minute", "winrate_by_metric", "final_state_means", "winrate_by_tier_metric"):
        assert os.path.exists(f"{out}/{name}/_SUCCESS"), name
    assert sorted(os.listdir(f"{out}/tier_pivot")) == sorted(FEATURES)
    minute = reports.files.read_report(spark, f"{out}/winrate_by_minute",
                                       "minute int, win_rate double, num_samples bigint")
    assert sorted(minute.collect()) == sorted(winrates.winrate_by_minute(cps).collect())


def test_stream_ingest_equals_batch_current_copies(spark, odd_dir):
    got = documents_stream.run_ingest(spark, documents_stream.document_stream(spark, odd_dir),
                                      tempfile.mkdtemp(prefix="store-"))
    want = None
    for kind, name in documents_stream.DOC_TABLES.items():
        cur = documents.current_copies(read_table(spark, odd_dir, name).select("cohort", "match_id", "fetched_at",
                                                                               "body"))
        cur = cur.select(F.lit(kind).alias("kind"), "cohort", "match_id", "fetched_at", "body")
        want = cur if want is None else want.unionByName(cur)
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_minute_winrates_equal_batch(spark, sf_small):
    got = documents_stream.run_minute_winrates(spark, documents_stream.document_stream(spark, sf_small),
                                               tempfile.mkdtemp(prefix="store-"))
    want = winrates.winrate_by_minute(winrates.checkpoint_rows(inputs.labelled_minutes(spark, sf_small)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_plans_have_no_python_udf_and_no_cartesian_product(spark, sf_small):
    frames = [inputs.labelled_minutes(spark, sf_small),
              reports.gold_heatmap(spark, sf_small), reports.winrate_by_tier_metric(spark, sf_small)]
    for df in frames:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_minute_table_needs_one_exchange_per_document_table(spark, sf_small):
    # With broadcasts off the pairing is a sort-merge join that reuses the
    # partitioning of the current-copy windows: one exchange of documents per table.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        physical = _plan(inputs.labelled_minutes(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(re.findall(r"Exchange hashpartitioning\(cohort#\d+, match_id#\d+, \d+\)", physical)) == 2, physical


def test_minute_timeline_query_returns_the_stored_minute_rows(spark, sf_small):
    from riftlens.operators import timeline as timeline_ops
    from riftlens.plans import inputs, timeline

    stored = timeline.minute_timeline(spark, sf_small)
    assert stored.columns == timeline_ops.MINUTE_COLUMNS
    assert any("/minutes/version=" in f for f in stored.inputFiles())
    lazy = timeline_ops.minute_timeline(inputs.state(spark, sf_small))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, lazy.collect()))


def test_document_store_batches_replays_and_compaction(spark):
    from docs import docs_df, match_doc

    from riftlens.sources import documents

    store = documents_stream.DocumentStore(spark, tempfile.mkdtemp(prefix="store-"))

    def batch(rows):
        return docs_df(spark, rows).select(F.lit("match").alias("kind"), "cohort", "match_id", "fetched_at", "body")

    # Made-up rows for the test: an old copy, a body that is not JSON, a
    # later refetch, a second match and a replay of the second batch.
    first = [("GOLD_I", "M1", match_doc("M1", 600), 0), ("GOLD_I", "M9", "{broken", 0)]
    second = [("GOLD_I", "M1", match_doc("M1", 700), 10), ("SILVER_I", "M2", match_doc("M2", 900), 5)]
    assert store.upsert(batch(first), 0) == [("match", "GOLD_I")]
    assert sorted(store.upsert(batch(second), 1)) == [("match", "GOLD_I"), ("match", "SILVER_I")]
    store.upsert(batch(second), 1)
    store.upsert(batch(first[1:]), 0)
    want = sorted(map(tuple, documents.current_copies(batch(first + second), key=documents_stream.DOC_KEY)
                      .select(*documents_stream.DOC_COLUMNS).collect()))
    assert sorted(map(tuple, store.read().collect())) == want
    assert store.rows().count() == 3  # a replay replaces its batch
    store.compact([("match", "GOLD_I")])
    assert store.rows().count() == 2
    assert sorted(map(tuple, store.read().collect())) == want
    store.compact()
    assert store.rows().count() == 2
    assert sorted(map(tuple, store.read().collect())) == want
    assert [r.match_id for r in store.rejected().collect()] == ["M9"]
    assert {r.cohort for r in store.read(cohorts=["SILVER_I"]).collect()} == {"SILVER_I"}


def test_latest_rows_take_the_latest_batch_per_match(spark):
    log = spark.createDataFrame(
        [("GOLD_I", "M1", 15, 1, 0), ("GOLD_I", "M1", 20, 1, 0), ("GOLD_I", "M1", None, None, 0),
         ("GOLD_I", "M1", 15, 0, 3), ("GOLD_I", "M1", None, None, 3),
         ("GOLD_I", "M2", 15, 1, 1), ("GOLD_I", "M2", None, None, 1), ("GOLD_I", "M2", None, None, 2)],
        "cohort string, match_id string, minute int, win int, batch_id bigint")
    got = sorted(map(tuple, documents_stream.latest_rows(log).collect()))
    # M1 was refetched in batch 3 with one checkpoint left; M2's batch 2 left it none.
    assert got == [("GOLD_I", "M1", 15, 0)]


@pytest.fixture(scope="module")
def many_files(spark, sf_small):
    """The document tables in three files each, so divided that a match and its timeline often lie in different ones."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for name, by in (("match_docs", "match_id"), ("timeline_docs", "body")):
        read_table(spark, sf_small, name).repartition(3, by).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_backlog_of_many_files_is_one_batch(spark, many_files):
    store = tempfile.mkdtemp(prefix="store-")
    got = documents_stream.run_ingest(spark, documents_stream.document_stream(spark, many_files), store)
    assert [f for f in os.listdir(f"{store}/log/stream=ingest") if f.startswith("batch=")] == ["batch=0"]
    stored = sum(documents.current_copies(read_table(spark, many_files, name)).count() for name in documents_stream.DOC_TABLES.values())
    assert got.count() == stored > 0


def test_minute_winrates_of_several_batches_equal_one_pass(spark, many_files):
    store = tempfile.mkdtemp(prefix="store-")
    got = documents_stream.run_minute_winrates(spark, documents_stream.document_stream(spark, many_files, max_files_per_trigger=1), store)
    assert len([f for f in os.listdir(f"{store}/minute_winrates") if f.startswith("batch_id=")]) == 3
    want = winrates.winrate_by_minute(winrates.checkpoint_rows(inputs.labelled_minutes(spark, many_files)))
    assert sorted(got.collect()) == sorted(want.collect()) != []


def test_a_batch_reads_only_earlier_batches_that_hold_its_matches(spark):
    from docs import docs_df, match_doc

    store = documents_stream.DocumentStore(spark, tempfile.mkdtemp(prefix="store-"))
    # Matches made up for the test: the last batch brings M1 again.
    for number, (name, seconds) in enumerate([("M1", 600), ("M2", 700), ("M3", 800), ("M1", 900)]):
        rows = docs_df(spark, [("GOLD_I", name, match_doc(name, seconds), number)])
        store.upsert(rows.select(F.lit("match").alias("kind"), "cohort", "match_id", "fetched_at", "body"), number)
    found = store.touched(3, "documents", ["GOLD_I"])
    assert [r.match_id for r in found.collect()] == ["M1", "M1"]
    # Batches are folders, so this condition keeps the files of batches 1 and 2 from being read.
    assert re.search(r"batch#\d+L = 0\b", found._jdf.queryExecution().optimizedPlan().toString())
