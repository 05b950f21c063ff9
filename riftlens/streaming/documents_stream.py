"""Structured Streaming ingestion of stored documents.

Match and timeline document rows arrive as file streams, in any order and
with late refetches.  Each micro-batch adds its usable rows to a document
log as a folder partitioned by (kind, cohort); the store's
current copy per (kind, cohort, match_id) is the usual current-copy rule over
the log, so a batch never rewrites what earlier batches wrote, and a batch
replayed after a failure replaces its own folder.  The
stream resumes from its checkpoint.  Unusable rows go to a quarantine table,
which ``DocumentStore.rejected`` reads without the repeats of replays.
``DocumentStore.compact`` merges chosen partitions down to their current
copies when the log has grown, also while streams write.

``run_match_rows`` also keeps rows derived from each match, such as its
checkpoint results: every batch adds fresh rows of the matches it touched
plus one marker row per touched match, and a match's rows are those of the
latest batch that touched it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlens.operators import matches, winrates
from riftlens.operators.timeline import minute_timeline
from riftlens.sources import documents
from riftlens.sources.tables import exists, list_files, work_dir
from riftlens.sources.versions import Manifest

DOC_KEY = ["kind", "cohort", "match_id"]
DOC_COLUMNS = ["kind", "cohort", "match_id", "fetched_at", "body"]
DOC_SCHEMA = "match_id string, fetched_at timestamp, body string, kind string, cohort string"
#: Name in the log of the folders that compaction writes.
MERGED = "merged"
DOC_TABLES = {"match": "match_docs", "timeline": "timeline_docs"}


def document_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both document tables of ``tables_dir`` as one stream tagged with ``kind``.

    A batch takes all files that have arrived, so a backlog costs as much as its documents, however many files hold
    them. ``max_files_per_trigger`` makes smaller batches, of so many files of each table.
    """
    limit = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    streams = []
    for kind, name in DOC_TABLES.items():
        schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
        # As a pattern, the path may be one file or a folder of part files.
        s = spark.readStream.schema(schema).options(**limit).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
        streams.append(s.select(F.lit(kind).alias("kind"), "cohort", "match_id", "fetched_at", "body"))
    return reduce(DataFrame.unionByName, streams)


class DocumentStore:
    """Current copies of documents, kept as an append-only log under ``path``.

    Each batch of each stream writes a folder of its own, which a replay of the
    batch overwrites. ``compact`` adds merged folders, and a manifest says which batches they stand for.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = f"{self.path}/log"
        self.quarantine = f"{self.path}/quarantine"
        self.manifest = Manifest(spark, f"{self.path}/_merged")

    def _live(self) -> DataFrame:
        """The rows of the log that no merged folder stands for, and the current merged ones."""
        schema = T._parse_datatype_string(f"{DOC_SCHEMA}, stream string, batch bigint")
        if not exists(self.spark, self.log):
            return self.spark.createDataFrame([], schema)
        merged, stream, batch = F.col("stream") == MERGED, F.col("stream"), F.col("batch")
        live = F.when(F.lit(False), F.lit(False))
        for part, entry in self.manifest.latest()[1].items():
            kind, cohort = part.split("/")
            since = reduce(lambda a, b: a & b, [(stream != s) | (batch > last) for s, last in entry["after"].items()], ~merged)
            live = live.when((F.col("kind") == kind) & (F.col("cohort") == cohort), (merged & (batch == entry["folder"])) | since)
        return self.spark.read.schema(schema).parquet(self.log).where(live.otherwise(~merged))  # prunes folders

    def rows(self) -> DataFrame:
        """Every usable row of the log that compaction hasn't merged away, with ``batch_id``."""
        return self._live().select(*DOC_COLUMNS, F.col("batch").alias("batch_id"))

    def rejected(self) -> DataFrame:
        """Rows without a usable body, with ``batch_id``; repeats within a batch, such as a replay's, count once."""
        if not exists(self.spark, self.quarantine):
            return self.rows().limit(0)
        return self.spark.read.parquet(self.quarantine).select(*DOC_COLUMNS, "batch_id").distinct()

    def read(self, keys: DataFrame | None = None, cohorts: list[str] | None = None) -> DataFrame:
        """Current copy per (kind, cohort, match_id), optionally only for ``keys`` (cohort, match_id).

        With ``cohorts``, only their partitions of the log are read.
        """
        rows = self.rows()
        if cohorts is not None:
            rows = rows.where(F.col("cohort").isin(cohorts))
        if keys is not None:
            rows = rows.join(keys, ["cohort", "match_id"], "left_semi")
        return documents.current_copies(rows.select(*DOC_COLUMNS), key=DOC_KEY, checked=True)

    def upsert(self, batch: DataFrame, batch_id: int, stream: str = "documents") -> list[tuple]:
        """Add one batch; returns the (kind, cohort) partitions it touched. Streams that share a store need different names."""
        # The batch is read and checked twice: that costs less than keeping all its bodies in between.
        batch, usable = batch.select(*DOC_COLUMNS), documents.parses(F.col("body"))
        (batch.where(~usable).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(self.quarantine))
        if batch.where(usable).isEmpty():
            return []
        (batch.where(usable).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind", "cohort")
         .parquet(f"{self.log}/stream={stream}/batch={batch_id}"))
        # At most two kinds times the number of cohorts.
        return [(r["kind"], r["cohort"]) for r in self.batch(batch_id, stream).select("kind", "cohort").distinct().collect()]

    def batch(self, batch_id: int, stream: str = "documents") -> DataFrame:
        """The usable rows that one batch added."""
        return self.spark.read.schema(DOC_SCHEMA).parquet(f"{self.log}/stream={stream}/batch={batch_id}").select(*DOC_COLUMNS)

    def touched(self, batch_id: int, stream: str, cohorts: list[str]) -> DataFrame:
        """Every stored copy, of both kinds, of the matches in ``cohorts`` that a batch added a document of.

        Which earlier batches hold such copies is found from the keys alone; the bodies of other batches aren't read.
        """
        own = self.batch(batch_id, stream)
        keys = own.select(*documents.KEY).distinct()
        earlier = self._live().where(F.col("cohort").isin(cohorts) & ((F.col("stream") != stream) | (F.col("batch") != batch_id)))
        holding = earlier.select(*documents.KEY, "stream", "batch").join(keys, documents.KEY, "left_semi").select("stream", "batch").distinct().collect()
        if not holding:
            return own
        by_stream: dict[str, list[int]] = {}
        for r in holding:
            by_stream.setdefault(r["stream"], []).append(r["batch"])
        chosen = reduce(lambda a, b: a | b, [(F.col("stream") == s) & F.col("batch").isin(ids) for s, ids in by_stream.items()])
        return own.unionByName(earlier.where(chosen).join(keys, documents.KEY, "left_semi").select(*DOC_COLUMNS))

    def compact(self, partitions: list[tuple] | None = None) -> None:
        """Merge the log of all partitions, or of the given (kind, cohort) pairs, into files of current copies.

        Streams may go on writing: only batches that had ended at the start are merged, and later ones stay in the log. Readers
        see the merged files once they are complete. Merged batches are left where they are.
        """
        ended = {}
        for name in list_files(self.spark, self.log):
            folder = f"{self.log}/{name}"
            batches = [int(b.split("=")[1]) for b in list_files(self.spark, folder) if exists(self.spark, f"{folder}/{b}/_SUCCESS")]
            if batches and name != f"stream={MERGED}":
                ended[name.split("=")[1]] = max(batches)
        if not ended:
            return
        old = reduce(lambda a, b: a | b, [(F.col("stream") == s) & (F.col("batch") <= last) for s, last in ended.items()], F.col("stream") == MERGED)
        rows = self._live().where(old)
        if partitions:
            rows = rows.where(reduce(lambda a, b: a | b, [(F.col("kind") == k) & (F.col("cohort") == c) for k, c in partitions]))
        folder = time.time_ns()
        path = f"{self.log}/stream={MERGED}/batch={folder}"
        (documents.current_copies(rows.select(*DOC_COLUMNS), key=DOC_KEY, checked=True).hint("rebalance", F.col("kind"), F.col("cohort"))
         .write.partitionBy("kind", "cohort").parquet(path))
        found = [f"{k.split('=')[1]}/{c.split('=')[1]}" for k in list_files(self.spark, path) if k.startswith("kind=")
                 for c in list_files(self.spark, f"{path}/{k}")]
        self.manifest.change(lambda parts: parts | {p: {"folder": folder, "after": ended} for p in found})


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_ingest(spark: SparkSession, stream: DataFrame, store_dir: str) -> DataFrame:
    """Ingest a document stream into the store at ``store_dir`` until it is drained."""
    store = DocumentStore(spark, store_dir)
    _run(stream, f"{store.path}/_checkpoint/ingest", lambda df, bid: store.upsert(df, bid, "ingest"))
    return store.read()


def ingest_documents_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both document tables into a fresh store; return the current copies."""
    return run_ingest(spark, document_stream(spark, tables_dir), work_dir(spark, "document-store"))


def latest_rows(log: DataFrame) -> DataFrame:
    """Rows of the latest batch that touched each match.

    The latest batch per match is a grouped maximum (combined map-side); marker
    rows (NULL minute) only record that a batch touched a match.
    """
    latest = log.groupBy("cohort", "match_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["cohort", "match_id", "batch_id"], "left_semi").where(F.col("minute").isNotNull()).drop("batch_id")


def run_match_rows(spark: SparkSession, stream: DataFrame, store_dir: str, name: str, schema: str,
                   build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep the rows that ``build`` makes of each match current while documents stream in; return them.

    ``build`` takes paired matches (see ``match_state``) and returns rows of ``schema`` with cohort, match_id
    and a ``minute`` that is never null. Each batch computes the matches that it touched anew, from
    all their stored documents, so the order of arrival doesn't matter, and a refetched document replaces
    its match's rows. A batch writes its own folder, which a replay after a stop overwrites. Calling
    it again with the same ``store_dir`` goes on where the last call ended.
    """
    store = DocumentStore(spark, store_dir)
    target = f"{store.path}/{name}"
    columns = T._parse_datatype_string(schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cohorts = sorted({cohort for _, cohort in store.upsert(batch, batch_id, name) if cohort is not None})
        if not cohorts:
            return
        keys = store.batch(batch_id, name).select("cohort", "match_id").distinct()
        docs = store.touched(batch_id, name, cohorts)
        state = matches.match_state(*[docs.where(F.col("kind") == kind).drop("kind") for kind in DOC_TABLES])
        rows = build(state).select(*[F.col(c.name).cast(c.dataType) for c in columns])
        rows.unionByName(keys, allowMissingColumns=True).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    _run(stream, f"{store.path}/_checkpoint/{name}", handle)
    if not exists(spark, target):
        return spark.createDataFrame([], columns)
    log = spark.read.schema(T.StructType([*columns, T.StructField("batch_id", T.LongType())])).parquet(target)
    return latest_rows(log).select(*columns.names)


def run_minute_winrates(spark: SparkSession, stream: DataFrame, store_dir: str) -> DataFrame:
    """Keep checkpoint results current while documents stream in; return win rate per minute."""
    rows = run_match_rows(spark, stream, store_dir, "minute_winrates", "cohort string, match_id string, minute int, win int",
                          lambda state: winrates.checkpoint_rows(minute_timeline(state, keep_label=True)))
    return winrates.winrate_by_minute(rows)


def stream_minute_winrates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both document tables and report checkpoint win rates per minute."""
    return run_minute_winrates(spark, document_stream(spark, tables_dir), work_dir(spark, "minute-winrates"))


