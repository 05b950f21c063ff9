"""Approximate nearest neighbours along shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftlens.llm.common import stored
from riftlens.sources.tables import read_table


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell on a Hilbert curve: rows of coordinates below 2^bits; at most 63 bits in all."""
    axes = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            set_here = (axis >> level & 1).astype(bool)
            swap = np.where(set_here, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(set_here, below, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> level & 1)
    return key


@dataclass
class Curve:
    """One ordering of vectors: project, shift, and follow the Hilbert curve through the grid."""

    directions: np.ndarray
    middle: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    bits: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        at = (vectors @ self.directions - self.middle) / self.scale + self.shift
        return hilbert_keys(np.clip((at + 4) / 9 * (1 << self.bits), 0, (1 << self.bits) - 1), self.bits)


def fit_curves(sample: np.ndarray, curves: int, dimensions: int, seed: int) -> list[Curve]:
    draw, found = np.random.default_rng(seed), []
    dimensions = min(dimensions, sample.shape[1])
    for _ in range(curves):
        directions = np.linalg.qr(draw.normal(size=(sample.shape[1], dimensions)))[0]
        at = sample @ directions
        found.append(Curve(directions, at.mean(axis=0), np.maximum(at.std(axis=0), 1e-12), draw.random(dimensions), 56 // dimensions))
    return found


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: str) -> Column:
    """Whether a vector has numbers only, and not just zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = 12, dimensions: int = 8,
            window: int = 4_096, least_share: float = 0.1, sample: int = 4_096, seed: int = 41) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (an array of numbers); rows for
    which ``is_query`` holds are the queries. Each of several curves orders all
    vectors; Spark range-partitions them by their place, and every partition cuts
    its stretch into windows of up to ``window`` rows. A query is compared with its own window and
    those beside it: one to either side, or more in a large table, so that each curve shows it about ``least_share`` of
    all vectors. A fixed number would find ever fewer of the nearest as the table grows. The finds of all curves are merged. ``score`` is the
    Euclidean distance, exact in double precision; ties go to the smaller vec_id.

    Null, zero and non-finite vectors, and those whose length isn't the usual one,
    take no part. Equal vectors are neighbours at distance 0. Only the scale of
    the projections is learned, from about ``sample`` vectors.
    """
    spark = vectors.sparkSession
    good = stored(vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("query"))
                  .where(usable("vector") & F.col("vec_id").isNotNull()), "vectors")
    result = "query_id long, rank int, vec_id long, score double"
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], result)
    good = good.where(F.size("vector") == usual["n"])
    picked = good.select("vector").sample(min(1.0, sample / usual["count"]), seed=seed).toPandas()["vector"]
    shared = spark.sparkContext.broadcast(fit_curves(np.stack(picked.to_numpy()), curves, dimensions, seed))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"))
            for i, curve in enumerate(shared.value):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(rows), i, np.int32)), pa.array(curve.keys(rows))],
                                                 ["vec_id", "vector", "query", "curve", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows of the sorted rows, each within one curve: ids, vectors and queries."""
        def packed(curve: int, rows: list) -> pa.RecordBatch:
            nonlocal number
            number += 1
            ids, points, query = (np.concatenate(x) for x in zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array([curve], pa.int32()), pa.array([number], pa.int32()), pa.array([ids.tobytes()]), pa.array([points.tobytes()]),
                                               pa.array([ids[query].tobytes()]), pa.array([points[query].tobytes()])], ["curve", "number", "ids", "points", "query_ids", "queries"])

        number, held, size, current = 0, [], 0, None
        for batch in batches:
            all_curves, ids, points = batch.column("curve").to_numpy(), batch.column("vec_id").to_numpy(), matrix(batch.column("vector"))
            query = batch.column("query").to_numpy(zero_copy_only=False).astype(bool)
            at = 0
            while at < len(ids):
                if held and (all_curves[at] != current or size == window):
                    yield packed(current, held)
                    held, size = [], 0
                current = int(all_curves[at])
                stop = min(at + window - size, int(np.searchsorted(all_curves, current, side="right")))
                held.append((ids[at:stop], points[at:stop], query[at:stop]))
                size, at = size + stop - at, stop
        if held:
            yield packed(current, held)

    placed = good.select("vec_id", "vector", F.coalesce("query", F.lit(False)).alias("query")).mapInArrow(place, "vec_id long, vector array<double>, query boolean, curve int, place long")
    windows = (placed.repartitionByRange("curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id")
               .mapInArrow(cut, "curve int, number int, ids binary, points binary, query_ids binary, queries binary")
               .withColumn("part", F.spark_partition_id()))
    windows = stored(windows, "curve-windows")
    order = windows.select("curve", "part", "number", F.row_number().over(Window.partitionBy("curve").orderBy("part", "number")).alias("at"))
    windows = windows.join(order, ["curve", "part", "number"])
    wanted = windows.count() / curves * max(least_share, 3 * window / usual["count"])
    reach = max(1, round((wanted - 1) / 2))
    beside = F.posexplode(F.sequence(F.col("at") - reach, F.col("at") + reach)).alias("turn", "at")
    # A window meets the queries of up to 16 others at a time: its vectors are passed on seldom, and rows stay small.
    asked = (windows.where(F.length("query_ids") > 0).select("curve", beside, "query_ids", "queries")
             .groupBy("curve", "at", F.floor(F.col("turn") / 16)).agg(F.collect_list(F.struct("query_ids", "queries")).alias("asked")).select("curve", "at", "asked"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, asked = np.frombuffer(batch.column("ids")[i].as_py(), np.int64), batch.column("asked")[i].as_py()
                points = np.frombuffer(batch.column("points")[i].as_py()).reshape(len(ids), -1)
                query_ids = np.frombuffer(b"".join([x["query_ids"] for x in asked]), np.int64)
                queries = np.frombuffer(b"".join([x["queries"] for x in asked])).reshape(len(query_ids), -1)
                size = (points * points).sum(axis=1)
                for a in range(0, len(query_ids), 256):
                    some, those = queries[a: a + 256], query_ids[a: a + 256]
                    rough = size - 2 * some @ points.T
                    rough[those[:, None] == ids[None]] = np.inf
                    most = min(k, len(ids))
                    limit = np.partition(rough, most - 1, axis=1)[:, most - 1]
                    slack = 1e-9 * (1 + np.abs(limit))  # rounding must not decide a tie
                    q, v = np.nonzero((rough <= (limit + slack)[:, None]) & np.isfinite(rough))
                    exact = np.sqrt(((some[q] - points[v]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[v], exact, q))
                    q, v, exact = q[order], v[order], exact[order]
                    first = np.arange(len(q)) - np.searchsorted(q, q) < k
                    yield pa.RecordBatch.from_arrays([pa.array(those[q[first]]), pa.array(ids[v[first]]), pa.array(exact[first])], ["query_id", "vec_id", "score"])

    found = (windows.select("curve", "at", "ids", "points").join(asked, ["curve", "at"])
             .mapInArrow(compare, "query_id long, vec_id long, score double").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, among all."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
