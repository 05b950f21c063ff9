"""Dealing documents into shards of exact size by a two-step random shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftlens.llm.common import numbered, running_total, stored, uniform, unused
from riftlens.sources.tables import read_table


def hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int, most: int = 10**9) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good.

    numpy draws from fewer than ``most`` rows of a kind. Beyond that, the probabilities around the mean are summed
    instead; those more than 12 standard deviations away are too small for a double to tell from 0.
    """
    if max(good, bad) < most:
        return int(draw.hypergeometric(good, bad, n))
    share = good / (good + bad)
    reach = 12 * (n * share * (1 - share)) ** 0.5 + 50
    x = np.arange(max(0, n - bad, int(n * share - reach)), min(n, good, int(n * share + reach)) + 1, dtype=float)
    up = np.log(good - x[:-1]) + np.log(n - x[:-1]) - np.log(x[1:]) - np.log(bad - n + x[1:])
    logs = np.concatenate([[0.0], np.cumsum(up)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(x[np.searchsorted(sums, draw.random() * sums[-1], side="right")])


def communication_matrix(counts: np.ndarray, shards: int, seed: int, most: int = 10**9) -> np.ndarray:
    """How many rows each partition sends to each shard in a uniform shuffle.

    Shard sizes differ by one at most. Row by row, the counts are drawn from
    the multivariate hypergeometric law over the places still free, which is
    their law when all rows are shuffled as one deck.
    """
    draw = np.random.default_rng(seed)
    total = int(counts.sum())
    free = np.full(shards, total // shards, np.int64)
    free[: total % shards] += 1
    matrix = np.zeros((len(counts), shards), np.int64)
    for i, n in enumerate(counts):
        left = int(n)
        for j in range(shards - 1):
            others = int(free[j + 1:].sum())
            matrix[i, j] = hypergeometric(draw, int(free[j]), others, left, most) if left else 0
            left -= int(matrix[i, j])
        matrix[i, shards - 1] = left
        free -= matrix[i]
    return matrix


def shard_rows(docs: DataFrame, shards: int = 40, seed: int = 29, part_rows: int = 20_000,
               most_parts: int = 4_096) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, gapless in each shard) in a uniform random order.

    Rows are dealt into logical partitions, at most ``most_parts``, by a hash. The driver draws how
    many rows each partition sends to each shard; the partition's rows, in a
    random order, fill those counts; each shard then orders its rows anew.
    The random numbers are drawn once and stored, so a task that runs again does the same.

    Shard sizes differ by one row at most. Any column may be null and rows may
    repeat; equal rows are dealt singly. Columns of ``docs`` named shard or slot are replaced. An empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    row = unused(docs, "_row")
    whole = numbered(docs, "shard-documents", row)
    draws = [uniform("doc_id", row, seed=seed + i).alias(name) for i, name in enumerate(("_draw", "_again"))]
    rows = stored(whole.select(F.col(row).alias("_row"), *draws), "shard-rows")
    parts = max(1, min(most_parts, -(-rows.count() // part_rows)))
    part = F.floor(F.col("_draw") / F.lit((1 << 62) / parts)).cast("int")
    found = rows.groupBy(part.alias("_part")).count().toPandas().set_index("_part")["count"]
    counts = found.reindex(range(parts), fill_value=0).to_numpy()
    ends = np.cumsum(communication_matrix(counts, shards, seed), axis=1)
    sent = docs.sparkSession.createDataFrame([(i, list(map(int, x))) for i, x in enumerate(ends)], "_part int, _ends array<bigint>")
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_draw", "_again"))
    dealt = (rows.withColumn("_part", part).join(F.broadcast(sent), "_part").withColumn("_place", place)
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))).cast("int"))
             .drop("_part", "_ends", "_place", "_draw").withColumn("_one", F.lit(1)))
    dealt = stored(dealt, "shard-dealt")
    fine = F.floor(F.col("_again") / F.lit((1 << 62) / max(1, parts // shards))).cast("int")
    placed = running_total(dealt, ["shard"], fine, ["_again", "_row"], "_one", "slot")
    return (whole.join(placed.select(F.col("_row").alias(row), "shard", F.col("slot").cast("long").alias("slot")), row)
            .select(*docs.columns, "shard", "slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document in a uniform shuffle into 40 shards of equal row counts.

    Columns: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law,
    shard, slot, grown_shard (null: a new shard count means a new shuffle).
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
