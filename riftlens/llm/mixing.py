"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftlens.llm.common import WORD, running_total, stored, uniform, unused
from riftlens.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """How much the mix takes of each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in
    code point order, null last, take the weights in turn. Together they get
    ``share`` of all sizes, none more than ``passes`` times its own; what a
    full source can't use is shared among the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    # Sources fill up in order of capacity per weight. With the first i of them
    # full, every other one gets level x weight; the level is the first one
    # that the next source can take.
    by_need = Window.orderBy("_need", "_place")
    ahead = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    most = F.col("source_size") * F.lit(float(passes))
    rest = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_most").over(ahead), F.lit(0.0))
    left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(ahead), F.lit(0.0))
    fits = F.when(F.col("_level") <= F.col("_need"), F.struct("_need", "_place", "_level"))
    level = F.min(fits).over(everything).getField("_level")
    return (sizes.withColumns({"_place": place, "_weight": weight, "_most": most})
            .withColumn("_need", F.col("_most") / F.col("_weight"))
            .withColumn("_level", rest / left)
            .withColumn("target", F.least("_most", F.coalesce(level * F.col("_weight"), F.col("_most"))))
            .select("source", "source_size", "target"))


def fair_queue(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2,
               seed: int = 17, bucket_rows: int = 20_000) -> DataFrame:
    """The training order of a mix that draws from each source by weight.

    ``docs`` has ``doc_id``, ``source`` and ``size``, and may have ``row``, which tells
    equal rows apart, and ``draw``, a random long. Each source queues its
    documents in the order of their draws, once per pass. A document's virtual finish
    time is the sum of the sizes up to it, divided by what its source is to
    give, so all sources reach time 1 together. The document itself counts by half, so that
    long documents favour no source. All queues are range-sorted into one by that time, which ends where its running
    total reaches the budget, the sum of all targets; the document there is taken if at least half of it fits.

    Returns one row per document and pass taken: ``row, doc_id, source, size,
    source_size, target, pass, draw, finish_time``, in order of time. Null sources
    are a source. Null and zero sizes weigh nothing and are taken once at most. Rows
    that share a doc_id, or have none, are separate documents. An empty table gives no rows.
    """
    size = F.coalesce("size", F.lit(0)).cast("long")
    row = F.col("row") if "row" in docs.columns else F.monotonically_increasing_id()
    draw = F.col("draw") if "draw" in docs.columns else uniform("doc_id", size, seed=seed)
    rows = stored(docs.select(row.alias("row"), "doc_id", "source", size.alias("size"), draw.alias("draw")), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, passes)
    counts = sources.select(F.col("source").alias("_source"), "_rows")
    known = (targets.join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("_group", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())))
    known = stored(known, "mix-targets")
    rows = (rows.withColumn("_group", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
            .join(known.drop("source"), "_group"))
    width = F.lit(float(1 << 62)) / F.ceil(F.col("_rows") / bucket_rows)
    queued = running_total(rows, ["_group"], F.floor(F.col("draw") / width), ["draw", "doc_id", "size", "row"], "size", "_before")
    middle = F.col("_before") + (F.col("pass") - 1) * F.col("source_size") + F.col("size") / 2
    order = ["finish_time", "draw", "row", "pass"]
    queue = (queued.select("*", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass")).where("size > 0 or pass = 1")
             .withColumn("finish_time", F.coalesce(middle / F.when(F.col("target") > 0, F.col("target")), F.lit(0.0)))
             .select("row", "doc_id", "source", "size", "source_size", "target", "pass", "draw", "finish_time")
             .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    queue = stored(queue, "mix-queue")
    # Only the part of the queue in which the budget runs out is summed row by row.
    budget = known.agg(F.sum("target")).first()[0] or 0.0
    ahead = F.sum("size").over(Window.orderBy("part"))
    last = queue.groupBy("part").agg(F.sum("size").alias("size")).select("part", (ahead - F.col("size")).alias("ahead"), ahead.alias("total")).where(F.col("total") > budget).orderBy("part").first()
    if last:
        total = F.sum("size").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) + F.lit(last["ahead"])
        end = queue.where(F.col("part") == last["part"]).withColumn("total", total).where(F.col("total") > budget).orderBy(*order).first()
        place, edge = F.struct(*order), F.struct(*[F.lit(end[c]).cast(queue.schema[c].dataType) for c in order])
        queue = queue.where(place <= edge if end["total"] - end["size"] / 2 <= budget else place < edge)
    return queue.drop("part").orderBy(*order)


def word_count(text: str = "text"):
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a 5 : 2 : 1 mix of one and a half times the corpus takes of each document, in words.

    Columns: doc_id, size, source_size, target, taken, first_time (when the mix
    first reaches the document; null if never).
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "sizes")
    taken = fair_queue(docs).groupBy("row").agg(F.sum("size").alias("taken"), F.min("finish_time").alias("first_time"))
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), (5, 2, 1), 1.5, 2)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (docs.join(targets, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_time"))


def resampled(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` in their own columns, each as often as the mix takes it; the others are left out.

    A pass takes the front of a source's queue, so where it ends says which
    documents it took: texts needn't move. Rows equal in doc_id and text are taken alike.
    """
    size, draw = word_count(), uniform("doc_id", "text", seed=seed)
    ends = fair_queue(docs.select("doc_id", "source", size.alias("size"), draw.alias("draw"))).groupBy("source", "pass").agg(F.max("draw").alias("end"))
    source, by_pass, taken = (unused(docs, name) for name in ("source_of_end", "ends", "pass"))
    ends = ends.groupBy(F.col("source").alias(source)).agg(F.map_from_entries(F.collect_list(F.struct("pass", "end"))).alias(by_pass))
    passes = F.map_filter(by_pass, lambda k, end: (draw <= end) & ((k == 1) | (size > 0)))
    return (docs.join(stored(ends, "mix-ends"), F.col("source").eqNullSafe(F.col(source)))
            .withColumn(taken, F.explode(F.map_keys(passes))).select(*docs.columns))
