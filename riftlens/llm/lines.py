"""Removing repeated runs of lines, found in a suffix array over line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftlens.llm.common import WORD, running_total, stored
from riftlens.sources.tables import read_table


def ranked(pairs: DataFrame, span: int) -> DataFrame:
    """``low``, ``high`` and ``rank``: the number of suffixes sorted before those that begin with this pair.

    ``pairs`` has one row per distinct pair, with ``count``, the number of suffixes that begin with it.
    ``low`` is itself such a number, so only pairs with the same ``low`` need sorting.
    """
    bucket = F.floor(F.col("high") / F.lit(span))
    return (running_total(pairs, ["low"], bucket, ["high"], "count", "_ahead")
            .select("low", "high", (F.col("low") + F.col("_ahead")).alias("rank")))


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines that lie in a later copy of a run of lines with ``min_words`` words or more.

    ``docs`` has ``doc`` (an id), ``doc_id`` (copies count as later in its
    order, null last) and ``text``. Returns ``doc``, ``line`` (from 0).

    Lines that occur once can't be part of a repeat and drop out first. Over
    the stretches that remain, the suffix array is built by prefix doubling:
    suffixes are ranked by their first line, then by 2, 4, ... lines, each time
    from the pair of ranks half as long. A repeated run is covered by windows
    that just reach ``min_words``, from each line onward and from each line
    back; such a window has at most ``min_words`` lines. Windows of equal length lie in one interval of
    common prefixes if the ranks of their first and last 2^k lines agree. The
    first window of each interval stays, whole: of a later one that overlaps it, only the lines beyond it go.
    """
    words = F.greatest(F.regexp_count("text", F.lit(WORD)), F.lit(1))
    lines = (docs.select("doc", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .select("doc", "doc_id", "line", words.alias("words"), F.xxhash64("text").alias("high"), F.hash("text").alias("check")))
    lines = stored(lines, "lines")
    repeated = lines.groupBy("high", "check").count().where("count > 1")
    # The first letters of the alphabet: distinct lines, in the order of their hashes.
    top = F.shiftright("high", 48)
    repeated = stored(running_total(stored(repeated, "repeated-lines"), [], top, ["high", "check"], "count", "rank"), "line-ranks")
    by_line = Window.partitionBy("doc").orderBy("line")
    rows = (lines.join(repeated.select("high", "check", "rank"), ["high", "check"]).dropDuplicates(["doc", "line"])
            .withColumn("stretch", F.col("line") - F.row_number().over(by_line))
            .withColumn("all_words", F.sum("words").over(Window.partitionBy("doc", "stretch"))).where(F.col("all_words") >= min_words)
            .select("doc", "doc_id", "stretch", "line", "words", F.col("rank").alias("rank0")))
    rows = stored(rows, "suffixes")
    span = max(1, rows.count() // 64)
    in_order, levels = Window.partitionBy("doc", "stretch").orderBy("line"), min_words.bit_length()
    for k in range(1, levels):
        after = F.coalesce(F.lead(f"rank{k - 1}", 1 << (k - 1)).over(in_order), F.lit(-1))
        rows = stored(rows.withColumns({"low": F.col(f"rank{k - 1}"), "high": after}), "suffixes")
        pairs = stored(rows.groupBy("low", "high").count(), "suffix-pairs")
        rows = rows.join(ranked(pairs, span).withColumnRenamed("rank", f"rank{k}"), ["low", "high"]).drop("low", "high")
    rows = stored(rows, "suffix-array")

    start = F.sum("words").over(in_order) - F.col("words")
    rows = rows.withColumn("start", start).withColumn("end", F.col("start") + F.col("words"))
    total = Window.partitionBy("doc", "stretch")
    ahead = total.orderBy("start").rangeBetween(0, min_words - 1)
    back = total.orderBy("end").rangeBetween(-(min_words - 1), 0)
    sized = rows.select("*", F.count("*").over(ahead).alias("ahead"), F.count("*").over(back).alias("back"),
                        F.max("end").over(total).alias("stop"))
    window = lambda first, n: F.struct(first.cast("int").alias("first"), n.cast("int").alias("n"))
    found = F.array(F.when(F.col("stop") - F.col("start") >= min_words, window(F.col("line"), F.col("ahead"))),
                    F.when(F.col("end") >= min_words, window(F.col("line") - F.col("back") + 1, F.col("back"))))
    windows = (sized.select("doc", F.explode(F.array_compact(found)).alias("w")).select("doc", "w.first", "w.n").distinct()
               .withColumn("k", F.floor(F.log2("n") + F.lit(1e-9)).cast("int"))
               .withColumn("last", F.col("first") + F.col("n") - F.pow(F.lit(2), F.col("k")).cast("int")))
    ranks = F.array(*[f"rank{k}" for k in range(levels)])
    begin = rows.select("doc", "doc_id", F.col("line").alias("first"), ranks.alias("ranks"))
    finish = rows.select("doc", F.col("line").alias("last"), ranks.alias("last_ranks"))
    windows = (windows.join(begin, ["doc", "first"]).join(finish, ["doc", "last"])
               .select("doc", "first", "n", F.element_at("ranks", F.col("k") + 1).alias("a"), F.element_at("last_ranks", F.col("k") + 1).alias("b"),
                       F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "doc", "first").alias("at")))
    windows = stored(windows, "run-windows")
    intervals = windows.groupBy("n", "a", "b").agg(F.min("at").alias("earliest"), F.count("*").alias("copies")).where("copies > 1")
    later = windows.join(intervals, ["n", "a", "b"]).where(F.col("at") != F.col("earliest"))
    beyond = F.when(F.col("earliest.doc") == F.col("doc"), F.greatest("first", F.col("earliest.first") + F.col("n"))).otherwise(F.col("first"))
    return later.select("doc", F.explode(F.sequence(beyond, F.col("first") + F.col("n") - 1)).alias("line")).distinct()


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without later copies of repeated runs of lines.

    Returns ``doc_id, text, removed_lines, removed_words``. A run counts if it
    has ``min_words`` words, an empty line counting as one; shorter repeats,
    such as a license line, stay. A null text stays null. Rows equal in doc_id
    and text are one document, so they don't remove each other's lines. An empty table gives an empty one.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    removed = later_copies(rows, min_words).groupBy("doc").agg(F.sort_array(F.collect_list("line")).alias("gone"))
    lines = F.split("text", "\n")
    gone = lambda i: F.array_contains("gone", i)
    stay = F.array_join(F.filter(lines, lambda x, i: ~gone(i)), "\n")
    lost = F.array_join(F.filter(lines, lambda x, i: gone(i)), "\n")
    return (rows.join(removed, "doc", "left")
            .select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(stay).alias("text"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"),
                    F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.regexp_count(lost, F.lit(WORD))).alias("removed_words")))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of runs of lines that hold 50 words or more."""
    return without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
