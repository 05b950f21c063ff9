"""Finding benchmark items in documents: n-gram seeds, then local alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftlens.llm.common import mixed, row_key, slices, stored, unused, utf8
from riftlens.sources.tables import read_table

#: Bytes as words see them: A to Z lower-cased, digits and all of other scripts kept, the rest 0.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 0 for i in range(128)]
BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 22


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def unspaced(raw: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin and end: Thai, Lao, Burmese, Khmer, kana and Chinese."""
    at = np.flatnonzero(raw[:-1] >= 0xE0)
    lead, second = raw[at], raw[at + 1]
    known = ((lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB) | (lead == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F))
             | (lead == 0xEF) & (second >= 0xA4) & (second <= 0xAB) | (lead == 0xF0) & (second >= 0xA0))
    at, lead = at[known], lead[known]
    return np.concatenate([at, at + np.where(lead == 0xF0, 4, 3)])


def word_codes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word, and the n + 1 offsets of the rows among them.

    In scripts without spaces, each character is a word.
    """
    text = LETTERS[raw]
    inside = np.concatenate([[False], text > 0, [False]])
    start, stop = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = np.concatenate([ends[1:-1], unspaced(raw)])  # rows and characters that touch without a separator
    cut = cut[(cut > 0) & (cut < len(raw))]
    cut = cut[inside[cut] & inside[cut + 1]]
    start[cut], stop[cut] = True, True
    first, last = np.flatnonzero(start), np.flatnonzero(stop)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * powers(BASE, len(text)))])
    codes = mixed((sums[last] - sums[first]) * powers(pow(BASE, -1, 1 << 64), len(text) + 1)[first])
    return codes, np.searchsorted(first, ends)


def word_runs(codes: np.ndarray, bounds: np.ndarray, n: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``n`` words inside one row, and where they start."""
    if len(codes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    fit = np.ones(len(codes) - n + 1, bool)
    for back in range(1, n):
        cut = bounds[1:-1] - back
        fit[cut[(cut >= 0) & (cut < len(fit))]] = False
    at = np.flatnonzero(fit)
    runs = mixed(codes[at + n - 1])
    for i in range(n - 2, -1, -1):
        runs = mixed(codes[at + i] * np.uint64(2 * i + 3) + runs)
    return runs, at


def filter_places(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1) for shift in (0, 32)]


def gram_filter(grams: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size for the column ``gram``; what it lets through too much, joins drop later."""
    bits = [F.shiftrightunsigned("gram", shift).bitwiseAND((1 << FILTER_BITS) - 1) for shift in (0, 32)]
    places = grams.select(F.explode(F.array(*bits)).alias("place")).distinct().toPandas()["place"]
    found = np.zeros(1 << FILTER_BITS, bool)
    found[places.to_numpy(np.int64)] = True
    return np.packbits(found)


def passing(grams: np.ndarray, bits: np.ndarray) -> np.ndarray:
    found = np.ones(len(grams), bool)
    for place in filter_places(grams):
        place = place.astype(np.int64)
        found &= (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
    return np.flatnonzero(found)


def coded(items: DataFrame) -> DataFrame:
    """``item_id`` and the codes of its ``words`` for each row with text."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                codes, bounds = word_codes(*utf8(piece.column("text")))
                words = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(codes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column("item_id"), words], ["item_id", "words"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(work, "item_id long, words array<long>")


def passages(docs: DataFrame, bits: np.ndarray, reach: int, sizes: list[int]) -> DataFrame:
    """Stretches of documents around seeds, runs of as many words as ``sizes`` lists, with ``reach`` words to either side; seeds closer than that share one."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                codes, bounds = word_codes(*utf8(piece.column("text")))
                runs = [(grams[hit], at[hit]) for grams, at in (word_runs(codes, bounds, n) for n in sizes) for hit in [passing(grams, shared.value)]]
                grams, at = (np.concatenate(x) for x in zip(*runs))
                order = np.argsort(at, kind="stable")
                grams, at = grams[order].view(np.int64), at[order]
                if not len(at):
                    continue
                row = np.searchsorted(bounds, at, side="right") - 1
                new = np.flatnonzero((np.diff(row, prepend=-1) > 0) | (np.diff(at, prepend=-1) > reach))
                stop = np.append(new[1:], len(at))
                first = np.maximum(at[new] - reach, bounds[row[new]])
                last = np.minimum(at[stop - 1] + max(sizes) + reach, bounds[row[new] + 1])
                yield pa.RecordBatch.from_arrays([
                    piece.column("key").take(pa.array(row[new])), pa.array(first - bounds[row[new]]),
                    pa.array([codes[a:b].view(np.int64) for a, b in zip(first, last)], pa.list_(pa.int64())),
                    pa.array([np.unique(grams[a:b]) for a, b in zip(new, stop)], pa.list_(pa.int64()))], ["key", "start", "passage", "grams"])

    return docs.select(F.col("key").cast("long").alias("key"), "text").mapInArrow(work, "key long, start long, passage array<long>, grams array<long>")


def align(item: np.ndarray, passage: np.ndarray, least: float = 0.0, penalty: float = 0.5) -> tuple[float, int]:
    """The best Smith-Waterman score of two word sequences, and where it ends in the passage.

    A shared word counts 1; a replaced, added or missing one costs ``penalty``. If the passage has too few of the
    item's words for a share of ``least``, the score is 0.
    """
    if np.isin(item, passage).sum() < least * len(item):
        return 0.0, 0
    slope = penalty * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        now = np.maximum(row - penalty, 0)
        now[1:] = np.maximum(now[1:], row[:-1] + np.where(passage == word, 1.0, -penalty))
        row = np.maximum.accumulate(now + slope) - slope  # gaps along the passage
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.5, most_items: int = 20, min_words: int = 8) -> DataFrame:
    """Benchmark items found in documents: ``key, item_id, score, last_word``.

    ``docs`` has ``key`` (distinct) and ``text``, ``items`` has ``item_id`` and
    ``text``. Each item is sought by all its three-grams, since an edit may leave any of them, except for stock
    phrases: those that more than ``most_items`` items share, so a text that holds only a template common to
    many items matches none of them. An item with nothing else is sought by the half of its three-grams that fewest
    items share. Where one occurs, the passage is aligned with the
    item. ``score`` is the alignment's score as a share of the item's words:
    1 for a copy, about 0.7 with every fifth word replaced. Pairs from ``least`` up
    are returned, once each. Items under ``min_words`` words need a score of 0.75, which allows
    for one replaced word; those under 6 words count only as exact copies: all their words in a row. Empty and null items are in no text; nor is anything in a null text.
    """
    items = stored(coded(items.where("item_id is not null")).where(F.size("words") > 0), "items")
    reach, sizes = items.agg(F.max(F.size("words")), F.collect_set(F.least(F.size("words"), F.lit(3)))).first()
    if not reach:
        return docs.sparkSession.createDataFrame([], "key long, item_id long, score double, last_word long")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            lengths = words.value_lengths().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            for n in sizes:
                grams, at = word_runs(words.flatten().to_numpy().view(np.uint64), bounds, n)
                owner = np.searchsorted(bounds, at, side="right") - 1
                fit = np.minimum(lengths[owner], 3) == n  # only items of one or two words are sought by shorter runs
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner[fit])), pa.array(grams[fit].view(np.int64))], ["item_id", "gram"])

    grams = items.mapInArrow(split, "item_id long, gram long").distinct()
    shared = grams.withColumn("items", F.count("*").over(Window.partitionBy("gram")))
    place = F.percent_rank().over(Window.partitionBy("item_id").orderBy("items", "gram"))
    rarest = F.min("items").over(Window.partitionBy("item_id"))
    chosen = stored(shared.withColumns({"place": place, "rarest": rarest})
                    .where((F.col("items") <= most_items) | (F.col("rarest") > most_items) & (F.col("place") <= 0.5)).select("item_id", "gram"), "seeds")
    found = stored(passages(docs, gram_filter(chosen), int(reach), sizes), "passages")
    pairs = found.select("key", "start", F.explode("grams").alias("gram")).join(chosen, "gram").select("key", "start", "item_id").distinct()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, passage = batch.column("words"), batch.column("passage")
            results = [align(item[i].values.to_numpy(), passage[i].values.to_numpy(), least) for i in range(batch.num_rows)]
            lengths = item.value_lengths().to_numpy()
            scores = np.array([s for s, _ in results]) / lengths
            scores[scores < np.select([lengths < 6, lengths < min_words], [1.0, 0.75], least)] = -1
            last = batch.column("start").to_numpy() + np.array([e for _, e in results], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("item_id"), pa.array(scores), pa.array(last)], ["key", "item_id", "score", "last_word"])

    aligned = (pairs.join(found.select("key", "start", "passage"), ["key", "start"]).join(items, "item_id")
               .select("key", "item_id", "start", "passage", "words").mapInArrow(score, "key long, item_id long, score double, last_word long"))
    best = F.max(F.struct("score", "last_word")).alias("best")
    return (aligned.where(F.col("score") >= least).groupBy("key", "item_id").agg(best)
            .select("key", "item_id", "best.score", "best.last_word"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or edited: doc_id, item_id, score, last_word."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    return contaminated(docs, read_table(spark, tables_dir, "benchmark")).withColumnRenamed("key", "doc_id")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    key = unused(docs, "_key")
    rows = docs.withColumn(key, row_key(docs))
    bad = contaminated(rows.select(F.col(key).alias("key"), "text"), items).select(F.col("key").alias(key)).distinct()
    return rows.join(stored(bad, "contaminated"), key, "left_anti").select(*docs.columns)
