"""Language identification with bit-sliced Bloom filters over letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.llm.common import mixed, slices, uniform, utf8
from riftlens.sources.tables import read_table

#: Bytes as the n-grams see them: A to Z lower-cased, other ASCII characters but letters as a space.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]


def grams(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes inside one row and without two spaces in a row, and the rows they are in."""
    if len(raw) < 4:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    text = LETTERS[raw]
    blank = text == 32
    pairs = blank[:-1] & blank[1:]
    fit = ~(pairs[:-2] | pairs[1:-1] | pairs[2:])
    for back in (1, 2, 3):  # starts whose four bytes reach into the next row
        cut = ends[1:-1] - back
        fit[cut[(cut >= 0) & (cut < len(fit))]] = False
    at = np.flatnonzero(fit)
    wide = text.astype(np.uint32)
    codes = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
    return codes[at], np.searchsorted(at, ends)


@dataclass
class LanguageFilters:
    """Bloom filters of all languages, sliced so that one slot holds a bit for each language."""

    languages: list[str]
    slots: np.ndarray
    hashes: int

    def places(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        spread = mixed(codes.astype(np.uint64) + np.uint64(1))
        for i in range(self.hashes):
            yield (spread >> np.uint64(i * 21)) & np.uint64(len(self.slots) - 1)

    def add(self, codes: np.ndarray, masks: np.ndarray) -> None:
        for place in self.places(codes):
            np.bitwise_or.at(self.slots, place, masks)

    def false_positives(self) -> np.ndarray:
        """For each language, how often an n-gram that isn't in it seems to be."""
        return np.array([np.mean(self.slots >> np.uint64(i) & np.uint64(1)) ** self.hashes for i in range(len(self.languages))])

    def hits(self, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rows x languages: how many of a row's n-grams each language has, less the false positives to expect."""
        codes, bounds = grams(raw, ends)
        masks = np.full(len(codes), np.iinfo(np.uint64).max, np.uint64)
        for place in self.places(codes):
            masks &= self.slots[place]
        n, wrong = np.diff(bounds), self.false_positives()
        found = np.empty((len(ends) - 1, len(self.languages)))
        for i in range(len(self.languages)):
            count = np.concatenate([[0], np.cumsum(masks >> np.uint64(i) & np.uint64(1), dtype=np.int64)])
            found[:, i] = (count[bounds[1:]] - count[bounds[:-1]] - n * wrong[i]) / (1 - wrong[i])
        return np.maximum(found, 0)


def learn(docs: DataFrame, per_language: int = 1_500, most_grams: int = 300_000, share: float = 0.3,
          slot_bits: int = 21, hashes: int = 3) -> LanguageFilters:
    """Fit filters to ``docs``: ``doc_id``, ``text`` and ``lang``; rows without text or language don't count.

    About ``per_language`` documents of each language, picked by a hash, are
    read whole, and the ``most_grams`` most frequent n-grams kept: these bound the model. An n-gram belongs to each
    language that uses it at least ``share`` times as often as the language
    that uses it most. At most 64 languages.
    """
    known = docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if len(languages) > 64:
        raise ValueError(f"{len(languages)} languages; a slot has 64 bits")
    model = LanguageFilters(languages, np.zeros(1 << slot_bits, np.uint64), hashes)
    if not languages:
        return model
    part = F.element_at(F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, min(1.0, per_language / v))]), F.col("lang"))
    sample = known.where(uniform("doc_id", seed=5) < part * float(1 << 62))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                codes, bounds = grams(*utf8(piece.column("text")))
                each = np.repeat([languages.index(x) for x in piece.column("lang").to_pylist()], np.diff(bounds))
                both, n = np.unique(codes.astype(np.int64) << 6 | each, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(both >> 6), pa.array(both & 63), pa.array(n)], ["gram", "language", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "gram long, language long, n long").groupBy("gram", "language").agg(F.sum("n").alias("n"))
    wide = counts.groupBy("gram").pivot("language", list(range(len(languages)))).agg(F.first("n")).fillna(0)
    total = sum(F.col(str(i)) for i in range(len(languages)))
    top = wide.orderBy(total.desc(), "gram").limit(most_grams).toPandas()
    if len(top):
        n = top.drop(columns="gram").to_numpy(float)
        rates = n / np.maximum(n.sum(axis=0), 1)
        uses = rates >= np.maximum(share * rates.max(axis=1, keepdims=True), 1e-12)
        masks = (uses.astype(np.uint64) << np.arange(len(languages), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        model.add(top["gram"].to_numpy(np.uint32), masks)
    return model


def identify(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for the whole ``text`` of every row.

    The language with most n-grams wins, ties going to the most frequent one.
    ``score`` is its lead: the share of n-grams that tell it from the runner-up. Text that is null or has no
    letter is ``und`` with score 0; so is all text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            for piece in slices(batch, "text"):
                raw, ends = utf8(piece.column("text"))
                letters = np.concatenate([[0], np.cumsum((raw < 128) & (LETTERS[raw] != 32))])
                best, score = np.full(len(ends) - 1, len(model.languages)), np.zeros(len(ends) - 1)
                if model.languages:
                    hits = np.column_stack([model.hits(raw, ends), np.zeros(len(best))])
                    best = hits[:, :-1].argmax(axis=1)
                    two = np.sort(hits, axis=1)[:, -2:]
                    score = (two[:, 1] - two[:, 0]) / np.maximum(two[:, 1], 1e-9)
                texts = piece.column("text")
                none = [i for i in np.flatnonzero(letters[ends[1:]] == letters[ends[:-1]]) if not any(map(str.isalpha, texts[i].as_py() or ""))]
                best[none], score[none] = len(model.languages), 0
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, lang_pred string, score double")


def held_out(column: str = "doc_id"):
    """Whether a document belongs to the fifth that models don't learn from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identify(docs, learn(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
