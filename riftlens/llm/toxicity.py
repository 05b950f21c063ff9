"""Toxicity scores from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.llm.common import slices, stored, uniform
from riftlens.llm.language import held_out
from riftlens.sources.tables import read_table

WORDS = re.compile(r"[^\W\d_]{3,}")
RESULT = "doc_id long, score double, evidence array<struct<doc_id: long, similarity: double, toxic: double>>"
#: Lengths of the word beginnings that count as terms if they tell the label: inflected forms share them.
BEGINNINGS = (4, 5, 6)
Vector = tuple[np.ndarray, np.ndarray]


def words(text: str | None) -> Counter:
    """How often each word of three letters or more occurs, in lower case."""
    return Counter(WORDS.findall((text or "").lower()))


def beginnings(word: str) -> list[str]:
    return [word[:n] + "*" for n in BEGINNINGS if len(word) >= n]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges that begin at ``starts``, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """An inverted index of example vectors that keeps each term's largest weight per block of examples.

    A vector is an array of term numbers and one of weights, of length 1, so a
    product of two vectors is their cosine. Examples whose heaviest term is the same lie side by side, which
    keeps the blocks that hold it few.
    """

    def __init__(self, vectors: list[Vector], terms: int, block: int = 64):
        heaviest = [(int(t[w.argmax()]), -float(w.max())) for t, w in vectors]
        self.order = sorted(range(len(vectors)), key=heaviest.__getitem__)
        self.size, self.block = len(vectors), block
        sizes = [len(vectors[i][0]) for i in self.order]
        places = np.repeat(np.arange(self.size), sizes)
        term = np.concatenate([np.empty(0, np.int64), *[vectors[i][0] for i in self.order]])
        weight = np.concatenate([np.empty(0), *[vectors[i][1] for i in self.order]])
        by_term = np.lexsort((places, term))
        self.places, self.weights, term = places[by_term], weight[by_term], term[by_term]
        cells = term * (self.size // block + 1) + self.places // block
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        self.cells = np.append(starts, len(cells))
        self.blocks = self.places[starts] // block
        self.most = np.maximum.reduceat(self.weights, starts) if len(starts) else np.empty(0)
        self.lists = np.searchsorted(term[starts], np.arange(terms + 1))

    def nearest(self, query: Vector, k: int, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the ``k`` nearest examples, exactly, nearest first.

        ``copies`` says how many examples each place stands for. The blocks
        with the highest bounds are opened first; of the others only those
        whose bound reaches the k-th similarity found. Examples as near as the k-th all count.
        """
        terms, weights = query
        sizes = self.lists[terms + 1] - self.lists[terms]
        cells, weights = spans(self.lists[terms], sizes), np.repeat(weights, sizes)
        blocks = self.blocks[cells]
        bound = np.bincount(blocks, weights * self.most[cells], self.size // self.block + 1)
        score, least = np.zeros(self.size), 0.0
        first = np.zeros(len(bound), bool)
        first[np.argsort(-bound, kind="stable")[:8]] = True
        for chosen in (first, ~first):
            open_cells = (chosen & (bound >= least - 1e-9))[blocks]
            start = self.cells[cells[open_cells]]
            sizes = self.cells[cells[open_cells] + 1] - start
            at = spans(start, sizes)
            score += np.bincount(self.places[at], np.repeat(weights[open_cells], sizes) * self.weights[at], self.size)
            found = np.flatnonzero((score > 0) & (score >= least - 1e-9) & (copies > 0))
            found = found[np.argsort(-score[found], kind="stable")]
            last = np.searchsorted(np.cumsum(copies[found]), k)
            if last < len(found):
                least = score[found[last]]
                found = found[score[found] >= least - 1e-9]
        return found, score[found]


class NeighbourVotes:
    """Scores texts by the labels of the nearest examples, weighted by similarity.

    ``weights`` gives each term's weight; ``unknown`` is that of words which no example holds.
    """

    def __init__(self, weights: dict[str, float], unknown: float, examples: Iterable[tuple[int, int, Counter]], k: int):
        self.numbers = {t: i for i, t in enumerate(weights)}
        self.weights = np.array([*weights.values(), unknown])  # a term without a number finds the last one
        self.heads = {t[:BEGINNINGS[0]] for t in weights if t.endswith("*")}
        self.k = k
        groups: dict[bytes, list] = {}
        for doc_id, label, counts in examples:
            vector = self.vector(counts) if counts else (np.empty(0, np.int64), np.empty(0))
            group = groups.setdefault(b"".join(x.tobytes() for x in vector), [0, 0, doc_id, vector])
            group[0] += 1
            group[1] += label
            group[2] = min(group[2], doc_id)
        nothing = groups.pop(b"", [0, 0])
        everything = [nothing, *groups.values()]
        self.prior = (sum(g[1] for g in everything) + 0.5) / (sum(g[0] for g in everything) + 1)
        self.blank = (nothing[1] + self.prior) / (nothing[0] + 1)
        vectors = [g[3] for g in groups.values()]
        self.index = BlockMaxIndex(vectors, len(weights))
        ordered = [list(groups.values())[i] for i in self.index.order] if groups else []
        self.n, self.toxic, self.ids = (np.array([g[i] for g in ordered], np.int64) for i in range(3))
        self.steps = self.calibrate([vectors[i] for i in self.index.order])

    def vector(self, counts: dict[str, int]) -> Vector:
        """Terms and their weights; words that no example holds add to the length only."""
        terms = np.fromiter(map(self.numbers.get, counts, repeat(-1)), np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.weights[terms]
        length = weights @ weights
        known = terms >= 0
        terms, weights = terms[known], weights[known]
        telling = {b for w in counts if w[:BEGINNINGS[0]] in self.heads for b in beginnings(w)} & self.numbers.keys()
        if telling:
            more = np.array(sorted(self.numbers[b] for b in telling))
            terms, weights = np.append(terms, more), np.append(weights, self.weights[more])
            length += self.weights[more] @ self.weights[more]
        return terms, weights / math.sqrt(length)

    def vote(self, query: Vector, without: tuple[int, int] | None = None) -> tuple[float, list]:
        """The weighted share of toxic examples, drawn slightly to the prior, and the three nearest examples.

        ``without``: the place and label of one example to leave out.
        """
        copies, toxic = self.n, self.toxic
        if without:
            copies, toxic = copies.copy(), toxic.copy()
            copies[without[0]] -= 1
            toxic[without[0]] -= without[1]
        places, near = self.index.nearest(query, self.k, copies)
        copies, toxic = copies[places], toxic[places]
        pull = 0.05 * near.max(initial=1e-9)
        share = (near @ toxic + pull * self.prior) / (near @ copies + pull)
        return share, [{"doc_id": int(self.ids[p]), "similarity": min(1.0, float(s)), "toxic": float(t / c)}
                       for p, s, t, c in zip(places[:3], near, toxic, copies)]

    def calibrate(self, vectors: list[Vector]) -> tuple[np.ndarray, np.ndarray]:
        """Shares and the toxic rates found there when each example is scored without itself, by isotonic regression."""
        points = []
        for place, vector in enumerate(vectors):
            toxic = int(self.toxic[place])
            for label, size in ((1, toxic), (0, int(self.n[place]) - toxic)):
                if size:
                    points.append((self.vote(vector, (place, label))[0], label, size))
        pools: list[list[float]] = []  # sum of shares, toxic, size
        for share, label, size in sorted(points):
            pools.append([share * size, label * size, size])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        return (np.array([s / n for s, _, n in pools] or [0.0, 1.0]),
                np.array([(t + self.prior) / (n + 1) for _, t, n in pools] or [0.0, 1.0]))

    def score(self, text: str | None) -> tuple[float, list]:
        counts = words(text)
        if not counts:
            return self.blank, []
        share, evidence = self.vote(self.vector(counts))
        return float(np.interp(share, *self.steps)), evidence


def learn(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, most_indexed: int = 4_000, k: int = 15) -> NeighbourVotes:
    """Fit to ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic``: 0 or 1; null doesn't count).

    About ``most_examples`` labelled rows, picked by a hash, are read whole to weigh the
    words, and about ``most_indexed`` of them, toxic or not, are the examples that texts are compared with; this bounds the model.

    Every word of an example is a term. It weighs its inverse document
    frequency, times more the surer it marks toxic texts: with z, the standard
    deviations by which toxic texts hold it more often than all texts do, 1 + (z / 4)^4 times. So one insult outweighs a page
    of common words, and texts without one are compared by all they say. Word
    beginnings with a z of 6 or more are terms as well, to recognise forms that no example holds.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    many, whole = max(1, known.count()), float(1 << 62)
    known = (known.where(uniform("doc_id", seed=3) < min(1.0, most_examples / many) * whole)
             .withColumn("indexed", uniform("doc_id", seed=3) < min(1.0, most_indexed / many) * whole))
    sample = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id"), "toxicity-examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                all_texts, toxic, indexed = Counter(), Counter(), set()
                for text, label, kept in zip(*(piece.column(c).to_pylist() for c in ("text", "toxic", "indexed"))):
                    found = set(words(text))
                    indexed.update(found if kept else ())
                    found.update([b for w in found for b in beginnings(w)])
                    all_texts.update(found)
                    toxic.update(found if label else ())
                yield pa.RecordBatch.from_arrays([pa.array(list(all_texts), pa.string()), pa.array(list(all_texts.values()), pa.int64()),
                                                  pa.array([toxic[t] for t in all_texts], pa.int64()), pa.array([t in indexed for t in all_texts], pa.bool_())],
                                                 ["term", "n", "toxic", "indexed"])

    total, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (bad + 0.5) / (total + 1)
    z = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    terms = (sample.select("text", "toxic", "indexed").mapInArrow(count, "term string, n long, toxic long, indexed boolean")
             .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"), F.max("indexed").alias("indexed"))
             .withColumn("z", F.greatest(z, F.lit(0.0))).where("indexed or (z >= 6 and endswith(term, '*'))").select("term", "n", "z").toPandas().sort_values("term"))
    weight = (np.log((1 + total) / (1 + terms["n"].to_numpy(float))) + 0.1) * (1 + (terms["z"].to_numpy(float) / 4) ** 4)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                counts = [words(t) for t in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("toxic"), pa.array([list(c) for c in counts], pa.list_(pa.string())),
                                                  pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], ["doc_id", "toxic", "words", "n"])

    rows = sample.where("indexed").select("doc_id", "toxic", "text").mapInArrow(gather, "doc_id long, toxic int, words array<string>, n array<int>").toArrow().sort_by("doc_id")
    examples = ((r["doc_id"], r["toxic"], Counter(dict(zip(r["words"], r["n"])))) for batch in rows.to_batches(256) for r in batch.to_pylist())
    return NeighbourVotes(dict(zip(terms["term"], weight.tolist())), math.log(1 + total) + 0.1, examples, k)


def scored(docs: DataFrame, model: NeighbourVotes) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` for the whole ``text`` of every row.

    ``evidence`` lists up to three of the nearest examples, each with its
    similarity and how toxic the examples with its words are. A text without any word, such as an
    empty or null one, gets the rate of the examples that have none either.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.float64())]))
        for batch in batches:
            for piece in slices(batch, "text"):
                results = [shared.value.score(t) for t in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([s for s, _ in results], pa.float64()), pa.array([e for _, e in results], kind)], ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, RESULT)


def acceptable(docs: DataFrame, model: NeighbourVotes, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores less than ``most``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t)[0] for t in texts], dtype=float)

    return docs.where(toxicity("text") < most)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = learn(docs, labels.where(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
