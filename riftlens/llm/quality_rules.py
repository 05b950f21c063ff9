"""Quality filter by an ordered list of readable threshold rules, learned from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.llm.common import slices, uniform
from riftlens.llm.language import held_out
from riftlens.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Too short or too repetitive, whatever the learned rules say.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"

#: What rules may test, as SQL over the counts.
MEASURES = {
    "words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "double(n_dup_lines)",
}


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """For each text, how many of its words lie in a window of three words that the text holds twice or more."""
    sizes = np.array([len(w) for w in words])
    text = np.repeat(np.arange(len(words)), sizes)
    codes = pd.factorize(np.array([w for ws in words for w in ws], object))[0].astype(np.int64)
    repeated = np.zeros(len(codes) + 2, bool)
    starts = np.flatnonzero(text[:-2] == text[2:]) if len(codes) > 2 else np.empty(0, np.int64)
    if len(starts):
        kinds = codes.max() + 1
        pairs = pd.factorize(codes[starts] * kinds + codes[starts + 1])[0].astype(np.int64)
        whole = pd.factorize(pairs * kinds + codes[starts + 2])[0].astype(np.int64)
        window = pd.factorize(whole * len(words) + text[starts])[0]
        again = starts[np.bincount(window)[window] > 1]
        for ahead in range(3):
            repeated[again + ahead] = True
    return np.bincount(text, repeated[: len(codes)], len(words)).astype(np.int64)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text; null texts count as empty.

    n_words (runs of other characters than ASCII white space), word_chars (their code points), n_symbols
    (characters of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (see ``repeated_words``).
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                texts = [(t or "").encode() for t in piece.column("text").to_pylist()]
                words = [t.split() for t in texts]
                lines = [Counter(line for line in t.split(b"\n") if line.strip()) for t in texts]
                symbols = [int(SYMBOLS[np.frombuffer(t, np.uint8)].sum()) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array([len(w) for w in words]), pa.array([len(b"".join(w).decode()) for w in words]), pa.array(symbols),
                    pa.array([sum(found.values()) - len(found) for found in lines]), pa.array(repeated_words(words))], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)]))


class Test(NamedTuple):
    """One threshold on one measure."""

    measure: str
    above: bool
    limit: float

    def holds(self, values: pd.DataFrame) -> np.ndarray:
        column = values[self.measure].to_numpy()
        return column > self.limit if self.above else column <= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.6g}"


def covered(rule: list[Test], values: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), bool), *(test.holds(values) for test in rule)])


def grow(values: pd.DataFrame, bad: np.ndarray, cuts: int = 64) -> list[Test]:
    """Add the test that gains most until no good document is covered, or none gains."""
    rule: list[Test] = []
    inside = np.ones(len(values), bool)
    while (inside & ~bad).any() and (inside & bad).any():
        share, best = np.log2((inside & bad).sum() / inside.sum()), (0.0, None)
        for measure in values:
            column = values[measure].to_numpy()
            seen = np.unique(column[inside])
            middles = (seen[1:] + seen[:-1]) / 2
            for limit in middles[np.unique(np.linspace(0, len(middles) - 1, cuts).astype(int))] if len(middles) else []:
                for above in (True, False):
                    part = inside & ((column > limit) == above)
                    hits = int((part & bad).sum())
                    gain = hits * (np.log2(hits / part.sum()) - share) if hits else 0.0
                    best = max(best, (gain, Test(measure, above, float(limit))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(values)
    return rule


def learn_rules(values: pd.DataFrame, bad: np.ndarray, seed: int = 12, precision: float = 0.9, least: int = 5) -> list[list[Test]]:
    """An ordered list of rules that cover bad documents, found one after another.

    Each rule is grown on two thirds of the documents not covered yet. Of its
    beginnings that cover ``least`` bad documents or more and are right for ``precision`` of those they
    cover, in all and on the other third, the one that does best there is kept. The search ends when there is none.
    """
    draw, rules = np.random.default_rng(seed), []
    while bad.sum() >= least:
        apart = draw.random(len(values)) < 1 / 3
        full, choices = grow(values[~apart], bad[~apart]), []
        for n in range(1, len(full) + 1):
            part = covered(full[:n], values)
            unseen = part & apart
            right = [(p & bad).sum() / max(1, p.sum()) for p in (part, unseen)]
            if (part & bad).sum() >= least and min(right) >= precision:
                choices.append((right[1], -n))
        if not choices:
            break
        rules.append(full[: -max(choices)[1]])
        left = ~covered(rules[-1], values)
        values, bad = values[left], bad[left]
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """The text of the first rule that a document meets, or null: one ordered conditional over the counts."""
    out = F
    for rule in rules:
        met = F.lit(True)
        for test in rule:
            measure = F.expr(MEASURES[test.measure])
            met = met & (measure > test.limit if test.above else measure <= test.limit)
        out = out.when(met, F.lit(" and ".join(map(str, rule))))
    return F.lit(None).cast("string") if out is F else out


def learn(docs: DataFrame, labels: DataFrame, most_examples: int = 50_000) -> list[list[Test]]:
    """Rules learned from ``labels`` (doc_id, quality: 1 good, 0 bad) on the counts of their documents.

    About ``most_examples`` of the labelled documents are used, drawn by doc_id. Null
    labels, labels without a document and documents that fail the base rule are left out; without labels there are no rules.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = most_examples / max(1, known.count())
    if share < 1:
        known = known.where(uniform("doc_id", seed=12) < share * float(1 << 62))
    examples = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most about 50,000 pairs of numbers
    counts = text_counts(examples).join(F.broadcast(known), "doc_id")
    rows = counts.where(f"not ({BASE_FAILED})").selectExpr("doc_id", "quality", *[f"{sql} as {name}" for name, sql in MEASURES.items()]).toPandas()
    rows = rows.sort_values(["doc_id", *MEASURES]).reset_index(drop=True)
    return learn_rules(rows[list(MEASURES)], rows["quality"].to_numpy() == 0)


def judged(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """Counts and verdict of every document.

    Columns: doc_id, those of ``text_counts``, base_failed (under 50 words, or over half of them repeated),
    rule (the first learned rule met, else null) and kept (neither). Only doc_id and text are read, so
    other columns may have any names. Empty and null texts fail; repeated rows are judged singly; an empty table gives an empty one.
    """
    return (text_counts(docs).withColumns({"base_failed": F.expr(BASE_FAILED), "rule": verdict(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every stored document; rules are learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out())
    return judged(docs, learn(docs, labels))
