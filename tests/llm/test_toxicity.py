"""Toxicity from the nearest examples, compared with a plain cosine search; all texts are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riftlens.llm import toxicity

DRAW = random.Random(11)
WORDS = ["".join(DRAW.choices("abcdefgh", k=4)) for _ in range(300)]


def text(rude):
    found = DRAW.choices(WORDS, k=DRAW.randint(5, 60))
    return " ".join([*found, "zzblockhead"] if rude else found)


ROWS = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)] + [(400, None, 0), (401, "", 1), (402, "12 34 !", 0), (403, None, None)]
ROWS += [(500 + i, ROWS[7][1], 0) for i in range(30)]  # copies of one text


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, toxic int").repartition(3)
    return toxicity.learn(rows, rows.select("doc_id", "toxic"))


def test_nearest_examples_equal_a_full_search(model):
    vectors = {}
    for doc_id, body, label in ROWS:
        if label is not None and toxicity.words(body):
            vectors[doc_id] = dict(zip(*(x.tolist() for x in model.vector(toxicity.words(body)))))
    for _ in range(60):
        query = model.vector(toxicity.words(text(DRAW.random() < 0.3) + " neverseen"))
        weights = dict(zip(*(x.tolist() for x in query)))
        full = sorted((sum(w * v.get(t, 0) for t, w in weights.items()) for v in vectors.values()), reverse=True)
        places, near = model.index.nearest(query, model.k, model.n)
        got = np.repeat(near, model.n[places])
        expected = [s for s in full if s > 0 and s >= full[model.k - 1] - 1e-9]
        assert got == pytest.approx(expected)
        assert sum(w * w for w in weights.values()) < 1 - 1e-6  # the unseen word counts for the length


def test_copies_find_their_example(model):
    for doc_id, body, label in ROWS[:40]:
        score, evidence = model.score(body)
        assert evidence[0]["similarity"] == pytest.approx(1) and (doc_id == 7 or evidence[0]["doc_id"] == doc_id)
        assert (score >= 0.5) == bool(label)


def test_texts_are_told_apart_by_all_their_words(model):
    assert len({model.score(text(False))[1][0]["doc_id"] for _ in range(50)}) > 10
    assert model.score(text(False) + " zzblockheads")[0] > 0.5  # a form that no example holds


def test_odd_rows_and_missing_labels(spark, model):
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "words " * 200_000, None), (2, "  \U0001f600", "y")], "doc_id long, text string, score string")
    assert toxicity.scored(odd, model).where("score between 0 and 1").count() == 4
    assert toxicity.scored(odd.limit(0), model).count() == 0
    assert toxicity.acceptable(odd, model).columns == odd.columns
    none = toxicity.learn(odd, odd.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert all(0 <= none.score(t)[0] <= 1 for t in (None, "some words"))
    assert math.isclose(none.score("some words")[0], none.score("others")[0])
