"""Prefix trie, centroid clusters and quality rules on small rows, compared with plain Python; all texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riftlens.llm import centroids, prefix_trie, quality_rules

DRAW = random.Random(11)


def brute_trie(turns, ids):
    """Each node by its sequence of turns, from a dictionary of whole prefixes."""
    talks = {i: [] for i in ids}
    for conv, turn, role, text in sorted((c, (t is not None, t or 0), r or "", x or "") for c, t, r, x in turns if c is not None):
        talks.setdefault(conv, []).append((role, text))
    members, ends = {}, {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv)
        ends.setdefault(tuple(talk), []).append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, convs in members.items()}


def test_trie_matches_brute_force(spark):
    turns = [(c, t, DRAW.choice(["user", "assistant"]), DRAW.choice("abcé")) for c in range(60) for t in range(DRAW.randint(0, 5))]
    turns += [(100 + c, t, "user", "long" * 3) for c in range(3) for t in range(37 - c)]  # one conversation inside another
    turns += [(200, None, None, None), (200, None, None, None), (200, 3, "user", None), (None, 1, "user", "x"), (201, 1, "b", "z"), (201, 1, "a", "z"), (202, 0, "", "")]
    ids = [*range(60), 300]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("name", F.lit("clash")).repartition(5)
    got = prefix_trie.prefix_trie(rows, spark.createDataFrame([(i,) for i in [*ids, None, 300]], "conv_id long")).collect()
    assert {tuple(r) for r in got} == brute_trie(turns, ids) and len(got) == len({(r.conv_id, r.depth) for r in got})
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0


def test_ids_are_hashed_across_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 7)
    members = spark.range(1000).select((F.col("id") % 3).cast("string").cast("binary").alias("name"), F.col("id").alias("conv_id")).where("id < 100 or id % 3 = 0")
    got = {bytes(r.name): r.ends_sha256 for r in prefix_trie.id_digests(members).collect()}
    want = {str(k).encode(): [i for i in range(1000) if i % 3 == k and (i < 100 or k == 0)] for k in range(3)}
    assert got == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in want.items()}


def brute_clusters(vectors, k, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centers = [p for _, p in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]
    near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centers))
    for _ in range(rounds):
        groups = {}
        for _, p in kept:
            groups.setdefault(near(p)[1], []).append(p)
        for n, points in groups.items():
            centers[n] = [sum(x) // len(points) for x in zip(*points)]
    placed = [(i, *near(p)) for i, p in kept]
    inertia = Counter()
    for _, d, n in placed:
        inertia[n] += d
    return {(i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, centers[n])).encode()).hexdigest()) for i, d, n in placed}


@pytest.mark.parametrize("count", [1, 3, 300])
def test_clusters_match_brute_force(spark, count):
    vectors = [(i, np.float32(np.random.default_rng(i % 250).normal(size=6)).tolist()) for i in range(count)]  # some vectors repeat
    vectors += [(1000, None), (1001, [1.0] * 5), (1002, [math.nan] * 6), (1003, [math.inf] * 6), (1004, [None, *[1.0] * 5]), (1005, [])]
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<float>").withColumn("cluster", F.lit("clash")).repartition(3)
    got = centroids.centroid_clusters(rows, clusters=5, rounds=3, components=6)
    assert {tuple(r) for r in got.collect()} == brute_clusters(vectors, 5, 3, 6)


def test_clusters_of_odd_tables(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (7, [3e38, -3e38]), (7, [3e38, -3e38]), (8, [0.0, 0.0])], "vec_id long, vector array<float>")
    got = centroids.centroid_clusters(rows, clusters=2, components=2).collect()
    assert len(got) == 4 and len({r.cluster for r in got if r.vec_id == 7}) == 1
    assert centroids.centroid_clusters(rows.limit(0), components=2).count() == 0


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark):
    texts = [None, "", " \n\t", "one", "a b", "a a a a", "x\nx\nx \n\nx", "  é# |\U0001f600|\r\nb\x00c", "a b c\x0bd a b c"]
    texts += [" ".join(DRAW.choices("abcd", k=DRAW.randint(0, 30))) + DRAW.choice(["", "\n"]) for _ in range(200)]
    texts += ["\n".join(" ".join(DRAW.choices("abcdefghijkl", k=9)) for _ in range(20_000))]
    docs = spark.createDataFrame([(None if i == 5 else i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in quality_rules.text_counts(docs).collect()}
    assert got == {None if i == 5 else i: brute_counts(t) for i, t in enumerate(texts)}
    judged = {r.doc_id: r for r in quality_rules.judged(docs, []).collect()}
    assert not judged[0].kept and judged[0].base_failed and all(r.kept != r.base_failed and r.rule is None for r in judged.values())
    assert quality_rules.judged(docs.limit(0), []).count() == 0


def test_rules_recover_thresholds(spark):
    draw = np.random.default_rng(4)
    values = pd.DataFrame({m: draw.random(4000) for m in quality_rules.MEASURES})
    bad = ((values["symbols_per_word"] > 0.7) & (values["repeated_share"] <= 0.4)) | (values["mean_word_length"] > 0.9)
    rules = quality_rules.learn_rules(values, bad.to_numpy())
    found = np.logical_or.reduce([quality_rules.covered(rule, values) for rule in rules])
    assert (found == bad).mean() > 0.97 and all(len(rule) <= 4 for rule in rules)
    assert quality_rules.learn_rules(values, np.zeros(4000, bool)) == [] and quality_rules.learn_rules(values[:0], np.zeros(0, bool)) == []
    noise = quality_rules.learn_rules(values, draw.random(4000) < 0.1)
    assert not noise or np.logical_or.reduce([quality_rules.covered(rule, values) for rule in noise]).mean() < 0.05


def test_quality_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    got = quality_rules.document_quality(spark, tables).join(labels, "doc_id").where(quality_rules.held_out() & ~F.col("base_failed"))
    assert got.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
