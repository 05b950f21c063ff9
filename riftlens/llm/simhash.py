"""SimHash near-duplicates: fingerprints compared exactly, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.llm.common import row_key, slices, stored, unused
from riftlens.sources.tables import read_table

#: Fingerprints compared at once; a tile pair is a matrix of this many rows and columns.
TILE = 256


def text_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words of a text, A to Z lower-cased, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    return np.fromiter([digest(joined[a:b], 42) for a, b in zip(starts, last)], np.uint64, len(last))


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array: a bit is 1 if it is set in over half of the hashes; none give zero."""
    out = np.zeros(len(hashes), np.uint64)
    full = [i for i, h in enumerate(hashes) if len(h)]
    if not full:
        return out
    sizes = np.array([len(hashes[i]) for i in full])
    ends = np.cumsum(sizes)
    everything = np.concatenate([hashes[i] for i in full])
    # Eight one-byte counters fit in a long, which holds the sum of 255 rows.
    cuts = np.concatenate([np.arange(e - n, e, 255) for n, e in zip(sizes, ends)])
    first = np.searchsorted(cuts, ends - sizes)
    result = np.zeros(len(full), np.uint64)
    for bit in range(8):
        part = np.add.reduceat((everything >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        counts = np.add.reduceat(part.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            result |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    out[full] = result
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``key`` (of ``docs``) and ``fingerprint`` (a long) of each row's ``text``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                prints = majority_bits([text_hashes(t, shingle) for t in piece.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([piece.column("key"), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    return docs.select(F.col("key").cast("long").alias("key"), "text").mapInArrow(work, "key long, fingerprint long")


def settle(root: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Follow ``root`` from each of ``x`` to the end."""
    while (root[x] != x).any():
        x = root[x]
    return x


def join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of ``a[i]`` and ``b[i]``; the smallest member becomes the root."""
    while True:
        a, b = settle(root, a), settle(root, b)
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))


def tile_links(place: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """The set of each fingerprint after linking all within ``radius`` bits, as the index of its first member.

    ``place`` is sorted and holds, above seven bits of population count, the
    value of a part of the fingerprint. Tiles further apart than the radius differ
    in that part or have population counts that rule a link out.
    """
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if place[j] - place[min(i + TILE, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(prints[i: i + TILE, None] ^ prints[None, j: j + TILE]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            if len(a):
                join_sets(root, a + i, b + j)
    return settle(root, root)


def linked(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` (b is smaller) that join all fingerprints at most ``radius`` bits apart.

    ``prints``: distinct ``fingerprint`` values with an id ``first``. Cut into
    radius + 1 parts, two linked fingerprints agree in one part at least, so
    each part's values are compared only among equals: exact, yet not all
    against all. A task returns a star for each set that it finds, not every pair.
    """
    width = 64 // (radius + 1)
    parts = [F.struct(F.shiftright("fingerprint", width * i).bitwiseAND((1 << width) - 1).bitwiseOR(F.lit(i).cast("long") * (1 << width)).alias("part"))
             for i in range(radius + 1)]
    place = F.col("part.part") * 128 + F.bit_count("fingerprint")
    rows = prints.select("fingerprint", "first", F.explode(F.array(*parts)).alias("part")).select("fingerprint", "first", "part", place.alias("place"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=pa.schema([("fingerprint", pa.int64()), ("first", pa.int64()), ("place", pa.int64())]))
        if not table.num_rows:
            return
        bits, first, at = (c.to_numpy() for c in table.columns)
        sets = tile_links(at, bits.view(np.uint64), radius)
        least = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(least, sets, first)
        a, b = first, least[sets]
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return (rows.repartition("part").sortWithinPartitions("place").select("fingerprint", "first", "place")
            .mapInArrow(work, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``a``, ``b``, from links with b < a.

    Alternating large-star and small-star steps; each keeps what is connected
    and moves links towards the smallest id, until every set is a star.
    """
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        links = stored(moved.select("x.a", F.col("x.m").alias("b")).where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` (the smallest key that links reach) of every row of ``docs``.

    ``docs`` has ``key`` (distinct, not null) and ``text``; a null or blank
    text has the fingerprint zero, linked like any other.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    stars = components(linked(distinct, radius)).select(F.col("a").alias("first"), "b")
    known = distinct.join(stars, "first", "left").select("fingerprint", F.coalesce("b", "first").alias("component"))
    return prints.join(known, "fingerprint").select("key", "fingerprint", "component")


def simhash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hex digits) and the smallest doc_id of its group of near-duplicates."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    return near_duplicates(docs).select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                                        F.col("component").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest doc_id (null last).

    Of a row that is repeated in full, one copy counts.
    """
    key = unused(docs, "_key")
    rows = docs.withColumn(key, row_key(docs))
    ids = stored(rows.select(F.col(key).alias("key"), "doc_id"), "document-ids").groupBy("key", "doc_id").count()
    groups = near_duplicates(rows.select(F.col(key).alias("key"), "text")).select("key", "component").distinct()
    members = stored(groups.join(ids, "key").withColumn("rank", F.struct(F.col("doc_id").isNull(), "doc_id", "key")), "group-members")
    first = members.groupBy("component").agg(F.min("rank").alias("first"))
    members = members.join(first, "component").withColumn("stays", F.col("rank") == F.col("first"))
    special = stored(members.where("count > 1 or not stays").select(F.col("key").alias(key), "stays"), "group-copies")
    repeated = rows.join(special.where("stays"), key, "left_semi").dropDuplicates([key])
    return rows.join(special, key, "left_anti").union(repeated).select(*docs.columns)
