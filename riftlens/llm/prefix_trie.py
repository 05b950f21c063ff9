"""The trie of shared conversation beginnings, cut and grafted by halves of its depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riftlens.llm.common import running_total, stored

#: Conversation ids that are joined to one text before hashing.
PIECE_IDS = 4_096


def turn_positions(turns: DataFrame, *columns: Column) -> DataFrame:
    """``conv_id``, ``position`` (from 0, by turn, null first) and ``columns``, which may use ``role`` and ``text``.

    Null roles and texts count as empty, equal turn numbers follow role and
    text, and repeated rows count each. Rows without conv_id are left out. All
    rows are sorted at once, so one conversation may hold any share of them.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
        F.monotonically_increasing_id().alias("_copy"))
    order = ["conv_id", "turn", "role", "text", "_copy"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("_order"), F.lit(1).alias("_one"), *columns)
    placed = stored(placed, "turn-order")
    kept = [c for c in placed.columns if c not in ("conv_id", "_order", "_one")]
    found = running_total(placed, ["conv_id"], F.shiftright("_order", 33), ["_order"], "_one", "position")
    return found.select("conv_id", "position", *kept)


def name_of(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def prefixes(turns: DataFrame, ends: DataFrame) -> tuple[DataFrame, int]:
    """``name`` of the first ``depth`` turns of each conversation, for every depth from 0 to all; and the number of cuts.

    ``turns``: conv_id, position, digest and chars. ``ends``: conv_id and its number of turns as ``position``.

    Each sequence is cut at half depth: the upper part stays in its trie, the
    lower one moves to the forest named after the part cut off above it. All
    parts are cut again at the same time, until each holds one turn. The
    digests of the upper parts come from joining pairs beforehand. ``chars``
    belongs to the turn that follows the prefix; it is null at the end.
    """
    longest = ends.agg(F.max("position")).first()[0] or 0
    cuts = max(1, int(longest).bit_length())
    part = "struct<digest: binary, chars: bigint>"
    rows = (turns.select("conv_id", "position", F.struct("digest", F.col("chars").cast("long").alias("chars")).alias("part"))
            .unionByName(ends.select("conv_id", "position", F.struct(F.lit(b"").alias("digest"), F.lit(None).cast("long").alias("chars")).alias("part"))))
    halves, odd = [], F.col("position") % 2 == 1
    for _ in range(cuts):
        pairs = rows.groupBy("conv_id", F.shiftright("position", 1).alias("half")).agg(
            F.max(F.when(~odd, F.col("part"))).alias("upper"), F.max(F.when(odd, F.col("part"))).alias("lower"))
        halves.append(stored(pairs.withColumnRenamed("half", "position"), "trie-halves"))
        both = name_of(F.col("upper.digest"), F.coalesce(F.col("lower.digest"), F.lit(b"")))
        rows = halves[-1].select("conv_id", "position", F.struct(both.alias("digest"), F.lit(None).cast("long").alias("chars")).cast(part).alias("part"))
    names = halves[-1].select("conv_id", "position", F.lit(b"").alias("name"))
    for pairs in reversed(halves):
        first = F.struct((2 * F.col("position")).alias("position"), F.col("name"), F.col("upper").alias("part"))
        second = F.struct((2 * F.col("position") + 1).alias("position"), name_of(F.col("name"), F.col("upper.digest")).alias("name"), F.col("lower").alias("part"))
        opened = names.join(pairs, ["conv_id", "position"]).select("conv_id", F.inline(F.array(first, second))).where(F.col("part").isNotNull())
        names = opened.select("conv_id", "position", "name") if pairs is not halves[0] else opened
    return stored(names.select("conv_id", F.col("position").alias("depth"), "name", "part.chars"), "trie-prefixes"), cuts


def subtree_sums(nodes: DataFrame, paths: DataFrame, cuts: int, values: list[str]) -> DataFrame:
    """Sum each of ``values`` over every node's subtree, by grafting lower totals on upper tries.

    ``nodes``: name, parent, depth, conv_id (a member) and the values. Tries
    one node high grow to twice their height in each step: the total of every
    forest below a cut is added to the nodes above it, as far as the cut trie reaches.
    """
    nodes = nodes.select("name", "parent", "depth", "conv_id", *values)
    sums = [F.sum(v).alias(v) for v in values]
    for height in (1 << i for i in range(cuts)):
        forests = nodes.where(F.col("depth") % (2 * height) == height).groupBy("parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
        above = forests.select("conv_id", F.explode(F.sequence(F.col("depth") - height, F.col("depth") - 1)).alias("depth"), *values)
        upper = paths.where(F.col("depth") % (2 * height) < height).select("conv_id", "depth", "name")
        grafted = above.join(upper, ["conv_id", "depth"]).groupBy("name").agg(*sums)
        nodes = nodes.unionByName(grafted, allowMissingColumns=True).groupBy("name").agg(
            *[F.max(c).alias(c) for c in ("parent", "depth", "conv_id")], *sums)
        nodes = stored(nodes, "trie-totals")
    return nodes.select("name", *values)


def id_digests(members: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``name``: the hash of its ``conv_id``s, ascending, joined by commas.

    The ids are sorted and joined in short pieces by all tasks. Only the
    hash, which must run in order, reads a name's pieces one after another.
    """
    order = ["name", "conv_id"]
    placed = members.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_order", F.monotonically_increasing_id())
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = placed.groupBy("name", F.floor(F.col("_order") / PIECE_IDS).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids")):
                if name == last:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = name, hashlib.sha256()
                digest.update(ids.as_buffer())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["name", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])

    return pieces.repartition("name").sortWithinPartitions("name", "piece").select("name", "ids").mapInArrow(work, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) that a conversation starts with.

    ``turns`` has conv_id, turn, role and text, read as ``turn_positions`` says; other columns
    are ignored. ``conversations`` may add ``conv_id``s that have no turns. The
    root, depth 0, stands for no turns and belongs to all. A node is named by its smallest conversation and its depth.

    Columns, all long but the last: conv_id, depth, parent_conv_id (null at the root), n_convs, n_children,
    n_leaves (childless nodes of the subtree), saved_tokens (code points of last texts that
    the subtree's other conversations share with the first), ends_sha256 (of the conversations that end
    here; see ``id_digests``). Without conversations there are no rows.
    """
    digest = name_of(F.octet_length("role").cast("string").cast("binary"), F.lit(b":"), F.col("role").cast("binary"), F.col("text").cast("binary"))
    placed = stored(turn_positions(turns, digest.alias("digest"), F.length("text").alias("chars")), "trie-turns")
    ends = placed.groupBy("conv_id").agg(F.count("*").alias("position"))
    if conversations is not None:
        others = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("position"))
        ends = ends.unionByName(others).groupBy("conv_id").agg(F.max("position").alias("position"))
    ends = stored(ends, "trie-ends")
    paths, cuts = prefixes(placed, ends)

    found = paths.groupBy("name").agg(F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    before = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), "chars")
    own = (F.col("n_convs") - 1) * F.coalesce(F.col("chars"), F.lit(0))
    tree = stored(found.join(before, ["conv_id", "depth"], "left").select("name", "parent", "depth", "conv_id", "n_convs", own.alias("saved_tokens")), "trie-nodes")
    children = tree.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    leaf = F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long")
    nodes = stored(tree.join(children, "name", "left").withColumn("n_leaves", leaf), "trie-nodes")

    totals = subtree_sums(nodes, paths, cuts, ["n_leaves", "saved_tokens"])
    ended = id_digests(paths.where(F.col("chars").isNull()).select("name", "conv_id"))
    parents = tree.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(parents, "parent", "left").join(totals, "name").join(ended, "name", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
