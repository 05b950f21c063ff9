"""A training corpus from crawled documents: filter, deduplicate, decontaminate, mix, shard.

Every stage takes the documents that the one before it kept and returns them in
the same columns; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.llm.common import stored
from riftlens.llm.decontamination import without_items
from riftlens.llm.language import held_out
from riftlens.llm.mixing import resampled
from riftlens.llm.sharding import shard_rows
from riftlens.llm.simhash import one_of_each
from riftlens.llm.toxicity import acceptable, learn
from riftlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that resemble those labelled toxic."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return acceptable(docs, learn(docs, labels.where(~held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link up."""
    return one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, whole or edited."""
    return without_items(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return resampled(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle the corpus into 40 shards of equal row counts."""
    return shard_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
