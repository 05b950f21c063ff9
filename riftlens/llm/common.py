"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riftlens.sources.tables import work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    It cuts lineage: a lost executor costs one read, not the steps before it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """A long that tells documents apart by doc_id and text; null doc_ids count, and only full repeats share it."""
    return F.xxhash64(docs["doc_id"], docs["text"], docs["doc_id"].isNull())


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str, row: str = "_row") -> DataFrame:
    """``df``, stored with a distinct number for each row in the column ``row``, so that repeated and null ids can be told apart."""
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name)


def uniform(*columns, seed: int = 0) -> Column:
    """A repeatable, uniformly spread long from 0 to 2^62 - 1, decided by ``columns`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 2)


def running_total(df: DataFrame, group: list[str], bucket: Column, order: list, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come earlier.

    The order is ``bucket`` (an integer that never falls along it), then
    ``order``. Only one bucket is sorted in one place, so a group may hold any
    share of the rows. ``df`` is read twice: pass a stored or cheap one. Group
    columns must not be null.
    """
    keys = [*group, "_bucket"]
    rows = df.withColumn("_bucket", bucket)
    before = F.sum("_sum").over(Window.partitionBy(*group).orderBy("_bucket")) - F.col("_sum")
    starts = rows.groupBy(*keys).agg(F.sum(value).alias("_sum")).select(*keys, before.alias("_start"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum(value).over(within), F.lit(0))
    return rows.join(starts, keys).withColumn(out, F.col("_start") + inner).drop("_bucket", "_start")


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds at most ``most`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, ends - ends[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
