"""Stored tables whose cohorts are replaced together, in one step.

A writer leaves the current files alone: it writes a new version beside them and
then adds a small manifest that says which version each cohort of each table is
read from. Readers follow the latest complete manifest, so they see all tables
of a run or none of them, and a run that stops halfway changes nothing. Versions that no
manifest names any longer may be deleted when no reader uses them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riftlens.functions.columns import select_cohorts
from riftlens.sources.tables import list_files

ATTEMPTS = 20


class Manifest:
    """A small JSON object in ``folder``, changed by adding numbered files; the last complete one counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def latest(self) -> tuple[int, dict]:
        """Number of the last file, and the content of the last complete one."""
        names = list_files(self.spark, self.folder)
        for name in reversed(names):
            try:
                found = json.loads(self.spark.read.text(f"{self.folder}/{name}", wholetext=True).first()[0])
                return int(names[-1].split(".")[0]), found
            except (TypeError, ValueError):  # its writer stopped while writing it
                continue
        return (int(names[-1].split(".")[0]) if names else 0), {}

    def publish(self, number: int, content: dict) -> bool:
        """Write file ``number``, unless another run has taken it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number:010d}.json")
        try:
            out = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
        except Py4JJavaError as error:
            if "exist" in str(error.java_exception):
                return False
            raise
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        return True

    def change(self, update: Callable[[dict], dict]) -> None:
        """Publish what ``update`` makes of the current content; start again if another run was faster."""
        for _ in range(ATTEMPTS):
            last, content = self.latest()
            if self.publish(last + 1, update(content)):
                return
        raise RuntimeError(f"other runs kept changing {self.folder}")


class CohortTables:
    """The tables under ``root``, each with a column ``cohort``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = Manifest(spark, f"{self.root}/_manifests")

    def replace(self, tables: dict[str, DataFrame], cohorts: list[str] | None = None,
                observed: dict[str, tuple[Observation, Column]] | None = None) -> None:
        """Store ``tables`` in place of the rows that ``cohorts`` (default: all) had in them.

        A cohort without new rows is empty afterwards. Rows are brought together by cohort before
        writing, in files of even size. Runs for different cohorts may overlap.
        ``observed`` has, by table, an observation and the aggregate that it gets from the rows as they are written.
        """
        version, written = f"v{uuid.uuid4().hex}", {}
        for name, df in tables.items():
            path = f"{self.root}/{name}/version={version}"
            rows = df.hint("rebalance", F.col("cohort"))
            if observed and name in observed:  # behind the exchange: adaptive execution drops what stands before one without rows
                rows = rows.observe(*observed[name])
            rows.write.partitionBy("cohort").parquet(path)
            written[name] = [f.split("=", 1)[1] for f in list_files(self.spark, path) if f.startswith("cohort=")]

        def switched(current: dict) -> dict:
            for name, found in written.items():
                kept = {} if cohorts is None else {c: v for c, v in current.get(name, {}).get("cohorts", {}).items() if c not in cohorts}
                current[name] = {"schema": tables[name].schema.json(), "cohorts": kept | dict.fromkeys(found, version)}
            return current

        self.manifest.change(switched)

    def read(self, name: str, selector: str = "", state: dict | None = None) -> DataFrame:
        """Table ``name`` as of now, or as of ``state`` (see ``snapshot``), for the cohorts that ``selector`` chooses."""
        table = (state or self.snapshot())[name]
        schema = T.StructType.fromJson(json.loads(table["schema"]))
        by_version: dict[str, list[str]] = {}
        for cohort, version in table["cohorts"].items():
            by_version.setdefault(version, []).append(cohort)
        if not by_version:
            return self.spark.createDataFrame([], schema)
        folder = f"{self.root}/{name}"
        rows = (self.spark.read.schema(T.StructType([*schema, T.StructField("version", T.StringType())])).option("basePath", folder)
                .parquet(*[f"{folder}/version={v}" for v in by_version]))
        current = reduce(lambda a, b: a | b, [(F.col("version") == v) & F.col("cohort").isin(cs) for v, cs in by_version.items()])
        return select_cohorts(rows.where(current), selector).select(*schema.names)

    def snapshot(self) -> dict:
        """What the tables hold now; tables read with the same snapshot belong together."""
        found = self.manifest.latest()[1]
        if not found:
            raise FileNotFoundError(f"no stored tables under {self.root}")
        return found


def read_stored(spark: SparkSession, path: str, selector: str = "") -> DataFrame:
    """The current rows of a stored table named by its path, for example ``<folder>/minutes``."""
    root, name = path.rstrip("/").rsplit("/", 1)
    return CohortTables(spark, root).read(name, selector)
