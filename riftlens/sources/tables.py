"""Locating the stored tables and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "riftlens.output.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table, e.g. ``match_docs``, from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``riftlens.output.dir`` if set, else ``spark.checkpoint.dir``.

    Only a local-mode session with neither set gets a folder of its own, which
    is then also registered as its checkpoint folder.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or riftlens.output.dir) to a shared folder")
        base = tempfile.mkdtemp(prefix="riftlens-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/riftlens"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, under the shared work folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared work area and read it back, so that later steps don't compute it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_digest(spark: SparkSession, source: str) -> str:
    """A short name for a folder of tables as it is now: its path, and the name, size and time of each file."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(source.rstrip("/"))
    fs, found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), []
    if fs.exists(folder):
        files = fs.listFiles(folder, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join([source.rstrip("/"), *sorted(found)]).encode()).hexdigest()[:12]


def keyed_dir(spark: SparkSession, name: str, source: str, **params) -> str:
    """A stable folder under the shared work folder for a table built from ``source`` with ``params``.

    The same source and parameters always name the same folder, so a stored
    table can be reused; any change, also of the source's files, names a new one.
    """
    digest = source_digest(spark, source)
    key = "_".join(f"{k}={str(v).lower()}" for k, v in sorted(params.items()))
    return f"{shared_dir(spark)}/{name}/source={digest}/{key}"


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI or plain path (for small local checks)."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the filesystem Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


__all__ = ["read_table", "shared_dir", "work_dir", "stored", "keyed_dir", "source_digest", "local_path", "exists", "list_files"]
