"""Writing results: split tables, stored caches with completion markers, small metadata.

Every write goes to a folder of its own (never over an existing path), so a
stopped job can leave only an unmarked folder behind, which readers ignore.
A complete write is marked by Spark's ``_SUCCESS`` file, written at job commit.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def input_version(spark: SparkSession, path: str) -> str:
    """A name for the present state of a stored table: its path and the names, sizes and times of its files.

    Results kept under this name are built again once files are added or replaced.
    """
    fs, hpath = _fs(spark, path)
    seen = [path]
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(seen)).encode()).hexdigest()[:16]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def new_run_dir(root: str) -> str:
    """A fresh folder name below ``root`` for one write: time-ordered and unique."""
    return f"{root.rstrip('/')}/run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, fmt: str = "parquet",
                header: bool = True) -> str:
    """Write a table to a new path; an existing path is an error, never overwritten."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """The newest committed run folder below ``root``, if any."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return None
    runs = sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
    for name in reversed([r for r in runs if r.startswith("run-")]):
        candidate = f"{root.rstrip('/')}/{name}"
        if is_complete(spark, candidate):
            return candidate
    return None


def materialize(spark: SparkSession, root: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the committed table stored below ``root``, or build, store and read it.

    A run stopped mid-write leaves a folder without a marker; it is ignored and
    the table is built again into a new folder.
    """
    done = latest_complete(spark, root)
    if done is None:
        done = write_table(build(), new_run_dir(root))
    return spark.read.parquet(done)


def write_splits(df: DataFrame, path: str, fmt: str = "parquet", feature_names: Sequence[str] | None = None) -> str:
    """Write rows partitioned by ``split`` so each split is its own folder (pruned on read).

    Given ``feature_names``, the ``features`` array becomes one column per name, as text formats need.
    """
    if feature_names is not None:
        values = [F.col("features")[i].alias(n) for i, n in enumerate(feature_names)]
        df = df.select(*[c for c in df.columns if c != "features"], *values)
    elif fmt == "csv" and "features" in df.columns:
        raise ValueError("CSV has no arrays: give the feature names")
    return write_table(df, path, partition_by=["split"], fmt=fmt)


def load_splits(spark: SparkSession, path: str, splits: Sequence[str] | None = None) -> DataFrame:
    """Read split rows back; a split filter prunes the other folders."""
    df = spark.read.parquet(path)
    return df.filter(F.col("split").isin(list(splits))) if splits else df


def write_names(spark: SparkSession, names: Sequence[str], path: str) -> str:
    """Write an ordered name list (for example feature names) as a small table."""
    rows = [(i, n) for i, n in enumerate(names)]
    return write_table(spark.createDataFrame(rows, "position int, name string").coalesce(1), path)
