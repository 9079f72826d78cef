"""Readers for the raw capture formats: flow-meter CSVs, headerless shards named by a
column dictionary, tab-separated connection logs, tolerant reads and training histories.

Every reader is one Spark scan (no concatenation of files on one machine);
the file a row came from is kept from ``_metadata.file_path``. Cells are read
as text and typed afterwards with ``try_cast``, so a bad cell becomes null
rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.operators.clean import normalize_name
from flowlab.sources.sinks import _fs

# Field names of a labelled connection log, in file order (dots become underscores).
CONN_LOG_FIELDS = ["ts", "uid", "id.orig_h", "id.orig_p", "id.resp_h", "id.resp_p", "proto", "service", "duration",
                   "orig_bytes", "resp_bytes", "conn_state", "local_orig", "local_resp", "missed_bytes", "history",
                   "orig_pkts", "orig_ip_bytes", "resp_pkts", "resp_ip_bytes", "label"]


def text_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def first_line(spark: SparkSession, path: str, encoding: str = "utf-8") -> str:
    """The header line of one file, read through the cluster file system (no Spark job)."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, encoding))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip("﻿")


def unique_names(raw: Sequence[str], remove_spaces: bool = False) -> list[str]:
    """Normalized names; a blank name becomes ``unnamed_<i>``, a repeated one gets its position as suffix."""
    names = [normalize_name(n, remove_spaces) or f"unnamed_{i}" for i, n in enumerate(raw)]
    return [f"{n}_{i}" if names.count(n) > 1 else n for i, n in enumerate(names)]


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """A CSV file with a header; every cell as text unless a schema is given."""
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path if isinstance(path, str) else list(path))


def read_collated(spark: SparkSession, paths: Sequence[str], remove_spaces: bool = False) -> DataFrame:
    """Several CSV files with the same header, as one table in list order.

    Headers are compared first (a multi-file read matches columns by
    position); names are normalized and made unique; ``source`` and
    ``source_rank`` name each row's file and its place in the list.
    """
    headers = [first_line(spark, p) for p in paths]
    if len(set(headers)) > 1:
        raise ValueError("files have different headers: " + "; ".join(sorted(set(headers))[:3]))
    names = unique_names(next(iter(headers)).split(","), remove_spaces) if headers else []
    df = spark.read.option("header", "true").schema(text_schema(names)).csv(list(paths))
    rank = F.create_map(*[x for i, p in enumerate(paths) for x in (F.lit(_qualified(spark, p)), F.lit(i))])
    source = F.col("_metadata.file_path")
    return df.select("*", source.alias("source"), F.try_element_at(rank, source).alias("source_rank"))


def _qualified(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString())


def read_with_dictionary(spark: SparkSession, paths: Sequence[str], dictionary: str, encoding: str = "ISO-8859-1",
                         name_column: str = "Name") -> DataFrame:
    """Headerless shards whose column names come from a side dictionary file (one name per row)."""
    side = spark.read.option("header", "true").option("encoding", encoding).csv(dictionary)
    raw = [r[name_column] for r in side.select(name_column).collect()]
    names = unique_names(raw, remove_spaces=True)
    df = spark.read.option("header", "false").schema(text_schema(names)).csv(list(paths))
    return df.withColumn("source", F.col("_metadata.file_path"))


def read_typed(spark: SparkSession, path: str, categorical: Sequence[str] = ()) -> DataFrame:
    """A CSV with a header and inferred number columns; the listed columns keep their text as it is (``007``)."""
    reader = spark.read.option("header", "true")
    inferred = reader.option("inferSchema", "true").csv(path).schema
    fields = [T.StructField(f.name, T.StringType()) if f.name in categorical else f for f in inferred]
    return spark.read.option("header", "true").schema(T.StructType(fields)).csv(path)


def read_conn_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Tab-separated connection logs: '#' lines skipped, no quoting, fixed field names; ``capture`` is the path."""
    names = [n.replace(".", "_") for n in CONN_LOG_FIELDS]
    df = (spark.read.option("sep", "\t").option("comment", "#").option("quote", "").option("header", "false")
          .schema(text_schema(names)).csv(paths if isinstance(paths, str) else list(paths)))
    return df.withColumn("capture", F.col("_metadata.file_path"))


def read_tolerant(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                  header: bool = True) -> DataFrame:
    """Typed rows of a CSV, skipping lines that do not parse (and a header line when present).

    Each line is parsed on its own with ``from_csv``, so which lines are kept
    never depends on the columns a later step selects.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField("__corrupt", T.StringType())])
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths)
    if header:
        lines = lines.filter(F.col("value") != F.lit(first_line(spark, paths[0])))
    parsed = lines.select(F.from_csv("value", with_corrupt.simpleString(),
                                     {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__corrupt"}).alias("r"))
    return parsed.select("r.*").filter(F.col("__corrupt").isNull()).drop("__corrupt")


def read_histories(spark: SparkSession, directory: str) -> DataFrame:
    """Training histories stored as one CSV per run: ``run_id`` is the file stem, ``epoch`` the row position."""
    from flowlab.operators.ordering import with_positions

    df = spark.read.option("header", "true").option("inferSchema", "true").csv(directory.rstrip("/") + "/*.csv")
    named = df.withColumn("run_id", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1)).withColumn(
        "__block", F.col("_metadata.file_block_start")).withColumn("__seq", F.monotonically_increasing_id())
    ranked = with_positions(named, ["run_id"], ["__block", "__seq"], name="__pos")
    return ranked.withColumn("epoch", (F.col("__pos") - 1).cast("int")).drop("__block", "__seq", "__pos")
