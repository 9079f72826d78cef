"""Jobs over raw capture files stored as text lines (``raw_captures``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.plans.prepare import ids17_splits
from flowlab.session import cut_lineage, job_dir
from flowlab.sources.lines import FLOW_MEASURES, parse_conn_lines, parse_flow_lines
from flowlab.sources.sinks import new_run_dir, write_names, write_table
from flowlab.sources.tables import read_table


def _with_rejects(spark: SparkSession, name: str, parsed: tuple[DataFrame, DataFrame], out_dir: str | None) -> DataFrame:
    rows, rejected = parsed
    write_table(rejected, new_run_dir(out_dir or job_dir(spark, "rejected", name)))
    return rows


def read_raw_flow_captures(spark: SparkSession, base_dir: str, fileset: str | None = None,
                           rejects_dir: str | None = None) -> DataFrame:
    """Typed flows of the raw CSV files, of one capture set or all; rejected files and lines are written with a reason."""
    lines = read_table(spark, base_dir, "raw_captures").where(F.col("capture").endswith(".csv"))
    if fileset is not None:
        lines = lines.where(F.col("fileset") == fileset)
    return _with_rejects(spark, "flow_captures", parse_flow_lines(lines), rejects_dir)


def read_raw_conn_logs(spark: SparkSession, base_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed rows of the raw labelled connection logs; rejected lines are written with a reason."""
    lines = read_table(spark, base_dir, "raw_captures").where(F.col("capture").endswith("conn.log.labeled"))
    return _with_rejects(spark, "conn_logs", parse_conn_lines(lines), rejects_dir)


def raw_captures_to_split_files(spark: SparkSession, base_dir: str, seed: int = 1337, k: int = 5,
                                out_dir: str | None = None) -> DataFrame:
    """From raw ids17 files to balanced, standardized train, validation and test CSV files; returns what they hold.

    Below a folder of the run: ``csv/<split>`` with one named column per kept feature, the scaler's ``moments``,
    training ``batches``, the ``feature_names``, and the ``rejected`` files and lines.
    """
    root = new_run_dir(out_dir or job_dir(spark, "raw_captures_to_split_files"))
    flows = cut_lineage(read_raw_flow_captures(spark, base_dir, "ids17", rejects_dir=root + "/rejected"))
    rows, names, moments, batches = ids17_splits(flows, FLOW_MEASURES, keep=1.0, seed=seed, k=k)
    write_names(spark, names, root + "/feature_names")
    write_table(moments.coalesce(1), root + "/moments")
    write_table(batches.repartitionByRange("batch_id").sortWithinPartitions("rank"), root + "/batches")
    values = [F.col("features")[i].alias(n) for i, n in enumerate(names)]
    table = rows.select("row_id", "split", "synthetic", *values, "label")
    schema = ", ".join(["row_id bigint", "synthetic boolean", *[f"{n} double" for n in names], "label int"])
    written = None
    for split in ("train", "validation", "test"):
        path = write_table(table.where(F.col("split") == split).drop("split"), f"{root}/csv/{split}", fmt="csv")
        part = spark.read.option("header", "true").schema(schema).csv(path).withColumn("split", F.lit(split))
        written = part if written is None else written.unionByName(part)
    features = [F.col(c) if c in names else F.lit(None).cast("double").alias(c) for c in FLOW_MEASURES]
    return written.select("row_id", "split", "synthetic", *features, "label")
