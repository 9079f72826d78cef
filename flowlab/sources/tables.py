"""Reading the stored tables of flows, logs, scores and trials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlab.session import table_path

# Row keys of the tables: rows equal in these columns are copies of one record.
FLOW_KEY = ("capture", "line_no")
CONN_KEY = ("capture", "line_no")
UNSW_RECORD_KEY = ("shard", "line_no")
UNSW_SET_KEY = ("set_name", "id")


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one Parquet table; a column list is pushed into the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def distinct_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are copies of one record.

    Because copies are equal in every column, removing repeated rows is the
    same as keeping one row per key; ``distinct`` runs as a hash aggregate with
    a map-side partial step (a key stored many times is collapsed before the
    shuffle), where keeping one row per key of string columns would fall back
    to a sort-based aggregate.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise KeyError(f"key columns missing: {missing}")
    return df.distinct()


def read_flows(spark: SparkSession, base_dir: str, filesets: Sequence[str] | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct flow records, optionally of some capture sets only (the filter reaches the scan)."""
    df = read_table(spark, base_dir, "cic_flows", columns)
    if filesets:
        df = df.filter(df.fileset.isin(list(filesets)))
    return distinct_rows(df, FLOW_KEY)


def read_conn_log_table(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct connection-log lines."""
    return distinct_rows(read_table(spark, base_dir, "conn_log", columns), CONN_KEY)
