"""Streaming ingest of flow captures into a typed, validated table with a quarantine.

The flow table is read as a stream of files (new capture files are picked up
as they land). Each micro-batch is typed and validated; good rows go to the
flow table and rejected rows, with a reason, to the quarantine. Both sinks are
Spark's file sinks, which commit each micro-batch atomically in their
metadata log, and both queries keep their progress in checkpoints below the
shared folder: a restart after a stop at any point resumes from the last
committed batch, so no row is lost or written twice. Rows stored twice are
removed by a streaming de-duplication on (capture, line_no) whose state lives
in the checkpoint as well.

That state holds one entry per key ever seen (rows carry no event time that
would let a watermark expire keys), so it grows with the table. Unless the
session names a state store, the queries use the RocksDB store, which keeps
state on executor disks with only a block cache in memory and uploads changes
to the checkpoint; its key space is split over ``spark.sql.shuffle.partitions``
state partitions, fixed when a checkpoint is first created.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.columns import finite_or_null
from flowlab.session import job_dir, table_path
from flowlab.sources.sinks import _fs

HEADER_LABEL = "Label"
BENIGN_NAMES = ("BENIGN", "Benign")
REQUIRED = ["flow_duration", "total_fwd_packets", "total_bwd_packets"]
OUTPUT = ["capture", "line_no", "fileset", "timestamp", "dst_ip", "dst_port", "protocol", "flow_duration",
          "total_fwd_packets", "total_bwd_packets", "flow_bytes_per_s", "flow_packets_per_s", "label", "attack"]


def rejection_reason() -> Column:
    """Why a row is set aside, or null when it is kept."""
    reason = F.when(F.col("label") == F.lit(HEADER_LABEL), F.lit("repeated header line"))
    for c in REQUIRED:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing {c}"))
    return reason


def typed_flows(df: DataFrame) -> DataFrame:
    """The kept columns, rates with NaN and infinities as null, and the 0/1 attack flag."""
    attack = F.when(F.col("label").isin(*BENIGN_NAMES), F.lit(0)).otherwise(F.lit(1)).cast("int")
    cleaned = {"flow_bytes_per_s": finite_or_null("flow_bytes_per_s"),
               "flow_packets_per_s": finite_or_null("flow_packets_per_s"), "attack": attack}
    return df.select(*[cleaned[c].alias(c) if c in cleaned else F.col(c) for c in OUTPUT])


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession):
    """Start queries with the RocksDB state store unless the session names a store.

    A query takes its store from the session when it starts and records it in
    its checkpoint, so the setting is removed again right after the start.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_KEY, ROCKSDB_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_KEY)


def start_ingest(spark: SparkSession, source: str, root: str, files_per_trigger: int = 16):
    """Start the two streaming queries (flows and quarantine); returns them."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    fs, hpath = _fs(spark, source)
    if fs.getFileStatus(hpath).isDirectory():
        stream = reader.parquet(source)
    else:
        # A table stored as one file: watch its folder for files of that name.
        stream = reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    stream = stream.withColumn("__reason", rejection_reason())
    good = typed_flows(stream.filter(F.col("__reason").isNull()).dropDuplicates(["capture", "line_no"]))
    bad = stream.filter(F.col("__reason").isNotNull()).select("capture", "line_no", F.col("__reason").alias("reason"))
    with disk_backed_state(spark):
        flows_query = (good.writeStream.format("parquet").option("path", root + "/flows")
                       .option("checkpointLocation", root + "/checkpoints/flows").trigger(availableNow=True)
                       .start())
    quarantine_query = (bad.writeStream.format("parquet").option("path", root + "/quarantine")
                        .option("checkpointLocation", root + "/checkpoints/quarantine").trigger(availableNow=True)
                        .start())
    return flows_query, quarantine_query


def ingest_flow_captures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the flow table into the typed flow table and the quarantine; return the flow table.

    Runs until every available file is processed. Calling it again resumes
    from the checkpoints and adds only files not yet ingested.
    """
    source = table_path(base_dir, "cic_flows")
    root = out_dir or job_dir(spark, "ingest", hashlib.md5(source.encode()).hexdigest()[:16])
    for query in start_ingest(spark, source, root):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"ingest stopped: {query.exception()}")
    return spark.read.parquet(root + "/flows").select(*OUTPUT)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root + "/quarantine")


INGEST_FLOW_CAPTURES_SQL = """
SELECT capture, line_no, fileset, timestamp, dst_ip, dst_port, protocol, flow_duration, total_fwd_packets,
  total_bwd_packets, CASE WHEN isfinite(flow_bytes_per_s) THEN flow_bytes_per_s END AS flow_bytes_per_s,
  CASE WHEN isfinite(flow_packets_per_s) THEN flow_packets_per_s END AS flow_packets_per_s, label,
  CASE WHEN label IN ('BENIGN', 'Benign') THEN 0 ELSE 1 END AS attack
FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows)
WHERE (label IS NULL OR label <> 'Label') AND flow_duration IS NOT NULL AND total_fwd_packets IS NOT NULL
  AND total_bwd_packets IS NOT NULL
"""
