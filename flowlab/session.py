"""Session helpers: building a local session and finding the shared work folder.

Jobs that store tables (cached cleaned flows, fitted vocabularies, models,
batches) write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so written tables survive the loss of
any executor and cut long lineages.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "flowlab",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    Adaptive execution is on so that small build sides become broadcasts at run
    time and skewed shuffle partitions are split; the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables written by jobs.

    It is ``spark.checkpoint.dir`` when the session names one. A local session
    without that setting gets a fresh temporary folder, which is then also set as
    its checkpoint folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of the machine.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="flowlab-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, one level per part (made safe for file names)."""
    safe = [re.sub(r"[^A-Za-z0-9_.=-]+", "_", p) for p in parts]
    return os.path.join(shared_dir(spark), "flowlab", *safe)


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def cut_lineage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to the shared folder and continue from the stored copy.

    Long pipelines reuse intermediate results in several branches. Storing them
    once keeps the plan small, lets each branch read only its columns, and means
    that a lost executor's work is read again rather than recomputed from the
    raw scan. Every call writes a folder of its own. ``compression`` names a codec
    other than the session's, such as a denser one for long texts.
    """
    spark = df.sparkSession
    path = job_dir(spark, "stored", uuid.uuid4().hex)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run NumPy code inside tasks need the package on the executors.
    A zip of it is written to the shared folder (named by its content hash, so
    it is written once per version) and added to the job's Python files, as
    ``--py-files`` would; executors fetch it from shared storage.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import hashlib
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    data = buffer.getvalue()
    archive = job_dir(spark, "packages", hashlib.md5(data).hexdigest()) + "/flowlab.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
