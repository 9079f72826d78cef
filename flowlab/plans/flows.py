"""Jobs over the flow-meter records (``cic_flows``): labels, profiles, splits, scaling.

Every job reads the whole table (filtered by capture set where the job is about
one set), de-duplicates rows stored twice on (capture, line_no), and works per
capture set. The ``*_SQL`` constants state the same results in plain SQL over
the table; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.columns import binarize, hash_bits, is_bad_value, is_finite, key_text, log_magnitude
from flowlab.operators.clean import DropNullColumns, bad_value_counts
from flowlab.operators.features import Standardize
from flowlab.operators.ordering import every_nth, with_positions
from flowlab.operators.sampling import downsample_stratified, split_ordered, split_random, split_stratified
from flowlab.session import cut_lineage, job_dir, table_path
from flowlab.sources.sinks import input_version, materialize, new_run_dir, write_table
from flowlab.sources.tables import FLOW_KEY, read_flows, read_table

# Name of benign traffic in each capture set (exact, case-sensitive).
BENIGN_NAMES = {"ids17": "BENIGN", "ids18": "Benign", "ids18_wide": "Benign",
                "ddos19_train": "BENIGN", "ddos19_test": "BENIGN"}
# Raw label of a header line repeated inside a capture file.
HEADER_LABEL = "Label"

# Flow measures (numeric columns other than ports and protocol).
MEASURES = ["flow_duration", "total_fwd_packets", "total_bwd_packets", "total_length_fwd_packets",
            "total_length_bwd_packets", "fwd_packet_length_max", "flow_bytes_per_s", "flow_packets_per_s",
            "flow_iat_mean", "fwd_psh_flags", "bwd_psh_flags", "init_win_bytes_forward", "syn_flag_count"]
SCALED_MEASURES = ["flow_duration", "total_fwd_packets", "total_bwd_packets", "total_length_fwd_packets",
                   "total_length_bwd_packets", "flow_bytes_per_s", "flow_packets_per_s", "flow_iat_mean"]
LOG_MEASURES = ["flow_duration", "total_fwd_packets", "total_length_fwd_packets", "flow_bytes_per_s",
                "flow_packets_per_s", "flow_iat_mean"]


def benign_name(fileset: str | Column = "fileset") -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in BENIGN_NAMES.items() for x in kv])
    return F.try_element_at(lookup, F.col(fileset) if isinstance(fileset, str) else fileset)


def attack_flag(label: str = "label", fileset: str = "fileset") -> Column:
    """0 when the raw label is exactly its capture set's benign name, else 1."""
    return binarize(label, benign_name(fileset))


def flows(spark: SparkSession, base_dir: str, filesets=None, columns=None) -> DataFrame:
    return read_flows(spark, base_dir, filesets, columns)


def numeric_flow_columns(df: DataFrame) -> list[str]:
    from flowlab.functions.columns import numeric_columns
    return numeric_columns(df.schema, exclude=("line_no",))


# ---- labels ----------------------------------------------------------------

def binarize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flow row with a 0/1 attack label from its raw label and its capture set's benign name."""
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset", "label"])
    return df.select("capture", "line_no", "fileset", "label", attack_flag().alias("attack"))


BINARIZE_LABELS_SQL = """
SELECT capture, line_no, fileset, label,
       CASE WHEN label = (CASE WHEN fileset IN ('ids17','ddos19_train','ddos19_test') THEN 'BENIGN'
                               WHEN fileset IN ('ids18','ids18_wide') THEN 'Benign' END) THEN 0 ELSE 1 END AS attack
FROM (SELECT DISTINCT capture, line_no, fileset, label FROM cic_flows)
"""


def binary_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture set: benign and attack rows, attack share and the rows balancing would add."""
    labelled = binarize_labels(spark, base_dir).filter(F.col("label").isNull() | (F.col("label") != HEADER_LABEL))
    agg = labelled.groupBy("fileset").agg(F.count_if(F.col("attack") == 0).alias("benign"),
                                          F.count_if(F.col("attack") == 1).alias("attack"))
    return agg.select("fileset", "benign", "attack",
                      (F.col("attack") / (F.col("benign") + F.col("attack"))).alias("attack_share"),
                      F.abs(F.col("benign") - F.col("attack")).alias("synthetic_needed"))


BINARY_CLASS_BALANCE_SQL = f"""
WITH b AS ({BINARIZE_LABELS_SQL}), k AS (SELECT * FROM b WHERE label IS NULL OR label <> 'Label')
SELECT fileset, count(*) FILTER (WHERE attack = 0) AS benign, count(*) FILTER (WHERE attack = 1) AS attack,
       (count(*) FILTER (WHERE attack = 1))::DOUBLE / count(*) AS attack_share,
       abs(count(*) FILTER (WHERE attack = 0) - count(*) FILTER (WHERE attack = 1)) AS synthetic_needed
FROM k GROUP BY fileset
"""


def label_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact raw label in each capture set, most frequent first (ties by label)."""
    from pyspark.sql import Window
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset", "label"]).filter(F.col("label").isNotNull())
    counts = df.groupBy("fileset", "label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("fileset").orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.select("fileset", "label", "rows", F.row_number().over(w).cast("int").alias("rank"))


LABEL_VALUE_COUNTS_SQL = """
SELECT fileset, label, count(*) AS rows,
       CAST(row_number() OVER (PARTITION BY fileset ORDER BY count(*) DESC, label ASC) AS INTEGER) AS rank
FROM (SELECT DISTINCT capture, line_no, fileset, label FROM cic_flows) WHERE label IS NOT NULL
GROUP BY fileset, label
"""


# ---- dirty values ----------------------------------------------------------

def dirty_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture set and numeric column: rows, nulls, NaN, infinities, negatives and zeros (one pass)."""
    cols = numeric_flow_columns(read_table(spark, base_dir, "cic_flows"))
    df = flows(spark, base_dir, columns=list(dict.fromkeys(["capture", "line_no", "fileset", *cols])))
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        x = F.col(c)
        nan = F.isnan(x) if c in floats else F.lit(False)
        pinf = (x == F.lit(float("inf"))) if c in floats else F.lit(False)
        ninf = (x == F.lit(float("-inf"))) if c in floats else F.lit(False)
        aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"), F.count_if(nan).alias(f"{c}__nans"),
                 F.count_if(pinf).alias(f"{c}__pos_inf"), F.count_if(ninf).alias(f"{c}__neg_inf"),
                 F.count_if(is_finite(x) & (x < 0)).alias(f"{c}__negatives"),
                 F.count_if(is_finite(x) & (x == 0)).alias(f"{c}__zeros")]
    wide = df.groupBy("fileset").agg(*aggs)
    stats = ["nulls", "nans", "pos_inf", "neg_inf", "negatives", "zeros"]
    parts = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{s}").alias(s) for s in stats]) for c in cols]
    long = wide.select("fileset", F.col("__rows").alias("rows"), F.explode(F.array(*parts)).alias("p"))
    return long.select("fileset", "p.column_name", "rows", *[f"p.{s}" for s in stats])


def _dirty_profile_sql() -> str:
    ints = ["src_port", "dst_port", "protocol", "flow_duration", "total_fwd_packets", "total_bwd_packets",
            "fwd_psh_flags", "bwd_psh_flags", "init_win_bytes_forward", "syn_flag_count"]
    floats = ["total_length_fwd_packets", "total_length_bwd_packets", "fwd_packet_length_max",
              "flow_bytes_per_s", "flow_packets_per_s", "flow_iat_mean"]
    parts = []
    for c in ints + floats:
        if c in floats:
            nan, pinf, ninf = f"isnan({c})", f"{c} = 'inf'::DOUBLE", f"{c} = '-inf'::DOUBLE"
            fin = f"isfinite({c})"
        else:
            nan = pinf = ninf = "false"
            fin = f"{c} IS NOT NULL"
        parts.append(f"""SELECT fileset, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {nan}) AS nans,
  count(*) FILTER (WHERE {pinf}) AS pos_inf, count(*) FILTER (WHERE {ninf}) AS neg_inf,
  count(*) FILTER (WHERE {fin} AND {c} < 0) AS negatives, count(*) FILTER (WHERE {fin} AND {c} = 0) AS zeros
FROM d GROUP BY fileset""")
    return "WITH d AS (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows)\n" + "\nUNION ALL\n".join(parts)


DIRTY_VALUE_PROFILE_SQL = _dirty_profile_sql()


def drop_null_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture set and column: rows holding a null (or NaN / infinity) and whether the column survives."""
    df = flows(spark, base_dir).filter(F.col("label").isNull() | (F.col("label") != HEADER_LABEL))
    cols = [c for c in df.columns if c not in ("capture", "line_no", "fileset", "label")]
    counts = bad_value_counts(df, cols, ["fileset"])
    return counts.select("fileset", "column_name", F.col("bad").cast("long"), (F.col("bad") == 0).alias("kept"))


def _drop_null_columns_sql() -> str:
    floats = ["total_length_fwd_packets", "total_length_bwd_packets", "fwd_packet_length_max",
              "flow_bytes_per_s", "flow_packets_per_s", "flow_iat_mean"]
    others = ["flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp", "flow_duration",
              "total_fwd_packets", "total_bwd_packets", "fwd_psh_flags", "bwd_psh_flags",
              "init_win_bytes_forward", "syn_flag_count", "similar_http"]
    parts = []
    for c in others + floats:
        cond = f"{c} IS NULL OR NOT isfinite({c})" if c in floats else f"{c} IS NULL"
        parts.append(f"SELECT fileset, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS bad, "
                     f"count(*) FILTER (WHERE {cond}) = 0 AS kept FROM d GROUP BY fileset")
    return ("WITH d AS (SELECT * FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows) "
            "WHERE label IS NULL OR label <> 'Label')\n" + "\nUNION ALL\n".join(parts))


DROP_NULL_COLUMNS_SQL = _drop_null_columns_sql()


def drop_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow rows whose measures are all present and finite."""
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset", *MEASURES])
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    cond = None
    for c in MEASURES:
        bad = is_bad_value(c, c in floats)
        cond = bad if cond is None else cond | bad
    return df.filter(~cond).select("capture", "line_no", "fileset")


DROP_NULL_ROWS_SQL = """
SELECT capture, line_no, fileset FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows)
WHERE flow_duration IS NOT NULL AND total_fwd_packets IS NOT NULL AND total_bwd_packets IS NOT NULL
  AND isfinite(total_length_fwd_packets) AND isfinite(total_length_bwd_packets) AND isfinite(fwd_packet_length_max)
  AND isfinite(flow_bytes_per_s) AND isfinite(flow_packets_per_s) AND isfinite(flow_iat_mean)
  AND fwd_psh_flags IS NOT NULL AND bwd_psh_flags IS NOT NULL AND init_win_bytes_forward IS NOT NULL
  AND syn_flag_count IS NOT NULL
"""


def log_magnitude_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-tailed measures compressed by ln(1 + |x|)."""
    df = flows(spark, base_dir, columns=["capture", "line_no", *LOG_MEASURES])
    return df.select("capture", "line_no", *[log_magnitude(c).alias(c) for c in LOG_MEASURES])


LOG_MAGNITUDE_SQL = """
SELECT capture, line_no, ln(1 + abs(flow_duration::DOUBLE)) AS flow_duration,
  ln(1 + abs(total_fwd_packets::DOUBLE)) AS total_fwd_packets,
  ln(1 + abs(total_length_fwd_packets)) AS total_length_fwd_packets, ln(1 + abs(flow_bytes_per_s)) AS flow_bytes_per_s,
  ln(1 + abs(flow_packets_per_s)) AS flow_packets_per_s, ln(1 + abs(flow_iat_mean)) AS flow_iat_mean
FROM (SELECT DISTINCT capture, line_no, flow_duration, total_fwd_packets, total_length_fwd_packets, flow_bytes_per_s,
      flow_packets_per_s, flow_iat_mean FROM cic_flows)
"""


# ---- order, thinning and splits ------------------------------------------

def file_positions(df: DataFrame) -> DataFrame:
    """Rows numbered 1..N per capture set in file order (capture, then line_no)."""
    return with_positions(df, ["fileset"], ["capture", "line_no"], name="position")


def every_nth_rows(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Every n-th row of each capture set in file order."""
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset"])
    return every_nth(file_positions(df), n).select("fileset", "capture", "line_no", "position")


_POSITIONS_SQL = """(SELECT fileset, capture, line_no,
   row_number() OVER (PARTITION BY fileset ORDER BY capture, line_no) AS position,
   count(*) OVER (PARTITION BY fileset) AS n
 FROM (SELECT DISTINCT capture, line_no, fileset FROM cic_flows))"""

EVERY_NTH_ROWS_SQL = f"SELECT fileset, capture, line_no, position FROM {_POSITIONS_SQL} WHERE position % 100 = 0"


def split_ordered_flows(spark: SparkSession, base_dir: str, train: float = 0.8) -> DataFrame:
    """First floor(train * N) rows of each capture set in file order train, the rest test."""
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset"])
    out = split_ordered(df, ["fileset"], ["capture", "line_no"], train)
    return out.select("fileset", "capture", "line_no", "position", "split")


SPLIT_ORDERED_SQL = f"""SELECT fileset, capture, line_no, position,
  CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM {_POSITIONS_SQL}"""


def _hash_sql(seed: int, purpose: str) -> str:
    return (f"CAST(('0x' || substr(md5('{seed}:{purpose}:' || capture || ':' || CAST(line_no AS VARCHAR)), 1, 13))"
            " AS BIGINT)")


def split_random_flows(spark: SparkSession, base_dir: str, test_size: float = 0.1, seed: int = 1337) -> DataFrame:
    """Exactly ceil(test_size * N) rows of each capture set are test, chosen by a seeded hash of the key."""
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset"])
    out = split_random(df, ["fileset"], FLOW_KEY, test_size, seed)
    return out.select("fileset", "capture", "line_no", "split")


SPLIT_RANDOM_SQL = f"""
SELECT fileset, capture, line_no,
  CASE WHEN row_number() OVER (PARTITION BY fileset ORDER BY {_hash_sql(1337, 'split_random')}, capture, line_no)
            <= ceil(0.1 * count(*) OVER (PARTITION BY fileset)) THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT capture, line_no, fileset FROM cic_flows)
"""


def split_stratified_flows(spark: SparkSession, base_dir: str, test_size: float = 0.2, seed: int = 1337) -> DataFrame:
    """Per capture set, a split with each raw label's share kept and exact sizes."""
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset", "label"])
    out = split_stratified(df, ["fileset"], "label", FLOW_KEY, test_size, seed)
    return out.select("fileset", "capture", "line_no", "label", "split")


def _stratified_sql(test_size: float, seed: int, purpose: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT capture, line_no, fileset, label FROM cic_flows),
c AS (SELECT fileset, label, count(*) AS cn FROM d GROUP BY ALL),
g AS (SELECT *, sum(cn) OVER (PARTITION BY fileset) AS n FROM c),
t AS (SELECT *, n - CAST(ceil({test_size} * n) AS BIGINT) AS n_train FROM g),
f AS (SELECT *, (cn * n_train) // n AS fl, (cn * n_train) % n AS rem FROM t),
q AS (SELECT *, n_train - sum(fl) OVER (PARTITION BY fileset) AS lft,
        row_number() OVER (PARTITION BY fileset ORDER BY rem DESC, label ASC NULLS FIRST) AS rk FROM f),
quota AS (SELECT fileset, label, fl + CASE WHEN rk <= lft THEN 1 ELSE 0 END AS train_quota FROM q),
r AS (SELECT *, row_number() OVER (PARTITION BY fileset, label ORDER BY {_hash_sql(seed, purpose)}, capture, line_no)
        AS draw FROM d)
SELECT r.fileset, r.capture, r.line_no, r.label, CASE WHEN draw <= train_quota THEN 'train' ELSE 'test' END AS split
FROM r JOIN quota ON r.fileset = quota.fileset AND r.label IS NOT DISTINCT FROM quota.label
"""


SPLIT_STRATIFIED_SQL = _stratified_sql(0.2, 1337, "split_stratified")


def downsample_stratified_flows(spark: SparkSession, base_dir: str, keep: float = 0.01, seed: int = 1337) -> DataFrame:
    """A small stratified sample of each capture set: the test side of a stratified split with test_size = keep."""
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset", "label"])
    out = downsample_stratified(df, ["fileset"], "label", FLOW_KEY, keep, seed)
    return out.select("fileset", "capture", "line_no", "label")


DOWNSAMPLE_STRATIFIED_SQL = ("SELECT fileset, capture, line_no, label FROM ("
                             + _stratified_sql(0.01, 1337, "split_stratified") + ") WHERE split = 'test'")


# ---- scaling -----------------------------------------------------------------

def _ordered_split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    df = flows(spark, base_dir, columns=["capture", "line_no", "fileset", *SCALED_MEASURES])
    # The scaler is fitted on these rows and then applied to them: store them once
    # so the fit and the transform do not each repeat the scan, de-duplication and numbering.
    return cut_lineage(split_ordered(df, ["fileset"], ["capture", "line_no"], 0.8))


def scaler_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardization moments of flow measures over each capture set's training rows (file-order split)."""
    rows = _ordered_split_rows(spark, base_dir)
    model = Standardize(SCALED_MEASURES, ["fileset"]).fit(rows, F.col("split") == "train")
    return model.moments().select("fileset", "measure", F.col("n").cast("long"), "mean", "sd", "divisor")


def _moments_sql() -> str:
    parts = []
    for c in SCALED_MEASURES:
        v = f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END"
        parts.append(f"SELECT fileset, '{c}' AS measure, count({v}) AS n, avg({v}) AS mean, stddev_pop({v}) AS sd, "
                     f"CASE WHEN stddev_pop({v}) = 0 THEN 1.0 ELSE stddev_pop({v}) END AS divisor "
                     f"FROM tr GROUP BY fileset")
    return (f"""WITH p AS (SELECT d.*, row_number() OVER (PARTITION BY fileset ORDER BY capture, line_no) AS position,
   count(*) OVER (PARTITION BY fileset) AS n FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows) d),
tr AS (SELECT * FROM p WHERE position <= floor(0.8 * n))
""" + "\nUNION ALL\n".join(parts))


SCALER_MOMENTS_SQL = _moments_sql()


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows' measures standardized with their capture set's training-row moments."""
    rows = _ordered_split_rows(spark, base_dir)
    model = Standardize(SCALED_MEASURES, ["fileset"]).fit(rows, F.col("split") == "train")
    return model.transform(rows).select("capture", "line_no", "split", *SCALED_MEASURES)


def _standardize_sql() -> str:
    moments = _moments_sql().split("\n", 2)
    head = moments[0] + "\n" + moments[1] + "\n"
    union = moments[2]
    cols = ",\n  ".join(
        f"(CASE WHEN isfinite(p.{c}::DOUBLE) THEN p.{c}::DOUBLE END - m_{c}.mean) / m_{c}.divisor AS {c}"
        for c in SCALED_MEASURES)
    joins = "\n".join(f"JOIN (SELECT * FROM m WHERE measure = '{c}') m_{c} ON m_{c}.fileset = p.fileset"
                      for c in SCALED_MEASURES)
    return (head + "tr AS (SELECT * FROM p WHERE position <= floor(0.8 * n)),\nm AS (" + union.split("\n", 1)[1]
            + ")\nSELECT p.capture, p.line_no, CASE WHEN p.position <= floor(0.8 * p.n) THEN 'train' ELSE 'test' END"
            + " AS split,\n  " + cols + "\nFROM p\n" + joins)


STANDARDIZE_FEATURES_SQL = _standardize_sql()


def minimum_slice_scaled_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """ids17 attack and benign flows in train and test after cleaning, log scaling and standardizing.

    File-order rows, exact 'BENIGN' is 0, columns holding a missing or
    non-finite value dropped, first 80% train, flow_duration as ln(1+|x|)
    standardized on train: rows and mean scaled duration per (split, label).
    """
    df = flows(spark, base_dir, filesets=["ids17"], columns=["capture", "line_no", "fileset", "label", "flow_duration"])
    if not DropNullColumns(["flow_duration"]).fit(df).kept:
        return spark.createDataFrame([], "split string, label int, rows bigint, mean_scaled_duration double")
    rows = df.select("capture", "line_no", "fileset", binarize("label", "BENIGN").alias("label"),
                     log_magnitude("flow_duration").alias("flow_duration"))
    rows = cut_lineage(split_ordered(rows, ["fileset"], ["capture", "line_no"], 0.8))
    model = Standardize(["flow_duration"], ["fileset"]).fit(rows.filter(F.col("split") == "train"))
    scaled = model.transform(rows)
    return scaled.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"),
                                                F.avg("flow_duration").alias("mean_scaled_duration"))


MINIMUM_SLICE_SCALED_DURATION_SQL = """
WITH d AS (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows WHERE fileset = 'ids17'),
bad AS (SELECT count(*) FILTER (WHERE flow_duration IS NULL) AS b FROM d),
p AS (SELECT CASE WHEN label = 'BENIGN' THEN 0 ELSE 1 END AS label, ln(1 + abs(flow_duration::DOUBLE)) AS x,
        row_number() OVER (ORDER BY capture, line_no) AS position, count(*) OVER () AS n FROM d),
s AS (SELECT *, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM p),
m AS (SELECT avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1 ELSE stddev_pop(x) END AS divisor
      FROM s WHERE split = 'train')
SELECT split, label, count(*) AS rows, avg((x - mean) / divisor) AS mean_scaled_duration
FROM s, m, bad WHERE bad.b = 0 GROUP BY split, label
"""


# ---- combining capture sets ------------------------------------------------

WIDE_ONLY_COLUMNS = ["flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "timestamp"]
NARROW_DROPPED = ["dst_port", "timestamp"]
RECONCILED_COLUMNS = ["capture", "line_no", "fileset", "protocol", "flow_duration", "total_fwd_packets",
                      "total_bwd_packets", "flow_bytes_per_s", "flow_packets_per_s", "label"]


def reconcile_ids18(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """ids18 rows with the wide files appended by column name after dropping their extra columns.

    Given ``columns``, only those are read and de-duplicated; they must include the row key, file set and label.
    """
    df = flows(spark, base_dir, filesets=["ids18", "ids18_wide"], columns=columns).filter(
        F.col("label").isNull() | (F.col("label") != HEADER_LABEL))
    narrow = df.filter(F.col("fileset") == "ids18").drop(*NARROW_DROPPED)
    wide = df.filter(F.col("fileset") == "ids18_wide").drop(*WIDE_ONLY_COLUMNS)
    return narrow.unionByName(wide, allowMissingColumns=True)


def union_reconciled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrow and wide ids18 files as one table, columns matched by name."""
    return reconcile_ids18(spark, base_dir, RECONCILED_COLUMNS)


UNION_RECONCILED_SQL = """
SELECT capture, line_no, fileset, protocol, flow_duration, total_fwd_packets, total_bwd_packets, flow_bytes_per_s,
       flow_packets_per_s, label
FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows)
WHERE fileset IN ('ids18', 'ids18_wide') AND (label IS NULL OR label <> 'Label')
"""


IDS18_NUMERIC = ["flow_duration", "total_fwd_packets", "total_bwd_packets", "total_length_fwd_packets",
                 "total_length_bwd_packets", "fwd_packet_length_max", "flow_bytes_per_s", "flow_packets_per_s",
                 "flow_iat_mean", "fwd_psh_flags", "bwd_psh_flags", "init_win_bytes_forward", "syn_flag_count",
                 "protocol"]


def clean_ids18(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned ids18 table: reconciled rows with no missing or non-finite numeric value, label 0/1."""
    from flowlab.operators.clean import drop_null_rows as drop_rows
    df = reconcile_ids18(spark, base_dir, ["capture", "line_no", "fileset", *IDS18_NUMERIC, "label"])
    df = drop_rows(df, IDS18_NUMERIC)
    return df.select("capture", "line_no", *IDS18_NUMERIC[:-1], "protocol",
                     binarize("label", "Benign").alias("label"))


def materialize_clean_ids18(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the cleaned ids18 table once and store it; later runs read the stored table.

    The store is committed with a completion marker; a store without one (a
    stopped run) is rebuilt.
    """
    version = input_version(spark, table_path(base_dir, "cic_flows"))
    path = store_dir or job_dir(spark, "clean_ids18", version)
    return materialize(spark, path, lambda: clean_ids18(spark, base_dir))


MATERIALIZE_CLEAN_IDS18_SQL = """
SELECT capture, line_no, flow_duration, total_fwd_packets, total_bwd_packets, total_length_fwd_packets,
  total_length_bwd_packets, fwd_packet_length_max, flow_bytes_per_s, flow_packets_per_s, flow_iat_mean, fwd_psh_flags,
  bwd_psh_flags, init_win_bytes_forward, syn_flag_count, protocol,
  CASE WHEN label = 'Benign' THEN 0 ELSE 1 END AS label
FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows)
WHERE fileset IN ('ids18', 'ids18_wide') AND (label IS NULL OR label <> 'Label')
  AND flow_duration IS NOT NULL AND total_fwd_packets IS NOT NULL AND total_bwd_packets IS NOT NULL
  AND isfinite(total_length_fwd_packets) AND isfinite(total_length_bwd_packets) AND isfinite(fwd_packet_length_max)
  AND isfinite(flow_bytes_per_s) AND isfinite(flow_packets_per_s) AND isfinite(flow_iat_mean)
  AND fwd_psh_flags IS NOT NULL AND bwd_psh_flags IS NOT NULL AND init_win_bytes_forward IS NOT NULL
  AND syn_flag_count IS NOT NULL AND protocol IS NOT NULL
"""


# ---- batches -----------------------------------------------------------------

def training_batches(df: DataFrame, key, batch_size: int = 64, seed: int = 1337) -> DataFrame:
    """Rank rows in a seeded shuffled order (hash of the key) and cut them into batches."""
    ranked = with_positions(df, [], [hash_bits(seed, "batches", key_text(*key)), *key], name="rank")
    return ranked.withColumn("batch_id", F.floor((F.col("rank") - 1) / F.lit(batch_size)).cast("long"))


def export_training_batches(spark: SparkSession, base_dir: str, batch_size: int = 64, seed: int = 1337,
                            out_dir: str | None = None) -> DataFrame:
    """Cleaned flows cut into numbered batches of ``batch_size`` rows in a seeded order, written in batch order."""
    df = flows(spark, base_dir, columns=["capture", "line_no", "label"]).filter(
        F.col("label").isNull() | (F.col("label") != HEADER_LABEL))
    df = df.select("capture", "line_no",
                   F.when(F.col("label").isin("BENIGN", "Benign"), 0).otherwise(1).cast("int").alias("attack"))
    batches = training_batches(df, FLOW_KEY, batch_size, seed).select("batch_id", "rank", "capture", "line_no",
                                                                     "attack")
    path = new_run_dir(out_dir or job_dir(spark, "batches", f"flows_{batch_size}_{seed}"))
    write_table(batches.repartitionByRange("batch_id").sortWithinPartitions("rank"), path)
    return spark.read.parquet(path)


EXPORT_TRAINING_BATCHES_SQL = """
WITH d AS (SELECT DISTINCT capture, line_no, label FROM cic_flows WHERE label IS NULL OR label <> 'Label'),
r AS (SELECT capture, line_no, CASE WHEN label IN ('BENIGN', 'Benign') THEN 0 ELSE 1 END AS attack,
        row_number() OVER (ORDER BY CAST(('0x' || substr(md5('1337:batches:' || capture || ':' ||
        CAST(line_no AS VARCHAR)), 1, 13)) AS BIGINT), capture, line_no) AS rank FROM d)
SELECT (rank - 1) // 64 AS batch_id, rank, capture, line_no, attack FROM r
"""


# ---- shapes --------------------------------------------------------------------

def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines and column count of every capture file of the flow, log and shard tables."""
    parts = []
    for source, file_col in (("cic_flows", "capture"), ("conn_log", "capture"), ("unsw_records", "shard")):
        full = read_table(spark, base_dir, source)
        ncols = len(full.columns)
        keyed = full.select(F.col(file_col).alias("file"), "line_no").dropDuplicates(["file", "line_no"])
        parts.append(keyed.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "file", "rows", F.lit(ncols).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPE_SQL = """
SELECT 'cic_flows' AS source, capture AS file, count(DISTINCT line_no) AS rows, 25 AS columns FROM cic_flows GROUP BY 2
UNION ALL
SELECT 'conn_log', capture, count(DISTINCT line_no), 23 FROM conn_log GROUP BY 2
UNION ALL
SELECT 'unsw_records', shard, count(DISTINCT line_no), 32 FROM unsw_records GROUP BY 2
"""


# ---- leakage -----------------------------------------------------------------------

def content_leakage(spark: SparkSession, base_dir: str, train: float = 0.8) -> DataFrame:
    """Per capture set, test rows of the file-order split whose content repeats a training row.

    Flow captures repeat a row's content at new line numbers; a test row equal
    to a training row in every column but its position inflates test scores.
    One aggregation by (capture set, content) counts each content on both sides,
    so no rows are paired.
    """
    df = flows(spark, base_dir)
    content = [c for c in df.columns if c not in ("capture", "line_no", "fileset")]
    rows = split_ordered(df.select("capture", "line_no", "fileset", *content), ["fileset"], ["capture", "line_no"],
                         train)
    per_content = rows.groupBy("fileset", *content).agg(F.count_if(F.col("split") == "train").alias("__train"),
                                                        F.count_if(F.col("split") == "test").alias("__test"))
    out = per_content.groupBy("fileset").agg(
        F.sum("__test").alias("test_rows"),
        F.sum(F.when(F.col("__train") > 0, F.col("__test")).otherwise(0)).alias("test_rows_seen_in_train"))
    return out.select("fileset", F.col("test_rows").cast("long"), F.col("test_rows_seen_in_train").cast("long"),
                      safe_share("test_rows_seen_in_train", "test_rows").alias("leaked_share"))


def safe_share(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


_CONTENT_COLUMNS = ["flow_id", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp", "flow_duration",
                    "total_fwd_packets", "total_bwd_packets", "total_length_fwd_packets", "total_length_bwd_packets",
                    "fwd_packet_length_max", "flow_bytes_per_s", "flow_packets_per_s", "flow_iat_mean",
                    "fwd_psh_flags", "bwd_psh_flags", "init_win_bytes_forward", "syn_flag_count", "similar_http",
                    "label"]

CONTENT_LEAKAGE_SQL = f"""
WITH p AS (SELECT d.*, row_number() OVER (PARTITION BY fileset ORDER BY capture, line_no) AS position,
             count(*) OVER (PARTITION BY fileset) AS n FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows) d),
s AS (SELECT *, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM p),
c AS (SELECT fileset, count(*) FILTER (WHERE split = 'train') AS tr, count(*) FILTER (WHERE split = 'test') AS te
      FROM s GROUP BY fileset, {", ".join(_CONTENT_COLUMNS)})
SELECT fileset, sum(te) AS test_rows, sum(CASE WHEN tr > 0 THEN te ELSE 0 END) AS test_rows_seen_in_train,
       CASE WHEN sum(te) > 0 THEN sum(CASE WHEN tr > 0 THEN te ELSE 0 END) / sum(te) ELSE 0 END AS leaked_share
FROM c GROUP BY fileset
"""
