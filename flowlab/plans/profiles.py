"""Reports over the flow table: which measures tell attacks apart, how far splits differ, who was attacked when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions.columns import is_finite, log_magnitude, numeric_columns
from flowlab.operators.ordering import with_running_sums
from flowlab.operators.sampling import split_ordered
from flowlab.plans.flows import BINARIZE_LABELS_SQL, HEADER_LABEL, SPLIT_ORDERED_SQL, attack_flag, flows
from flowlab.session import cut_lineage
from flowlab.sources.tables import read_table


def _measures(spark: SparkSession, base_dir: str) -> list[str]:
    return numeric_columns(read_table(spark, base_dir, "cic_flows").schema, exclude=("line_no",))


def rank_flow_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow measures of each capture set ranked by the analysis-of-variance F of ln(1+|x|) over attack and benign flows.

    One pass gives count, mean and variance per class; F follows from those.
    """
    measures = _measures(spark, base_dir)
    rows = flows(spark, base_dir, columns=["capture", "line_no", "fileset", "label", *measures])
    rows = rows.where(F.col("label").isNull() | (F.col("label") != HEADER_LABEL))
    values = rows.select("fileset", attack_flag().alias("attack"),
                         *[F.when(is_finite(c), log_magnitude(c)).alias(c) for c in measures])
    wide = values.groupBy("fileset", "attack").agg(
        *[F.struct(F.count(c).alias("n"), F.avg(c).alias("mean"), F.var_pop(c).alias("var")).alias(c) for c in measures])
    long = wide.unpivot(["fileset", "attack"], measures, "measure", "s").select("fileset", "measure", "s.*")
    of_measure = Window.partitionBy("fileset", "measure")
    mean = F.sum(F.col("n") * F.col("mean")).over(of_measure) / F.nullif(F.sum("n").over(of_measure), F.lit(0))
    sums = long.withColumn("apart", F.col("n") * F.pow(F.col("mean") - mean, F.lit(2))).groupBy("fileset", "measure").agg(
        F.sum("n").alias("rows"), F.count_if(F.col("n") > 0).alias("classes"), F.sum("apart").alias("between"),
        F.sum(F.col("n") * F.col("var")).alias("within"))
    f_value = F.when((F.col("classes") == 2) & (F.col("within") > 0),
                     F.col("between") * (F.col("rows") - 2) / F.col("within"))
    order = Window.partitionBy("fileset").orderBy(F.col("f_value").desc_nulls_last(), "measure")
    return sums.select("fileset", "measure", "rows", f_value.alias("f_value")).withColumn(
        "rank", F.row_number().over(order))


FLOW_MEASURE_NAMES = ["src_port", "dst_port", "protocol", "flow_duration", "total_fwd_packets", "total_bwd_packets",
                      "total_length_fwd_packets", "total_length_bwd_packets", "fwd_packet_length_max",
                      "flow_bytes_per_s", "flow_packets_per_s", "flow_iat_mean", "fwd_psh_flags", "bwd_psh_flags",
                      "init_win_bytes_forward", "syn_flag_count"]


def _long_sql(source: str, *keys: str) -> str:
    """One row per row and measure of ``source``; values that are no finite number are null."""
    head = ", ".join(keys)
    return " UNION ALL ".join(
        f"SELECT {head}, '{m}' AS measure, CASE WHEN isfinite({m}::DOUBLE) THEN {m}::DOUBLE END AS v FROM {source}"
        for m in FLOW_MEASURE_NAMES)


RANK_FLOW_FEATURES_SQL = f"""
WITH d AS (SELECT t.*, b.attack FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows) t
           JOIN ({BINARIZE_LABELS_SQL}) b USING (capture, line_no) WHERE t.label IS NULL OR t.label <> 'Label'),
x AS (SELECT fileset, attack, measure, ln(1 + abs(v)) AS x FROM ({_long_sql('d', 'fileset', 'attack')})),
m AS (SELECT *, avg(x) OVER (PARTITION BY fileset, measure) AS m, avg(x) OVER (PARTITION BY fileset, measure, attack) AS c,
        min(x) OVER (PARTITION BY fileset, measure, attack) < max(x) OVER (PARTITION BY fileset, measure, attack) AS varies
      FROM x),
f AS (SELECT fileset, measure, count(x) AS rows, CASE WHEN count(DISTINCT CASE WHEN x IS NOT NULL THEN attack END) = 2
        AND bool_or(varies) THEN sum((c - m) ** 2) FILTER (WHERE x IS NOT NULL) / (sum((x - c) ** 2) / (count(x) - 2)) END
        AS f_value FROM m GROUP BY fileset, measure)
SELECT *, row_number() OVER (PARTITION BY fileset ORDER BY f_value DESC NULLS LAST, measure) AS rank FROM f
"""


def split_drift(spark: SparkSession, base_dir: str, train: float = 0.8) -> DataFrame:
    """Largest distance between the distributions of each measure in file-order training and test rows.

    Rows are counted per distinct value first; running sums of those counts give both distributions.
    """
    measures = _measures(spark, base_dir)
    rows = flows(spark, base_dir, columns=["capture", "line_no", "fileset", *measures])
    rows = split_ordered(rows, ["fileset"], ["capture", "line_no"], train)
    values = rows.select("fileset", (F.col("split") == "train").alias("train"),
                         *[F.when(is_finite(c), F.col(c).cast("double")).alias(c) for c in measures])
    long = values.unpivot(["fileset", "train"], measures, "measure", "value")
    counts = cut_lineage(long.groupBy("fileset", "measure", "value").agg(
        F.count_if("train").alias("n_train"), F.count_if(~F.col("train")).alias("n_test")))
    known = F.col("value").isNotNull()
    totals = counts.groupBy("fileset", "measure").agg(
        F.sum(F.when(known, F.col("n_train")).otherwise(0)).alias("train_rows"),
        F.sum(F.when(known, F.col("n_test")).otherwise(0)).alias("test_rows"))
    below = with_running_sums(counts.where(known), ["fileset", "measure"], ["value"],
                              {"train_below": "n_train", "test_below": "n_test"})
    gap = F.abs(F.try_divide(F.col("train_below"), F.col("train_rows")) -
                F.try_divide(F.col("test_below"), F.col("test_rows")))
    distances = below.join(totals, ["fileset", "measure"]).groupBy("fileset", "measure").agg(F.max(gap).alias("distance"))
    return totals.join(distances, ["fileset", "measure"], "left")


SPLIT_DRIFT_SQL = f"""
WITH d AS (SELECT t.*, s.split FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows) t
           JOIN ({SPLIT_ORDERED_SQL}) s USING (capture, line_no)),
v AS ({_long_sql('d', 'fileset', 'split')}),
c AS (SELECT fileset, measure, v, count(v) FILTER (WHERE split = 'train') AS a,
        count(v) FILTER (WHERE split = 'test') AS b FROM v GROUP BY ALL),
r AS (SELECT fileset, measure, v, sum(a) OVER w AS ra, sum(b) OVER w AS rb, sum(a) OVER g AS na, sum(b) OVER g AS nb
      FROM c WINDOW w AS (PARTITION BY fileset, measure ORDER BY v NULLS FIRST), g AS (PARTITION BY fileset, measure))
SELECT fileset, measure, max(na) AS train_rows, max(nb) AS test_rows,
  CASE WHEN max(na) > 0 AND max(nb) > 0 THEN max(abs(ra / na - rb / nb)) END AS distance
FROM r GROUP BY fileset, measure
"""


def attack_episodes(spark: SparkSession, base_dir: str, gap_minutes: float = 10) -> DataFrame:
    """Attack flows against each destination, grouped into episodes that pauses of more than the gap separate.

    Flows are first gathered in time slots as long as the gap. Flows of one slot are always of one episode, so only
    the slots of a destination need ordering, never its flows.
    """
    gap = round(gap_minutes * 60_000_000)
    if gap <= 0:
        raise ValueError("the gap must be positive")
    rows = flows(spark, base_dir, columns=["capture", "line_no", "fileset", "label", "src_ip", "dst_ip", "timestamp"])
    attacks = rows.where((attack_flag() == 1) & (F.col("label").isNull() | (F.col("label") != HEADER_LABEL)) &
                         F.col("dst_ip").isNotNull() & F.col("timestamp").isNotNull())
    at = F.unix_micros(F.col("timestamp").cast("timestamp"))
    slots = cut_lineage(attacks.select("dst_ip", "src_ip", "label", at.alias("at")).groupBy(
        "dst_ip", (F.col("at") - F.pmod("at", F.lit(gap))).alias("slot"), "src_ip", "label").agg(
        F.count(F.lit(1)).alias("flows"), F.min("at").alias("first"), F.max("at").alias("last")))
    in_time = Window.partitionBy("dst_ip").orderBy("slot")
    spans = slots.groupBy("dst_ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True))
    started = spans.withColumn("opened", F.when(opens, F.col("first"))).select(
        "dst_ip", "slot", F.last("opened", ignorenulls=True).over(in_time).alias("started"))
    episodes = slots.join(started, ["dst_ip", "slot"]).groupBy("dst_ip", "started").agg(
        F.max("last").alias("ended"), F.sum("flows").alias("flows"), F.count_distinct("src_ip").alias("sources"),
        F.count_distinct("label").alias("attack_types"))
    return episodes.select("dst_ip", F.timestamp_micros("started").alias("started"),
                           F.timestamp_micros("ended").alias("ended"), "flows", "sources", "attack_types")


ATTACK_EPISODES_SQL = f"""
WITH a AS (SELECT t.* FROM (SELECT DISTINCT ON (capture, line_no) * FROM cic_flows) t
           JOIN ({BINARIZE_LABELS_SQL}) b USING (capture, line_no)
           WHERE attack = 1 AND (t.label IS NULL OR t.label <> 'Label') AND dst_ip IS NOT NULL AND timestamp IS NOT NULL),
o AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY dst_ip ORDER BY timestamp) > INTERVAL 10 MINUTE,
        true) AS opens FROM a),
e AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY dst_ip ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS episode
      FROM o)
SELECT dst_ip, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS flows,
  count(DISTINCT src_ip) AS sources, count(DISTINCT label) AS attack_types FROM e GROUP BY dst_ip, episode
"""
