"""Model evaluation jobs over stored scores: binary (``flow_scores``) and ten-class (``class_scores``)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions.columns import safe_ratio
from flowlab.operators import metrics as M
from flowlab.session import job_dir
from flowlab.sources.sinks import new_run_dir, write_table
from flowlab.sources.tables import read_table

# Ten attack classes, in the order of every probability list (alphabetical).
CLASSES = ["Analysis", "Backdoor", "DoS", "Exploits", "Fuzzers", "Generic", "Normal", "Reconnaissance",
           "Shellcode", "Worms"]
BY_MODEL = ["model_id"]


def binary_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.usable_scores(read_table(spark, base_dir, "flow_scores"))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's precision-recall curve, one point per distinct score used as an inclusive threshold."""
    return M.pr_curve(binary_scores(spark, base_dir), BY_MODEL)


_USABLE_SQL = ("(SELECT DISTINCT * FROM flow_scores WHERE label IS NOT NULL AND score IS NOT NULL "
               "AND NOT isnan(score))")

PR_CURVE_SQL = f"""
WITH u AS {_USABLE_SQL},
p AS (SELECT model_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM u GROUP BY ALL),
c AS (SELECT model_id, score AS threshold,
        sum(pos) OVER (PARTITION BY model_id ORDER BY score DESC) AS tp,
        sum(neg) OVER (PARTITION BY model_id ORDER BY score DESC) AS fp,
        sum(pos) OVER (PARTITION BY model_id) AS p FROM p)
SELECT model_id, threshold, tp, fp, p - tp AS fn,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN p = 0 THEN 0 ELSE tp / p END AS recall,
  CASE WHEN 2 * tp + fp + (p - tp) = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + (p - tp)) END AS f1
FROM c
"""


def best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model the threshold with the highest F1 on its curve; the lowest threshold wins a tie."""
    return M.best_threshold(pr_curve(spark, base_dir), BY_MODEL)


BEST_THRESHOLD_SQL = f"""
SELECT model_id, threshold, f1, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold ASC) AS r FROM ({PR_CURVE_SQL}))
WHERE r = 1
"""


def threshold_metrics(spark: SparkSession, base_dir: str, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Accuracy, precision, recall and F1 for the attack class at a fixed threshold, per model."""
    rows = binary_scores(spark, base_dir)
    predicted = rows.withColumn("prediction", M.predictions(F.col("score"), F.lit(threshold), inclusive))
    return M.binary_metrics(predicted, BY_MODEL)


def _metrics_sql(source: str, prediction: str) -> str:
    return f"""
SELECT model_id, tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (SELECT model_id, count(*) FILTER (WHERE label = 1 AND {prediction}) AS tp,
        count(*) FILTER (WHERE label <> 1 AND {prediction}) AS fp,
        count(*) FILTER (WHERE label <> 1 AND NOT ({prediction})) AS tn,
        count(*) FILTER (WHERE label = 1 AND NOT ({prediction})) AS fn FROM {source} GROUP BY model_id)
"""


THRESHOLD_METRICS_SQL = _metrics_sql(_USABLE_SQL, "score > 0.5")


def log_loss_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each model's clipped scores."""
    return M.log_loss(binary_scores(spark, base_dir), BY_MODEL)


_CLIPPED = "least(greatest(score, 1e-7), 1 - 1e-7)"
LOG_LOSS_BY_MODEL_SQL = f"""
SELECT model_id, count(*) AS rows,
  avg(CASE WHEN label = 1 THEN -ln({_CLIPPED}) ELSE -ln(1 - {_CLIPPED}) END) AS loss
FROM {_USABLE_SQL} GROUP BY model_id
"""


def evaluate_binary_models(spark: SparkSession, base_dir: str, inclusive: bool = False,
                           out_dir: str | None = None) -> DataFrame:
    """Every binary model: threshold tuned for F1, then loss and metrics at that threshold.

    One result row per model is written to a results table.
    """
    result = M.evaluate_binary(binary_scores(spark, base_dir), BY_MODEL, inclusive=inclusive)
    path = new_run_dir(out_dir or job_dir(spark, "binary_results"))
    write_table(result.coalesce(1), path)
    return spark.read.parquet(path)


EVALUATE_BINARY_MODELS_SQL = f"""
WITH b AS ({BEST_THRESHOLD_SQL}),
s AS (SELECT u.*, b.threshold FROM {_USABLE_SQL} u JOIN b USING (model_id)),
m AS ({_metrics_sql('s', 'score > threshold')}),
l AS ({LOG_LOSS_BY_MODEL_SQL})
SELECT b.model_id, b.threshold, l.loss, m.accuracy, m.precision, m.recall, m.f1
FROM b JOIN m USING (model_id) JOIN l USING (model_id)
"""


def model_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary models ranked by tuned F1 (ties by model id)."""
    result = M.evaluate_binary(binary_scores(spark, base_dir), BY_MODEL)
    w = Window.orderBy(F.col("f1").desc(), F.col("model_id").asc())
    return result.select(F.row_number().over(w).cast("int").alias("rank"), "model_id", "f1", "threshold")


MODEL_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY f1 DESC, model_id ASC) AS INTEGER) AS rank, model_id, f1, threshold
FROM ({EVALUATE_BINARY_MODELS_SQL})
"""


def compare_models_paired(spark: SparkSession, base_dir: str) -> DataFrame:
    """McNemar's test for every pair of binary models over the records that both scored, at their tuned thresholds.

    Records on which the same models were right and wrong are counted together first, so pairs are made once per
    such pattern and not once per record.
    """
    scores = binary_scores(spark, base_dir)
    thresholds = M.best_threshold(M.pr_curve(scores, BY_MODEL), BY_MODEL).select("model_id", "threshold")
    latest = scores.groupBy("model_id", "record_key").agg(F.max(F.struct("scored_at", "score", "label")).alias("s"))
    judged = latest.join(thresholds, "model_id").select(
        "record_key", F.col("s.label").alias("label"), "model_id",
        (M.predictions(F.col("s.score"), F.col("threshold")) == F.col("s.label")).alias("right"))
    patterns = judged.groupBy("record_key", "label").agg(
        F.array_sort(F.collect_list(F.struct("model_id", "right"))).alias("models")).groupBy("models").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = patterns.select("n", "models", F.posexplode("models").alias("i", "a")).select(
        "n", "a", F.explode(F.slice("models", F.col("i") + 2, F.size("models"))).alias("b"))
    a, b = F.col("a.right"), F.col("b.right")
    cells = {"both_right": a & b, "only_a_right": a & ~b, "only_b_right": ~a & b, "both_wrong": ~a & ~b}
    counts = pairs.groupBy(F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")).agg(
        *[F.sum(F.when(cell, F.col("n")).otherwise(0)).alias(name) for name, cell in cells.items()])
    only_a, only_b = F.col("only_a_right"), F.col("only_b_right")
    excess = F.greatest(F.abs(only_a - only_b) - 1, F.lit(0)).cast("double")
    tested = counts.withColumn("statistic", safe_ratio(excess * excess, only_a + only_b))
    # One row per pair of models: the only step in Python, as Spark has no error function.
    tail = F.udf(lambda x: math.erfc(math.sqrt(x / 2)), "double")
    return tested.withColumn("p_value", tail("statistic"))


COMPARE_MODELS_PAIRED_SQL = f"""
WITH j AS (SELECT u.model_id, record_key, label, CAST(score > threshold AS INTEGER) = label AS ok
           FROM (SELECT DISTINCT ON (model_id, record_key) * FROM {_USABLE_SQL}
                 ORDER BY model_id, record_key, scored_at DESC, score DESC, label DESC) u
           JOIN ({BEST_THRESHOLD_SQL}) b USING (model_id)),
c AS (SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) FILTER (WHERE a.ok AND b.ok) AS both_right,
        count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right,
        count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b_right,
        count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong
      FROM j a JOIN j b ON a.record_key = b.record_key AND a.label = b.label AND a.model_id < b.model_id GROUP BY ALL)
SELECT *, CASE WHEN only_a_right + only_b_right = 0 THEN 0
  ELSE greatest(abs(only_a_right - only_b_right) - 1, 0) ** 2 / (only_a_right + only_b_right) END AS statistic FROM c
"""


# ---- ten-class ---------------------------------------------------------------

def class_scores(spark: SparkSession, base_dir: str, rule: str = "argmax") -> DataFrame:
    df = read_table(spark, base_dir, "class_scores").dropDuplicates(["model_id", "record_key"])
    return df.withColumn("predicted", M.decide_class(F.col("probability"), CLASSES, rule))


def decide_class(spark: SparkSession, base_dir: str, rule: str = "argmax") -> DataFrame:
    """Each probability list turned into a predicted class name (argmax, or truncate)."""
    df = class_scores(spark, base_dir, rule)
    return df.select("model_id", "record_key", "label", "predicted",
                     F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).alias("correct"))


_CLASS_LIST = "[" + ", ".join(f"'{c}'" for c in CLASSES) + "]"
_ARGMAX_SQL = f"""(SELECT model_id, record_key, label, probability,
   {_CLASS_LIST}[list_position(probability, list_max(probability))] AS predicted FROM class_scores)"""

DECIDE_CLASS_SQL = f"""
SELECT model_id, record_key, label, predicted, coalesce(predicted = label, false) AS correct FROM {_ARGMAX_SQL}
"""


def multiclass_loss_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical cross-entropy and argmax accuracy of each ten-class model."""
    return M.multiclass_loss(class_scores(spark, base_dir), BY_MODEL, CLASSES)


MULTICLASS_LOSS_ACCURACY_SQL = f"""
SELECT model_id, count(*) AS rows,
  avg(-ln(least(greatest(probability[list_position({_CLASS_LIST}, label)], 1e-7), 1 - 1e-7))) AS loss,
  avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_ARGMAX_SQL} GROUP BY model_id
"""


def weighted_class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 over the classes of each ten-class model."""
    return M.weighted_metrics(class_scores(spark, base_dir), BY_MODEL)


WEIGHTED_CLASS_METRICS_SQL = f"""
WITH a AS {_ARGMAX_SQL},
cls AS (SELECT model_id, label AS c FROM a UNION SELECT model_id, predicted FROM a),
k AS (SELECT cls.model_id, cls.c,
        (SELECT count(*) FROM a WHERE a.model_id = cls.model_id AND label = cls.c AND predicted = cls.c) AS tp,
        (SELECT count(*) FROM a WHERE a.model_id = cls.model_id AND label <> cls.c AND predicted = cls.c) AS fp,
        (SELECT count(*) FROM a WHERE a.model_id = cls.model_id AND label = cls.c AND predicted <> cls.c) AS fn
      FROM cls WHERE cls.c IS NOT NULL),
m AS (SELECT *, tp + fn AS support,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r,
        CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f FROM k)
SELECT model_id,
  sum(CASE WHEN p IS NOT NULL THEN support * p END) / sum(CASE WHEN p IS NOT NULL THEN support END) AS precision,
  sum(CASE WHEN r IS NOT NULL THEN support * r END) / sum(CASE WHEN r IS NOT NULL THEN support END) AS recall,
  sum(CASE WHEN f IS NOT NULL THEN support * f END) / sum(CASE WHEN f IS NOT NULL THEN support END) AS f1
FROM m GROUP BY model_id
"""


def evaluate_multiclass_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every ten-class model: rows, loss, accuracy and weighted precision, recall and F1, written as results."""
    scored = class_scores(spark, base_dir)
    loss = M.multiclass_loss(scored, BY_MODEL, CLASSES)
    weighted = M.weighted_metrics(scored, BY_MODEL)
    result = loss.join(weighted, "model_id").select("model_id", "rows", "loss", "accuracy", "precision", "recall",
                                                    "f1")
    path = new_run_dir(out_dir or job_dir(spark, "multiclass_results"))
    write_table(result.coalesce(1), path)
    return spark.read.parquet(path)


EVALUATE_MULTICLASS_MODELS_SQL = f"""
SELECT l.model_id, l.rows, l.loss, l.accuracy, w.precision, w.recall, w.f1
FROM ({MULTICLASS_LOSS_ACCURACY_SQL}) l JOIN ({WEIGHTED_CLASS_METRICS_SQL}) w USING (model_id)
"""
