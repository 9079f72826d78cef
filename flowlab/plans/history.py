"""Jobs over per-epoch training histories (``training_history``): learning curves and early stopping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.sources.tables import read_table

METRICS = ["loss", "accuracy", "val_loss", "val_accuracy"]


def resolved_epochs(df: DataFrame) -> DataFrame:
    """One row per (run_id, epoch): the one logged last (a resumed run's re-logged epoch replaces the earlier)."""
    latest = df.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct(*METRICS), F.col("logged_at")).alias("m"))
    return latest.select("run_id", "epoch", *[F.col(f"m.{c}").alias(c) for c in METRICS])


def learning_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and validation loss and accuracy of every run by epoch, in long form for plotting."""
    epochs = resolved_epochs(read_table(spark, base_dir, "training_history"))
    parts = F.array(
        F.struct(F.lit("loss").alias("metric"), F.lit("train").alias("split"), F.col("loss").alias("value")),
        F.struct(F.lit("accuracy").alias("metric"), F.lit("train").alias("split"), F.col("accuracy").alias("value")),
        F.struct(F.lit("loss").alias("metric"), F.lit("validation").alias("split"), F.col("val_loss").alias("value")),
        F.struct(F.lit("accuracy").alias("metric"), F.lit("validation").alias("split"),
                 F.col("val_accuracy").alias("value")))
    return epochs.select("run_id", "epoch", F.explode(parts).alias("p")).select("run_id", "epoch", "p.*")


_RESOLVED_SQL = """(SELECT run_id, epoch, arg_max(loss, logged_at) AS loss, arg_max(accuracy, logged_at) AS accuracy,
   arg_max(val_loss, logged_at) AS val_loss, arg_max(val_accuracy, logged_at) AS val_accuracy
 FROM training_history GROUP BY run_id, epoch)"""

LEARNING_CURVES_SQL = f"""
SELECT run_id, epoch, 'loss' AS metric, 'train' AS split, loss AS value FROM {_RESOLVED_SQL}
UNION ALL SELECT run_id, epoch, 'accuracy', 'train', accuracy FROM {_RESOLVED_SQL}
UNION ALL SELECT run_id, epoch, 'loss', 'validation', val_loss FROM {_RESOLVED_SQL}
UNION ALL SELECT run_id, epoch, 'accuracy', 'validation', val_accuracy FROM {_RESOLVED_SQL}
"""


def stopping_points(epochs: DataFrame, patience: int = 15, value: str = "val_loss") -> DataFrame:
    """Best epoch and early-stopping epoch of each run.

    An epoch improves when its value is strictly below every earlier non-NaN
    value (the first epoch always improves, a NaN never does after it). The run
    stops at the first epoch at least ``patience`` epochs after its last
    improvement, else at its last epoch (``stopped`` false). Windows are per
    run, whose length is bounded by the epoch limit of training.
    """
    order = Window.partitionBy("run_id").orderBy("epoch")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    real = F.when(~F.isnan(v), v)
    prev_min = F.min(real).over(earlier)
    first = F.row_number().over(order) == 1
    marked = epochs.select("run_id", "epoch", v.alias("__v"),
                           (first | (real.isNotNull() & (prev_min.isNull() | (v < prev_min)))).alias("__improves"))
    marked = marked.withColumn("__last_improve", F.max(F.when(F.col("__improves"), F.col("epoch"))).over(upto))
    due = F.col("epoch") - F.col("__last_improve") >= patience
    per_run = marked.groupBy("run_id").agg(
        F.min(F.when(due, F.col("epoch"))).alias("__stop"), F.max("epoch").alias("__last"),
        F.count(F.lit(1)).alias("epochs"),
        F.collect_list(F.when(F.col("__improves"), F.struct("epoch", "__v"))).alias("__imp"))
    stop = F.coalesce(F.col("__stop"), F.col("__last"))
    best = F.array_max(F.filter(F.col("__imp"), lambda s: s["epoch"] <= stop))
    return per_run.select("run_id", best["epoch"].cast("int").alias("best_epoch"),
                          best["__v"].alias("best_val_loss"), stop.cast("int").alias("stop_epoch"),
                          F.col("__stop").isNotNull().alias("stopped"), F.col("epochs").cast("int").alias("epochs"))


def early_stopping_point(spark: SparkSession, base_dir: str, patience: int = 15) -> DataFrame:
    """Each training run's best epoch by validation loss and the epoch where early stopping ends it."""
    return stopping_points(resolved_epochs(read_table(spark, base_dir, "training_history")), patience)


EARLY_STOPPING_POINT_SQL = f"""
WITH e AS (SELECT * FROM {_RESOLVED_SQL}),
m AS (SELECT *, min(CASE WHEN NOT isnan(val_loss) THEN val_loss END) OVER
        (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min,
        row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS rn FROM e),
i AS (SELECT *, rn = 1 OR (NOT isnan(val_loss) AND (prev_min IS NULL OR val_loss < prev_min)) AS improves FROM m),
l AS (SELECT *, max(CASE WHEN improves THEN epoch END) OVER
        (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp FROM i),
s AS (SELECT run_id, min(CASE WHEN epoch - last_imp >= 15 THEN epoch END) AS stop, max(epoch) AS last_epoch,
        count(*) AS epochs FROM l GROUP BY run_id),
b AS (SELECT s.run_id, coalesce(s.stop, s.last_epoch) AS stop_epoch, s.stop IS NOT NULL AS stopped, s.epochs,
        (SELECT max(epoch) FROM l WHERE l.run_id = s.run_id AND improves AND epoch <= coalesce(s.stop, s.last_epoch))
          AS best_epoch FROM s)
SELECT b.run_id, CAST(b.best_epoch AS INTEGER) AS best_epoch, l.val_loss AS best_val_loss,
       CAST(b.stop_epoch AS INTEGER) AS stop_epoch, b.stopped, CAST(b.epochs AS INTEGER) AS epochs
FROM b JOIN l ON l.run_id = b.run_id AND l.epoch = b.best_epoch
"""
