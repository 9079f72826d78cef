"""Splitting, thinning and sampling with exact sizes.

Random choices come from a hash of (seed, purpose, row key), never from a
random generator's state, so a split is the same under any partitioning and
after any task is recomputed. Sizes are exact: rows are ranked by their hash
inside each group (see :mod:`flowlab.operators.ordering`) and cut at a quota
computed from small per-group count tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.columns import hash_bits, key_text
from flowlab.operators.ordering import join_group_table, with_positions


def group_counts(df: DataFrame, group_by: Sequence[str], name: str = "__group_n") -> DataFrame:
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))


def _attach_counts(df: DataFrame, group_by: Sequence[str], name: str = "__group_n") -> DataFrame:
    return join_group_table(df, group_counts(df, group_by, name), list(group_by))


def split_ordered(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], train: float = 0.8,
                  position: str = "position", split: str = "split") -> DataFrame:
    """First floor(train * N) rows of each group in ``order_by`` order are 'train', the rest 'test'."""
    if position in df.columns:
        counted = _attach_counts(df, group_by)
    else:
        counted = with_positions(df, group_by, order_by, name=position, total="__group_n")
    cut = F.floor(F.lit(float(train)) * F.col("__group_n").cast("double"))
    return counted.withColumn(split, F.when(F.col(position) <= cut, F.lit("train")).otherwise(F.lit("test"))).drop(
        "__group_n")


def hash_order(seed: int, purpose: str, key: Sequence[str]) -> list[Column]:
    """Sort key for a seeded shuffle: the row's hash, then the key itself to break ties."""
    return [hash_bits(seed, purpose, key_text(*key)), *[F.col(k) for k in key]]


def split_random(df: DataFrame, group_by: Sequence[str], key: Sequence[str], test_size: float = 0.1,
                 seed: int = 1337, purpose: str = "split_random", split: str = "split") -> DataFrame:
    """Exactly ceil(test_size * N) rows of each group are 'test' (in doubles), the rest 'train'."""
    counted = with_positions(df, group_by, hash_order(seed, purpose, key), name="__draw", total="__group_n")
    n_test = F.ceil(F.lit(float(test_size)) * F.col("__group_n").cast("double"))
    out = counted.withColumn(split, F.when(F.col("__draw") <= n_test, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("__draw", "__group_n")


def stratified_quotas(df: DataFrame, group_by: Sequence[str], label: str, test_size: float) -> DataFrame:
    """Per (group, label): rows and training quota.

    n_test = ceil(test_size * N) and n_train = N - n_test per group. Each class
    gets the floor of its share of n_train; the leftover rows go to the classes
    with the largest remainders, ties to the smaller label (null first). The
    arithmetic is exact (decimal), so no share is lost to rounding.
    """
    classes = df.groupBy(*group_by, label).agg(F.count(F.lit(1)).alias("__class_n"))
    return quotas_from_sizes(classes, group_by, label, test_size)


def quotas_from_sizes(classes: DataFrame, group_by: Sequence[str], label: str, test_size: float) -> DataFrame:
    """:func:`stratified_quotas` from a table of class sizes (group..., label, ``__class_n``)."""
    per_group = Window.partitionBy(*group_by)
    total = F.sum("__class_n").over(per_group)
    with_n = classes.withColumn("__n", total)
    n_test = F.ceil(F.lit(float(test_size)) * F.col("__n").cast("double")).cast("long")
    with_n = with_n.withColumn("__n_train", F.col("__n") - n_test)
    prod = F.col("__class_n").cast("decimal(38,0)") * F.col("__n_train").cast("decimal(38,0)")
    n_dec = F.col("__n").cast("decimal(38,0)")
    with_n = with_n.withColumn("__floor", F.floor(prod / n_dec).cast("long")).withColumn(
        "__rem", (prod - F.floor(prod / n_dec) * n_dec).cast("decimal(38,0)"))
    left = F.col("__n_train") - F.sum("__floor").over(per_group)
    order = Window.partitionBy(*group_by).orderBy(F.col("__rem").desc(), F.col(label).asc_nulls_first())
    quota = with_n.withColumn("__left", left).withColumn("__rank", F.row_number().over(order))
    quota = quota.withColumn("__train_quota",
                             F.col("__floor") + F.when(F.col("__rank") <= F.col("__left"), 1).otherwise(0))
    return quota.select(*group_by, label, "__class_n", "__train_quota")


def split_stratified(df: DataFrame, group_by: Sequence[str], label: str, key: Sequence[str],
                     test_size: float = 0.2, seed: int = 1337, purpose: str = "split_stratified",
                     split: str = "split") -> DataFrame:
    """Stratified split with exact per-class sizes (see :func:`stratified_quotas`).

    Inside each class the first ``train_quota`` rows in seeded hash order are
    'train', the rest 'test'.
    """
    strata = [*group_by, label]

    def quotas(sizes: DataFrame) -> DataFrame:
        classes = sizes.withColumnRenamed("__size", "__class_n")
        return quotas_from_sizes(classes, group_by, label, test_size).drop("__class_n")

    # The class sizes come from the positions' own count table, so the quotas
    # cost no pass over the rows.
    ranked = with_positions(df, strata, hash_order(seed, purpose, key), name="__draw", per_group=quotas)
    out = ranked.withColumn(split, F.when(F.col("__draw") <= F.col("__train_quota"), F.lit("train"))
                            .otherwise(F.lit("test")))
    return out.drop("__draw", "__train_quota")


def downsample_stratified(df: DataFrame, group_by: Sequence[str], label: str, key: Sequence[str],
                          keep: float = 0.01, seed: int = 1337) -> DataFrame:
    """Keep the test side of a stratified split with test_size = keep: a small sample with label shares kept."""
    return split_stratified(df, group_by, label, key, keep, seed, split="__keep").filter(
        F.col("__keep") == "test").drop("__keep")


def keep_exact(df: DataFrame, group_by: Sequence[str], key: Sequence[str], keep: float, seed: int = 1337,
               purpose: str = "keep") -> DataFrame:
    """Keep exactly ceil(keep * size) rows of each group, chosen by seeded hash."""
    return split_random(df, group_by, key, keep, seed, purpose, split="__keep").filter(
        F.col("__keep") == "test").drop("__keep")
