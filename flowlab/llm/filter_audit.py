"""What each quality filter removes, in every order in which the filters could be applied.

Which filter removes a document depends only on which filters it fails and on
their order. Orders are ranked lexicographically, so all orders that begin alike
are one range of ranks. A document is removed at a step exactly in the ranges
whose beginning ends with its first failing filter. Counts are added where a
range begins and taken away where it ends; a running sum over the ranks gives
the totals of every order. The work after counting documents does not depend on
how many there are.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.session import cut_lineage

SPACES = " \t\n\x0b\f\r"


def lehmer_rank(chosen: tuple[int, ...], count: int) -> int:
    """Rank of the first order of ``count`` filters that begins with ``chosen``."""
    left, rank = list(range(count)), 0
    for at, item in enumerate(chosen):
        rank += left.index(item) * factorial(count - at - 1)
        left.remove(item)
    return rank


def removal_ranges(count: int) -> list[tuple[int, int, int, int]]:
    """Rows (mask, step, rank, sign): where the orders begin and end in which a mask is removed at a step.

    Bit i of a mask tells that filter i fails. Ranges that touch are joined.
    """
    edges = []
    for mask in range(1, 1 << count):
        for step in range(1, count + 1):
            change = [0] * (factorial(count) + 1)
            for chosen in permutations(range(count), step):
                if mask >> chosen[-1] & 1 and not any(mask >> f & 1 for f in chosen[:-1]):
                    start = lehmer_rank(chosen, count)
                    change[start] += 1
                    change[start + factorial(count - step)] -= 1
            edges += [(mask, step, rank, sign) for rank, sign in enumerate(change[:-1]) if sign]
    return edges


def document_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      part_col: str = "source") -> DataFrame:
    """One row per document: ``part``, ``good``, ``toxic`` and whether it fails each of the filters A to E.

    A: fewer than 50 words. B: fewer than 65 distinct words in 100. C: more than 5
    capitals A-Z in 100 characters. D: any of ``#$%&*|``. E: a document with a
    smaller id has the same text. A null text is empty, a null part is the empty
    string. Rows without an id never fail E, nor do other rows because of them.
    Several labels of one document count if any of them says so.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    said = F.btrim("text", F.lit(SPACES))
    words = F.when(said != "", F.split(said, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    rows = cut_lineage(rows.select("id", "part", "text", words.alias("words")).select(
        "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), (F.size("words") < 50).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("B"),
        (100 * capitals.cast("long") > 5 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D")))
    # Copies of one text have different ids, so a hot text is spread over this join.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).where("id is not null").withColumn("first", F.lit(True))
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(first, ["id", "digest"], "left").join(marks, "id", "left")
    return rows.select("part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
                       "A", "B", "C", "D", (F.col("id").isNotNull() & F.col("first").isNull()).alias("E"))


def _orders(spark: SparkSession, filters: list[str]) -> DataFrame:
    rows = [(rank, "".join(order), step, order[step - 1]) for rank, order in enumerate(permutations(filters))
            for step in range(1, len(filters) + 1)]
    return spark.createDataFrame(rows, "rank int, filter_order string, step int, filter string")


def audit_filters(failures: DataFrame, filters: Mapping[str, str], marks: Mapping[str, str], part_col: str = "part") -> DataFrame:
    """Effect of every filter at its place in every order of the filters, per part of the corpus.

    ``filters`` maps one letter per filter to the column that is true where a row
    fails it; ``marks`` maps names of further totals to the columns that are true
    where a removed row counts for them. At most six filters, as every order is
    returned.

    Returns for each part, ``filter_order`` and ``step``: ``kept`` after the step,
    ``removed`` by its filter there, ``redundant`` (fail it but went earlier),
    ``unique_fails`` (fail no other filter), the totals of ``marks`` among the
    removed, and ``shapley``: the filter's removals summed over all orders. No rows
    give no rows; a null never fails and never counts.
    """
    letters = sorted(filters)
    if not 1 <= len(letters) <= 6:
        raise ValueError("one to six filters")
    spark = failures.sparkSession
    mask = sum((F.when(F.col(filters[f]), 1 << i).otherwise(0) for i, f in enumerate(letters)), F.lit(0))
    totals = ["rows", *marks]
    counts = cut_lineage(failures.groupBy(F.col(part_col).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("rows"), *[F.count_if(F.col(c)).alias(n) for n, c in marks.items()]))
    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("rows")).otherwise(0)) for i in range(len(letters))]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("rows")).otherwise(0)) for i in range(len(letters))]
    per_filter = counts.groupBy("part").agg(F.sum("rows").alias("size"), F.array(*[F.struct(
        F.lit(f).alias("filter"), a.alias("fails"), u.alias("unique_fails")) for f, a, u in zip(letters, fails, alone)]).alias("f"))
    per_filter = per_filter.select("part", "size", F.inline("f"))
    # Orders and ranges are fixed by the number of filters, whatever the data.
    edges = F.broadcast(spark.createDataFrame(removal_ranges(len(letters)), "mask int, step int, rank int, sign int"))
    changes = counts.join(edges, "mask").groupBy("part", "step", "rank").agg(*[F.sum(F.col(n) * F.col("sign")).alias(n) for n in totals])
    grid = per_filter.join(F.broadcast(_orders(spark, letters)), "filter").join(changes, ["part", "step", "rank"], "left")
    along = Window.partitionBy("part", "step").orderBy("rank")
    grid = grid.select("part", "filter_order", "step", "filter", "size", "fails", "unique_fails",
                       *[F.coalesce(F.sum(n).over(along), F.lit(0)).alias(n) for n in totals])
    steps = Window.partitionBy("part", "filter_order").orderBy("step")
    return grid.select("part", "filter_order", "step", (F.col("size") - F.sum("rows").over(steps)).alias("kept"),
                       F.col("rows").alias("removed"), (F.col("fails") - F.col("rows")).alias("redundant"), "unique_fails",
                       *marks, F.sum("rows").over(Window.partitionBy("part", "filter")).alias("shapley"))
