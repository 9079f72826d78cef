"""Row order made explicit: dense positions and running sums at scale.

The source scripts lean on the implicit row index of an in-memory frame. Here
row order is a sort key, and positions are computed without a single-task
window. A small sample of the sort key fixes range bounds; each row's range
bucket is then a pure function of its key (a balanced tree of comparisons, so
log2(buckets) comparisons per row). Rows are numbered inside their (bucket,
group) run, and shifted by the row counts of the earlier buckets of their
group, taken from a small count table (buckets x groups). One hot group is
spread over all buckets, and a recomputed task always sees the same buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_SAMPLE_PER_BUCKET = 64


def _bucket_count(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return num_buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _bucket_tree(key: Column, bounds: list[Column], lo: int, hi: int) -> Column:
    """Number of bounds <= key, searching bounds[lo:hi] by halves."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < bounds[mid], _bucket_tree(key, bounds, lo, mid)).otherwise(
        _bucket_tree(key, bounds, mid + 1, hi))


def range_buckets(df: DataFrame, order_cols: Sequence[str], num_buckets: int | None = None,
                  seed: int = 17) -> Column:
    """A column giving each row's range bucket of ``order_cols`` (ascending, non-null keys).

    Bounds come from a uniform sample of at most ``64 * num_buckets`` keys, which
    is all that reaches the driver. The sample only shapes the buckets; results
    never depend on it.
    """
    n = _bucket_count(df, num_buckets)
    if n <= 1:
        return F.lit(0)
    keys = df.select(*order_cols)
    # One pass: every task keeps its rows with the smallest random tags, the
    # driver merges at most 64 * n keys and sorts them.
    sample = (keys.withColumn("__tag", F.rand(seed)).orderBy("__tag").limit(n * _SAMPLE_PER_BUCKET)
              .orderBy(*order_cols).drop("__tag").collect())
    if not sample:
        return F.lit(0)
    picked = []
    for i in range(1, n):
        row = tuple(sample[min(len(sample) - 1, (len(sample) * i) // n)])
        if not picked or row != picked[-1]:
            picked.append(row)
    types = {f.name: f.dataType for f in keys.schema.fields}
    key = F.struct(*[F.col(c).alias(c) for c in order_cols])
    bounds = [F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(order_cols, row)]) for row in picked]
    return _bucket_tree(key, bounds, 0, len(bounds))


def _materialize_keys(df: DataFrame, order_by: Sequence[str | Column]) -> tuple[DataFrame, list[str]]:
    names = []
    for i, c in enumerate(order_by):
        if isinstance(c, str):
            names.append(c)
        else:
            name = f"__order{i}"
            df = df.withColumn(name, c)
            names.append(name)
    return df, names


# Largest per-group table that is broadcast to every task instead of shuffling the big side.
BROADCAST_ROW_LIMIT = 1_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], small: bool = False) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    if small:
        renamed = F.broadcast(renamed)
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, on=cond, how="inner")
    return joined.drop(*[f"__r_{k}" for k in keys])


def join_group_table(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach a per-group table (one row per group) to rows by the group keys (nulls match nulls).

    The group table is kept (it is small) and counted first: up to
    ``BROADCAST_ROW_LIMIT`` rows it is broadcast, so the rows are not shuffled
    by a handful of group keys (which would put a large group in one task);
    beyond it, a regular shuffled join. Keeping it means the count and the join
    share one computation of the table.
    """
    if not keys:
        one = groups.limit(2).collect()
        if len(one) != 1:
            raise ValueError("a table without group keys must have exactly one row")
        values = one[0].asDict()
        return rows.select("*", *[F.lit(v).cast(groups.schema[k].dataType).alias(k) for k, v in values.items()])
    groups = groups.persist()
    small = groups.count() <= BROADCAST_ROW_LIMIT
    return _null_safe_join(rows, groups, list(keys), small=small)


def with_positions(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column],
                   name: str = "position", num_buckets: int | None = None, total: str | None = None,
                   per_group: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name``: 1-based dense position of each row within its group, in ``order_by`` order.

    ``order_by`` is ascending and must be a total order inside each group (end
    it with the row key). The result is the same under any partitioning. With
    ``total``, a column of that name also gives the group's row count, taken
    from the same small count table as the offsets (no extra pass). With
    ``per_group``, that function receives the table of group sizes (group
    columns and ``__size``) and returns columns per group (keyed by the group
    columns) that are attached to every row the same way.
    """
    group_cols = list(group_by)
    keyed, order_cols = _materialize_keys(df, order_by)
    bucketed = keyed.withColumn(_BUCKET, range_buckets(keyed, order_cols, num_buckets))
    local = Window.partitionBy(_BUCKET, *group_cols).orderBy(*order_cols)
    numbered = bucketed.withColumn("__local", F.row_number().over(local))
    # Run sizes are counted with a hash aggregate over the bucketed rows (partial
    # counts before a tiny shuffle), not read off the numbered rows: the sort and
    # window above a shared exchange would otherwise run again in each branch.
    counts = bucketed.groupBy(_BUCKET, *group_cols).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    extra_cols = [F.sum("__n").over(Window.partitionBy(*group_cols)).cast("long").alias(total)] if total else []
    offsets = counts.select(_BUCKET, *group_cols, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"),
                            *extra_cols)
    if per_group is not None:
        if not group_cols:
            raise ValueError("per-group columns need group columns")
        sizes = counts.groupBy(*group_cols).agg(F.sum("__n").cast("long").alias("__size"))
        offsets = _null_safe_join(offsets, per_group(sizes), group_cols)
    # Without group columns the offsets hold one row per bucket (bounded by the
    # bucket count), so they are broadcast; with groups their size depends on the
    # data and the join is left to the planner's size checks.
    joined = _null_safe_join(numbered, offsets, [_BUCKET, *group_cols], small=not group_cols)
    out = joined.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
    extra = [c for c in order_cols if c.startswith("__order")]
    return out.drop(_BUCKET, "__local", "__offset", *extra)


def with_running_sums(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column],
                      sums: dict[str, str | Column], num_buckets: int | None = None) -> DataFrame:
    """Add inclusive running sums (output name -> value) within each group in ``order_by`` order.

    Works like :func:`with_positions`: a local running sum per (bucket, group)
    plus the totals of the group's earlier buckets.
    """
    group_cols = list(group_by)
    keyed, order_cols = _materialize_keys(df, order_by)
    values = {k: (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()}
    bucketed = keyed.withColumn(_BUCKET, range_buckets(keyed, order_cols, num_buckets))
    bucketed = bucketed.select("*", *[v.alias(f"__v_{k}") for k, v in values.items()])
    local = Window.partitionBy(_BUCKET, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    summed = bucketed.select("*", *[F.sum(f"__v_{k}").over(local).alias(f"__l_{k}") for k in values])
    # Bucket totals by hash aggregate over the bucketed rows (see with_positions).
    totals = bucketed.groupBy(_BUCKET, *group_cols).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in values])
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_BUCKET, *group_cols,
                            *[F.coalesce(F.sum(f"__t_{k}").over(earlier), F.lit(0)).alias(f"__o_{k}") for k in values])
    joined = _null_safe_join(summed, offsets, [_BUCKET, *group_cols], small=not group_cols)
    out = joined.select("*", *[(F.col(f"__o_{k}") + F.col(f"__l_{k}")).alias(k) for k in values])
    extra = [c for c in order_cols if c.startswith("__order")]
    drop = [_BUCKET, *extra] + [f"__{p}_{k}" for k in values for p in ("v", "l", "o")]
    return out.drop(*drop)


def every_nth(df: DataFrame, n: int, position: str = "position") -> DataFrame:
    """Keep rows whose 1-based position is a multiple of ``n``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.filter(F.col(position) % F.lit(n) == 0)


def sort_rows(df: DataFrame, by: Sequence[str], rank: str = "rank") -> DataFrame:
    """A total order made visible as a 1-based ``rank`` column."""
    return with_positions(df, [], list(by), name=rank)
