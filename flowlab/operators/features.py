"""Feature transforms: scaling, encoders, normalisation and the wiring layer.

Fitted transforms follow the estimator pattern: ``fit`` computes small state
(moments, vocabularies) with one aggregation, ``transform`` is a projection
(plus a join to a small per-group moments table when moments are per group).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.functions.columns import finite_or_null, is_finite
from flowlab.operators.ordering import join_group_table, with_positions
from flowlab.session import cut_lineage


class Standardize:
    """(x - mean) / sd with the mean and population sd of the fitting rows.

    A constant column gets divisor 1. Moments use only finite values. With
    ``group_by`` the moments are fitted per group (for example per capture set)
    and joined back on the group keys.
    """

    def __init__(self, cols: Sequence[str], group_by: Sequence[str] = ()):
        self.cols = list(cols)
        self.group_by = list(group_by)

    def fit(self, df: DataFrame, where: Column | None = None) -> "StandardizeModel":
        """Fit on the rows that meet ``where``; a group without such rows has moments too, null with n = 0."""
        if not self.cols:
            return StandardizeModel([], self.group_by, None)
        aggs = []
        for c in self.cols:
            v = F.when(is_finite(c) if where is None else is_finite(c) & where, F.col(c).cast("double"))
            aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__sd")]
        wide = df.groupBy(*self.group_by).agg(*aggs)
        return StandardizeModel(self.cols, self.group_by, wide)


class StandardizeModel:
    def __init__(self, cols: list[str], group_by: list[str], wide: DataFrame):
        self.cols = cols
        self.group_by = group_by
        self.wide = wide

    def moments(self) -> DataFrame:
        """Long table: group..., measure, n, mean, sd, divisor."""
        if not self.cols:
            from pyspark.sql import SparkSession
            spark = SparkSession.getActiveSession()
            fields = ", ".join(f"{g} string" for g in self.group_by)
            head = f"{fields}, " if fields else ""
            return spark.createDataFrame([], head + "measure string, n bigint, mean double, sd double, divisor double")
        parts = [
            F.struct(F.lit(c).alias("measure"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__sd").alias("sd")) for c in self.cols
        ]
        long = self.wide.select(*self.group_by, F.explode(F.array(*parts)).alias("m")).select(*self.group_by, "m.*")
        divisor = F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))
        return long.withColumn("divisor", divisor)

    def collect_moments(self) -> dict[str, tuple[float, float]]:
        """Moments without groups as {column: (mean, divisor)} (one small row)."""
        if self.group_by:
            raise ValueError("grouped moments are joined, not collected")
        row = self.wide.first()
        out = {}
        for c in self.cols:
            mean, sd = row[f"{c}__mean"], row[f"{c}__sd"]
            out[c] = (mean, 1.0 if sd == 0 or sd is None else sd)
        return out

    def transform(self, df: DataFrame, finite_only: bool = True) -> DataFrame:
        if not self.cols:
            return df
        targets = set(self.cols)
        scaled = {}
        for c in self.cols:
            sd = F.col(f"{c}__sd")
            divisor = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
            x = finite_or_null(c) if finite_only else F.col(c).cast("double")
            scaled[c] = ((x - F.col(f"{c}__mean")) / divisor).alias(c)
        joined = join_group_table(df, self.wide, self.group_by)
        return joined.select(*[scaled[c] if c in targets else F.col(c) for c in df.columns])


# Most distinct values (over all fitted columns) that indicators are made for. Each
# becomes a column or array element of every row, so there must be few; a
# high-cardinality column is an error, not a silent cut.
MAX_VOCABULARY = 10_000


def fit_vocabularies(df: DataFrame, cols: Sequence[str], max_values: int = MAX_VOCABULARY) -> dict[str, list[str]]:
    """Distinct non-null values per column, sorted in byte order (case-sensitive).

    One pass: the columns are unpivoted and de-duplicated with partial
    aggregation; only the distinct values reach the driver, and at most
    ``max_values + 1`` of them, so the collect is bounded whatever the data.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    rows = long.where(F.col("value").isNotNull()).distinct().limit(max_values + 1).collect()
    if len(rows) > max_values:
        raise ValueError(f"more than {max_values} distinct values in {list(cols)}; "
                         "use category codes for such columns")
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        vocab[r["column"]].append(r["value"])
    for c in vocab:
        vocab[c].sort(key=lambda s: s.encode("utf-8"))
    return vocab


def vocabulary_frame(spark, vocab: dict[str, list[str]]) -> DataFrame:
    rows = [(c, i, v) for c, values in vocab.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "column string, code int, value string")


class OneHot:
    """One indicator ``<col>_<value>`` per seen value; an unseen value gives all zeros."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.vocab: dict[str, list[str]] | None = None

    def fit(self, df: DataFrame) -> "OneHot":
        self.vocab = fit_vocabularies(df, self.cols)
        return self

    def indicator_names(self) -> list[str]:
        return [f"{c}_{v}" for c in self.cols for v in (self.vocab or {}).get(c, [])]

    def indicators(self) -> list[Column]:
        return [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}")
                for c in self.cols for v in self.vocab[c]]

    def indicator_array(self) -> Column:
        """All indicators packed into one array column (keeps wide encodings inside code generation)."""
        return F.array(*[F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0))
                         for c in self.cols for v in self.vocab[c]])

    def transform_long(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """One row per input row and indicator: key..., indicator, value."""
        parts = [F.struct(F.lit(f"{c}_{v}").alias("indicator"),
                          F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("value"))
                 for c in self.cols for v in self.vocab[c]]
        if not parts:
            return df.select(*key, F.lit(None).cast("string").alias("indicator"),
                             F.lit(None).cast("int").alias("value")).limit(0)
        return df.select(*key, F.explode(F.array(*parts)).alias("__i")).select(*key, "__i.*")

    def to_json(self) -> str:
        return json.dumps(self.vocab, ensure_ascii=False)


def fit_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct non-null values of each column as a stored table: column, 0-based code in byte order, value.

    Values are numbered over ranges of them, so there may be any number.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    numbered = with_positions(long.where("value is not null").distinct(), ["column"], ["value"], name="code")
    return cut_lineage(numbered.select("column", (F.col("code") - 1).cast("int").alias("code"), "value"))


def _with_code(df: DataFrame, vocabulary: DataFrame, col: str, name: str) -> DataFrame:
    """Join a column's codes; the planner knows the stored vocabulary's size and broadcasts a small one."""
    codes = vocabulary.where(F.col("column") == col).select(F.col("value").alias("__value"), F.col("code").alias(name))
    return df.join(codes, F.col(col).cast("string") == F.col("__value"), "left").drop("__value")


class CategoryCodes:
    """0-based rank of a value in the fitted sorted vocabulary; unseen or null gives -1."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.vocabulary: DataFrame | None = None

    def fit(self, df: DataFrame) -> "CategoryCodes":
        self.vocabulary = fit_codes(df, self.cols)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """All columns and, for each fitted one, ``<column>_code``."""
        for c in self.cols:
            df = _with_code(df, self.vocabulary, c, f"{c}_code")
        return df.fillna(-1, [f"{c}_code" for c in self.cols])


class EncodeLabel:
    """Sorted class list fitted on training rows; an unseen class fails the job."""

    def __init__(self, col: str):
        self.col = col
        self.vocabulary: DataFrame | None = None
        self.size = 0

    def fit(self, df: DataFrame) -> "EncodeLabel":
        self.vocabulary = fit_codes(df, [self.col])
        self.size = self.vocabulary.count()
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """All columns, the ``class`` code and its one-hot ``target``."""
        message = F.concat(F.lit(f"unseen class in {self.col}: "), F.coalesce(F.col(self.col), F.lit("null")))
        found = _with_code(df, self.vocabulary, self.col, "__class")
        code = F.when(F.col("__class").isNull(), F.raise_error(message)).otherwise(F.col("__class")).cast("int")
        found = found.withColumn("class", code).drop("__class")
        return found.withColumn("target", one_hot_target(F.col("class"), self.size))


def one_hot_target(code: Column, n: int) -> Column:
    """An array of ``n`` values: 1.0 at the position of the code, else 0.0."""
    places = F.sequence(F.lit(0), F.lit(n - 1)) if n else F.array().cast("array<int>")
    return F.transform(places, lambda i: F.when(i == code, F.lit(1.0)).otherwise(F.lit(0.0)))


def l2_normalize(cols: Sequence[str | Column]) -> Column:
    """Array of the values divided by their Euclidean norm; a zero row stays zero."""
    xs = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in cols]
    sq = xs[0] * xs[0]
    for x in xs[1:]:
        sq = sq + x * x
    norm = F.sqrt(sq)
    return F.array(*[F.when(norm == 0, F.lit(0.0)).otherwise(x / norm) for x in xs])


def l2_normalize_array(arr: Column) -> Column:
    norm = F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm == 0, F.transform(arr, lambda x: F.lit(0.0) * x)).otherwise(
        F.transform(arr, lambda x: x / norm))


# ---- the wiring layer -------------------------------------------------------

def wiring_sets(edges: Sequence[tuple[int, int]], width: int) -> list[int]:
    """Closed form of a wiring of controlled-NOT edges: one bit mask of inputs per output.

    Start with S[i] = {i}; for each edge (src, dst) in order S[dst] becomes the
    symmetric difference of S[dst] and S[src]. Output i is the product of
    cos(x[j]) over j in S[i].
    """
    masks = [1 << i for i in range(width)]
    for src, dst in edges:
        if not (0 <= src < width and 0 <= dst < width):
            raise ValueError(f"edge ({src}, {dst}) names a wire outside 0..{width - 1}")
        masks[dst] ^= masks[src]
    return masks


def ring_edges(width: int) -> list[tuple[int, int]]:
    """Default wiring: i -> (i + 1) mod width."""
    return [(i, (i + 1) % width) for i in range(width)]


def cosine_interactions(inputs: Sequence[Column], edges: Sequence[tuple[int, int]],
                        phases: Sequence[float] | None = None) -> Column:
    """Array of products of cosines that a fixed wiring selects (all built-in expressions)."""
    width = len(inputs)
    use = list(edges) if edges else ring_edges(width)
    masks = wiring_sets(use, width)
    ph = list(phases) if phases is not None else [0.0] * width
    cosines = [F.cos(x + F.lit(p)) if p else F.cos(x) for x, p in zip(inputs, ph)]
    outs = []
    for m in masks:
        prod = None
        for j in range(width):
            if m >> j & 1:
                prod = cosines[j] if prod is None else prod * cosines[j]
        outs.append(prod if prod is not None else F.lit(1.0))
    return F.array(*outs)


def wiring_masks_expr(edges: Column, width: Column) -> Column:
    """Bit masks of inputs, one per output, of a wiring stored as data (array<struct<src, dst>>).

    Folds the edge list with ``aggregate``: the state is one mask per wire, and
    an edge XORs the source's mask into the destination's. No edges mean a ring.
    """
    start = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    ring = F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.struct(
        i.alias("src"), F.pmod(i + 1, width).alias("dst")))
    return F.aggregate(
        F.when(F.size(edges) > 0, edges).otherwise(ring), start,
        lambda masks, e: F.transform(masks, lambda m, i: F.when(
            i == e["dst"], m.bitwiseXOR(F.element_at(masks, e["src"] + 1))).otherwise(m)))


def apply_masks_expr(masks: Column, cosines: Column) -> Column:
    """Output i is the product of the cosines whose bits are set in masks[i]."""
    return F.transform(masks, lambda m: F.aggregate(
        F.sequence(F.lit(0), F.size(masks) - 1), F.lit(1.0), lambda product, j: product * F.when(
            F.getbit(m, j) == 1, F.element_at(cosines, j + 1)).otherwise(F.lit(1.0))))
