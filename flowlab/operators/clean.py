"""Cleaning operators: names, types, missing values, labels.

Each is a ``DataFrame -> DataFrame`` function built from one projection or
filter, so consecutive steps fuse into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.functions.columns import (
    FLOATING_TYPES,
    NUMERIC_TYPES,
    binarize,
    finite_or_null,
    floating_columns,
    is_bad_value,
    is_finite,
)


def drop_columns(df: DataFrame, cols: Sequence[str], missing_ok: bool = False) -> DataFrame:
    """Drop columns by name; an unknown name is an error unless ``missing_ok``."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown and not missing_ok:
        raise KeyError(f"unknown columns: {unknown}")
    return df.drop(*[c for c in cols if c in df.columns])


def normalize_name(name: str, remove_spaces: bool = False) -> str:
    """Lower-case and strip a column name; optionally remove inner white space too."""
    out = name.strip().lower()
    if remove_spaces:
        out = "".join(out.split())
    return out


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def select_by_type(df: DataFrame, kind: str = "number", exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric (``number``) or string (``category``) columns, in table order."""
    wanted = NUMERIC_TYPES if kind == "number" else (T.StringType,)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted) and f.name not in set(exclude)]


def cast_columns(df: DataFrame, dtype: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Cast columns (all numeric ones by default) in one projection."""
    targets = set(cols if cols is not None else select_by_type(df))
    return df.select(*[F.col(c).cast(dtype).alias(c) if c in targets else F.col(c) for c in df.columns])


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read text as numbers; unparsable text becomes null (never an error under ANSI mode).

    A trailing type letter, which a plain cast accepts (``1d``, ``2f``), makes a text unparsable.
    """
    def number(c: str) -> Column:
        text = F.trim(F.col(c).cast("string"))
        return F.when(~text.rlike("[0-9.][dDfF]$"), text.try_cast("double"))

    targets = set(cols)
    return df.select(*[number(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def nonfinite_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and both infinities of floating columns by null."""
    floats = floating_columns(df.schema)
    targets = set(cols if cols is not None else floats) & floats
    return df.select(*[finite_or_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def drop_null_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null (and for floating columns no NaN or infinity) in ``cols``."""
    floats = floating_columns(df.schema)
    targets = list(cols if cols is not None else df.columns)
    if not targets:
        return df
    bad = [is_bad_value(c, c in floats) for c in targets]
    cond = bad[0]
    for b in bad[1:]:
        cond = cond | b
    return df.filter(~cond)


def bad_value_counts(df: DataFrame, cols: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Long table (group..., column_name, bad): rows whose value is null, NaN or infinite.

    One aggregation pass with map-side partial counts, then an unpivot.
    """
    floats = floating_columns(df.schema)
    aggs = [F.count_if(is_bad_value(c, c in floats)).alias(c) for c in cols]
    wide = df.groupBy(*group_by).agg(*aggs)
    return wide.unpivot(list(group_by), list(cols), "column_name", "bad")


class DropNullColumns:
    """Fit: find the columns holding a missing or non-finite value; transform: drop them.

    Fitting on training rows and applying to test rows keeps both schemas equal.
    """

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.kept: list[str] | None = None

    def fit(self, df: DataFrame) -> "DropNullColumns":
        counts = bad_value_counts(df, self.cols).collect()
        bad = {r["column_name"] for r in counts if r["bad"] > 0}
        self.kept = [c for c in self.cols if c not in bad]
        return self

    @property
    def dropped(self) -> list[str]:
        return [c for c in self.cols if c not in (self.kept or [])]

    def transform(self, df: DataFrame) -> DataFrame:
        if self.kept is None:
            raise RuntimeError("fit first")
        return df.drop(*self.dropped)


def binarize_label(df: DataFrame, col: str, benign: str | Column, out: str | None = None) -> DataFrame:
    """0 for the exact benign name, 1 for anything else (case, spaces and null count)."""
    return df.withColumn(out or col, binarize(col, benign))


def flag_at_least(c: str | Column, bound: float = 1) -> Column:
    """1 when the value is at least ``bound``, else 0 (fill missing values first)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x >= F.lit(bound), F.lit(1)).otherwise(F.lit(0)).cast("int")


def remap_values(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact whole-text replacement from a small fixed mapping; other values pass through."""
    x = F.col(c) if isinstance(c, str) else c
    if not mapping:
        return x
    lookup = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    return F.coalesce(F.try_element_at(lookup, x), x)


def all_finite(cols: Sequence[str], df: DataFrame) -> Column:
    """True when every listed column is present and finite."""
    floats = floating_columns(df.schema)
    conds = [is_finite(c) if c in floats else F.col(c).isNotNull() for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, FLOATING_TYPES)


def select_features(df: DataFrame, label: str, key: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Key, numeric feature columns in table order, then the label; the label stays on its row."""
    skip = {label, *key, *exclude}
    features = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]
    return df.select(*key, *features, label)


def attach_columns(left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left") -> DataFrame:
    """Columns of ``right`` attached to the rows of ``left`` by key (never by position)."""
    return left.join(right, on=list(key), how=how)


def union_all(frames: Sequence[DataFrame], rank: str = "source_rank") -> DataFrame:
    """Tables appended by column name, duplicates kept; ``rank`` records each row's table in list order."""
    if not frames:
        raise ValueError("nothing to append")
    out = frames[0].withColumn(rank, F.lit(0))
    for i, frame in enumerate(frames[1:], start=1):
        out = out.unionByName(frame.withColumn(rank, F.lit(i)), allowMissingColumns=True)
    return out
