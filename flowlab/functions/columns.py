"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)

_POS_INF = float("inf")
_NEG_INF = float("-inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a present, finite number; false for null, NaN and both infinities."""
    x = col_of(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (x != F.lit(_POS_INF)) & (x != F.lit(_NEG_INF)), F.lit(False))


def is_bad_value(c: str | Column, floating: bool = True) -> Column:
    """True for null and, for floating columns, NaN or an infinity."""
    x = col_of(c)
    if not floating:
        return x.isNull()
    return x.isNull() | F.isnan(x) | (x == F.lit(_POS_INF)) | (x == F.lit(_NEG_INF))


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else null (NaN and infinities become null)."""
    x = col_of(c)
    return F.when(is_finite(x), x)


def strict_number(c: str | Column) -> Column:
    """Text read as a double: decimal numbers and infinities, spaces around them ignored; anything else is null.

    A plain cast also accepts a trailing type letter (``1d``, ``2f``) and ``NaN``.
    """
    text = F.trim(col_of(c))
    number = text.rlike(r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))$")
    return F.when(number, text.try_cast("double"))


def log_magnitude(c: str | Column) -> Column:
    """ln(1 + |x|): compresses heavy tails; the sign is lost, NaN stays NaN, an infinity gives +inf."""
    return F.log1p(F.abs(col_of(c).cast("double")))


def binarize(c: str | Column, benign: str | Column) -> Column:
    """0 when the raw label equals the benign name exactly, else 1 (null included)."""
    x = col_of(c)
    b = benign if isinstance(benign, Column) else F.lit(benign)
    return F.when(x == b, F.lit(0)).otherwise(F.lit(1)).cast("int")


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as double, ``default`` when the denominator is 0 or null."""
    value = F.try_divide(num.cast("double"), den.cast("double"))
    if default is None:
        return F.when(den != 0, value)
    return F.when(den != 0, value).otherwise(F.lit(default))


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def key_text(*cols: str | Column) -> Column:
    """One string that names a row by its key columns, separated by ':'."""
    return F.concat_ws(":", *[F.coalesce(col_of(c).cast("string"), F.lit("␀")) for c in cols])


def hash_unit(seed: int, purpose: str, key: Column) -> Column:
    """A reproducible uniform draw in [0, 1) from seed, purpose and a row key.

    The draw is the first 13 hex digits of md5("seed:purpose:key") read as a
    52-bit integer over 2^52. It depends only on its arguments, so the same seed
    gives the same draws under any partitioning or row order.
    """
    return hash_bits(seed, purpose, key).cast("double") / F.lit(float(2 ** 52))


def hash_bits(seed: int, purpose: str, key: Column) -> Column:
    """The 52-bit integer behind :func:`hash_unit`; exact, so it is the preferred sort key."""
    text = F.concat(F.lit(f"{seed}:{purpose}:"), key)
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def numeric_columns(schema: T.StructType, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of numeric columns, in table order, less the excluded ones."""
    skip = set(exclude)
    return [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def floating_columns(schema: T.StructType) -> set[str]:
    return {f.name for f in schema.fields if isinstance(f.dataType, FLOATING_TYPES)}


def clean_text(c: str | Column) -> Column:
    """White space removed at both ends (tabs and Unicode spaces too), then lower-cased."""
    return F.lower(F.regexp_replace(col_of(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def replace_pattern(c: str | Column, pattern: str, text: str) -> Column:
    """Every match of a regular expression replaced by ``text``."""
    return F.regexp_replace(col_of(c), pattern, text)


def replace_substring(c: str | Column, old: str, new: str) -> Column:
    """Every literal occurrence of ``old`` replaced by ``new`` (no pattern syntax)."""
    return F.replace(col_of(c), F.lit(old), F.lit(new))
