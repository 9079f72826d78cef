"""Document fingerprints that keep a fixed share of all shingle hashes, however long the document is.

Two texts keep the same hashes of what they share, so the share of a short text
that a long one holds can be read off their sketches. The sketch of several
texts together is the merger of their sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.operators.ordering import range_buckets

SPACES = " \t\n\x0b\f\r"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _thinned(hashes: Column, share: float) -> Column:
    """Distinct hashes in the lowest ``share`` of the 64-bit range, and the smallest of all."""
    bound = F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1))
    return F.array_sort(F.array_union(F.filter(hashes, lambda h: h <= bound),
                                      F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())))


def scaled_sketch(text: Column, shingle_words: int = 5, share: float = 1 / 8) -> Column:
    """Sorted hashes of the shingles of a text that fall into a fixed ``share`` of the hash range.

    Words lie between white space; a text with fewer words than a shingle is one
    shingle. The smallest hash is kept even if it is above the bound, so only
    texts without words, and nulls, have an empty sketch.
    """
    if not 0 < share <= 1:
        raise ValueError("share is above 0 and at most 1")
    said = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(SPACES))
    words = F.when(said != "", F.split(said, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>"))

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - shingle_words, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(shingle_words)]))
                      ).otherwise(F.array().cast("array<bigint>"))

    return _with(_with(words, hashes), lambda h: _thinned(h, share))


def merged(a: Column, b: Column, share: float = 1 / 8) -> Column:
    """The sketch of two texts together, from their sketches made with the same ``share``."""
    return _with(F.array_union(a, b), lambda h: _thinned(h, share))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second text has; 1 if both have none, 0 if one has none."""
    found = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, F.lit(1.0)).otherwise(found)


def likeness(a: Column, b: Column) -> Column:
    """Containment of the shorter sketch in the longer one, so an excerpt is like its source."""
    return F.when(F.size(a) <= F.size(b), containment(a, b)).otherwise(containment(b, a))


def as_text(sketch: Column) -> Column:
    """The hashes of a sketch as 16 hex digits each, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next_document(docs: DataFrame, carried: dict[str, str], id_col: str = "doc_id") -> DataFrame:
    """Give each row columns of the next row by falling id; the last row gets those of the first.

    ``carried`` maps columns of the next row to the names they get. Rows of one id
    follow each other by the carried columns, rows without an id come last, and a
    single row is its own next one. Rows are dealt to ranges of ids, and the row
    at the end of each range also visits the range that needs it.
    """
    rows = docs.withColumn("__range", range_buckets(docs, [id_col]))
    # One row per range: at most as many as there are shuffle partitions.
    ends = [tuple(r) for r in rows.groupBy("__range").agg(F.max(id_col)).orderBy("__range").collect()]
    visits = docs.sparkSession.createDataFrame(
        [(last, ends[(i + 1) % len(ends)][0]) for i, (_, last) in enumerate(ends)],
        f"__last {docs.schema[id_col].dataType.simpleString()}, __to int")
    guests = rows.join(F.broadcast(visits), F.col(id_col).eqNullSafe(F.col("__last")), "left").drop("__last")
    dealt = guests.select("*", F.explode(F.array_compact(F.array(
        F.struct(F.lit(1).alias("own"), F.col("__range").alias("at")),
        F.when(F.col("__to").isNotNull(), F.struct(F.lit(0).alias("own"), F.col("__to").alias("at")))))).alias("__place"))
    order = Window.partitionBy("__place.at").orderBy("__place.own", id_col, *carried)
    return dealt.select("*", *[F.lag(c).over(order).alias(name) for c, name in carried.items()]).where(
        "__place.own = 1").drop("__range", "__to", "__place")


def sketch_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                 share: float = 1 / 8) -> DataFrame:
    """Show how sketches follow an edit: each text against itself with its second half taken from the next document.

    Returns one row per row of ``docs``: the id, ``text``, ``edited``, their
    sketches ``sketch`` and ``edited_sketch``, and ``next_sketch``. The next
    document is the one with the next smaller id. A null text counts as empty.
    Other columns are not read, whatever their names; no rows give no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumn("sketch", scaled_sketch(F.col("text"), shingle_words, share))
    rows = with_next_document(rows, {"text": "next_text", "sketch": "next_sketch"}, "id")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select(F.col("id").alias(id_col), "text", edited.alias("edited"), "sketch", "next_sketch")
    return rows.withColumn("edited_sketch", scaled_sketch(F.col("edited"), shingle_words, share))
