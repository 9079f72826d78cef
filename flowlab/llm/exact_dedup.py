"""Exact duplicates by content hash, confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Find the rows whose texts are equal and the one of each group that stays.

    Returns one row per row of ``docs``: ``id_col``, ``keep_id`` (the smallest
    or the largest id of the group, as ``keep`` says), ``group_size``, ``kept``
    and ``text_sha256``. A null text counts as empty. Repeated rows count
    towards the size of their group and are kept or dropped together; a row
    without an id is never the one that stays unless its whole group has none.
    Other columns are not read, whatever their names; an empty table gives an
    empty result.

    Only 128-bit hashes of the texts are counted over the whole table. Rows that
    share one are then grouped by their text, which compares the bytes, so
    texts that only share a hash come apart. A row finds its group by the
    digest that it returns anyway. Where the shared hashes are too many to
    broadcast, rows meet them in a join by hash, copies of one text together.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("hash", F.unhex(F.md5("text")))
    shared = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    stays = (F.min if keep == "smallest" else F.max)("id")
    digest = F.sha2("text", 256).alias("text_sha256")
    groups = (rows.join(shared, "hash", "left_semi").groupBy(digest, "text")
              .agg(stays.alias("keep_id"), F.count("*").alias("group_size")).drop("text"))
    found = rows.select("id", digest).join(groups, "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
