"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.llm.components import connected_components
from flowlab.session import cut_lineage, ship_package

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Shingle hashes whose bits are counted at once; bounds the memory a very long text needs.
COUNT_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Each run of ``shingle_words`` words is hashed; a bit is set if it is set in
    more than half of the hashes. A shorter text is one shingle. A text without
    words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle_words + 1].tolist()
    ends = ends[shingle_words - 1:].tolist()
    counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(starts), COUNT_BLOCK):
        hashes = np.array([digest(joined[s:e], HASH_SEED)
                           for s, e in zip(starts[at:at + COUNT_BLOCK], ends[at:at + COUNT_BLOCK])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per row of ``docs``: ``id`` and ``fingerprint`` (the 64 bits as a signed long)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle_words) for x in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col).cast("string")).alias("fingerprint"))


def covering_masks(radius: int, bits: int = FINGERPRINT_BITS) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` bits agree under one of them.

    Every bit position gets a non-zero vector of ``radius + 1`` bits. Each
    non-zero vector ``v`` makes one mask: the positions whose vector has an odd
    number of ones in common with ``v``. At most ``radius`` differing positions
    are that many linear equations in ``radius + 1`` unknowns, so some ``v``
    gives them all an even number: its mask ignores every differing bit. Each
    mask keeps about half of the bits.
    """
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(bits) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect whatever is connected among ``values``, one per value at most."""
    links, rest = [], np.asarray(values, dtype=np.int64)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= radius
            if near.any():
                links += [(int(x), int(y)) for y in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def ball_masks(radius: int, bits: int = FINGERPRINT_BITS) -> list[int]:
    """All bit patterns with at most ``radius`` ones."""
    found = layer = {0}
    for _ in range(radius):
        layer = {x | 1 << i for x in layer for i in range(bits)}
        found = found | layer
    return sorted(found)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def link_fingerprints(fingerprints: DataFrame, radius: int, bucket_limit: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has distinct values in column ``fingerprint``. Each value
    is keyed under every covering mask. Keys with two values need one
    comparison. The values of fuller keys are gathered and searched outwards
    from one value at a time, which yields fewer links than values. Where a key
    has more than ``bucket_limit`` values, they meet instead at patterns that lie
    halfway: two values within ``radius`` share a pattern within half of it
    from both, and all values that share one are linked through the smallest.
    That costs a fixed number of rows per value, so no key is ever gathered
    whole, nor compared pair by pair, beyond the limit; no link is lost either way.
    """
    if radius % 2:
        raise ValueError("radius must be even: values meet at patterns half of it away")
    ship_package(fingerprints.sparkSession)
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for i, m in enumerate(covering_masks(radius))])
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.mask", "k.key")
    buckets = cut_lineage(keyed.groupBy("mask", "key")
                          .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
                          .where("n > 1"))
    pairs = buckets.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def within(groups: pd.Series) -> pd.Series:
        return pd.Series([spanning_links(np.sort(x), radius) for x in groups])

    full = keyed.join(buckets.where(F.col("n").between(3, bucket_limit)).select("mask", "key"), ["mask", "key"])
    gathered = (full.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("all"))
                .select(F.explode(within("all")).alias("link")).select("link.a", "link.b"))
    crowded = keyed.join(buckets.where(F.col("n") > bucket_limit).select("mask", "key"), ["mask", "key"])
    halfway = F.array(*[F.lit(_signed(m)) for m in ball_masks(radius // 2)])
    met = (crowded.select("fingerprint").distinct()
           .select("fingerprint", F.explode(halfway).alias("flip"))
           .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at")))
    centres = met.groupBy("at").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    through = met.join(centres, "at").where("fingerprint != a").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(gathered).union(through).distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                   radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16
    lower-case hex digits) and ``component_id``, the smallest id in the group.
    Null and empty texts share fingerprint zero and are grouped like any other.
    Repeated rows each get their row. A row without an id is returned with its
    group's smallest id, or null if no row of the group has one. Other columns
    are not read, whatever their names; an empty table gives an empty result.
    """
    prints = cut_lineage(add_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    placed = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    placed = cut_lineage(placed)
    groups = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = placed.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
