"""Mixing sources to target weights by temperature, realised as block permutations within a token budget."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.session import cut_lineage

# Tokens in one block of a source; blocks are shuffled whole, then documents within them.
BLOCK_TOKENS = 1 << 20


@dataclass(frozen=True)
class Mixture:
    """How often each source is read (in passes over it) and the exponent that led there."""

    exponent: float
    passes: dict[str | None, float]


def weights(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Shares of the sources' tokens raised to an exponent, as parts of one."""
    total = sum(tokens.values())
    powers = {s: (n / total) ** exponent for s, n in tokens.items() if n}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


def entropy(shares: dict[str | None, float]) -> float:
    """Shannon entropy in bits."""
    return -sum(p * math.log2(p) for p in shares.values() if p)


def _bisect(high_enough, low: float = 0.0, high: float = 1.0) -> float:
    """The largest exponent (flattest at 0) that still satisfies a condition which holds at ``low``."""
    if high_enough(high):
        return high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if high_enough(middle) else (low, middle)
    return low


def plan_mixture(tokens: dict[str | None, int], max_passes: float | None = None,
                 target_entropy: float | None = None, budget: int | None = None) -> Mixture:
    """Choose the exponent and the passes over each source.

    With ``target_entropy`` the exponent is the largest whose weights have at
    least that entropy (or 0, if none has). With ``max_passes`` it is the
    smallest whose most repeated source is read no more often than that. The
    budget defaults to the tokens needed to read the source that is repeated
    least exactly once, so no document is left out. Sources without tokens are read once.
    """
    if (max_passes is None) == (target_entropy is None):
        raise ValueError("give either max_passes or target_entropy")

    def passes(exponent: float) -> dict[str | None, float]:
        shares = weights(tokens, exponent)
        total = budget or max(tokens[s] / p for s, p in shares.items())
        return {s: total * p / tokens[s] for s, p in shares.items()}

    if not any(tokens.values()):
        return Mixture(1.0, {s: 1.0 for s in tokens})
    if target_entropy is not None:
        exponent = _bisect(lambda x: entropy(weights(tokens, x)) >= target_entropy)
    else:
        exponent = 1 - _bisect(lambda x: max(passes(1 - x).values()) <= max_passes * (1 + 1e-12))
    return Mixture(exponent, {s: 1.0 for s in tokens} | passes(exponent))


def count_tokens(text: Column) -> Column:
    """Words set apart by white space; null and blank texts have none."""
    spaced = F.translate(F.coalesce(text.cast("string"), F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def _draw(*parts: Column | int) -> Column:
    """A repeatable random number from a seed and a key."""
    return F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_passes: float | None = 2.0, target_entropy: float | None = None, budget: int | None = None,
                seed: int = 0, copy_col: str = "copy", order_col: str = "mix_order") -> DataFrame:
    """Repeat or thin the documents of each source until the sources have their target weights.

    Returns the rows and columns of ``docs``, once for every time a document is
    read, with ``copy_col`` (0 for the first) and ``order_col`` (0 to 1; reading
    in this order keeps the sources at their weights throughout). Columns of
    these names in ``docs`` are replaced. With the default budget every
    document is read at least once and no source more than ``max_passes`` times.

    Each pass over a source reads its blocks in an order of its own. A last,
    partial pass reads whole blocks while the budget lasts, and part of one
    block. A null source is a source; documents without tokens come along with
    their block; repeated rows and rows without an id are drawn alike. An empty
    table gives an empty result.

    Only token sums per block are ordered, never the documents of a source. The
    number of distinct sources must be small enough to list.
    """
    names = [c for c in docs.columns if c not in (copy_col, order_col)]
    rows = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), F.col(id_col).cast("string").alias("id"),
                       F.col(source_col).cast("string").alias("source"), count_tokens(docs[text_col]).alias("tokens"))
    sums = rows.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()
    if not sums:
        return docs.select(*names, F.lit(0).alias(copy_col), F.lit(0.0).alias(order_col))
    mixture = plan_mixture({r["source"]: r["tokens"] for r in sums}, None if target_entropy else max_passes,
                           target_entropy, budget)
    spark = docs.sparkSession
    plan = F.broadcast(spark.createDataFrame(
        [(r["source"], mixture.passes[r["source"]], 1 + r["tokens"] // BLOCK_TOKENS) for r in sums],
        "p_source string, passes double, blocks long"))
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("p_source"))).withColumn(
        "block", F.pmod(_draw(seed, F.col("id")), F.col("blocks")))
    # One row for each block and pass: where it begins in the reading order of its source.
    blocks = placed.groupBy("source", "passes", "block").agg(F.sum("tokens").alias("size"))
    reads = blocks.withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
    before = Window.partitionBy("source", "copy").orderBy(_draw(seed + 1, F.col("copy"), F.col("block")), "block")
    whole = Window.partitionBy("source", "copy")
    reads = cut_lineage(reads.select(
        "source", "block", "copy", "size", (F.sum("size").over(before) - F.col("size")).alias("start"),
        F.sum("size").over(whole).alias("total"), "passes"))
    allowed = F.round((F.col("passes") - F.col("copy")) * F.col("total")).cast("long")
    reads = reads.withColumn("left", allowed - F.col("start")).where((F.col("left") > 0) | (F.col("copy") == 0) & (F.col("passes") >= 1))
    reads = reads.select(F.col("source").alias("r_source"), F.col("block").alias("r_block"), "copy", "size", "start",
                         "total", "left")
    drawn = placed.join(reads, F.col("source").eqNullSafe(F.col("r_source")) & (F.col("block") == F.col("r_block")))
    # Only the one block a source that the budget ends in is read in part: by a running sum within that block.
    full = drawn.where(F.col("left") >= F.col("size")).withColumn("within", F.lit(None).cast("long"))
    inside = Window.partitionBy("source", "block", "copy").orderBy(_draw(seed + 2, F.col("copy"), F.col("id")), "id")
    part = drawn.where(F.col("left") < F.col("size")).withColumn(
        "within", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0))).where(
        F.col("within") <= F.col("left"))
    chance = F.pmod(_draw(seed + 2, F.col("copy"), F.col("id")), F.lit(1 << 20)) / float(1 << 20)
    at = F.col("start") + F.coalesce(F.col("within").cast("double"), chance * F.col("size"))
    order = (F.col("copy") + at / F.greatest("total", F.lit(1))) / F.col("passes")
    return full.unionByName(part).select(*[F.col("row")[c].alias(c) for c in names], F.col("copy").alias(copy_col),
                                         F.least(order, F.lit(1.0)).alias(order_col))
