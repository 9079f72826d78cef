"""Near-duplicate vectors by cross-polytope hashing with several probes and verified links."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.components import connected_components
from flowlab.session import cut_lineage, ship_package

# Two hashes make a bucket. At a cosine of 0.95 a pair meets in one table with a chance of about 0.75,
# and misses all eight with one of about 0.00002; closer pairs meet more often.
TABLES = 8
# Rows compared in one block of a bucket, and rows handed to Python at once.
BLOCK, SHARD = 2_000, 8_000


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """A random rotation in n log n steps: three rounds of sign flips and a fast Hadamard transform."""
    rows, width = len(x), 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        x = x * flips
        half = 1
        while half < width:
            pair = x.reshape(rows, -1, 2, half)
            x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(rows, width)
            half *= 2
    return x


def polytope_codes(x: np.ndarray, seed: int) -> np.ndarray:
    """The nearest and second nearest corner of the cross-polytope to each rotated row.

    A corner is a coordinate and a sign: the largest coordinates name them.
    """
    x = rotate(x, seed)
    size = np.abs(x)
    best = size.argmax(1)
    rows = np.arange(len(x))
    size[rows, best] = -1
    second = size.argmax(1)
    return np.stack([2 * i + (x[rows, i] > 0) for i in (best, second)], 1)


def _meet(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each table, whether a probe of one row is the bucket of the other; codes are (rows, tables, 4)."""
    def probes(a, b):
        first = (a[..., 0] == b[..., 0]) | (a[..., 0] == b[..., 1])
        return first & ((a[..., 2] == b[..., 2]) | (a[..., 2] == b[..., 3]))
    return probes(x, y) | probes(y, x)


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place each of ``n`` places is connected with."""
    label = np.arange(n)
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _unit(buffers, width: int, kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(buffers), kind).reshape(-1, width).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     min_cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group what the links connect.

    Returns one row per row of ``vectors``: ``id_col``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id that links lead to, its
    own included) and ``kept`` (whether it is that row). Vectors that are null,
    empty or zero, or have null or non-finite components, link with nothing,
    nor do vectors of different lengths. Equal vectors are one to the search and
    count as linked. Rows without an id are not searched. Other columns are not read.

    Every link returned is verified in double precision. Each pair counts in
    the first table where it meets, so links are summed, not listed. Buckets of
    more than ``BLOCK`` rows are compared block by block in separate tasks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = "<f4" if "float" in vectors.select(vector_col).schema[0].dataType.simpleString() else "<f8"
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull()
    rows = vectors.select(F.col(id_col).alias("id"), F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    distinct = cut_lineage(rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies")))

    def code(batches):
        for batch in batches:
            for width, part in batch.groupby(batch["vector"].map(len)):
                raw = np.stack(part["vector"]).astype(kind)
                x = raw.astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                codes = np.concatenate([polytope_codes(x, seed) for seed in range(2 * TABLES)], 1).astype("<i4")
                yield pd.DataFrame({"rep": part["rep"], "copies": part["copies"], "width": width,
                                    "raw": [r.tobytes() for r in raw], "codes": [c.tobytes() for c in codes],
                                    "probes": list(codes)})

    coded = cut_lineage(distinct.mapInPandas(
        code, "rep long, copies long, width int, raw binary, codes binary, probes array<int>"))

    def bucket(t: int, a: int, b: int):
        return F.struct(F.lit(t).alias("table"), F.col("probes")[4 * t + a].alias("a"),
                        F.col("probes")[4 * t + 2 + b].alias("b"))

    buckets = F.array(*[bucket(t, a, b) for t in range(TABLES) for a in (0, 1) for b in (0, 1)])
    placed = coded.select("rep", "copies", "width", "raw", "codes", F.explode(buckets).alias("k")).select(
        "rep", "copies", "width", "raw", "codes", "k.*")
    key = ["width", "table", "a", "b"]
    sizes = placed.groupBy(*key).agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") > BLOCK).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    total = coded.count() * 4 * TABLES
    # A row of a large bucket goes to every pair of blocks that has its own.
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(
        F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))
    spread = placed.join(large, key, "left").select(*placed.columns, own.alias("block"), F.explode(pairs).alias("p")).select(
        *placed.columns, "block", "p.*")
    shard = F.pmod(F.xxhash64(*key, "low", "high"), F.lit(1 + total // SHARD))

    def verify(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (width, table, a, b, low, high), g in part.groupby([*key, "low", "high"], sort=False):
            if len(g) < 2:
                continue
            x, rep, block = _unit(g["raw"], width, kind), g["rep"].to_numpy(), g["block"].to_numpy()
            codes = np.frombuffer(b"".join(g["codes"]), "<i4").reshape(len(g), TABLES, 4)
            main = (codes[:, table, 0] == a) & (codes[:, table, 2] == b)
            home = np.flatnonzero(main)
            i, j = np.nonzero(x[home] @ x.T >= min_cosine)
            i = home[i]
            # Between two blocks only pairs across count; within one, two rows at home meet once.
            fits = (i != j) & ((low == high) | (block[i] != block[j])) & (~main[j] | (rep[i] < rep[j]))
            i, j = i[fits], j[fits]
            ci, cj = codes[i], codes[j]
            earlier = _meet(ci[:, :table], cj[:, :table]).any(1)
            back = ((cj[:, table, 0] == ci[:, table, 0]) | (cj[:, table, 0] == ci[:, table, 1])) & (
                (cj[:, table, 2] == ci[:, table, 2]) | (cj[:, table, 2] == ci[:, table, 3]))
            once = ~earlier & (main[j] | ~back | (rep[i] < rep[j]))
            i, j = i[once], j[once]
            if len(i):
                order = np.argsort(rep)
                place = np.empty(len(rep), np.int64)
                place[order] = np.arange(len(rep))
                copies = g["copies"].to_numpy()
                links = np.bincount(i, copies[j], len(rep)) + np.bincount(j, copies[i], len(rep))
                other = rep[order][_joined(len(rep), place[i], place[j])[place]]
                some = links > 0
                out.append(pd.DataFrame({"rep": rep[some], "other": other[some], "links": links[some].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"rep": [], "other": [], "links": []}).astype(np.int64)

    found = cut_lineage(spread.groupBy(shard.alias("shard")).applyInPandas(verify, "rep long, other long, links long"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "rep", "other")
    known = distinct.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
