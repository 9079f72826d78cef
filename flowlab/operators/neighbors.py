"""Nearest neighbours within a class from a metric tree in two levels, without comparing all pairs.

Rows with identical feature vectors are first collapsed into one distinct
vector (with its k+1 smallest row keys), so a vector stored many times costs one
comparison. The upper level of the tree cuts each class into cells along single
features. A bounded sample places these cuts, and one bounding box per cell is
all that is broadcast. The lower level is built by the task that holds a cell:
it halves the cell's rows until they fit small leaves.

A row first searches its own cell. The distance of the farthest neighbour found
there tells which other cells can hold a nearer row, because a box is never
farther away than what is in it; only those are searched as well. Leaves are
passed over in the same way. The work per row follows the number of leaves
around it and not the size of the table.

Approximate search is the same, but a row visits only the few nearest of the
other cells.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.operators.ordering import with_positions
from flowlab.session import cut_lineage, ship_package

_KEY = "__key"
# Distinct vectors of a leaf and, as far as MAX_CELLS allows, of a cell. Sampled vectors that place the cuts around each cell.
LEAF_VECTORS, CELL_VECTORS, MAX_CELLS, CELL_SAMPLE = 64, 20_000, 1_024, 32
# Visitors of one cell that a task takes; cells with more are searched by several tasks.
TASK_VISITORS = 200_000


def collapse_vectors(points: DataFrame, cls: str, feats: str, keep: int) -> DataFrame:
    """One row per distinct (class, vector) with its ``keep`` smallest row keys.

    The key lists are cut to ``keep`` per vector before they are gathered
    (``row_number() <= keep`` is applied on the map side as well), so a vector
    stored millions of times never travels whole.
    """
    w = Window.partitionBy(cls, feats).orderBy(_KEY)
    first = points.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= keep)
    return first.groupBy(cls, feats).agg(F.array_sort(F.collect_list(_KEY)).alias("__keys"))


# ---- the tree, on the rows of one task -------------------------------------------

def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` from every row of ``b``, summed feature by feature."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return np.sqrt(total)


def box_distances(a: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of every row of ``a`` from every box: never more than from any row within it, rounding included."""
    total = np.zeros((len(a), len(low)))
    for i in range(a.shape[1]):
        x = a[:, i, None]
        total += np.maximum(np.maximum(low[None, :, i] - x, x - high[None, :, i]), 0.0) ** 2
    return np.sqrt(total)


def fit_cells(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature and value that each inner node cuts at, the nodes of a level side by side.

    A node takes the widest feature that divides its sample into parts of at
    least a quarter, or else the one that divides it most evenly.
    """
    axis, cut = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
    parts = {1: sample}
    for node in range(1, 1 << depth):
        part = parts.pop(node)
        if len(part) and part.shape[1]:
            middle = np.sort(part, axis=0)[(len(part) - 1) // 2]
            above = (part > middle).mean(0)
            even = np.minimum(above, 1 - above)
            best = np.argmax(np.where(even >= 0.25, part.std(0), -1.0)) if (even >= 0.25).any() else np.argmax(even)
            axis[node], cut[node] = best, middle[best]
        right = part[:, axis[node]] > cut[node] if part.shape[1] else np.zeros(len(part), bool)
        parts[2 * node], parts[2 * node + 1] = part[~right], part[right]
    return axis, cut


def cell_of(x: np.ndarray, axis: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The cell of each row, from 0."""
    node = np.ones(len(x), np.int64)
    for _ in range(len(axis).bit_length() - 1):
        node = 2 * node + (x[np.arange(len(x)), axis[node]] > cut[node])
    return node - len(axis)


def leaf_order(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which each leaf is a run, and where the runs start."""
    order, starts, todo = np.arange(len(x)), [], [(0, len(x))]
    while todo:
        a, b = todo.pop()
        if b - a <= LEAF_VECTORS or not x.shape[1]:
            starts.append(a)
            continue
        part = x[order[a:b]]
        widest = part[:, np.argmax(part.max(0) - part.min(0))]
        half = (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(widest, half)]
        todo += [(a + half, b), (a, a + half)]
    return order, np.array(starts)


def nearest(x: np.ndarray, pos: np.ndarray, asked: np.ndarray, within: np.ndarray,
            count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``count`` rows of ``x`` nearest to each row of ``asked``, ties by ``pos``, none farther than ``within``.

    Returns row numbers of ``asked``, ``pos`` of what was found and distances, in
    order, and how many pairs of rows were compared.
    """
    order, starts = leaf_order(x)
    x, pos, ends = x[order], pos[order], np.append(starts[1:], len(x))
    low, high = np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
    found, compared = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0
    # Rows that lie close together visit the same leaves.
    route, block = leaf_order(asked)[0], min(2048, max(16, (1 << 22) // len(starts)))
    for at in range(0, len(asked), block):
        asking = route[at:at + block]
        own, limit = asked[asking], within[asking]
        away = np.ascontiguousarray(box_distances(own, low, high).T)
        # The nearest leaf of each row first, as it tells how far the others may be.
        home = away.argmin(0)
        for first in (True, False):
            for leaf in np.unique(home) if first else np.flatnonzero((away <= limit).any(1)):
                rows = np.flatnonzero((home == leaf) if first else (away[leaf] <= limit))
                rows = rows[away[leaf, rows] <= limit[rows]]
                if not len(rows):
                    continue
                d = distances(own[rows], x[starts[leaf]:ends[leaf]])
                compared += d.size
                if d.shape[1] >= count:
                    limit[rows] = np.minimum(limit[rows], np.partition(d, count - 1, axis=1)[:, count - 1])
                i, j = np.nonzero(d <= limit[rows, None])
                found.append((asking[rows[i]], pos[starts[leaf] + j], d[i, j]))
                away[leaf, rows] = np.nan
    rows, others, away = (np.concatenate(f) for f in zip(*found))
    order = np.lexsort((others, away, rows))
    rows, others, away = rows[order], others[order], away[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[keep], others[keep], away[keep], compared


# ---- the search on Spark -----------------------------------------------------------

def _fit_tree(vectors: DataFrame, cls: str, feats: str, dim: int) -> dict:
    """Per class, the number of its first cell and the cuts of its cells."""
    tree, first = {}, 0
    sizes = sorted(map(tuple, vectors.groupBy(cls).count().collect()), key=str)
    total = sum(n for _, n in sizes)
    for group, n in sizes:
        cells = min(n / CELL_VECTORS, MAX_CELLS * n / total / 2)
        depth = max(0, int(np.ceil(np.log2(cells)))) if dim and cells > 0 else 0
        share = min(1.0, (CELL_SAMPLE << depth) / n)
        some = vectors.where(F.col(cls).eqNullSafe(F.lit(group)) & (
            F.pmod(F.xxhash64(feats), F.lit(1 << 31)) < int((1 << 31) * share)))
        sample = np.array([r[0] for r in some.select(feats).collect()], float).reshape(-1, dim) if depth else np.zeros((0, dim))
        tree[group] = (first, *fit_cells(sample, depth))
        first += 1 << depth
    return tree


def _boxes(placed: DataFrame, dim: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per class (its first cell), the cells that hold rows and the corners of their boxes."""
    corners = [f(F.get("x", F.lit(i))) for f in (F.min, F.max) for i in range(dim)]
    found: dict = {}
    for r in placed.groupBy("first", "cell").agg(F.array(*corners).alias("box")).orderBy("cell").collect():
        found.setdefault(r["first"], []).append((r["cell"], r["box"]))
    return {first: (np.array([c for c, _ in cells]), np.array([b for _, b in cells], float).reshape(len(cells), 2, dim))
            for first, cells in found.items()}


FOUND = "pos long, other long, away double, first int, cell int, x array<double>"


def _nearest_vectors(vectors: DataFrame, asked: DataFrame | None, cls: str, feats: str, dim: int, count: int,
                     visits: int | None) -> DataFrame:
    """Rows (pos, other, away): the nearest vectors of each vector (those in ``asked``, if given), itself included."""
    spark = vectors.sparkSession
    ship_package(spark)
    tree = spark.sparkContext.broadcast(_fit_tree(vectors, cls, feats, dim))

    def place(batches):
        for batch in batches:
            for group, part in batch.groupby(cls, dropna=False):
                first, axis, cut = tree.value[None if pd.isna(group) else group]
                x = np.stack(part["x"]).astype(float).reshape(len(part), dim)
                yield pd.DataFrame({"pos": part["pos"], "first": first, "cell": first + cell_of(x, axis, cut), "x": part["x"]})

    placed = cut_lineage(vectors.select(cls, F.col("__pos").alias("pos"), F.col(feats).alias("x")).mapInPandas(
        place, "pos long, first int, cell int, x array<double>"))
    cells = _boxes(placed, dim)
    boxes = spark.sparkContext.broadcast(cells)

    def search(part: pd.DataFrame) -> pd.DataFrame:
        """Rows with ``within`` ask; those of the cell itself are what is searched, and only they go on to other cells."""
        x = np.stack(part["x"]).astype(float).reshape(len(part), dim)
        held, asks = part["held"].to_numpy(), part["within"].notna().to_numpy()
        pos, first, here = part["pos"].to_numpy(), part["first"].iloc[0], part["cell"].iloc[0]
        rows, others, away, _ = nearest(x[held], pos[held], x[asks], part["within"].to_numpy()[asks], count)
        hits = pd.DataFrame({"pos": pos[asks][rows], "other": others, "away": away, "first": None, "cell": None, "x": None}, dtype=object)
        numbers, box = boxes.value[first]
        going = np.flatnonzero(asks & held)
        if not len(going) or len(numbers) == 1:
            return hits
        reach = np.full(len(x[asks]), np.inf)
        last = np.flatnonzero(np.arange(len(rows)) - np.searchsorted(rows, rows) == count - 1)
        reach[rows[last]] = away[last]
        moves = [hits]
        for at in range(0, len(going), 4096):
            some, limit = going[at:at + 4096], reach[at:at + 4096]
            gap = box_distances(x[some], box[:, 0], box[:, 1])
            gap[:, numbers == here] = np.inf
            open_ = gap <= limit[:, None]
            open_[:, numbers == here] = False
            if visits is not None and visits < len(numbers):
                enough = np.isfinite(limit)[:, None]
                open_ &= ~enough | (gap <= np.partition(gap, visits - 1, axis=1)[:, visits - 1, None])
            i, j = np.nonzero(open_)
            moves.append(pd.DataFrame({"pos": pos[some[i]], "other": None, "away": limit[i], "first": first, "cell": numbers[j],
                                       "x": part["x"].to_numpy()[some[i]]}, dtype=object))
        return pd.concat(moves)

    everywhere = F.lit(float("inf"))
    if asked is None:
        own = placed.withColumn("within", everywhere)
    else:
        own = placed.join(asked.select(F.col("__pos").alias("pos"), everywhere.alias("within")), "pos", "left")
    own = own.select("pos", "first", "cell", "x", "within", F.lit(True).alias("held"))
    found = own.groupBy("cell").applyInPandas(search, FOUND)
    if all(len(numbers) == 1 for numbers, _ in cells.values()):
        return found.select("pos", "other", "away")
    found = cut_lineage(found)
    moves = found.where("cell is not null")
    # One row per cell. A cell with many visitors is copied, and each copy takes a share of them.
    crowds = moves.groupBy("cell").agg(F.ceil(F.count("*") / TASK_VISITORS).cast("int").alias("copies"))
    crowds = F.broadcast(cut_lineage(crowds))
    visitors = moves.join(crowds, "cell").select("pos", "first", "cell", "x", F.col("away").alias("within"), F.lit(False).alias("held"),
                                                 F.pmod("pos", "copies").cast("int").alias("copy"))
    hosts = placed.join(crowds, "cell").select("pos", "first", "cell", "x", F.lit(None).cast("double").alias("within"),
                                               F.lit(True).alias("held"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    more = hosts.union(visitors).groupBy("cell", "copy").applyInPandas(search, FOUND)
    return found.where("other is not null").union(more).select("pos", "other", "away")


def _neighbours(df: DataFrame, key_cols: Sequence[str], cls: str, feats: str, dim: int, k: int, asked: DataFrame | None,
                visits: int | None) -> DataFrame:
    keep = k + 1
    points = cut_lineage(df.select(*key_cols, cls, feats, F.struct(*[F.col(c) for c in key_cols]).alias(_KEY)))
    # Vectors are numbered by their smallest row key, so ties between vectors go by key.
    vectors = cut_lineage(with_positions(collapse_vectors(points, cls, feats, keep), [],
                                         [F.col("__keys")[0][c] for c in key_cols], name="__pos"))
    own = points if asked is None else points.join(asked.select(*key_cols).distinct(), list(key_cols), "left_semi")
    same = F.col(f"v.{cls}").eqNullSafe(F.col(f"p.{cls}")) & (F.col(f"v.{feats}") == F.col(f"p.{feats}"))
    members = own.alias("p").join(vectors.alias("v"), same).select(*[f"p.{c}" for c in key_cols], _KEY, "__pos")
    if asked is not None:
        members = cut_lineage(members)
    pairs = _nearest_vectors(vectors, None if asked is None else members.select("__pos").distinct(), cls, feats, dim, keep, visits)
    keys = vectors.select(F.col("__pos").alias("other"), F.explode("__keys").alias("key"))
    best = Window.partitionBy("pos").orderBy("away", "key")
    lists = (pairs.join(keys, "other").withColumn("__r", F.row_number().over(best)).where(F.col("__r") <= keep)
             .groupBy(F.col("pos").alias("__pos")).agg(F.array_sort(F.collect_list(F.struct("away", "key"))).alias("__list")))
    # A row's own key is in its list unless k+1 keys of the same vector come before it.
    others = F.slice(F.filter("__list", lambda n: n["key"] != F.col(_KEY)), 1, k)
    found = members.join(lists, "__pos").select(*key_cols, F.posexplode(others).alias("__i", "__n"))
    return found.select(*key_cols, (F.col("__i") + 1).cast("int").alias("neighbour_rank"),
                        *[F.col(f"__n.key.{c}").alias(f"neighbour_{c}") for c in key_cols], F.col("__n.away").alias("distance"))


def knn_within_class(df: DataFrame, key_cols: Sequence[str], cls: str, feats: str, dim: int, k: int = 5,
                     asked: DataFrame | None = None) -> DataFrame:
    """Exact k nearest same-class rows of every row (self excluded; ties by key).

    Returns key..., neighbour_rank, neighbour_<key>..., distance. A class with k
    or fewer rows gives each row all the others. ``asked`` names the rows, by
    their keys, whose neighbours are wanted; the work then follows their number,
    and all rows of ``df`` are still possible neighbours.
    """
    return _neighbours(df, key_cols, cls, feats, dim, k, asked, None)


def approx_knn_within_class(df: DataFrame, key_cols: Sequence[str], cls: str, feats: str, dim: int, k: int = 5,
                            visits: int = 3) -> DataFrame:
    """Approximate k nearest same-class rows of every row (self excluded); distances are true.

    A row searches its own cell and the ``visits`` nearest others that can hold a
    nearer row. A class that fits one cell is searched exactly.
    """
    return _neighbours(df, key_cols, cls, feats, dim, k, None, visits)
