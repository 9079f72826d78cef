"""Jobs over wiring searches (``trials``, ``candidates``): statistics, leaderboards, survivors,
pending work, resume points and proportional parent draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions.columns import hash_unit, key_text
from flowlab.operators.ordering import _null_safe_join, with_positions, with_running_sums
from flowlab.sources.tables import read_table

# Fixed-point scale for F1 weights, so running totals are exact integers.
WEIGHT_SCALE = 1e12


def generation_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, maximum and mean F1 of each search generation's scored trials, with failures counted."""
    trials = read_table(spark, base_dir, "trials", ["search_id", "generation", "f1"])
    return trials.groupBy("search_id", "generation").agg(
        F.count("f1").alias("trials"), F.count_if(F.col("f1").isNull()).alias("failed"),
        F.min("f1").alias("min_f1"), F.max("f1").alias("max_f1"), F.avg("f1").alias("mean_f1"))


GENERATION_STATS_SQL = """
SELECT search_id, generation, count(f1) AS trials, count(*) FILTER (WHERE f1 IS NULL) AS failed,
       min(f1) AS min_f1, max(f1) AS max_f1, avg(f1) AS mean_f1
FROM trials GROUP BY search_id, generation
"""


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark cut each group to k rows on the map side
    before the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def trial_leaderboard(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """The best ``k`` trials of each search by F1; the newer trial wins a tie."""
    trials = read_table(spark, base_dir, "trials", ["search_id", "trial_id", "f1", "edges"]).filter(
        F.col("f1").isNotNull())
    best = top_k(trials, ["search_id"], [F.col("f1").desc(), F.col("trial_id").desc()], k)
    return best.select("search_id", "rank", "trial_id", "f1", "edges")


TRIAL_LEADERBOARD_SQL = """
SELECT search_id, rank, trial_id, f1, edges FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY search_id ORDER BY f1 DESC, trial_id DESC) AS INTEGER) AS rank
  FROM trials WHERE f1 IS NOT NULL) WHERE rank <= 4
"""


def role_order(role: str = "role") -> Column:
    """Parents rank before children and seeds."""
    return F.when(F.col(role) == "parent", 0).otherwise(1)


def select_survivors(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The best ``n`` of each genetic generation's parents and children by F1 (ties: slot, then parents first)."""
    trials = read_table(spark, base_dir, "trials").filter(
        (F.col("strategy") == "genetic") & F.col("f1").isNotNull())
    order = [F.col("f1").desc(), F.col("slot").asc(), role_order().asc(), F.col("trial_id").asc()]
    best = top_k(trials, ["search_id", "generation"], order, n)
    return best.select("search_id", "generation", "rank", "trial_id", "f1")


SELECT_SURVIVORS_SQL = """
SELECT search_id, generation, rank, trial_id, f1 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY search_id, generation
     ORDER BY f1 DESC, slot ASC, CASE WHEN role = 'parent' THEN 0 ELSE 1 END, trial_id) AS INTEGER) AS rank
  FROM trials WHERE strategy = 'genetic' AND f1 IS NOT NULL) WHERE rank <= 10
"""


def pending(candidates: DataFrame, trials: DataFrame) -> DataFrame:
    """Candidates whose ordered edge list no trial of the same search has scored.

    The scored wirings are de-duplicated first (partial aggregation), then an
    anti join on (search_id, edges) keeps every unmatched candidate.
    """
    scored = trials.select("search_id", "edges").dropDuplicates()
    return candidates.join(scored, on=["search_id", "edges"], how="left_anti")


def pending_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed wirings that no trial of the same search has scored yet."""
    candidates = read_table(spark, base_dir, "candidates", ["candidate_id", "search_id", "generation", "edges"])
    trials = read_table(spark, base_dir, "trials", ["search_id", "edges"])
    return pending(candidates, trials).select("candidate_id", "search_id", "generation", "edges")


PENDING_CANDIDATES_SQL = """
SELECT candidate_id, search_id, generation, edges FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM trials t WHERE t.search_id = c.search_id AND t.edges = c.edges)
"""


def search_resume_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each search stands: last generation, trials done, best trial and proposals still pending."""
    trials = read_table(spark, base_dir, "trials")
    state = trials.groupBy("search_id").agg(
        F.first("strategy").alias("strategy"), F.max("generation").alias("last_generation"),
        F.count(F.lit(1)).alias("trials"), F.count_if(F.col("f1").isNull()).alias("failed"),
        F.max_by(F.struct("trial_id", "f1"), F.when(F.col("f1").isNotNull(), F.struct("f1", "trial_id")))
        .alias("best"))
    candidates = read_table(spark, base_dir, "candidates", ["candidate_id", "search_id", "generation", "edges"])
    waiting = pending(candidates, trials).groupBy("search_id", "generation").agg(F.count(F.lit(1)).alias("pending"))
    joined = state.join(waiting, (state.search_id == waiting.search_id)
                        & (waiting.generation == state.last_generation + 1), "left")
    return joined.select(state.search_id, "strategy", "last_generation", "trials", "failed",
                         F.when(F.col("best.f1").isNotNull(), F.col("best.trial_id")).alias("best_trial_id"),
                         F.col("best.f1").alias("best_f1"), F.coalesce(F.col("pending"), F.lit(0)).alias("pending"))


SEARCH_RESUME_POINT_SQL = f"""
WITH s AS (SELECT search_id, any_value(strategy) AS strategy, max(generation) AS last_generation,
             count(*) AS trials, count(*) FILTER (WHERE f1 IS NULL) AS failed FROM trials GROUP BY search_id),
b AS (SELECT search_id, trial_id AS best_trial_id, f1 AS best_f1 FROM (
        SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY f1 DESC, trial_id DESC) AS r
        FROM trials WHERE f1 IS NOT NULL) WHERE r = 1),
p AS ({PENDING_CANDIDATES_SQL})
SELECT s.search_id, s.strategy, s.last_generation, s.trials, s.failed, b.best_trial_id, b.best_f1,
  (SELECT count(*) FROM p WHERE p.search_id = s.search_id AND p.generation = s.last_generation + 1) AS pending
FROM s LEFT JOIN b USING (search_id)
"""


def weighted_draw(items: DataFrame, by: list[str], item: str, weight: str, draws: int, seed: int,
                  purpose: str = "parent_draw") -> DataFrame:
    """``draws`` picks per group, with replacement, each item chosen with probability weight / total.

    Weights become exact fixed-point integers; each item owns the interval
    [lo, lo + w) of its group's running total (items ordered by ``item``). A
    draw u = floor(hash * total) selects the item whose interval holds it: the
    number of item starts at or below u, which is a running count over the
    merged, sorted starts and draws. Nothing pairs every item with every draw.
    """
    weighted = items.select(*by, item, F.round(F.col(weight) * F.lit(WEIGHT_SCALE)).cast("long").alias("__w")).filter(
        F.col("__w") > 0)
    cum = with_running_sums(weighted, by, [item], {"__hi": "__w"})
    cum = cum.withColumn("__lo", F.col("__hi") - F.col("__w"))
    cum = with_positions(cum, by, [item], name="__slot")
    totals = weighted.groupBy(*by).agg(F.sum("__w").alias("__total"))
    draw_rows = totals.select(*by, "__total", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"))
    unit = hash_unit(seed, purpose, key_text(*by, "draw"))
    draw_rows = draw_rows.withColumn("__u", F.floor(unit * F.col("__total").cast("double")).cast("long"))
    starts = cum.select(*by, F.col("__lo").alias("__key"), F.lit(0).alias("__kind"), F.col("__slot").alias("__id"),
                        F.lit(None).cast("int").alias("draw"))
    points = draw_rows.select(*by, F.col("__u").alias("__key"), F.lit(1).alias("__kind"),
                              F.col("draw").cast("long").alias("__id"), F.col("draw").cast("int").alias("draw"))
    merged = starts.unionByName(points)
    counted = with_running_sums(merged, by, ["__key", "__kind", "__id"],
                                {"__chosen": F.when(F.col("__kind") == 0, 1).otherwise(0)})
    picks = counted.filter(F.col("__kind") == 1).select(*by, "draw", F.col("__chosen").cast("long").alias("__slot"))
    chosen = _null_safe_join(picks, cum.select(*by, "__slot", item), [*by, "__slot"])
    return chosen.select(*by, "draw", item)


def weighted_parent_draw(spark: SparkSession, base_dir: str, draws: int = 10, seed: int = 1337) -> DataFrame:
    """Parents for the next generation, drawn with probability proportional to F1, with replacement."""
    trials = read_table(spark, base_dir, "trials", ["search_id", "generation", "trial_id", "f1"]).filter(
        F.col("f1") > 0)
    return weighted_draw(trials, ["search_id", "generation"], "trial_id", "f1", draws, seed)


WEIGHTED_PARENT_DRAW_SQL = """
WITH t AS (SELECT search_id, generation, trial_id, CAST(round(f1 * CAST(1e12 AS DOUBLE)) AS BIGINT) AS w
           FROM trials WHERE f1 > 0),
t2 AS (SELECT * FROM t WHERE w > 0),
c AS (SELECT *, sum(w) OVER (PARTITION BY search_id, generation ORDER BY trial_id) - w AS lo FROM t2),
g AS (SELECT search_id, generation, sum(w) AS total FROM t2 GROUP BY ALL),
d AS (SELECT g.*, r.draw,
        CAST(floor(CAST(CAST(('0x' || substr(md5('1337:parent_draw:' || search_id || ':' || CAST(generation AS VARCHAR)
          || ':' || CAST(r.draw AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE)
          * CAST(total AS DOUBLE)) AS BIGINT) AS u
      FROM g, range(10) r(draw))
SELECT d.search_id, d.generation, CAST(d.draw AS INTEGER) AS draw,
  (SELECT trial_id FROM c WHERE c.search_id = d.search_id AND c.generation = d.generation AND c.lo <= d.u
   ORDER BY c.lo DESC LIMIT 1) AS trial_id
FROM d
"""
