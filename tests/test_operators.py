"""Worked examples for the operators, on small rows built here."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowlab.functions.columns import binarize, log_magnitude
from flowlab.operators.clean import cast_columns, drop_columns
from flowlab.operators.features import (CategoryCodes, EncodeLabel, OneHot, Standardize, cosine_interactions, fit_vocabularies,
                                        l2_normalize)
from flowlab.operators.ordering import every_nth, sort_rows, with_positions, with_running_sums
from flowlab.operators.sampling import split_ordered, split_random, split_stratified
from flowlab.plans.history import stopping_points
from flowlab.plans.search import top_k


def test_positions_match_row_number_under_any_partitioning(spark):
    rows = [(g, k, i) for i, (g, k) in enumerate([(x % 3 if x % 7 else None, (x * 37) % 101) for x in range(700)])]
    df = spark.createDataFrame(rows, "g int, k int, id long")
    want = {r["id"]: r["rn"] for r in df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("g").orderBy("k", "id"))).collect()}
    sizes = {r["g"]: r["count"] for r in df.groupBy("g").count().collect()}
    for parts, buckets in ((1, 3), (5, 7), (13, 2)):
        got = with_positions(df.repartition(parts), ["g"], ["k", "id"], num_buckets=buckets, total="n").collect()
        assert {r["id"]: r["position"] for r in got} == want
        assert all(r["n"] == sizes[r["g"]] for r in got)


def test_running_sums(spark):
    df = spark.createDataFrame([(i % 2, i, float(i)) for i in range(50)], "g int, k int, v double")
    got = with_running_sums(df.repartition(4), ["g"], ["k"], {"s": "v"}, num_buckets=5)
    for r in got.collect():
        assert r["s"] == sum(float(i) for i in range(r["k"] + 1) if i % 2 == r["g"])


def test_every_nth_keeps_multiples(spark):
    df = with_positions(spark.range(1, 251).withColumn("g", F.lit(1)), ["g"], ["id"])
    assert sorted(r["id"] for r in every_nth(df, 100).collect()) == [100, 200]


def test_split_sizes(spark):
    df = spark.range(11).withColumn("g", F.lit("a"))
    ordered = split_ordered(df, ["g"], ["id"], 0.8)
    assert ordered.filter("split = 'train'").count() == 8
    rnd = split_random(df, ["g"], ["id"], 0.1, seed=7)
    assert rnd.filter("split = 'test'").count() == 2
    again = split_random(df.repartition(3), ["g"], ["id"], 0.1, seed=7)
    assert sorted(r.id for r in rnd.filter("split = 'test'").collect()) == sorted(
        r.id for r in again.filter("split = 'test'").collect())


def test_stratified_split_sizes(spark):
    rows = [(i, "a") for i in range(7)] + [(10 + i, "b") for i in range(3)]
    df = spark.createDataFrame(rows, "id long, label string").withColumn("g", F.lit(1))
    out = split_stratified(df, ["g"], "label", ["id"], 0.2, seed=3)
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert counts == {("a", "train"): 6, ("b", "train"): 2, ("a", "test"): 1, ("b", "test"): 1}


def test_binarize_and_log(spark):
    df = spark.createDataFrame([("BENIGN", -1.0), ("Benign", 0.0), ("DDoS", 1.0), (None, None)], "l string, x double")
    got = df.select(binarize("l", "BENIGN").alias("b"), log_magnitude("x").alias("y")).collect()
    assert [r.b for r in got] == [0, 1, 1, 1]
    assert [round(r.y, 6) if r.y is not None else None for r in got] == [0.693147, 0.0, 0.693147, None]


def test_standardize_uses_training_moments(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0)], "g string, x double")
    test = spark.createDataFrame([("a", 5.0), ("b", 7.0)], "g string, x double")
    model = Standardize(["x"], ["g"]).fit(train)
    got = {(r.g, r.x) for r in model.transform(train.unionByName(test)).collect()}
    assert got == {("a", -1.0), ("a", 1.0), ("a", 3.0), ("b", 0.0), ("b", 2.0)}


def test_l2_and_encoders(spark):
    df = spark.createDataFrame([(3.0, 4.0), (0.0, 0.0)], "a double, b double")
    assert [r.f for r in df.select(l2_normalize(["a", "b"]).alias("f")).collect()] == [[0.6, 0.8], [0.0, 0.0]]
    fit = spark.createDataFrame([("udp",), ("tcp",)], "p string")
    apply = spark.createDataFrame([("tcp",), ("icmp",)], "p string")
    onehot = OneHot(["p"]).fit(fit)
    assert [tuple(r) for r in apply.select(*onehot.indicators()).collect()] == [(1, 0), (0, 0)]
    codes = CategoryCodes(["p"]).fit(fit)
    assert {r.p: r.p_code for r in codes.transform(apply).collect()} == {"tcp": 0, "icmp": -1}


def test_vocabulary_size_is_bounded(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "y"), ("a", None)], "p string, q string")
    assert fit_vocabularies(df, ["p", "q"], max_values=4) == {"p": ["a", "b"], "q": ["x", "y"]}
    with pytest.raises(ValueError, match="more than 3 distinct values"):
        fit_vocabularies(df, ["p", "q"], max_values=3)


def test_cosine_interactions(spark):
    x = [0.3, 0.7, 1.1]
    df = spark.createDataFrame([tuple(x)], "a double, b double, c double")
    c = [math.cos(v) for v in x]
    fwd = df.select(cosine_interactions([F.col("a"), F.col("b"), F.col("c")], [(0, 1), (1, 2)]).alias("o")).first().o
    back = df.select(cosine_interactions([F.col("a"), F.col("b"), F.col("c")], [(1, 2), (0, 1)]).alias("o")).first().o
    assert fwd == pytest.approx([c[0], c[0] * c[1], c[0] * c[1] * c[2]])
    assert back == pytest.approx([c[0], c[0] * c[1], c[1] * c[2]])


def _scores(spark, labels, scores):
    rows = [("m", i, y, s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "model_id string, record_key long, label int, score double")


def test_stopping_point(spark):
    rows = [("r", i, v) for i, v in enumerate([0.9, 0.7, 0.7, 0.8, 0.6])]
    df = spark.createDataFrame(rows, "run_id string, epoch int, val_loss double")
    r = stopping_points(df, patience=2).first()
    assert (r.best_epoch, r.stop_epoch, r.stopped) == (1, 3, True)


def test_leaderboard_newer_wins_tie(spark):
    df = spark.createDataFrame([("s", i + 1, f) for i, f in enumerate([0.5, 0.9, 0.9, 0.1, 0.7])],
                               "search_id string, trial_id long, f1 double")
    top = top_k(df, ["search_id"], [F.col("f1").desc(), F.col("trial_id").desc()], 4)
    assert [r.trial_id for r in top.orderBy("rank").collect()] == [3, 2, 5, 1]


def test_text_and_table_helpers(spark):
    from flowlab.functions.columns import clean_text, replace_pattern, replace_substring
    from flowlab.operators.clean import attach_columns, select_features, union_all

    df = spark.createDataFrame([(1, "\t Backdoors ", "1e-05", 0.5, 1)], "id long, cat string, d string, x double, y int")
    r = df.select(replace_pattern(clean_text("cat"), "backdoors", "backdoor").alias("c"),
                  replace_substring("d", "-", "0").alias("d")).first()
    assert (r.c, r.d) == ("backdoor", "1e005")
    assert select_features(df, "y", key=["id"]).columns == ["id", "x", "y"]
    right = spark.createDataFrame([(1, 0.9)], "id long, score double")
    assert attach_columns(df, right, ["id"]).first().score == 0.9
    both = union_all([df.select("id"), df.select("id", "x")])
    assert sorted((r.source_rank, r.id, r.x) for r in both.collect()) == [(0, 1, None), (1, 1, 0.5)]


def test_many_categories_are_coded_by_a_join(spark):
    """Made-up hosts: more distinct values than a plan could hold as literals."""
    hosts = spark.range(20_000).select(F.col("id").alias("k"), F.concat(F.lit("host"), F.col("id").cast("string")).alias("h"))
    rank = {h: i for i, h in enumerate(sorted(f"host{i}" for i in range(20_000)))}
    codes = CategoryCodes(["h"]).fit(hosts)
    odd = spark.createDataFrame([(-1, None), (-2, "new")], "k long, h string")
    got = codes.transform(hosts.union(odd)).toPandas()
    assert len(got) == 20_002 and all(rank.get(h, -1) == c for h, c in zip(got.h, got.h_code))
    label = EncodeLabel("h").fit(hosts.where("k < 3"))
    assert {(r.h, r["class"], tuple(r.target)) for r in label.transform(hosts.where("k in (0, 2)")).collect()} == {
        ("host0", 0, (1.0, 0.0, 0.0)), ("host2", 2, (0.0, 0.0, 1.0))}
    with pytest.raises(Exception, match="unseen class in h: host7"):
        label.transform(hosts.where("k = 7")).collect()


def test_columns_are_dropped_cast_and_sorted(spark):
    df = spark.createDataFrame([(3, 1.5, "c"), (1, 2.5, "a"), (2, 0.5, "b")], "id int, x double, t string")
    assert drop_columns(df, ["x"]).columns == drop_columns(df, ["x", "y"], missing_ok=True).columns == ["id", "t"]
    with pytest.raises(KeyError):
        drop_columns(df, ["y"])
    assert cast_columns(df, "float").dtypes == [("id", "float"), ("x", "float"), ("t", "string")]
    assert cast_columns(df, "int", ["x"]).where("x = 2").count() == 1
    assert {(r.t, r["rank"]) for r in sort_rows(df, ["id"]).collect()} == {("a", 1), ("b", 2), ("c", 3)}
