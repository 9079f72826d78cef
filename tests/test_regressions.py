"""Small cases that once gave wrong answers."""

import os

from pyspark.sql import functions as F

from flowlab.operators.clean import coerce_numeric
from flowlab.operators.features import Standardize, ring_edges
from flowlab.sources.csv import read_typed
from flowlab.sources.sinks import input_version


def test_a_group_without_training_rows_keeps_its_rows(spark):
    df = spark.createDataFrame([("a", "train", 1.0), ("a", "train", 3.0), ("b", "test", 5.0)], "g string, split string, x double")
    model = Standardize(["x"], ["g"]).fit(df, F.col("split") == "train")
    assert {(r.g, r.x) for r in model.transform(df).collect()} == {("a", -1.0), ("a", 1.0), ("b", None)}
    assert {(r.g, r.n, r["mean"], r.divisor) for r in model.moments().collect()} == {("a", 2, 2.0, 1.0), ("b", 0, None, None)}


def test_type_letters_are_no_numbers(spark):
    df = spark.createDataFrame([(t,) for t in ("1d", "2.F", "3", " 4.5 ", "1e3", "x", None, "Infinity")], "t string")
    assert [r.t for r in coerce_numeric(df, ["t"]).collect()] == [None, None, 3.0, 4.5, 1000.0, None, None, float("inf")]


def test_category_text_keeps_leading_zeros(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,n\n007,1\n08,2\n")
    rows = read_typed(spark, str(tmp_path / "a.csv"), ["code"]).collect()
    assert [(r.code, r.n) for r in rows] == [("007", 1), ("08", 2)]


def test_rings_of_few_wires():
    assert [ring_edges(n) for n in (1, 2, 3)] == [[(0, 0)], [(0, 1), (1, 0)], [(0, 1), (1, 2), (2, 0)]]


def test_a_new_file_changes_the_version_of_a_table(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    before = input_version(spark, path)
    assert before == input_version(spark, path)
    spark.range(3).write.mode("append").parquet(path)
    assert before != input_version(spark, path) and os.path.isdir(path)


def test_wirings_as_data_equal_wirings_as_expressions(spark, sf_small):
    from flowlab.functions.columns import log_magnitude
    from flowlab.operators.features import cosine_interactions
    from flowlab.plans import unsw
    from flowlab.sources.tables import read_table

    got = unsw.cosine_interactions_by_trial(spark, sf_small)
    trials = read_table(spark, sf_small, "trials").join(got.select("trial_id").distinct(), "trial_id").collect()
    sets = read_table(spark, sf_small, "unsw_sets")
    inputs = [log_magnitude(c) for c in unsw.set_features(sets)]
    assert got.count() == len(trials) * sets.count()
    for t in trials[:3]:
        edges = [(e["src"], e["dst"]) for e in t["edges"]]
        want = sets.select("set_name", "id", cosine_interactions(inputs[:t["n_wires"]], edges).alias("want"))
        both = got.where(F.col("trial_id") == t["trial_id"]).join(want, ["set_name", "id"])
        off = F.exists(F.zip_with("outputs", "want", lambda a, b: F.abs(a - b) > 1e-12), lambda x: x)
        assert both.count() == sets.count() and both.where(off | (F.size("outputs") != F.size("want"))).count() == 0


def test_raw_files_to_csv_splits(spark, tmp_path):
    from flowlab.operators.sampling import split_ordered
    from flowlab.sources.csv import read_collated
    from flowlab.sources.sinks import write_splits

    for i in range(2):
        lines = "".join(f"{i}{j},{j}.5,BENIGN\n" for j in range(5))
        (tmp_path / f"day{i}.csv").write_text(" Flow_Duration, Rate,Label\n" + lines)
    rows = coerce_numeric(read_collated(spark, [str(tmp_path / f"day{i}.csv") for i in range(2)]), ["flow_duration", "rate"])
    rows = rows.select("flow_duration", F.array("flow_duration", "rate").alias("features"), F.lit(1).alias("all"))
    split = split_ordered(rows, ["all"], ["flow_duration"], 0.8).select("split", "features")
    path = write_splits(split, str(tmp_path / "out"), "csv", ["flow_duration", "rate"])
    back = spark.read.option("header", "true").csv(path + "/split=test")
    assert sorted((r.flow_duration, r.rate) for r in back.collect()) == [("13.0", "3.5"), ("14.0", "4.5")]
