"""Dataset pipelines: split properties on the table copy with odd rows."""

import math

import pytest
from pyspark.sql import functions as F
from flowlab.plans import prepare
from flowlab.sources.tables import read_flows

# The small table copy holds few rows per capture set; the smallest default fractions
# would leave classes too small to balance, which is an error by design.
BINARY = [("prepare_ids17_binary", {"keep": 0.2}), ("prepare_ids18_binary", {"keep": 0.5}), ("prepare_ddos19_binary", {}),
          ("prepare_iot_binary", {"keep": 0.1}), ("prepare_unsw_binary", {"keep": 0.1})]


def test_ddos19_sizes_by_default(spark, odd_dir):
    """Every row of the training source counts: classes balanced, a tenth for validation, 5% of each label kept."""
    rows = prepare.prepare_ddos19_binary(spark, odd_dir).toPandas()
    source = read_flows(spark, odd_dir, ["ddos19_train"]).toPandas()
    largest = max((source.label == "BENIGN").sum(), (source.label != "BENIGN").sum())
    validation = math.ceil(0.1 * 2 * largest)
    assert (rows.split == "validation").sum() == math.ceil(0.05 * validation)
    assert (rows.split == "train").sum() == math.ceil(0.05 * (2 * largest - validation))
    for split in ("train", "validation"):
        labels = rows[rows.split == split].label.value_counts()
        assert abs(labels.get(0, 0) - labels.get(1, 0)) <= 1


def test_ids17_keeps_exact_sizes(spark, odd_dir):
    full = prepare.prepare_ids17_binary(spark, odd_dir, keep=1.0).toPandas()
    kept = prepare.prepare_ids17_binary(spark, odd_dir, keep=0.1).toPandas()
    for split in ("train", "validation"):
        assert (kept.split == split).sum() == math.ceil(0.1 * (full.split == split).sum())
    assert (kept.split == "test").sum() == (full.split == "test").sum()
    balanced = full[full.split != "test"].groupby("label").size()
    assert balanced.nunique() == 1


def test_multiclass_pipeline(spark, odd_dir):
    rows = prepare.prepare_unsw_multiclass(spark, odd_dir).toPandas()
    assert rows.groupby(["set_name", "id"]).size().max() == 1
    assert all(sum(t) == 1.0 for t in rows.target)
    assert all(t[c] == 1.0 for t, c in zip(rows.target, rows["class"]))


def test_multiclass_rejects_unseen_class(spark, tmp_path):
    # made-up rows for the test: a testing class absent from training
    base = tmp_path / "tables"
    base.mkdir()
    rows = [(1, 0.5, "tcp", "-", "FIN", 2, 2, 10, 10, 1.0, 1, 1, 1.0, 1.0, 1, 1, 1, 0, 0, "Normal", 0, "training"),
            (2, 0.7, "udp", "-", "CON", 2, 2, 10, 10, 1.0, 1, 1, 1.0, 1.0, 1, 1, 1, 0, 0, "Worms", 1, "testing")]
    schema = ("id long, dur double, proto string, service string, state string, spkts long, dpkts long, "
              "sbytes long, dbytes long, rate double, sttl int, dttl int, sload double, dload double, smean int, "
              "ct_srv_src int, ct_state_ttl int, is_ftp_login int, is_sm_ips_ports int, attack_cat string, "
              "label int, set_name string")
    spark.createDataFrame(rows, schema).write.parquet(str(base / "unsw_sets.parquet"))
    with pytest.raises(Exception):
        prepare.prepare_unsw_multiclass(spark, str(base)).collect()


def test_thinned_flows_get_no_features(spark, odd_dir, monkeypatch):
    store, stored = prepare.cut_lineage, []

    def recorded(df):
        stored.append(store(df))
        return stored[-1]

    monkeypatch.setattr(prepare, "cut_lineage", recorded)
    rows = prepare.prepare_ids18_binary(spark, odd_dir, keep=0.5)
    first = next(t for t in stored if "features" in t.columns)
    assert first.count() == rows.where("split <> 'test' and not synthetic").count()
