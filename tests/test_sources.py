"""Raw file readers and the streaming ingest, on files written by the tests."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.sources import csv as readers
from flowlab.sources.sinks import is_complete, load_splits, materialize, write_splits
from flowlab.streaming import ingest
from oracle import assert_matches, duck


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding) as f:
        f.write(text)


def test_read_collated_checks_headers(spark, tmp_path):
    # made-up flow files for the test: padded and duplicate headers, an infinite cell
    a, b = tmp_path / "a.csv", tmp_path / "b.csv"
    _write(a, " Flow Duration, Label, Label\n1,BENIGN,x\n2,DDoS,y\n")
    _write(b, " Flow Duration, Label, Label\nInfinity,BENIGN,z\n")
    df = readers.read_collated(spark, [str(a), str(b)])
    assert df.columns[:3] == ["flow duration", "label_1", "label_2"]
    rows = sorted((r["source_rank"], r["flow duration"]) for r in df.collect())
    assert rows == [(0, "1"), (0, "2"), (1, "Infinity")]
    c = tmp_path / "c.csv"
    _write(c, "Flow Duration,Label\n3,BENIGN\n")
    with pytest.raises(ValueError):
        readers.read_collated(spark, [str(a), str(c)])


def test_read_with_dictionary(spark, tmp_path):
    # made-up dictionary with an inner space, capitals and a non-ASCII byte
    _write(tmp_path / "dict.csv", "No.,Name,Description\n1,Src IP,adresse\n2,Dur,durée\n", encoding="ISO-8859-1")
    _write(tmp_path / "s1.csv", "10.0.0.1,0.5\n10.0.0.2,-\n")
    df = readers.read_with_dictionary(spark, [str(tmp_path / "s1.csv")], str(tmp_path / "dict.csv"))
    assert df.columns[:2] == ["srcip", "dur"]
    assert sorted(r.dur for r in df.collect()) == ["-", "0.5"]


def test_read_conn_log_skips_comments(spark, tmp_path):
    # made-up log lines for the test
    header = "#separator \\x09\n#fields\tts\tuid\n"
    line = "\t".join(["1.0", "C1", "192.0.2.1", "1", "192.0.2.2", "2", "tcp", "-", "1e-05", "-", "-", "S0", "-",
                      "-", "0", "S", "1", "40", "0", "0", "-   Benign   -"])
    _write(tmp_path / "conn.log.labeled", header + line + "\n#close\n")
    df = readers.read_conn_log(spark, str(tmp_path / "conn.log.labeled"))
    rows = df.collect()
    assert len(rows) == 1 and rows[0].duration == "1e-05" and rows[0].label == "-   Benign   -"
    assert rows[0].id_orig_h == "192.0.2.1"


def test_read_tolerant_skips_bad_lines(spark, tmp_path):
    _write(tmp_path / "t.csv", "a,b\n1,2\nx,3\n4,5\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    rows = sorted(tuple(r) for r in readers.read_tolerant(spark, str(tmp_path / "t.csv"), schema).collect())
    assert rows == [(1, 2), (4, 5)]


def test_read_histories(spark, tmp_path):
    _write(tmp_path / "run_a.csv", "loss,val_loss\n0.9,0.8\n0.7,0.75\n0.5,0.7\n")
    _write(tmp_path / "run_b.csv", "loss,val_loss\n1.0,1.1\n")
    df = readers.read_histories(spark, str(tmp_path))
    got = sorted((r.run_id, r.epoch, r.loss) for r in df.collect())
    assert got == [("run_a", 0, 0.9), ("run_a", 1, 0.7), ("run_a", 2, 0.5), ("run_b", 0, 1.0)]


def test_materialize_reuses_committed_store(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    root = str(tmp_path / "store")
    assert materialize(spark, root, build).count() == 5
    assert materialize(spark, root, build).count() == 5
    assert len(calls) == 1
    os.makedirs(tmp_path / "store" / "run-999999999999999-partial")
    assert not is_complete(spark, str(tmp_path / "store" / "run-999999999999999-partial"))
    assert materialize(spark, root, build).count() == 5 and len(calls) == 1


def test_ingest_resumes_without_loss_or_repeats(spark, sf_small, tmp_path):
    source = tmp_path / "tables"
    source.mkdir()
    table = pq.read_table(os.path.join(sf_small, "cic_flows.parquet"))
    half = table.num_rows // 2
    folder = source / "cic_flows.parquet"
    folder.mkdir()
    pq.write_table(table.slice(0, half), folder / "part-0.parquet")
    out = str(tmp_path / "out")
    first = ingest.ingest_flow_captures(spark, str(source), out_dir=out).count()
    pq.write_table(table.slice(half), folder / "part-1.parquet")
    pq.write_table(table.slice(0, 10), folder / "part-2.parquet")
    result = ingest.ingest_flow_captures(spark, str(source), out_dir=out)
    assert result.count() >= first
    assert result.groupBy("capture", "line_no").count().filter("count > 1").count() == 0
    assert_matches(result, duck(sf_small), ingest.INGEST_FLOW_CAPTURES_SQL)
    reasons = {r.reason for r in ingest.quarantine(spark, out).select("reason").distinct().collect()}
    assert reasons <= {"repeated header line", "missing flow_duration", "missing total_fwd_packets",
                       "missing total_bwd_packets"}
    # The de-duplication state was kept in the disk-backed store, and the session setting is left as it was.
    with open(os.path.join(out, "checkpoints", "flows", "offsets", "0")) as f:
        assert ingest.ROCKSDB_STORE in f.read()
    assert spark.conf.get(ingest.STATE_STORE_KEY, None) is None


def test_read_csv_and_split_folders(spark, tmp_path):
    _write(tmp_path / "flows.csv", "id,split,x\n1,train,0.5\n2,test,\n3,train,x\n")
    assert [tuple(r) for r in readers.read_csv(spark, str(tmp_path / "flows.csv")).collect()] == [
        ("1", "train", "0.5"), ("2", "test", None), ("3", "train", "x")]
    typed = readers.read_csv(spark, [str(tmp_path / "flows.csv")], "id long, split string, x string")
    path = write_splits(typed, str(tmp_path / "splits"))
    assert load_splits(spark, path).count() == 3
    train = load_splits(spark, path, ["train"])
    assert {r.id for r in train.collect()} == {1, 3} and len(train.inputFiles()) >= 1
