"""Raw capture files stored as lines: parsing, rejected lines, and the way to split files."""

import csv

from pyspark.sql import functions as F

from flowlab.plans import raw
from flowlab.sources.lines import FLOW_MEASURES, csv_cells, header_name, parse_conn_lines, parse_flow_lines

LINES = "capture string, line_no long, fileset string, text string"
HEADER = ", ".join(header_name(c).title() for c in FLOW_MEASURES)


def test_cells_match_a_csv_reader(spark):
    texts = ['a,b', ',a,', '"a,b",c', '"say ""hi""",2', '""', '"","",x', ' padded ,"', '"cut, off', 'mid"dle,1']
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", csv_cells(F.col("t")).alias("c")).collect()
    assert {r.t: r.c for r in got} == {t: next(csv.reader([t])) for t in texts}


def test_flow_lines_by_each_files_header(spark):
    # Made-up capture files: one good, one without a measure, one without a first line.
    lines = [("a.csv", 1, "x", f" Label,{HEADER},Similar HTTP,label"),
             ("a.csv", 2, "x", "BENIGN ,1,2,+3.5,1e2, 7 ,Infinity,-inf,1d,0x1F,00,other"),
             ("a.csv", 3, "x", '"Web, ""X""",1_000,NaN,,1.,.5,1e,inf,5,6,,z'),
             ("a.csv", 4, "x", f" Label,{HEADER},Similar HTTP,label"), ("a.csv", 5, "x", ""),
             ("a.csv", 6, "x", "BENIGN,1,2"),
             ("b.csv", 1, "x", "Label,Flow Duration"), ("b.csv", 2, "x", "BENIGN,1"), ("c.csv", 2, "x", "BENIGN,1")]
    rows, rejected = parse_flow_lines(spark.createDataFrame(lines, LINES))
    got = {r.line_no: tuple(r)[3:] for r in rows.collect()}
    inf = float("inf")
    assert got == {2: (1.0, 2.0, 3.5, 100.0, 7.0, inf, -inf, None, None, "00", "BENIGN "),
                   3: (None, None, None, 1.0, 0.5, None, inf, 5.0, 6.0, None, 'Web, "X"')}
    reasons = {(r.capture, r.line_no): r.reason for r in rejected.collect()}
    assert set(reasons) == {("a.csv", 6), ("b.csv", None), ("c.csv", None)}
    assert reasons["a.csv", 6] == "3 fields instead of 12" and reasons["c.csv", None] == "no header"


def test_conn_lines(spark):
    # Made-up log lines.
    good = "1.5\tC1\t10.0.0.1\t80\t10.0.0.2\t-\ttcp\t-\t1e-05\t-\t\"3\tSF\t-\t-\t0\tD\t4\t160\t1\t-\t-   Benign   -"
    lines = [("l", 1, "iot", "#separator \\x09"), ("l", 2, "iot", good), ("l", 3, "iot", good[:20])]
    rows, rejected = parse_conn_lines(spark.createDataFrame(lines, LINES))
    row = rows.collect()[0]
    assert (row.line_no, row.ts, row.orig_p, row.resp_p, row.duration, row.resp_bytes, row.resp_ip_bytes, row.label) == (
        2, 1.5, 80, None, "1e-05", '"3', None, "-   Benign   -")
    assert [r.line_no for r in rejected.collect()] == [3]


def test_every_readable_line_gives_a_row(spark, odd_dir):
    table = spark.read.parquet(odd_dir + "/raw_captures.parquet").collect()
    want = {}
    for r in sorted(table, key=lambda r: (r.capture, r.line_no)):
        if r.capture.endswith(".csv"):
            want.setdefault(r.capture, []).append(r)
    keys = set()
    for capture, lines in want.items():
        names = [n.strip().lower() for n in next(csv.reader([lines[0].text]))]
        if all(header_name(m) in names for m in [*FLOW_MEASURES, "label"]):
            keys |= {(capture, r.line_no) for r in lines[1:] if r.text and r.text != lines[0].text
                     and len(next(csv.reader([r.text]))) == len(names)}
    got = raw.read_raw_flow_captures(spark, odd_dir).collect()
    assert {(r.capture, r.line_no) for r in got} == keys and len(got) == len(keys)


def test_from_raw_lines_to_split_files(spark, odd_dir, tmp_path):
    source = raw.read_raw_flow_captures(spark, odd_dir, "ids17")
    rows = raw.raw_captures_to_split_files(spark, odd_dir, out_dir=str(tmp_path)).toPandas()
    n = source.count()
    assert rows.row_id.is_unique
    assert sorted(rows[~rows.synthetic].row_id) == list(range(1, n + 1))
    assert sorted(rows[rows.split == "test"].row_id) == list(range(n * 8 // 10 + 1, n + 1))
    assert rows[rows.split != "test"].groupby("label").size().nunique() == 1
    fitted = rows[~rows.synthetic & (rows.split != "test")]
    kept = [c for c in FLOW_MEASURES if rows[c].notna().any()]
    assert kept and not rows[kept].isna().any().any()
    assert (fitted[kept].mean().abs() < 1e-9).all() and ((fitted[kept].std(ddof=0) - 1).abs() < 1e-9).all()
    run = next(tmp_path.iterdir())
    header = next((run / "csv" / "train").glob("*.csv")).read_text().splitlines()[0]
    assert header.split(",") == ["row_id", "synthetic", *kept, "label"]
