"""Sketches, filter audit and infilling against plain versions of the same rules."""

import hashlib
import re
from itertools import permutations

import pytest

from flowlab.llm import queries
from flowlab.llm.infilling import PIECE, cut_document, infill_texts, read_parts
from flowlab.llm.scaled_sketch import containment, likeness, merged, scaled_sketch
from pyspark.sql import functions as F

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text):
    return [w for w in SPACE.split(text) if w]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: odd texts, repeated rows, ids and texts, markers within texts, and a very long one."""
    prose = "One word after the other makes a line that says little but is long enough for the filters of this test "
    texts = [prose * 3, prose * 3, prose + "\x1c é 日本 😀 " * 9, "", None, " \t ", "a", "LOUD " * 60, "tag # here", "x<P>y " * 20,
             "ab" * PIECE + "日", "end <S", "<", " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(280)),
             prose * 3 + "$", "🙂" * 7, "S>M>P>" * 9]
    rows = [(3 * i % 19, t, None if i == 5 else f"s{i % 3}", 7) for i, t in enumerate(texts)]
    rows += [(40, prose * 3, "s1", 7), (40, prose * 3, "s1", 7), (None, prose * 3, "s0", 7), (None, None, None, None)]
    base = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, id long").write.parquet(base + "/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 19, 2)] + [(40, 0, 1), (40, 1, 0), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(base + "/labels.parquet")
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    return base, empty, rows, labels


def test_edited_fingerprints(spark, tables):
    base, empty, rows, _ = tables
    order = sorted(((i is not None, i or 0, t or "") for i, t, *_ in rows), reverse=True)
    want = []
    for at, (known, i, text) in enumerate(order):
        half, following = len(text) // 2, order[(at + 1) % len(order)][2]
        want.append((i if known else None, len(text), sha(text[:len(text) - half] + following[:half])))
    got = queries.edited_fingerprints(spark, base).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in got), key=str) == sorted(want, key=str)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    prints = {}
    for r in got:
        text = next(t or "" for i, t, *_ in rows if i == r.doc_id and len(t or "") == r.n_chars)
        prints.setdefault(text, set()).add((r.fingerprint, len(r.fingerprint) % 16))
    assert all(len(found) == 1 for found in prints.values()) and prints[""] == prints[" \t "] == {("", 0)}
    assert queries.edited_fingerprints(spark, empty).count() == 0


def test_sketches_keep_a_fixed_share_and_merge(spark):
    long, part = [" ".join(f"word{i}" for i in range(a, b)) for a, b in ((0, 20_000), (5_000, 7_000))]
    df = spark.createDataFrame([(long, part, "other words than these are in here", "")], "a string, b string, c string, d string")
    s = {c: scaled_sketch(F.col(c)) for c in df.columns}
    both = scaled_sketch(F.concat_ws(" ", "b", "c"))
    row = df.select(F.size(s["a"]).alias("size"), containment(s["b"], s["a"]).alias("inside"), containment(s["a"], s["b"]).alias("around"),
                    likeness(s["a"], s["b"]).alias("like"), likeness(s["a"], s["c"]).alias("other"), likeness(s["d"], s["d"]).alias("none"),
                    likeness(s["c"], s["d"]).alias("one"), F.size(F.array_except(merged(s["b"], s["c"]), both)).alias("extra")).first()
    assert abs(row["size"] - 19_996 / 8) < 200 and row.inside == row.like == 1 and abs(row.around - 0.1) < 0.03
    assert (row.other, row.none, row.one, row.extra) == (0, 1, 0, 0)


def plain_audit(rows, labels):
    docs = []
    for i, text, source, _ in rows:
        text = text or ""
        words = words_of(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)}
        mine = [mark for mark in labels if i is not None and mark[0] == i]
        docs.append((source or "", {f for f in fails if fails[f]}, any(m[1] for m in mine), any(m[2] for m in mine)))
    found = {}
    for part in {d[0] for d in docs}:
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                total[f] += len(out)
                found[part, "".join(order), step] = [
                    len(left), len(out), sum(f in d[1] for d in gone), sum(d[0] == part and d[1] == {f} for d in docs),
                    sum(d[2] for d in out), sum(d[3] for d in out)]
                gone += out
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                found[part, "".join(order), step].append(total[f])
    return found


def test_filter_interactions(spark, tables):
    base, empty, rows, labels = tables
    got = queries.filter_interactions(spark, base).collect()
    assert got[0].__fields__ == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                                 "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in got} == plain_audit(rows, labels)
    assert len(got) == 600 * len({r.part for r in got})
    assert queries.filter_interactions(spark, empty).count() == 0


def test_infilled_documents(spark, tables):
    base, empty, rows, _ = tables
    want, outputs = [], []
    for i, text, *_ in rows:
        text = text or ""
        h = [int(sha(f"1:{i}")[a:a + 8], 16) for a in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            form, out, sizes = "plain", text, (None, None)
        elif h[3] % 100 < 20:
            form, out, sizes = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", (a, b - a)
        else:
            form, out, sizes = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", (a, b - a)
        want.append((i, len(text), form, *sizes, sha(out), sha(text)))
        outputs.append((i, form, out))
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    got = queries.infilled_documents(spark, base).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    texts = infill_texts(spark.read.parquet(base + "/documents.parquet")).collect()
    assert sorted(map(tuple, texts), key=str) == sorted(outputs, key=str)
    assert queries.infilled_documents(spark, empty).count() == 0


def test_markers_are_found_wherever_the_text_is_cut():
    for text in ("<<S><", "ab<P", "M>S>", "<M", "0123456789"):
        for form in ("psm", "spm"):
            out = "".join(cut_document(text, form, 1, 2))
            for size in (1, 2, 3, 5, 99):
                parts = list(read_parts((out[i:i + size] for i in range(0, len(out), size)), form))
                if "<S>" not in text:
                    assert "".join(p for _, p in sorted(parts, key=lambda found: found[0])) == text
