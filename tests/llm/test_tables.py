import datetime as dt
from collections import Counter

import numpy as np
import pytest
from helpers import components

from flowlab.llm import embedding_dedup, mixing
from flowlab.llm.url_filter import match_lists, validity_intervals


def test_vector_links_equal_comparing_all_pairs(spark, monkeypatch):
    rng, rows = np.random.default_rng(4), []
    for _ in range(30):
        centre = rng.normal(size=48)
        for _ in range(rng.integers(1, 12)):
            rows.append((centre + rng.normal(size=48) * rng.choice([0.0, 0.15, 0.25])).astype(np.float32))
    rows += [rows[0] * 2, np.zeros(48, np.float32), None, rows[0][:20], np.full(48, np.nan, np.float32), np.array([], np.float32)]
    vectors = [None if r is None else r.tolist() for r in rows]
    vectors.append([None, *vectors[0][1:]])
    unit = [None if v is None or None in v or not v or not np.isfinite(v).all() or not any(v)
            else np.array(v) / np.linalg.norm(v) for v in vectors]

    def linked(a, b):
        x, y = unit[a], unit[b]
        return x is not None and y is not None and len(x) == len(y) and x @ y >= 0.95

    want = components(range(len(unit)), linked)
    degrees = [sum(linked(a, b) for b in range(len(unit)) if a != b) for a in range(len(unit))]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rep int")
    for block in (2_000, 5):
        monkeypatch.setattr(embedding_dedup, "BLOCK", block)
        got = embedding_dedup.embedding_groups(df).collect()
        assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {
            (i, degrees[i], want[i], want[i] == i) for i in range(len(unit))}
        assert len(got) == len(unit)
    assert embedding_dedup.embedding_groups(df.limit(0)).count() == 0


def test_mixture_plans():
    tokens = {"a": 800, "b": 150, None: 50, "empty": 0}
    plan = mixing.plan_mixture(tokens, max_passes=2.0)
    assert max(plan.passes.values()) == pytest.approx(2) and min(plan.passes.values()) == pytest.approx(1)
    plan = mixing.plan_mixture(tokens, target_entropy=1.4)
    assert mixing.entropy(mixing.weights(tokens, plan.exponent)) == pytest.approx(1.4)
    assert mixing.plan_mixture(tokens, target_entropy=0.1).exponent == 1
    assert mixing.plan_mixture({"a": 0}, max_passes=3).passes == {"a": 1}


def test_mixing_reads_whole_passes_and_part_of_the_last(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 200)
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 5 else ("mid" if i % 10 else None)) for i in range(500)]
    rows += [(900, None, "big"), (901, "", "mid"), (901, "", "mid"), (None, "a b", "mid")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, row string")
    out = mixing.mix_sources(df, max_passes=1.5)
    assert out.columns == [*df.columns, "copy", "mix_order"]
    got = out.collect()
    assert Counter((r.doc_id, r.text, r.source) for r in got if r.copy == 0) == Counter(rows)
    tokens, read = Counter(), Counter()
    for _, text, source in rows:
        tokens[source] += len((text or "").split())
    for r in got:
        read[r.source] += len((r.text or "").split())
        assert 0 <= r.mix_order <= 1
    plan = mixing.plan_mixture(dict(tokens), max_passes=1.5)
    for source, passes in plan.passes.items():
        assert abs(read[source] - passes * tokens[source]) <= 7
    early = Counter(r.source for r in got if r.mix_order < 0.5)
    assert all(abs(early[s] / n - 0.5) < 0.2 for s, n in Counter(r.source for r in got).items())
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_pages_meet_the_lists_of_their_time(spark):
    # Hosts and lists are made up for this test.
    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    entries = [("spam", "bad.example", day(10), True), ("spam", "bad.example", day(10), False), ("spam", "bad.example", day(50), True),
               ("spam", "bad.example", day(90), False), ("ads", "EXAMPLE.", day(40), True), ("spam", None, day(1), True),
               ("spam", "bad.example", None, True), (None, "bad.example", day(1), True), ("ads", "x.test", day(5), True)]
    listed = spark.createDataFrame(entries, "list string, host string, listed_at timestamp, active boolean")
    assert sorted(map(tuple, validity_intervals(listed).collect())) == [
        ("ads", "example", day(40), None), ("ads", "x.test", day(5), None), ("spam", "bad.example", day(10), day(90))]
    pages = [(1, "http://www.Bad.example/a?b", day(9)), (2, "https://u:p@bad.example:80/", day(10)), (3, "//bad.example#x", day(89)),
             (4, "http://bad.example", day(90)), (5, "http://notbad.example", day(20)), (6, None, day(20)), (7, "no url", day(20)),
             (8, "http://bad.example", None), (3, "//bad.example#x", day(89)), (None, "http://x.test.", day(800))]
    captures = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, fetched_at timestamp, lists string")
    got = sorted(((r.page_id, r.lists, r.blocked) for r in match_lists(captures, listed).collect()), key=str)
    want = [(1, []), (2, ["spam"]), (3, ["ads", "spam"]), (3, ["ads", "spam"]), (4, ["ads"]), (5, []), (6, []), (7, []), (8, []),
            (None, ["ads"])]
    assert got == sorted(((i, x, bool(x)) for i, x in want), key=str)
    assert match_lists(captures.limit(0), listed).count() == 0
    assert match_lists(captures, listed.limit(0)).where("blocked").count() == 0
