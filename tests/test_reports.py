"""Flow reports and the paired comparison of models on small examples worked by hand."""

import datetime as dt

import pytest

from flowlab.plans import evaluation, profiles
from oracle import assert_matches, duck

FLOWS = ("capture string, line_no long, fileset string, src_ip string, dst_ip string, timestamp timestamp, "
         "flow_duration double, label string")


def store_flows(spark, folder, rows):
    spark.createDataFrame(rows, FLOWS).write.parquet(str(folder / "cic_flows.parquet"))
    return str(folder)


@pytest.mark.parametrize("minutes,want", [((0, 10, 21), 2), ((0, 10, 20), 1), ((21, 0, 10), 2), ((9, 11, 19), 1)])
def test_episodes_open_after_a_longer_pause(spark, tmp_path, minutes, want):
    # Made-up attack flows.
    start = dt.datetime(2026, 3, 1)
    rows = [("a", i, "ids17", f"s{i}", "d", start + dt.timedelta(minutes=m), 1.0, "DDoS") for i, m in enumerate(minutes)]
    got = profiles.attack_episodes(spark, store_flows(spark, tmp_path, rows + rows[:1])).collect()
    assert len(got) == want and sum(r.flows for r in got) == 3 == sum(r.sources for r in got)


def test_f_value(spark, tmp_path):
    values = [("DDoS", x) for x in (1, 2, 3)] + [("BENIGN", x) for x in (2, 3, 4)]
    rows = [("a", i, "ids17", None, None, None, 2.718281828459045 ** x - 1, label) for i, (label, x) in enumerate(values)]
    got = profiles.rank_flow_features(spark, store_flows(spark, tmp_path, rows)).collect()
    assert [(r.measure, r.rows, r.rank) for r in got] == [("flow_duration", 6, 1)]
    assert got[0].f_value == pytest.approx(1.5)


def test_paired_comparison(spark, sf_small):
    got = evaluation.compare_models_paired(spark, sf_small)
    assert_matches(got.drop("p_value"), duck(sf_small), evaluation.COMPARE_MODELS_PAIRED_SQL)


def test_paired_comparison_of_two_models(spark, tmp_path):
    # Made-up scores: of 12 attacks, 10 are found by "a" alone and 2 by "b" alone; the tuned threshold of both is 0.5.
    at = dt.datetime(2026, 3, 1)
    rows = [(m, k, 1, 0.9 if (m == "a") == (k < 10) else 0.1, at) for m in "ab" for k in range(12)]
    rows += [(m, k, 1, 0.9, at) for m in "ab" for k in range(100, 130)] + [(m, 130, 1, 0.5, at) for m in "ab"]
    rows += [(m, k, 0, 0.1, at) for m in "ab" for k in range(200, 400)]
    # A later score replaces an earlier one, and a record that only one model scored counts for no pair.
    rows += [("a", 200, 0, 0.9, at - dt.timedelta(days=1)), ("a", 999, 1, 0.9, at)]
    spark.createDataFrame(rows, "model_id string, record_key long, label int, score double, scored_at timestamp"
                          ).write.parquet(str(tmp_path / "flow_scores.parquet"))
    row = evaluation.compare_models_paired(spark, str(tmp_path)).collect()
    assert [tuple(r)[:6] for r in row] == [("a", "b", 230, 10, 2, 1)]
    assert row[0].statistic == pytest.approx(4.083333, abs=1e-6) and row[0].p_value == pytest.approx(0.043308, abs=1e-6)
