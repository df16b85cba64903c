"""Fairness intervals against direct resampling, and results with values written by hand."""

import random

import pytest
from pyspark.sql import functions as F

from surveylake.operators import describe, evaluation, ml
from surveylake.operators.bootstrap import fairness_gap_intervals
from surveylake.presets import FeatureSpec
from surveylake.streaming.run_log_monitor import RUN_LOG_DDL, monitor_run_log_stream

SCORES = "k long, model string, label int, score double, prediction int, V2007 int, V2010 int"


def test_intervals_match_direct_resampling(spark):
    rng = random.Random(1)
    rows = [(i, "m", int(rng.random() < 0.5), 0.5, int(rng.random() < 0.4), rng.choice([1, 1, 2]), 1) for i in range(120)]
    scored = spark.createDataFrame(rows + [(200, "m", 1, None, None, 3, 1), (201, "m", 0, 0.1, 0, None, 4)], SCORES)
    found = {(r.attribute, r.grp, r.metric): r for r in fairness_gap_intervals(scored).collect()}
    assert set(found) == {("V2007", 2, "recall"), ("V2007", 2, "fpr"), ("V2010", 4, "recall"), ("V2010", 4, "fpr")}
    assert found["V2010", 4, "recall"].gap is None and found["V2010", 4, "recall"].ci_low is None

    def recall_gap(records):
        rates = []
        for group in (2, 1):
            positives = [r[4] for r in records if r[5] == group and r[2] == 1]
            if not positives:
                return None
            rates.append(sum(positives) / len(positives))
        return rates[0] - rates[1]

    everyone = [*rows, (201, "m", 0, 0.1, 0, None, 4)]
    gaps = [g for _ in range(4000) if (g := recall_gap(rng.choices(everyone, k=len(everyone)))) is not None]
    row = found["V2007", 2, "recall"]
    assert row.gap == pytest.approx(recall_gap(rows))
    assert sum(g < row.ci_low for g in gaps) <= 0.04 * len(gaps) and sum(g <= row.ci_low for g in gaps) >= 0.01 * len(gaps)
    assert sum(g > row.ci_high for g in gaps) <= 0.04 * len(gaps) and sum(g >= row.ci_high for g in gaps) >= 0.01 * len(gaps)
    again = fairness_gap_intervals(scored.orderBy(F.desc("k")).repartition(7)).collect()
    assert {(r.attribute, r.grp, r.metric): r for r in again} == found


def test_models_without_scores_get_a_row(spark):
    scored = spark.createDataFrame([(1, "a", 1, 0.9, 1, 1, 1), (2, "a", 0, 0.2, 0, 1, 1), (1, "b", 1, None, None, 1, 1)], SCORES)
    found = sorted(map(tuple, evaluation.compare_models(scored).collect()))
    assert found == [("a", 0, None, None, None, None, None, True), ("b", 0, None, None, None, None, None, False)]


def test_every_column_of_an_empty_table_is_described(spark):
    found = describe.describe_all(spark.createDataFrame([], "n int, name string, other string")).collect()
    assert {r["column_name"]: (r["count"], r["unique"], r["top"]) for r in found} == {c: (0, None, None) for c in ("n", "name", "other")}


def test_failed_runs_count_once(spark, tmp_path):
    rows = [(1, "run", 10, None), (1, " RUN", 20, True), (1, "run", 10, None), (2, "run", 30, True), (3, "run", 40, False)]
    entries = spark.createDataFrame(rows, "run_id long, stage string, s long, ok boolean").selectExpr(
        "run_id", "stage", "timestamp_seconds(s) AS started", "timestamp_seconds(s + run_id) AS ended", "1L AS rows_in", "1L AS rows_out", "ok"
    )
    entries.select(*[c.split()[0] for c in RUN_LOG_DDL.split(", ")]).write.parquet(str(tmp_path / "run_log.parquet"))
    found = monitor_run_log_stream(spark, str(tmp_path), str(tmp_path / "lake")).drop("day").collect()
    assert [tuple(r) for r in found] == [("run", 3, 2, (1 + 1 + 2 + 3) / 4)]


def test_unseen_categories_become_null(spark):
    spec = FeatureSpec(categorical=("V2007",), numeric=("V2009",))
    train = spark.createDataFrame([(1, 30), (None, 40)], "V2007 int, V2009 int")
    rows = spark.createDataFrame([(1, 30), (7, 30), (None, 30)], "V2007 int, V2009 int")
    encoder = ml.fit_encoder(train, spec)
    cleaned = ml.without_unseen(rows, encoder, spec)
    assert [r.V2007 for r in cleaned.collect()] == [1, None, None]
    seven, null = [r.features for r in encoder.transform(cleaned).collect()][1:]
    assert seven == null
