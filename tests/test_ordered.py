"""Bucketed cumulative sums and the statistics built on them, against brute force."""

import random

from surveylake.functions.ordered import cumulative_sums
from surveylake.operators.evaluation import auc_roc, fairness_gaps


def test_cumulative_sums_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, v, rnd.randint(0, 5)) for g in ("a", "b") for v in rnd.sample(range(10_000), 700)]
    rows.append(("c", 1, 4))  # a group with a single value
    df = spark.createDataFrame(rows, "g STRING, v INT, c INT")
    got = {(r.g, r.v): r.cum_c for r in cumulative_sums(df, ["g"], "v", ["c"], buckets=16).collect()}
    for g, v, _ in rows:
        assert got[(g, v)] == sum(c for gg, vv, c in rows if gg == g and vv <= v)


def test_auc_counts_ties_as_half(spark):
    rnd = random.Random(3)
    rows = [(i, "m", rnd.randint(0, 1), round(rnd.random(), 1), None, 1, 1) for i in range(400)]
    df = spark.createDataFrame(rows, "k BIGINT, model STRING, label INT, score DOUBLE, prediction INT, V2007 INT, V2010 INT")
    pos = [s for _, _, y, s, *_ in rows if y == 1]
    neg = [s for _, _, y, s, *_ in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(auc_roc(df).first().auc - brute) < 1e-12


def test_group_without_informal_rows_leaves_gap(spark):
    rows = [(1, "m", 1, 0.9, 1, 1, 1), (2, "m", 0, 0.2, 0, 1, 1), (3, "m", 0, 0.7, 1, 2, 1), (4, "m", 0, 0.1, 0, 2, 1)]
    df = spark.createDataFrame(rows, "k BIGINT, model STRING, label INT, score DOUBLE, prediction INT, V2007 INT, V2010 INT")
    out = {r.grp: r for r in fairness_gaps(df).where("attribute = 'V2007'").collect()}
    assert out[2].recall is None and out[1].recall == 1.0
    assert out[1].recall_gap == 0.0 and out[1].fpr_gap == 0.5
