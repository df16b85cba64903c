"""Model jobs: exact solution, persistence, split, attributions and candidates."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from surveylake.operators import explain, ml, tree_shap
from surveylake.plans import modelling
from surveylake.presets import FeatureSpec


@pytest.fixture(scope="module")
def training(spark, data_root):
    ts = ml.prepare(modelling._gold(spark, f"{data_root}/sf0.01"))
    yield ts
    ts.release()


def test_logistic_matches_newton_solution(training):
    lr = modelling._fit_logistic(training)
    rows = training.train.select("features", "label").collect()
    X = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    X1 = np.hstack([np.ones((len(X), 1)), X])
    w = np.zeros(X1.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-X1 @ w))
        g = X1.T @ (p - y)
        g[1:] += w[1:]
        H = (X1 * (p * (1 - p))[:, None]).T @ X1
        H[1:, 1:] += np.eye(len(w) - 1)
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    assert abs(w[0] - lr.intercept) < 1e-5
    assert np.abs(w[1:] - lr.coefficients.toArray()).max() < 1e-5


def test_attributions_add_up_to_log_odds(training):
    lr = modelling._fit_logistic(training)
    terms = explain.linear_terms(training.encoder, lr, training.train)
    phi = explain.linear_attributions(training.test, terms).groupBy("source_file", "line_no").agg(F.sum("phi").alias("s"))
    lo = lambda df: lr.transform(df).select("source_file", "line_no", vector_to_array("rawPrediction")[1].alias("lo"))
    mean_lo = lo(training.train).agg(F.avg("lo")).first()[0]
    worst = phi.join(lo(training.test), ["source_file", "line_no"]).select(
        F.max(F.abs(F.col("s") - (F.col("lo") - F.lit(mean_lo))))
    ).first()[0]
    assert worst < 1e-9


def test_tree_attributions_of_encoded_records(spark, training, tmp_path):
    model = ml.random_forest().fit(ml.model_input(training.train))
    paths = tree_shap.leaf_paths(spark, model, ml.feature_slots(training.train), str(tmp_path / "forest"))
    phi = tree_shap.attributions(training.test, paths, ml.KEY).groupBy(*ml.KEY).agg(F.sum("phi").alias("phi"), F.count("variable").alias("n"))
    scored = model.transform(training.test).select(*ml.KEY, ml.positive_probability().alias("p"))
    worst, least = phi.join(scored, list(ml.KEY)).agg(F.max(F.abs(F.col("phi") + paths.base - F.col("p"))), F.min("n")).first()
    assert worst < 1e-9 and least == len(ml.DEFAULT_FEATURES.variables)


def test_split_ignores_partitioning(spark, data_root):
    tables = f"{data_root}/sf0.01"
    a = {tuple(r) for r in modelling.hash_train_test_split(spark, tables).collect()}
    gold = modelling._gold(spark, tables).repartition(3)
    b = {tuple(r) for r in ml.assign_split(gold.select("source_file", "line_no")).collect()}
    assert a == b
    share = sum(1 for r in a if r[2] == "test") / len(a)
    assert 0.15 < share < 0.25


def test_backtest_orders_rows_once_for_all_quarters(spark, monkeypatch):
    rng = np.random.default_rng(7)
    spec = FeatureSpec(categorical=("V2007", "V2010"), numeric=("V2009",))
    # Made up for the test: code 5 first occurs in the last quarter, and some ages are missing.
    rows = [
        ("f", i, int(rng.random() < 0.3 + 0.2 * (i % 2)), 1 + i % 2, 5 if i >= 450 and i % 3 == 0 else 1 + i % 4,
         None if i % 7 == 0 else int(rng.integers(14, 80)), 2023 + i // 450, 1 if i >= 450 else 3 + i // 225)
        for i in range(600)
    ]
    gold = spark.createDataFrame(
        rows, "source_file STRING, line_no BIGINT, alvo INT, V2007 INT, V2010 INT, V2009 INT, file_year INT, file_quarter INT"
    )
    number = F.col("file_year") * 4 + F.col("file_quarter")
    expected = []
    for year, quarter in ((2023, 4), (2024, 1)):
        now = year * 4 + quarter
        ts = ml.prepare(gold.where(number <= now), spec, test=number == now)
        found = modelling._metrics(ml.score(modelling._fit_logistic(ts), ts.test, "m"))["m"]
        expected.append((year, quarter, ts.n_train, ts.n_test, pytest.approx(found["accuracy"]), pytest.approx(found["auc"], abs=1e-6)))
        ts.release()

    frame, shuffles = type(gold), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, *args: shuffles.append(args) or repartition(self, *args))
    monkeypatch.setattr(modelling.SurveyTables, "gold", lambda self: gold)
    monkeypatch.setattr(modelling.SurveyTables, "gold_columns", lambda self: gold.columns[:-2])
    assert [tuple(r) for r in modelling.backtest_model_by_quarter(spark, "unused", spec).collect()] == expected
    assert len(shuffles) == 1


def test_forbidden_feature_is_rejected():
    with pytest.raises(ml.ForbiddenFeature):
        ml.check_features(FeatureSpec(numeric=("V2009", "VD4016")))


def test_empty_gold_skips_training(spark):
    empty = spark.createDataFrame([], "source_file STRING, line_no BIGINT, alvo INT")
    assert not modelling.trainable(empty)
    assert not modelling.trainable(spark.createDataFrame([("f", 1)], "source_file STRING, line_no BIGINT"))


def test_reloaded_model_scores_the_same(spark, data_root, lake):
    rows = modelling.save_and_reload_model(spark, f"{data_root}/sf0.01", lake).collect()
    assert rows and all(r.score_saved == r.score_loaded for r in rows)


def test_candidates_reach_quality(spark, data_root, lake):
    rows = {r.model: r for r in modelling.train_and_compare_models(spark, f"{data_root}/sf0.01", lake).collect()}
    lr_auc = rows["logistic_regression"].auc
    for name in ("random_forest", "gradient_boosting"):
        assert rows[name].auc >= 0.6 and rows[name].auc >= lr_auc - 0.03
    assert sum(r.best for r in rows.values()) == 1
