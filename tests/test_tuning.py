"""Choosing the regularisation: folds, their separation from test rows, and the saved model."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from surveylake.operators import evaluation, ml
from surveylake.plans import tuning
from surveylake.plans.inputs import SurveyTables


def test_best_strength_is_saved_and_tested(spark, data_root, lake):
    tables = f"{data_root}/sf0.01"
    rows = tuning.tune_baseline_model(spark, tables, lake, strengths=(0.001, 1.0)).collect()
    assert [r.C for r in rows] == [0.001, 1.0] and [r.best for r in rows].count(True) == 1
    best = next(r for r in rows if r.best)
    assert best.mean_auc == max(r.mean_auc for r in rows) and all((r.test_auc is None) != r.best for r in rows)
    gold = ml.assign_split(SurveyTables(spark, tables).gold()).where("split = 'test'").withColumn("label", F.col("alvo"))
    model = PipelineModel.load(f"{lake}/{tuning.MODELS}/{tuning.TUNED}")
    assert evaluation.auc_roc(ml.score(model, gold, "m")).first().auc == pytest.approx(best.test_auc, abs=1e-9)


def test_folds_with_one_class_are_left_out(spark):
    rows = spark.createDataFrame([("f", i, 0) for i in range(200)], "source_file STRING, line_no BIGINT, alvo INT")
    assert tuning.usable_folds(rows) == []
    in_one_fold = rows.withColumn("alvo", (tuning.fold_of() == 2).cast("int"))
    assert tuning.usable_folds(in_one_fold) == []
    mixed = rows.withColumn("alvo", ((tuning.fold_of() != 2) & (F.col("line_no") % 2 == 0)).cast("int"))
    assert tuning.usable_folds(mixed) == [0, 1, 3, 4]
