"""Choice of the baseline classifier's regularisation by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import evaluation, ml
from surveylake.plans.inputs import SurveyTables
from surveylake.plans.modelling import MODELS, trainable
from surveylake.presets import TARGET
from surveylake.session import materialize, workspace

TUNED = "tuned_baseline"
STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0)
FOLDS = 5
TUNING_DDL = "C DOUBLE, mean_auc DOUBLE, best BOOLEAN, test_auc DOUBLE"


def fold_of(folds: int = FOLDS) -> Column:
    """The fold of a training row, from the digits of its hash that the train/test split leaves unused."""
    return (F.floor(ml.split_hash() / 100) % folds).cast("int")


def usable_folds(train: DataFrame, folds: int = FOLDS) -> list[int]:
    """Folds with both classes in their own rows and in the rows of all others."""
    counts = train.groupBy(fold_of(folds).alias("fold"), TARGET).count().collect()
    classes = [{r[TARGET] for r in counts if r["fold"] == f} for f in range(folds)]
    others = [{r[TARGET] for r in counts if r["fold"] != f} for f in range(folds)]
    return [f for f in range(folds) if len(classes[f]) == 2 and len(others[f]) == 2]


def fold_aucs(train: DataFrame, fold: int, strengths: Sequence[float] = STRENGTHS, folds: int = FOLDS) -> dict[float, float]:
    """AUC on one fold of a model for each C, trained and encoded by the other folds alone."""
    ts = ml.prepare(train, test=fold_of(folds) == fold)
    try:
        fit = inheritable_thread_target(train.sparkSession)(
            lambda c: ml.logistic_regression(ts.n_train, c).fit(ml.model_input(ts.train))
        )
        with ThreadPool(len(strengths)) as pool:
            models = pool.map(fit, strengths)
        scored = [ml.score(model, ts.test, str(i)) for i, model in enumerate(models)]
        aucs = evaluation.auc_roc(reduce(DataFrame.unionByName, scored)).collect()
        return {strengths[int(r["model"])]: r["auc"] for r in aucs}
    finally:
        ts.release()


def tune_baseline_model(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, strengths: Sequence[float] = STRENGTHS
) -> DataFrame:
    """Mean AUC over five folds of the training rows for each C, the factor of the log-loss.

    The C with the greatest mean (the smallest of equal ones) is trained on all training rows, judged on the
    test rows and saved in the workspace. Folds without both classes are left out; without any, there are no rows.
    """
    survey = SurveyTables(spark, tables_dir)
    gold = materialize(ml.assign_split(survey.gold().select(*survey.gold_columns())))
    train = gold.where(F.col("split") == "train").drop("split")
    folds = usable_folds(train) if trainable(gold) else []
    if not folds:
        return spark.createDataFrame([], TUNING_DDL)
    found = [fold_aucs(train, fold, strengths) for fold in folds]
    means = {c: fmean(aucs[c] for aucs in found) for c in strengths}
    best = min(strengths, key=lambda c: (-means[c], c))
    ts = ml.prepare(gold.drop("split"))
    try:
        model = ml.logistic_regression(ts.n_train, best).fit(ml.model_input(ts.train))
        path = f"{workspace(spark, tables_dir, lake_dir)}/{MODELS}/{TUNED}"
        PipelineModel(stages=[*ts.encoder.stages, model]).write().overwrite().save(path)
        tested = evaluation.auc_roc(ml.score(model, ts.test, TUNED)).first()
    finally:
        ts.release()
    test_auc = tested and tested["auc"]
    rows = [(float(c), means[c], c == best, test_auc if c == best else None) for c in strengths]
    return spark.createDataFrame(rows, TUNING_DDL)
