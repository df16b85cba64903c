"""Modelling jobs: split, encode, fit, compare, persist, score and explain the
informality classifiers on Gold.

Training rows are cached once per job and every model sees the same ones.
Results that depend on a fitted model are written to the workspace and read
back, so the returned frames never depend on a cache the job has released.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import evaluation, explain, ml, tree_shap
from surveylake.plans.inputs import SurveyTables
from surveylake.presets import DEFAULT_FEATURES, TARGET, FeatureSpec
from surveylake.session import materialize, workspace
from surveylake.sources.layers import path_exists, read_layer, write_layer

MODELS = "models"
BASELINE = "baseline"
BEST = "best"


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    survey = SurveyTables(spark, tables_dir)
    return materialize(survey.gold().select(*survey.gold_columns(), "file_year", "file_quarter"))


def trainable(gold: DataFrame, target: str = TARGET) -> bool:
    """False when Gold is empty or has no target: training is skipped."""
    return target in gold.columns and not gold.isEmpty()


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _fit_logistic(ts: ml.TrainingSet):
    return ml.logistic_regression(ts.n_train).fit(ml.model_input(ts.train))


def _pipeline(encoder: PipelineModel, model) -> PipelineModel:
    return PipelineModel(stages=[*encoder.stages, model])


def _metrics(scored: DataFrame) -> dict[str, dict]:
    cm = {r["model"]: r.asDict() for r in evaluation.classification_metrics(scored).collect()}
    for r in evaluation.auc_roc(scored).collect():
        cm.setdefault(r["model"], {})["auc"] = r["auc"]
    return cm


def hash_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic 80/20 assignment of Gold rows from their key."""
    gold = SurveyTables(spark, tables_dir).gold()
    return ml.assign_split(gold.select("source_file", "line_no"))


def build_feature_matrix(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Encoded features of every Gold row, the encoder fitted on training rows."""
    ml.check_features(spec)
    lake = workspace(spark, tables_dir, lake_dir)
    gold = _gold(spark, tables_dir)
    split = ml.assign_split(gold)
    encoder = ml.fit_encoder(split.where(F.col("split") == "train"), spec)
    out = encoder.transform(split).select(
        "source_file", "line_no", "split", F.col(TARGET).alias("label"), vector_to_array("features").alias("features")
    )
    return _store(out, f"{lake}/feature_matrix")


def _empty(spark, ddl):
    return spark.createDataFrame([], ddl)


def train_baseline_model(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    spec: FeatureSpec = DEFAULT_FEATURES,
    gold: DataFrame | None = None,
) -> DataFrame:
    """Fit the baseline logistic regression, report hold-out accuracy and save
    the fitted pipeline (replacing an older one). ``gold`` is a stored Gold layer;
    without it, Gold is derived from the raw lines."""
    ddl = "model STRING, n_train BIGINT, n_test BIGINT, accuracy DOUBLE"
    ml.check_features(spec)
    if gold is None:
        gold = _gold(spark, tables_dir)
    if not trainable(gold):
        return _empty(spark, ddl)
    lake = workspace(spark, tables_dir, lake_dir)
    ts = ml.prepare(gold, spec)
    try:
        lr = _fit_logistic(ts)
        _pipeline(ts.encoder, lr).write().overwrite().save(f"{lake}/{MODELS}/{BASELINE}")
        acc = ml.score(lr, ts.test, "logistic_regression").agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))
        ).first()[0]
        row = ("logistic_regression", ts.n_train, ts.n_test, acc)
    finally:
        ts.release()
    return spark.createDataFrame([row], ddl)


def fit_logistic_regression(spark: SparkSession, tables_dir: str, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Fitted intercept and coefficient of every model term."""
    gold = _gold(spark, tables_dir)
    ts = ml.prepare(gold, spec)
    try:
        lr = _fit_logistic(ts)
        names = ml.term_names(ts.train)
        beta = lr.coefficients.toArray()
        rows = [("(intercept)", float(lr.intercept))] + [(n, float(b)) for n, b in zip(names, beta)]
    finally:
        ts.release()
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE")


def _fit_tree(spark, tables_dir, name, estimator) -> DataFrame:
    gold = _gold(spark, tables_dir)
    ts = ml.prepare(gold)
    try:
        model = estimator.fit(ml.model_input(ts.train))
        m = _metrics(ml.score(model, ts.test, name))[name]
        row = (name, ts.n_train, ts.n_test, m["auc"], m["accuracy"])
    finally:
        ts.release()
    return spark.createDataFrame([row], "model STRING, n_train BIGINT, n_test BIGINT, auc DOUBLE, accuracy DOUBLE")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest candidate: hold-out AUC and accuracy."""
    return _fit_tree(spark, tables_dir, "random_forest", ml.random_forest())


def fit_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees candidate: hold-out AUC and accuracy."""
    return _fit_tree(spark, tables_dir, "gradient_boosting", ml.gradient_boosting())


def _fit_all(ts: ml.TrainingSet) -> dict:
    return {
        "logistic_regression": _fit_logistic(ts),
        "random_forest": ml.random_forest().fit(ml.model_input(ts.train)),
        "gradient_boosting": ml.gradient_boosting().fit(ml.model_input(ts.train)),
    }


def _comparison(ts: ml.TrainingSet, models: dict) -> list[tuple]:
    scored = None
    for name, model in models.items():
        s = ml.score(model, ts.test, name)
        scored = s if scored is None else scored.unionByName(s)
    metrics = _metrics(scored)
    best = sorted(metrics, key=lambda m: (-(metrics[m]["auc"] or -1), -(metrics[m]["f1"] or -1), m))[0]
    return [
        (m, metrics[m]["n"], metrics[m]["accuracy"], metrics[m]["precision"], metrics[m]["recall"], metrics[m]["f1"],
         metrics[m]["auc"], m == best)
        for m in models
    ]


COMPARE_DDL = (
    "model STRING, n_test BIGINT, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE, auc DOUBLE, best BOOLEAN"
)


def train_and_compare_models(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Fit the three candidates on the same training rows, report five test
    metrics each, persist the best model and the metrics table."""
    lake = workspace(spark, tables_dir, lake_dir)
    ts = ml.prepare(_gold(spark, tables_dir))
    try:
        models = _fit_all(ts)
        rows = _comparison(ts, models)
        best = next(r[0] for r in rows if r[-1])
        _pipeline(ts.encoder, models[best]).write().overwrite().save(f"{lake}/{MODELS}/{BEST}")
    finally:
        ts.release()
    return _store(spark.createDataFrame(rows, COMPARE_DDL), f"{lake}/model_comparison")


BACKTEST_DDL = "ano INT, trimestre INT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE, auc DOUBLE"


def backtest_model_by_quarter(
    spark: SparkSession, tables_dir: str, spec: FeatureSpec = DEFAULT_FEATURES, parallelism: int = 4
) -> DataFrame:
    """For each quarter but the first, how well the baseline model trained on all
    earlier quarters predicts it.

    Accuracy and AUC are NULL where the earlier quarters hold one class only.
    ``parallelism`` models are fitted at a time.
    """
    ml.check_features(spec)
    survey = SurveyTables(spark, tables_dir)
    columns = dict.fromkeys([*ml.KEY, TARGET, *spec.variables, "V2007", "V2010"])
    number = (F.col("file_year") * 4 + F.col("file_quarter")).alias("quarter")
    gold = materialize(survey.gold().select(*columns, number).where(F.col("quarter").isNotNull()))
    if gold.isEmpty():
        return _empty(spark, BACKTEST_DDL)
    # Coded once: each model would otherwise encode, shuffle and sort all earlier quarters anew.
    coded = ml.code_categories(gold, "quarter", spec)
    quarter = F.col("quarter")

    def tested(now: int) -> tuple:
        ts = ml.prepare_part(coded, quarter < now, quarter == now, spec)
        found = {}
        if ts.train.select("label").distinct().count() > 1:
            scored = ml.score(_fit_logistic(ts), ts.test, "baseline").select("model", "label", "score", "prediction").persist()
            try:
                found = _metrics(scored)["baseline"]
            finally:
                scored.unpersist()
        return (now - 1) // 4, (now - 1) % 4 + 1, ts.n_train, ts.n_test, found.get("accuracy"), found.get("auc")

    try:
        quarters = sorted(r["quarter"] for r in coded.select("quarter").distinct().collect())
        with ThreadPool(parallelism) as pool:
            rows = pool.map(inheritable_thread_target(spark)(tested), quarters[1:])
    finally:
        coded.unpersist()
    return spark.createDataFrame(rows, BACKTEST_DDL)


def save_and_reload_model(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Save the baseline pipeline, load it back and score the test rows with both."""
    lake = workspace(spark, tables_dir, lake_dir)
    ts = ml.prepare(_gold(spark, tables_dir))
    path = f"{lake}/{MODELS}/{BASELINE}"
    try:
        original = _pipeline(ts.encoder, _fit_logistic(ts))
        original.write().overwrite().save(path)
        loaded = PipelineModel.load(path)
        test = ts.test.select(*ml.KEY, *DEFAULT_FEATURES.variables)
        a = original.transform(test).select(*ml.KEY, ml.positive_probability().alias("score_saved"))
        b = loaded.transform(test).select(*ml.KEY, ml.positive_probability().alias("score_loaded"))
        out = _store(a.join(b, list(ml.KEY)), f"{lake}/reload_check")
    finally:
        ts.release()
    return out


def score_new_quarter(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, period: tuple[int, int] | None = None
) -> DataFrame:
    """Score one period of Gold (default the latest) with the saved baseline
    model and store the scores, replacing earlier scores of that period.

    The model is trained first only if none was saved yet."""
    lake = workspace(spark, tables_dir, lake_dir)
    path = f"{lake}/{MODELS}/{BASELINE}"
    gold = _gold(spark, tables_dir)
    if not trainable(gold):
        return _empty(spark, "source_file STRING, line_no BIGINT, score DOUBLE, prediction INT, V2007 INT, V2010 INT")
    if not path_exists(spark, f"{path}/metadata"):
        train_baseline_model(spark, tables_dir, lake, gold=gold)
    model = PipelineModel.load(path)
    if period is None:
        latest = gold.agg(F.max(F.struct("file_year", "file_quarter")).alias("p")).first()["p"]
        period = (latest["file_year"], latest["file_quarter"])
    rows = gold.where((F.col("file_year") == period[0]) & (F.col("file_quarter") == period[1]))
    p = ml.positive_probability()
    scored = model.transform(ml.without_unseen(rows, model)).select(
        "source_file", "line_no", p.alias("score"), (p >= 0.5).cast("int").alias("prediction"), "V2007", "V2010",
        "file_year", "file_quarter",
    )
    write_layer(scored, f"{lake}/scores")
    stored = read_layer(spark, f"{lake}/scores")
    return stored.where((F.col("file_year") == period[0]) & (F.col("file_quarter") == period[1])).drop(
        "file_year", "file_quarter"
    )


def _from_linear_attributions(spark, tables_dir, path, summarize) -> DataFrame:
    """What ``summarize`` makes of the logistic model's attributions, stored at ``path``."""
    ts = ml.prepare(_gold(spark, tables_dir))
    try:
        terms = explain.linear_terms(ts.encoder, _fit_logistic(ts), ts.train)
        phi = explain.linear_attributions(explain.with_protected(ts.test), terms, keep=(*ml.KEY, "protected"))
        return _store(summarize(phi), path)
    finally:
        ts.release()


def linear_attributions(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Per test record and variable, the logistic model's additive log-odds attribution."""
    path = f"{workspace(spark, tables_dir, lake_dir)}/linear_attributions"
    return _from_linear_attributions(spark, tables_dir, path, lambda phi: phi.drop("protected"))


def feature_importance(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Mean absolute linear attribution of each of the 16 variables."""
    path = f"{workspace(spark, tables_dir, lake_dir)}/feature_importance"
    return _from_linear_attributions(spark, tables_dir, path, explain.importance)


def attributions_by_group(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Average attribution of each variable by sex and by race."""
    path = f"{workspace(spark, tables_dir, lake_dir)}/attributions_by_group"
    return _from_linear_attributions(spark, tables_dir, path, explain.attributions_by_group)


def rank_factors(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Variables ranked by importance for the factor panel."""
    return explain.rank_factors(feature_importance(spark, tables_dir, lake_dir))


def tree_attributions(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Per test record and variable, exact Shapley values of the random forest
    (probability of informality) and the gradient-boosted trees (log-odds)."""
    lake = workspace(spark, tables_dir, lake_dir)
    ts = ml.prepare(_gold(spark, tables_dir))
    try:
        parts = []
        for name, est in (("random_forest", ml.random_forest()), ("gradient_boosting", ml.gradient_boosting())):
            paths = tree_shap.leaf_paths(spark, est.fit(ml.model_input(ts.train)), ml.feature_slots(ts.train), f"{lake}/{MODELS}/{name}")
            parts.append(tree_shap.attributions(ts.test, paths, ml.KEY).withColumn("model", F.lit(name)))
        out = _store(parts[0].unionByName(parts[1]), f"{lake}/tree_attributions")
    finally:
        ts.release()
    return out.select("model", "source_file", "line_no", "variable", "phi")


def explain_chosen_model(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Importance and group-wise attributions of the model the comparison picks."""
    lake = workspace(spark, tables_dir, lake_dir)
    ts = ml.prepare(_gold(spark, tables_dir))
    try:
        models = _fit_all(ts)
        rows = _comparison(ts, models)
        best = next(r[0] for r in rows if r[-1])
        keep = (*ml.KEY, "protected")
        test = explain.with_protected(ts.test)
        if best == "logistic_regression":
            terms = explain.linear_terms(ts.encoder, models[best], ts.train)
            phi = explain.linear_attributions(test, terms, keep=keep)
        else:
            paths = tree_shap.leaf_paths(spark, models[best], ml.feature_slots(ts.train), f"{lake}/{MODELS}/{best}")
            phi = tree_shap.attributions(test, paths, keep)
        phi = materialize(phi)
        imp = explain.importance(phi).select(
            F.lit("importance").alias("kind"), F.lit(None).cast("string").alias("attribute"), F.lit(None).cast("int").alias("grp"),
            "variable", F.lit(None).cast("bigint").alias("n"), F.col("importance").alias("value"), F.lit(None).cast("double").alias("mean_abs"),
        )
        groups = explain.attributions_by_group(phi).select(
            F.lit("by_group").alias("kind"), "attribute", "grp", "variable", "n", F.col("mean_phi").alias("value"),
            F.col("mean_abs_phi").alias("mean_abs"),
        )
        out = _store(imp.unionByName(groups).withColumn("model", F.lit(best)), f"{lake}/explanations")
    finally:
        ts.release()
    return out.select("model", "kind", "attribute", "grp", "variable", "n", "value", "mean_abs")
