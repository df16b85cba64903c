"""Model building with Spark MLlib: deterministic split, feature encoding,
logistic regression and tree ensembles.

The encoder is an MLlib pipeline fitted on training rows only, so it is saved
and reloaded with the model: a SQL stage makes NULL a category of its own, a
string indexer and a one-hot encoder (one indicator per training category, none
for a category unseen in training) encode codes, and an imputer fills missing
numbers with the training mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.presets import DEFAULT_FEATURES, SPLIT_SEED, TARGET, TEST_PERCENT, FeatureSpec

NULL_CATEGORY = "NULL"
ROWS_PER_PARTITION = 100_000
KEY = ("source_file", "line_no")
CODES = "categories"


class ForbiddenFeature(ValueError):
    """A column that leaks the target or identifies records was asked for."""


def check_features(spec: FeatureSpec) -> None:
    bad = sorted(set(spec.variables) & set(spec.forbidden))
    if bad:
        raise ForbiddenFeature(f"columns {bad} may not be model features")


def split_hash(seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of MD5('<source_file>:<line_no>:<seed>') as an integer."""
    text = F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string"), F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def assign_split(df: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Deterministic train/test label from the record key alone."""
    return df.withColumn("split", F.when(split_hash(seed) % 100 < test_percent, "test").otherwise("train"))


def category_text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_CATEGORY))


def category_stages(spec: FeatureSpec) -> list:
    """Stages that turn codes into indicators, and numbers into doubles."""
    cases = [f"COALESCE(CAST(`{c}` AS STRING), '{NULL_CATEGORY}') AS `{c}__cat`" for c in spec.categorical]
    nums = [f"CAST(`{n}` AS DOUBLE) AS `{n}__num`" for n in spec.numeric]
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(cases + nums)} FROM __THIS__")
    cat_in = [f"{c}__cat" for c in spec.categorical]
    idx = StringIndexer(
        inputCols=cat_in, outputCols=[f"{c}__idx" for c in spec.categorical],
        handleInvalid="keep", stringOrderType="alphabetAsc",
    )
    # The last index stands for categories unseen in training; without it they set no indicator.
    ohe = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in spec.categorical], outputCols=[f"{c}__vec" for c in spec.categorical],
        dropLast=True, handleInvalid="error",
    )
    return [sql, idx, ohe]


def feature_stages(spec: FeatureSpec, indicators: list[str]) -> list:
    """Stages that fill missing numbers and join them to the columns of ``indicators``."""
    imp = Imputer(inputCols=[f"{n}__num" for n in spec.numeric], outputCols=[f"{n}__imp" for n in spec.numeric], strategy="mean")
    asm = VectorAssembler(inputCols=indicators + [f"{n}__imp" for n in spec.numeric], outputCol="features")
    return [imp, asm]


def encoder_stages(spec: FeatureSpec) -> list:
    return category_stages(spec) + feature_stages(spec, [f"{c}__vec" for c in spec.categorical])


def fit_encoder(train: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> PipelineModel:
    """Fit the feature encoder on training rows only."""
    check_features(spec)
    return Pipeline(stages=encoder_stages(spec)).fit(train)


def without_unseen(rows: DataFrame, encoder: PipelineModel, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """``rows`` with NULL for categories that the fitted ``encoder`` (or a model that begins with it) never saw."""
    seen = dict(zip(spec.categorical, encoder.stages[1].labelsArray))
    return rows.withColumns({c: F.when(category_text(c).isin(*labels), F.col(c)) for c, labels in seen.items()})


def feature_slots(encoded: DataFrame, column: str = "features") -> list[tuple[str, str | None]]:
    """(variable, category) of each slot of the assembled vector, read from its
    ML attribute metadata; numbers have category None."""
    attrs = encoded.schema[column].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    out = []
    for _, name in slots:
        if name.endswith("__imp"):
            out.append((name[: -len("__imp")], None))
        else:
            var, cat = name.split("__vec_", 1)
            out.append((var, cat))
    return out


def term_names(encoded: DataFrame) -> list[str]:
    """'<variable>=<category>' per indicator and the variable name per number."""
    return [var if cat is None else f"{var}={cat}" for var, cat in feature_slots(encoded)]


@dataclass
class TrainingSet:
    """Encoded training and test rows, cached while models are fitted."""

    encoder: PipelineModel
    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def _partitions(rows: int) -> int:
    """Sized by rows alone, so that a model doesn't depend on the cluster."""
    return max(1, -(-rows // ROWS_PER_PARTITION))


def prepare(
    gold: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURES,
    target: str = TARGET,
    partitions: int | None = None,
    test: Column | None = None,
) -> TrainingSet:
    """Split Gold by hash, or into the rows where ``test`` holds and the others,
    fit the encoder on the training rows and cache both encoded sets.  Rows are hash-partitioned and sorted by key first, so fitted
    models do not depend on how the input happened to be partitioned."""
    check_features(spec)
    cols = [*KEY, target, *spec.variables, "V2007", "V2010"]
    split = assign_split(gold) if test is None else gold.withColumn("split", F.when(test, "test").otherwise("train"))
    split = split.select(*dict.fromkeys(cols), "split")
    if partitions is None:
        partitions = _partitions(split.count())
    ordered = split.repartition(partitions, *KEY).sortWithinPartitions(*KEY)
    ordered = ordered.withColumn("label", F.col(target).cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    train_raw = ordered.where(F.col("split") == "train")
    encoder = fit_encoder(train_raw, spec)
    keep = [*KEY, "label", "features", *dict.fromkeys([*spec.variables, "V2007", "V2010"])]
    train = encoder.transform(train_raw).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    test = encoder.transform(ordered.where(F.col("split") == "test")).select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    n_train, n_test = train.count(), test.count()
    ordered.unpersist()
    return TrainingSet(encoder, train, test, n_train, n_test)


def code_categories(gold: DataFrame, part: str, spec: FeatureSpec = DEFAULT_FEATURES, target: str = TARGET) -> DataFrame:
    """Gold with the indicators of all its categories in one vector, ordered and cached for :func:`prepare_part`.

    Rows are coded, shuffled and sorted once for all models that are trained on different values of ``part``.
    """
    check_features(spec)
    vectors = [f"{c}__vec" for c in spec.categorical]
    stages = [*category_stages(spec), VectorAssembler(inputCols=vectors, outputCol=CODES)]
    coded = Pipeline(stages=stages).fit(gold).transform(gold).select(
        *KEY, part, F.col(target).cast("double").alias("label"), CODES, *[f"{n}__num" for n in spec.numeric], "V2007", "V2010"
    )
    # Sorted by part first, so that a filter on it skips the cached batches of other parts.
    ordered = coded.repartition(_partitions(gold.count()), *KEY).sortWithinPartitions(part, *KEY)
    return ordered.persist(StorageLevel.MEMORY_AND_DISK)


def prepare_part(coded: DataFrame, train: Column, test: Column, spec: FeatureSpec = DEFAULT_FEATURES) -> TrainingSet:
    """The rows of :func:`code_categories` where ``train`` holds and those where ``test`` holds, as a training set.

    Missing numbers get the mean of the training rows. The indicator of a category that the training rows lack is
    always 0 there, so a linear model gives it no weight, as if it were not set. Nothing more is cached: estimators
    keep their own copy of the training rows.
    """
    train_raw, test_raw = coded.where(train), coded.where(test)
    n_train, n_test = train_raw.count(), test_raw.count()
    train_raw, test_raw = train_raw.coalesce(_partitions(n_train)), test_raw.coalesce(_partitions(n_test))
    encoder = Pipeline(stages=feature_stages(spec, [CODES])).fit(train_raw)
    keep = [*KEY, "label", "features", "V2007", "V2010"]
    return TrainingSet(
        encoder, encoder.transform(train_raw).select(*keep), encoder.transform(test_raw).select(*keep), n_train, n_test
    )


def model_input(df: DataFrame) -> DataFrame:
    """The two columns estimators read; a bare projection lets MLlib cache
    its own compact instance blocks for the iterations."""
    return df.select("features", "label")


def logistic_regression(n_train: int, c: float = 1.0) -> LogisticRegression:
    """L2 logistic regression minimising ½‖β‖² + C · Σ log-loss with an
    unpenalised intercept on unscaled features: Spark's objective is the
    mean log-loss plus regParam·½‖β‖², so regParam = 1 / (C · n)."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=1000, tol=1e-10,
        regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0, standardization=False, fitIntercept=True,
    )


def random_forest(seed: int = SPLIT_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed)


def gradient_boosting(seed: int = SPLIT_SEED) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)


def positive_probability(column: str = "probability") -> Column:
    return vector_to_array(F.col(column))[1]


def score(model, df: DataFrame, name: str) -> DataFrame:
    """Scored rows in the evaluation layout: k, model, label, score, prediction."""
    out = model.transform(df)
    p = positive_probability()
    return out.select(
        F.concat_ws(":", *KEY).alias("k"), F.lit(name).alias("model"), F.col("label").cast("int").alias("label"),
        p.alias("score"), (p >= 0.5).cast("int").alias("prediction"), "V2007", "V2010", *KEY,
    )
