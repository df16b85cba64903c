"""Explanations of fitted models: per-record additive attributions, their
global importance and their averages by protected group.

Logistic model: the attribution of a variable is β·(x − mean x over training
rows) summed over its terms, exact in log-odds.  It is built from the fitted
coefficients and training category shares as column expressions, so scoring
attributions is a projection, not a Python loop.
"""

from __future__ import annotations

from itertools import chain

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylake.operators.ml import KEY, NULL_CATEGORY, category_text
from surveylake.presets import DEFAULT_FEATURES, PROTECTED, FeatureSpec


def _map(pairs: dict) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in pairs.items()))


def linear_terms(encoder: PipelineModel, lr_model, train: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES):
    """Per categorical variable: category → coefficient and the training mean
    of its coefficient; per numeric variable: coefficient and training mean."""
    from surveylake.operators.ml import feature_slots

    beta = lr_model.coefficients.toArray()
    imputer = encoder.stages[3]
    cats: dict[str, dict[str, float]] = {c: {} for c in spec.categorical}
    nums = {}
    surrogate = imputer.surrogateDF.first()
    for b, (var, cat) in zip(beta, feature_slots(train)):
        if cat is None:
            nums[var] = (float(b), float(surrogate[f"{var}__num"]))
        else:
            cats[var][cat] = float(b)
    # Training shares of each category give the mean of β over training rows.
    pairs = ", ".join(f"'{c}', COALESCE(CAST(`{c}` AS STRING), '{NULL_CATEGORY}')" for c in spec.categorical)
    shares = train.selectExpr(f"stack({len(spec.categorical)}, {pairs}) AS (variable, category)").groupBy(
        "variable", "category"
    ).count().collect()
    total: dict[str, int] = {}
    for r in shares:
        total[r["variable"]] = total.get(r["variable"], 0) + r["count"]
    base = {c: 0.0 for c in spec.categorical}
    for r in shares:
        base[r["variable"]] += cats[r["variable"]].get(r["category"], 0.0) * r["count"] / total[r["variable"]]
    return cats, base, nums


def linear_attributions(df: DataFrame, terms, spec: FeatureSpec = DEFAULT_FEATURES, keep=KEY) -> DataFrame:
    """One row per record and variable: phi = Σ β_j (x_j − mean x_j)."""
    cats, base, nums = terms
    cols = []
    for c in spec.categorical:
        beta = F.coalesce(F.element_at(_map(cats[c]), category_text(c)), F.lit(0.0))
        cols.append(F.struct(F.lit(c).alias("variable"), (beta - F.lit(base[c])).alias("phi")))
    for n, (b, mean) in nums.items():
        x = F.coalesce(F.col(n).cast("double"), F.lit(mean))
        cols.append(F.struct(F.lit(n).alias("variable"), (F.lit(b) * (x - F.lit(mean))).alias("phi")))
    return df.select(*keep, F.explode(F.array(*cols)).alias("a")).select(*keep, "a.variable", "a.phi")


def importance(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution per variable."""
    return attributions.groupBy("variable").agg(F.avg(F.abs("phi")).alias("importance"))


def with_protected(records: DataFrame, attributes=PROTECTED) -> DataFrame:
    """Adds the protected attributes as one struct, for attributions to keep."""
    return records.withColumn("protected", F.struct(*attributes))


def attributions_by_group(attributions: DataFrame, attributes=PROTECTED) -> DataFrame:
    """Mean attribution and mean absolute attribution per protected group, from
    attributions that kept the column ``protected``."""
    pairs = ", ".join(f"'{a}', protected.`{a}`" for a in attributes)
    long = attributions.selectExpr("variable", "phi", f"stack({len(attributes)}, {pairs}) AS (attribute, grp)")
    return long.groupBy("attribute", "grp", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("phi").alias("mean_phi"), F.avg(F.abs("phi")).alias("mean_abs_phi")
    ).withColumn("grp", F.col("grp").cast("int"))


def rank_factors(importances: DataFrame) -> DataFrame:
    """Rank 1 for the largest importance; ties by variable name."""
    w = Window.orderBy(F.col("importance").desc(), F.col("variable"))
    return importances.select(F.row_number().over(w).cast("int").alias("rank"), "variable", "importance")
