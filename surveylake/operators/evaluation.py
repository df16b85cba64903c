"""Evaluation of scored records: confusion counts, exact AUC, model
comparison and fairness gaps between protected groups.

Scored tables have one row per (record, model) with label, score and
prediction; exact repeats are dropped first so a re-logged score counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.numbers import safe_ratio
from surveylake.functions.ordered import cumulative_sums, join_same_group
from surveylake.operators.decode import count_if

SCORED_COLUMNS = ("k", "model", "label", "score", "prediction", "V2007", "V2010")


def confusion_aggs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    return [
        F.count(p).alias("n"),
        count_if((p == 1) & (y == 1)).alias("tp"),
        count_if((p == 1) & (y == 0)).alias("fp"),
        count_if((p == 0) & (y == 1)).alias("fn"),
        count_if((p == 0) & (y == 0)).alias("tn"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return (
        df.withColumn("accuracy", safe_ratio(tp + tn, F.col("n")))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def classification_metrics(scored: DataFrame, by=("model",)) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of class 1."""
    return with_rates(scored.groupBy(*by).agg(*confusion_aggs()))


def auc_roc(scored: DataFrame, by=("model",), label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count one half.

    Scores are first aggregated to one row per distinct value, then the number
    of negatives below each value comes from bucketed cumulative sums.
    """
    rows = scored.where(F.col(score).isNotNull())
    per_value = rows.groupBy(*by, score).agg(
        count_if(F.col(label) == 1).alias("pos"), count_if(F.col(label) == 0).alias("neg")
    )
    cum = cumulative_sums(per_value, list(by), score, ["neg"])
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("neg"))
    agg = cum.groupBy(*by).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(contrib.cast("double")).alias("_area"),
    )
    agg = join_same_group(scored.select(*by).distinct(), agg, list(by), "left").fillna(0, ["positives", "negatives"])
    return agg.select(
        *by, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_area") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
    )


def common_records(scored: DataFrame, key: str = "k", model: str = "model") -> DataFrame:
    """Rows of the records scored (non-NULL) by every model present."""
    rows = scored.where(F.col("score").isNotNull())
    n_models = scored.select(model).distinct().groupBy().agg(F.count(F.lit(1)).alias("_m"))
    per_key = rows.groupBy(key).agg(F.count_distinct(model).alias("_k"))
    full = per_key.join(F.broadcast(n_models), F.col("_k") == F.col("_m")).select(key)
    return rows.join(full, key, "left_semi")


def compare_models(scored: DataFrame) -> DataFrame:
    """Five metrics per model over the same records; best = greatest AUC
    (ties: greatest F1, then model name).

    A model without any score leaves no common records: all have n = 0 then."""
    rows = common_records(scored)
    metrics = classification_metrics(rows).join(auc_roc(rows).select("model", "auc"), "model")
    metrics = join_same_group(scored.select("model").distinct(), metrics, ["model"], "left").fillna(0, ["n"])
    rank = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("f1").desc_nulls_last(), F.col("model"))
    return metrics.withColumn("best", F.row_number().over(rank) == 1).select(
        "model", "n", "accuracy", "precision", "recall", "f1", "auc", "best"
    )


def fairness_gaps(scored: DataFrame, attributes=("V2007", "V2010")) -> DataFrame:
    """Recall and false-positive rate per protected group and the largest gap
    between groups, per model and attribute."""
    rows = scored.where(F.col("prediction").isNotNull())
    pairs = ", ".join(f"'{a}', `{a}`" for a in attributes)
    long = rows.selectExpr("model", "label", "prediction", f"stack({len(attributes)}, {pairs}) AS (attribute, grp)")
    agg = long.groupBy("model", "attribute", "grp").agg(*confusion_aggs())
    per = agg.select(
        "model", "attribute", F.col("grp").cast("int").alias("grp"), "n",
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        safe_ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
    )
    w = Window.partitionBy("model", "attribute")
    return per.withColumn("recall_gap", F.max("recall").over(w) - F.min("recall").over(w)).withColumn(
        "fpr_gap", F.max("fpr").over(w) - F.min("fpr").over(w)
    )
