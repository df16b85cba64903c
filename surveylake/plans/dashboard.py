"""Tables behind the presentation dashboard, stacked in one long table:
rates by cut, factor ranking, fairness gaps, last run status and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.plans import analysis, ingestion, modelling, monitoring

FEED_DDL = "panel STRING, item STRING, key STRING, metric STRING, value DOUBLE, text STRING"


def _long(df: DataFrame, panel: str, item, key, metrics: dict, text=None) -> DataFrame:
    parts = []
    for metric, col in metrics.items():
        parts.append(
            df.select(
                F.lit(panel).alias("panel"), item.cast("string").alias("item"), key.cast("string").alias("key"),
                F.lit(metric).alias("metric"), F.col(col).cast("double").alias("value"),
                (text if text is not None else F.lit(None)).cast("string").alias("text"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_feed(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """One long table feeding every dashboard panel."""
    cuts = analysis.weighted_rate_by_cut(spark, tables_dir)
    factors = modelling.rank_factors(spark, tables_dir, lake_dir)
    fairness = monitoring.fairness_gaps(spark, tables_dir)
    health = monitoring.platform_health(spark, tables_dir)
    coverage = ingestion.data_freshness(spark, tables_dir)
    parts = [
        _long(cuts, "rates_by_cut", F.col("cut"), F.col("value"), {"rate": "rate", "rows": "rows", "weight": "weight"}),
        _long(factors, "factor_ranking", F.col("variable"), F.col("rank"), {"importance": "importance"}),
        _long(
            fairness, "fairness_gaps", F.col("model"), F.concat_ws("=", "attribute", F.col("grp").cast("string")),
            {"recall": "recall", "fpr": "fpr", "recall_gap": "recall_gap", "fpr_gap": "fpr_gap", "n": "n"},
        ),
        _long(
            health, "last_run", F.col("last_run_id"), F.lit(None), {"success_rate": "success_rate", "runs": "runs"},
            text=F.when(F.col("last_run_ok"), "ok").otherwise("failed"),
        ),
        _long(
            coverage, "coverage", F.col("first_period"), F.col("last_period"), {"periods": "periods"},
            text=F.date_format(F.to_utc_timestamp("last_load", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
