"""Monitoring jobs over the logged model scores and the pipeline run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylake.operators import bootstrap, evaluation, runlog
from surveylake.sources.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged scores with exact repeats counted once."""
    return read_table(spark, tables_dir, "model_scores", *evaluation.SCORED_COLUMNS).dropDuplicates()


def _run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log", "run_id", "stage", "started", "ended", "rows_in", "rows_out", "ok")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the informal class per logged model."""
    out = evaluation.classification_metrics(_scores(spark, tables_dir))
    return out.select("model", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve per logged model."""
    return evaluation.auc_roc(_scores(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five metrics per model on the records every model scored, and the best."""
    return evaluation.compare_models(_scores(spark, tables_dir))


def fairness_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and false-positive rate per sex and race group, with gaps."""
    out = evaluation.fairness_gaps(_scores(spark, tables_dir))
    return out.select("model", "attribute", "grp", "n", "recall", "fpr", "recall_gap", "fpr_gap")


def fairness_gap_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in recall and false-positive rate between protected groups, with 95% intervals."""
    return bootstrap.fairness_gap_intervals(_scores(spark, tables_dir))


def stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, duration and row counts per logged stage run."""
    return runlog.stage_metrics(_run_log(spark, tables_dir))


def platform_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of successful runs against the 95% goal and the latest run's status."""
    return runlog.platform_health(_run_log(spark, tables_dir))
