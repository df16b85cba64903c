"""Pipeline run log: per-stage metrics and platform health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.presets import STAGES


def normalize_stages(run_log: DataFrame) -> DataFrame:
    """Stage names trimmed and lower-cased; identical repeated entries dropped."""
    return run_log.withColumn("stage", F.lower(F.trim("stage"))).dropDuplicates()


def duration_seconds(started="started", ended="ended") -> F.Column:
    """Seconds from start to end as a double; NULL when the end is missing or
    precedes the start."""
    secs = (F.unix_micros(F.col(ended)) - F.unix_micros(F.col(started))) / 1e6
    return F.when(F.col(ended).isNotNull() & (F.col(ended) >= F.col(started)), secs)


def stage_metrics(run_log: DataFrame) -> DataFrame:
    """One row per (run, stage) with timing and row counts."""
    entries = normalize_stages(run_log)
    # Should one stage run be logged twice with different values, keep the
    # entry that started last (latest information).
    best = entries.groupBy("run_id", "stage").agg(
        F.max_by(F.struct("started", "ended", "rows_in", "rows_out", "ok"), F.struct("started", "ended")).alias("e")
    )
    return best.select(
        "run_id", "stage", "e.started", "e.ended",
        duration_seconds("e.started", "e.ended").alias("duration_s"),
        "e.rows_in", "e.rows_out", "e.ok",
        F.coalesce(F.col("e.ended") < F.col("e.started"), F.lit(False)).alias("out_of_order"),
    )


def platform_health(run_log: DataFrame, stages=STAGES, goal: float = 0.95) -> DataFrame:
    """Share of successful runs against the goal, and the latest run's status.

    A run succeeds when each of ``stages`` was logged with ok = true.
    """
    metrics = stage_metrics(run_log)
    per_run = metrics.groupBy("run_id").agg(
        F.min("started").alias("first_started"),
        *[F.max(F.when(F.col("stage") == s, F.coalesce(F.col("ok"), F.lit(False)))).alias(f"_{s}") for s in stages],
    )
    success = F.lit(True)
    for s in stages:
        success = success & F.coalesce(F.col(f"_{s}"), F.lit(False))
    runs = per_run.select("run_id", "first_started", success.alias("ok"))
    return runs.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("ok").alias("successful"),
        F.max_by(F.struct("run_id", "ok"), F.struct("first_started", "run_id")).alias("_last"),
    ).select(
        "runs", "successful",
        (F.col("successful") / F.nullif(F.col("runs"), F.lit(0))).alias("success_rate"),
        ((F.col("successful") / F.nullif(F.col("runs"), F.lit(0))) > goal).alias("meets_goal"),
        F.col("_last.run_id").alias("last_run_id"),
        F.col("_last.ok").alias("last_run_ok"),
    )
