"""Streaming monitor of stage runs: per UTC day and stage, runs, failures and
mean duration, kept current as log entries arrive (late and repeated).

Entries are deduplicated per (run, stage) with streaming state, aggregated in
complete mode and written by ``foreachBatch`` as a whole result table that
overwrites the previous one.  State and progress live in the checkpoint, so a
restart neither loses nor double-counts entries, and re-running a batch
rewrites the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators.runlog import duration_seconds
from surveylake.session import workspace
from surveylake.sources.layers import path_exists
from surveylake.sources.tables import stream_path

RUN_LOG_DDL = (
    "run_id BIGINT, stage STRING, started TIMESTAMP, ended TIMESTAMP, rows_in BIGINT, rows_out BIGINT, ok BOOLEAN"
)


def utc_day(ts: str) -> F.Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def monitor(entries: DataFrame) -> DataFrame:
    """Streaming aggregate of a run-log stream: one row per day, stage and run."""
    clean = entries.withColumn("stage", F.lower(F.trim("stage"))).dropDuplicates()
    duration = duration_seconds()
    return clean.groupBy(utc_day("started").alias("day"), "stage", "run_id").agg(
        F.max(~F.coalesce(F.col("ok"), F.lit(False))).alias("failed"),
        F.sum(duration).alias("duration_s"),
        F.count(duration).alias("timed"),
    )


def summarize(runs: DataFrame) -> DataFrame:
    """Runs, failed runs and mean duration of an entry, per day and stage."""
    return runs.groupBy("day", "stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("failed").alias("failures"),
        F.try_divide(F.sum("duration_s"), F.sum("timed")).alias("mean_duration_s"),
    )


def run_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log as a stream, whether it is one file or a folder of part files."""
    return spark.readStream.schema(RUN_LOG_DDL).parquet(stream_path(tables_dir, "run_log"))


def monitor_run_log_stream(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the monitor over everything available and return its result table."""
    lake = workspace(spark, tables_dir, lake_dir)
    out = f"{lake}/run_monitor"

    def publish(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(out)

    query = (
        monitor(run_log_stream(spark, tables_dir))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{lake}/streams/runs_by_day_and_stage")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, out):
        return spark.createDataFrame([], "day DATE, stage STRING, runs BIGINT, failures BIGINT, mean_duration_s DOUBLE")
    return spark.read.parquet(out)
