"""The single batch run: ingestion, Silver, Gold, analysis and modelling in
order, each stage timed and counted into an append-only run log shaped like
the platform's ``run_log`` table."""

from __future__ import annotations

import datetime
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators.describe import describe_all
from surveylake.plans import ingestion, layers, modelling
from surveylake.plans.releases import current_lines
from surveylake.session import workspace
from surveylake.sources.layers import read_layer

log = logging.getLogger(__name__)

RUN_LOG = "run_log"
RUN_LOG_DDL = (
    "run_id BIGINT, stage STRING, started TIMESTAMP, ended TIMESTAMP, rows_in BIGINT, rows_out BIGINT, ok BOOLEAN"
)


def refresh_all_layers(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run every stage in order and return this run's stage log.

    A failed stage is logged with ok = false and stops the run. Periods whose
    archive can't be loaded mark the ingestion as failed too, but keep their older
    data, so the run goes on. Silver takes the periods loaded from archives from
    Bronze and the others from ``survey_lines``; all later stages read the stored
    layers. These lie in ``lake_dir``, by default apart from those of other jobs.
    """
    lake = lake_dir or f"{workspace(spark, tables_dir)}/batch"
    run_id = int(time.time() * 1000)
    entries = []

    def stage(name, rows_in, body):
        started = datetime.datetime.now(datetime.timezone.utc)
        try:
            rows_out = body()
            ok = True
        except Exception:
            log.exception("stage %s failed", name)
            rows_out, ok = None, False
        ended = datetime.datetime.now(datetime.timezone.utc)
        entries.append((run_id, name, started, ended, rows_in, rows_out, ok))
        return ok, rows_out

    def ingest():
        statuses = ingestion.ingest_quarterly_archives(spark, tables_dir, lake)
        tried, failed = statuses.agg(F.count("*"), F.count_if(F.col("status") == "erro")).first()
        return tried, failed

    ok, outcome = stage("ingestion", None, ingest)
    if ok:
        tried, failed = outcome
        entries[-1] = (*entries[-1][:5], tried - failed, failed == 0)
        lines = current_lines(spark, tables_dir, lake)
        ok, n_silver = stage(
            "preprocessing", lines.count(), lambda: layers.build_silver_layer(spark, tables_dir, lake, lines).count()
        )
    if ok:
        ok, n_gold = stage(
            "transformation", n_silver, lambda: layers.gold_from_stored_silver(spark, tables_dir, lake).count()
        )
    if ok:
        def describe():
            gold = read_layer(spark, f"{lake}/{layers.GOLD}")
            summary = describe_all(gold.drop("file_year", "file_quarter"))
            summary.write.mode("overwrite").parquet(f"{lake}/gold_summary")
            return n_gold

        ok, _ = stage("analysis", n_gold, describe)
    if ok:
        def model():
            gold = read_layer(spark, f"{lake}/{layers.GOLD}")
            result = modelling.train_baseline_model(spark, tables_dir, lake, gold=gold).first()
            return result["n_train"] + result["n_test"] if result else 0

        stage("modelling", n_gold, model)
    run = spark.createDataFrame(entries, RUN_LOG_DDL)
    run.write.mode("append").parquet(f"{lake}/{RUN_LOG}")
    stored = spark.read.parquet(f"{lake}/{RUN_LOG}")
    return stored.where(F.col("run_id") == run_id)
