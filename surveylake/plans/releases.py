"""New releases carried from their archives through Bronze, Silver and Gold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.periods import file_quarter, file_year
from surveylake.operators import stats
from surveylake.plans.ingestion import BRONZE, IngestionFailed, ingest_quarterly_archives
from surveylake.plans.inputs import SurveyTables
from surveylake.plans.layers import GOLD, SILVER, build_gold_layer, build_silver_layer
from surveylake.presets import DEFAULT_QUARTERS, DEFAULT_YEARS, FILE_PREFIX
from surveylake.session import materialize, workspace
from surveylake.sources.layers import PERIOD_COLUMNS, committed, read_layer

log = logging.getLogger(__name__)

BRONZE_DDL = "source_file STRING, line_no BIGINT, line BINARY, file_year INT, file_quarter INT"


def current_lines(spark: SparkSession, tables_dir: str, lake: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """Raw lines of every period: from Bronze where an archive was loaded, else from ``survey_lines``."""
    bronze = f"{lake}/{BRONZE}"
    name = F.col("source_file")
    older = SurveyTables(spark, tables_dir).lines().withColumns(
        {"file_year": file_year(name, prefix), "file_quarter": file_quarter(name, prefix)}
    )
    # One row per period.
    loaded = F.broadcast(committed(spark, bronze).select(*PERIOD_COLUMNS))
    kept = older.join(loaded, list(PERIOD_COLUMNS), "left_anti")
    return read_layer(spark, bronze, BRONZE_DDL).unionByName(kept).select("source_file", "line_no", "line")


def load_archives_through_gold(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    years=DEFAULT_YEARS,
    quarters=DEFAULT_QUARTERS,
    prefix: str = FILE_PREFIX,
    fail_on_error: bool = False,
) -> DataFrame:
    """Load each configured quarter's archive into all three layers and report,
    per quarter, its status, the rows each layer received and the weighted
    informality rate.

    The layers of a quarter whose archive can't be read stay as they were, and its
    figures are NULL. Every quarter is tried; failed ones are logged, and with
    ``fail_on_error`` an IngestionFailed follows. The layers lie in ``lake_dir``,
    by default apart from those built from ``survey_lines``.
    """
    lake = lake_dir or f"{workspace(spark, tables_dir)}/releases"
    periods = list(PERIOD_COLUMNS)
    statuses = materialize(
        ingest_quarterly_archives(spark, tables_dir, lake, years, quarters, prefix)
        .withColumnsRenamed({"ano": "file_year", "trimestre": "file_quarter"})
    )
    loaded = statuses.where(F.col("status") != "erro").select(*periods)

    def of_loaded(layer: str, schema: str | None = None) -> DataFrame:
        return read_layer(spark, f"{lake}/{layer}", schema).join(F.broadcast(loaded), periods, "left_semi")

    build_silver_layer(spark, tables_dir, lake, of_loaded(BRONZE, BRONZE_DDL), loaded)
    build_gold_layer(spark, tables_dir, lake, of_loaded(SILVER), loaded)

    silver_rows = committed(spark, f"{lake}/{SILVER}").select(*periods, F.col("rows").alias("silver_rows"))
    gold_rows = committed(spark, f"{lake}/{GOLD}").select(*periods, F.col("rows").alias("gold_rows"))
    rates = stats.finish_rate(stats.weighted(of_loaded(GOLD)).groupBy(*periods).agg(*stats.rate_aggs()))
    layers = (
        loaded.join(silver_rows, periods, "left")
        .join(gold_rows, periods, "left")
        .join(rates.select(*periods, "rate"), periods, "left")
    )
    failed = sorted(f"{r.file_year}Q{r.file_quarter}" for r in statuses.where("status = 'erro'").collect())
    if failed:
        log.warning("periods not loaded: %s", failed)
        if fail_on_error:
            raise IngestionFailed(f"periods not loaded: {failed}")
    return statuses.join(layers, periods, "left").select(
        F.col("file_year").alias("ano"), F.col("file_quarter").alias("trimestre"), "status",
        F.col("linhas").alias("bronze_lines"), "silver_rows", "gold_rows", "rate",
    )
