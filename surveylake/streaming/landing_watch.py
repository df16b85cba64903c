"""Streaming ingestion: release archives are processed as they land.

The archive table is read as a stream; each micro-batch loads the archives
whose name is the one its period resolves to (see
:func:`surveylake.plans.ingestion.load_resolved`): Bronze is replaced per
period, the manifest written after it, and the period's status upserted.
Progress is checkpointed, and every write replaces whole periods, so a
restart resumes where it stopped and a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylake.plans.ingestion import STATUS_DDL, load_resolved
from surveylake.presets import DEFAULT_QUARTERS, DEFAULT_YEARS, FILE_PREFIX
from surveylake.session import workspace
from surveylake.sources.layers import read_layer
from surveylake.sources.tables import stream_path

LANDING_STATUS = "landing_status"
ARCHIVES_DDL = "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"


def archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed archives as a stream, whether the table is one file or a folder of part files."""
    return spark.readStream.schema(ARCHIVES_DDL).option("maxFilesPerTrigger", 1).parquet(stream_path(tables_dir, "archives"))


def watch_landing_archives(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    years=DEFAULT_YEARS,
    quarters=DEFAULT_QUARTERS,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Consume every landed archive and return the per-period statuses of the
    periods that received their resolved archive."""
    lake = workspace(spark, tables_dir, lake_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Within a batch, archives apply in landing order: the latest copy of
        # a name is the one a period resolves to.
        landed = batch.select("path", "modification_time", "content")
        load_resolved(spark, tables_dir, lake, landed, years, quarters, prefix, LANDING_STATUS)

    query = (
        archive_stream(spark, tables_dir)
        .writeStream.option("checkpointLocation", f"{lake}/streams/landing")
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = read_layer(spark, f"{lake}/{LANDING_STATUS}", STATUS_DDL)
    return stored.select("ano", "trimestre", "status", "source_file", "linhas", "sha256")
