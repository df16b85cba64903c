"""Releases as they were published: a replay of every landed archive in order of
arrival, and a profile of the text files they leave."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.functions.records import LATIN1, record_length
from surveylake.plans.ingestion import BRONZE, ingest_quarterly_archives
from surveylake.presets import FILE_PREFIX
from surveylake.session import materialize, workspace
from surveylake.sources.archives import archive_contents, file_name, period_archives
from surveylake.sources.layers import PERIOD_COLUMNS, read_layer, write_layer
from surveylake.sources.raw_text import scan_raw_lines, write_raw_text
from surveylake.sources.tables import read_table

MANIFESTS = "manifests"
MANIFEST_DDL = "file_year INT, file_quarter INT, path STRING, linhas BIGINT, sha256 STRING, load_timestamp TIMESTAMP"
HISTORY_DDL = (
    "path STRING, ano INT, trimestre INT, status STRING, linhas BIGINT, sha256 STRING, previous_sha256 STRING, "
    "in_bronze BOOLEAN"
)
HEAD_CHARACTERS = 200


def _arrivals(archives: DataFrame, prefix: str) -> DataFrame:
    """Period archives with their period and their turn among its releases."""
    name = file_name(F.col("path"))
    part = lambda i: F.regexp_extract(name, rf"^{prefix}_0([1-4])([0-9]{{4}})", i).cast("int")
    arrived = Window.partitionBy(*PERIOD_COLUMNS).orderBy("modification_time", "path")
    found = period_archives(archives, prefix).select("path", "modification_time", part(2).alias("file_year"), part(1).alias("file_quarter"))
    return found.withColumn("turn", F.row_number().over(arrived)).drop("modification_time")


def _load_turn(archives: DataFrame, arrivals: DataFrame, lake: str, prefix: str) -> DataFrame:
    """Load one archive per period at most: its text to Bronze, then its manifest.
    Returns a row per archive, compared with the manifest of the load before."""
    spark = archives.sparkSession
    # One pass over each archive feeds Bronze and the checksums.
    contents = archive_contents(archives.join(F.broadcast(arrivals.select("path")), "path", "left_semi"))
    contents = contents.withColumnRenamed("archive_path", "path").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        earlier = read_layer(spark, f"{lake}/{MANIFESTS}", MANIFEST_DDL)
        earlier = earlier.select(*PERIOD_COLUMNS, F.col("sha256").alias("previous_sha256"))
        summaries = contents.where("line_no IS NULL").select("path", "error", "linhas", "sha256")
        status = (
            F.when(F.col("error").isNotNull(), "erro")
            .when(F.col("previous_sha256").isNull(), "baixado")
            .when(F.col("previous_sha256") == F.col("sha256"), "sem_mudanca")
            .otherwise("substituido")
        )
        loads = arrivals.join(summaries, "path").join(earlier, list(PERIOD_COLUMNS), "left")
        loads = materialize(loads.withColumn("status", status).drop("error", "turn"))
        valid = loads.where("status <> 'erro'")
        lines = contents.where("line_no IS NOT NULL").join(F.broadcast(valid.select("path", *PERIOD_COLUMNS)), "path")
        text_name = F.format_string(f"{prefix}_0%d%d.txt", "file_quarter", "file_year")
        bronze = lines.select(text_name.alias("source_file"), "line_no", "line", *PERIOD_COLUMNS)
        write_layer(bronze, f"{lake}/{BRONZE}", valid, sort_within=("line_no",), rebalance=False)
        manifests = valid.select(*PERIOD_COLUMNS, "path", "linhas", "sha256", F.current_timestamp().alias("load_timestamp"))
        write_layer(manifests, f"{lake}/{MANIFESTS}")
    finally:
        contents.unpersist()
    return loads


def replay_release_history(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Load all landed releases in order of arrival and report, per archive, whether it
    was a first load, a republication, unchanged or unreadable.

    Each load is compared with the manifest that the period's previous load
    left. Periods don't affect each other, so their first releases load
    together, then their second ones. ``lake_dir`` must hold no earlier replay;
    by default every replay has a folder of its own.
    """
    lake = lake_dir or f"{workspace(spark, tables_dir)}/replays/{uuid.uuid4().hex}"
    archives = read_table(spark, tables_dir, "archives", "path", "modification_time", "content")
    arrivals = materialize(_arrivals(archives, prefix))
    turns = arrivals.agg(F.max("turn")).first()[0] or 0
    if not turns:
        return spark.createDataFrame([], HISTORY_DDL)
    loads = [_load_turn(archives, arrivals.where(F.col("turn") == turn), lake, prefix) for turn in range(1, turns + 1)]
    # One row per period.
    current = read_layer(spark, f"{lake}/{MANIFESTS}", MANIFEST_DDL).select("path", F.lit(True).alias("current"))
    valid = lambda column: F.when(F.col("status") != "erro", F.col(column)).alias(column)
    return reduce(DataFrame.unionByName, loads).join(F.broadcast(current), "path", "left").select(
        "path", F.col("file_year").alias("ano"), F.col("file_quarter").alias("trimestre"), "status", valid("linhas"),
        valid("sha256"), "previous_sha256", F.coalesce("current", F.lit(False)).alias("in_bronze"),
    )


def profile_lines(lines: DataFrame) -> DataFrame:
    """Per source file and record length: the number of records, the first one's
    line number and its first characters."""
    n = record_length(F.col("line"))
    head = F.decode(F.col("line").substr(F.lit(1), F.least(n, F.lit(HEAD_CHARACTERS))), LATIN1)
    return lines.groupBy("source_file", n.alias("n_chars")).agg(
        F.count(F.lit(1)).alias("records"), F.min("line_no").alias("first_line"), F.min_by(head, "line_no").alias("head")
    )


def profile_bronze_text_files(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Record lengths in the raw text of each quarter's release, before any decoding.

    The releases are loaded, and their texts exported as files and profiled from there.
    """
    lake = lake_dir or f"{workspace(spark, tables_dir)}/text_files"
    statuses = ingest_quarterly_archives(spark, tables_dir, lake).where("status <> 'erro'")
    loaded = statuses.select(F.col("ano").alias("file_year"), F.col("trimestre").alias("file_quarter"))
    schema = "source_file STRING, line_no BIGINT, line BINARY, file_year INT, file_quarter INT"
    bronze = read_layer(spark, f"{lake}/{BRONZE}", schema).join(F.broadcast(loaded), list(PERIOD_COLUMNS), "left_semi")
    folder = f"{lake}/texts/{uuid.uuid4().hex}"
    write_raw_text(bronze, folder)
    return profile_lines(scan_raw_lines(spark, folder))
