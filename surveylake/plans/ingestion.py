"""Ingestion jobs: from landed release archives to Bronze, with manifests and
per-period load statuses.

A period's Bronze text is replaced only when its new archive is valid; the
manifest is written after the data, so a stop in between just causes a reload
on the next run.  Statuses compare the new checksum with the earlier manifest:
baixado (no earlier checksum), sem_mudanca (same), substituido (different) or
erro (the period could not be loaded).
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.periods import file_quarter, file_year, period_grid, period_label
from surveylake.functions.records import strip_cr
from surveylake.presets import DEFAULT_QUARTERS, DEFAULT_YEARS, FILE_PREFIX
from surveylake.session import materialize, workspace
from surveylake.sources.archives import (
    archive_contents,
    archive_members,
    archive_summaries,
    file_name,
    period_archives,
)
from surveylake.sources.layers import read_layer, write_layer
from surveylake.sources.listings import resolve_archive_links as resolve_links
from surveylake.sources.listings import resolve_dictionary_link
from surveylake.sources.manifests import manifest_json, parse_manifests
from surveylake.sources.tables import read_table

log = logging.getLogger(__name__)

BRONZE = "bronze"
BRONZE_MANIFESTS = "bronze_manifests"
LOAD_STATUS = "load_status"
DOCUMENTATION = "documentation"
MEMBERS_DDL = "archive STRING, member STRING, bytes BIGINT, sha256 STRING"
STATUS_DDL = "ano INT, trimestre INT, status STRING, source_file STRING, linhas BIGINT, sha256 STRING"


class IngestionFailed(RuntimeError):
    """Raised after every period was tried, when some period ended in erro."""


def _archives(spark, tables_dir, *columns):
    return read_table(spark, tables_dir, "archives", *columns)


def resolve_archive_links(
    spark: SparkSession, tables_dir: str, years=DEFAULT_YEARS, quarters=DEFAULT_QUARTERS, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Archive name and address of each configured quarter, from the listings."""
    listings = read_table(spark, tables_dir, "listings", "url", "html")
    return resolve_links(listings, period_grid(spark, years, quarters), prefix)


def _valid_paths(summaries: DataFrame) -> DataFrame:
    return summaries.where(F.col("error").isNull()).select("archive_path")


def unzip_period_archives(spark: SparkSession, tables_dir: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """Numbered raw records of each valid period archive's text member, and
    one error row per archive that breaks the one-text-member rule."""
    archives = period_archives(_archives(spark, tables_dir, "path", "content"), prefix)
    # Written once, since lines and summaries both come from it.
    contents = materialize(archive_contents(archives))
    summaries, lines = contents.where(F.col("line_no").isNull()), contents.where(F.col("line_no").isNotNull())
    # An archive whose member fails part-way (bad CRC) is invalid: keep only
    # lines of archives whose streamed summary is clean.
    kept = lines.join(_valid_paths(summaries), "archive_path", "left_semi")
    errors = summaries.where(F.col("error").isNotNull()).select(
        "archive_path", "member", F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("binary").alias("line"), "error"
    )
    return kept.select("archive_path", "member", "line_no", "line", "error").unionByName(errors)


def count_records_per_file(spark: SparkSession, tables_dir: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """LF-delimited record count of each valid period archive's text."""
    archives = period_archives(_archives(spark, tables_dir, "path", "content"), prefix)
    return archive_summaries(archives).where(F.col("error").isNull()).select("archive_path", "member", "linhas")


def checksum_extracted_texts(spark: SparkSession, tables_dir: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """SHA-256 and size of each valid period archive's extracted text."""
    archives = period_archives(_archives(spark, tables_dir, "path", "content"), prefix)
    return archive_summaries(archives).where(F.col("error").isNull()).select("archive_path", "member", "bytes", "sha256")


def read_manifests(spark: SparkSession, tables_dir: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """Earlier load manifests as a typed table, unreadable ones flagged."""
    return parse_manifests(read_table(spark, tables_dir, "manifest_files", "path", "body"), prefix)


def _previous_checksums(manifests: DataFrame) -> DataFrame:
    """The checksum of each period's latest valid manifest."""
    valid = manifests.where(F.col("valid") & F.col("ano").isNotNull())
    return valid.groupBy("ano", "trimestre").agg(
        F.max_by("sha256", F.struct(F.col("load_timestamp"), F.col("path"))).alias("old_sha256")
    )


def _resolved_archives(links: DataFrame, archives: DataFrame) -> DataFrame:
    """The archive row (path) each period resolves to; the latest landed copy
    when several paths end in the same name."""
    named = archives.select("path", "modification_time", file_name(F.col("path")).alias("_name"))
    picked = named.groupBy("_name").agg(F.max_by("path", F.struct("modification_time", "path")).alias("path"))
    return links.join(picked, links["archive_name"] == picked["_name"], "left").drop("_name")


def period_loads(spark: SparkSession, tables_dir: str, years, quarters, prefix: str, contents=None) -> DataFrame:
    """Per configured period: resolved archive, its validity, line count and
    checksum, the earlier checksum and the status."""
    archives = _archives(spark, tables_dir, "path", "modification_time", "content")
    links = resolve_archive_links(spark, tables_dir, years, quarters, prefix)
    resolved = _resolved_archives(links, archives.select("path", "modification_time"))
    if contents is None:
        wanted = archives.join(F.broadcast(resolved.select("path").where(F.col("path").isNotNull())), "path", "left_semi")
        summaries = archive_summaries(wanted)
    else:
        summaries = contents.where(F.col("line_no").isNull())
    loads = resolved.join(summaries, resolved["path"] == summaries["archive_path"], "left")
    previous = _previous_checksums(read_manifests(spark, tables_dir, prefix))
    ok = F.col("sha256").isNotNull() & F.col("error").isNull()
    out = loads.join(previous, ["ano", "trimestre"], "left").select(
        "ano",
        "trimestre",
        "archive_url",
        F.when(ok, F.col("archive_name")).alias("source_file"),
        "path",
        F.when(ok, F.col("linhas")).alias("linhas"),
        F.when(ok, F.col("sha256")).alias("sha256"),
        "old_sha256",
    )
    status = (
        F.when(F.col("sha256").isNull(), "erro")
        .when(F.col("old_sha256").isNull(), "baixado")
        .when(F.col("old_sha256") == F.col("sha256"), "sem_mudanca")
        .otherwise("substituido")
    )
    return out.withColumn("status", status)


def classify_period_changes(
    spark: SparkSession, tables_dir: str, years=DEFAULT_YEARS, quarters=DEFAULT_QUARTERS, prefix: str = FILE_PREFIX
) -> DataFrame:
    """New versus earlier checksum of each configured quarter, and its status."""
    loads = period_loads(spark, tables_dir, years, quarters, prefix)
    return loads.select("ano", "trimestre", "old_sha256", F.col("sha256").alias("new_sha256"), "status")


def refresh_dictionary_archive(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Extract every member of the documentation archive into the documentation
    table, replacing older copies, and list them.  Without a link or a readable
    archive the table stays as it is and no member is listed."""
    lake = workspace(spark, tables_dir, lake_dir)
    listings = read_table(spark, tables_dir, "listings", "url", "html")
    link = resolve_dictionary_link(listings)
    archives = _archives(spark, tables_dir, "path", "content")
    named = archives.withColumn("_name", file_name(F.col("path")))
    chosen = named.join(F.broadcast(link), named["_name"] == link["archive_name"], "left_semi").drop("_name")
    members = archive_members(chosen).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = members.where(F.col("error").isNull())
        if good.isEmpty():
            log.warning("documentation archive not found or unreadable; dictionary left as it was")
            return spark.createDataFrame([], MEMBERS_DDL)
        path = f"{lake}/{DOCUMENTATION}"
        good.select("archive", "member", "bytes", "sha256", "content").write.mode("overwrite").parquet(path)
    finally:
        members.unpersist()
    return spark.read.parquet(path).select("archive", "member", "bytes", "sha256")


def load_resolved(
    spark: SparkSession,
    tables_dir: str,
    lake: str,
    archives: DataFrame,
    years=DEFAULT_YEARS,
    quarters=DEFAULT_QUARTERS,
    prefix: str = FILE_PREFIX,
    status_table: str = LOAD_STATUS,
) -> None:
    """Load the given archive rows that their periods resolve to: replace each
    valid period's Bronze text, write its manifest after the data, and upsert
    the period's status in ``status_table``."""
    links = resolve_archive_links(spark, tables_dir, years, quarters, prefix)
    everything = _archives(spark, tables_dir, "path", "modification_time")
    resolved = _resolved_archives(links, everything)
    wanted = archives.join(F.broadcast(resolved.select("path").where(F.col("path").isNotNull())), "path", "left_semi")
    # One pass over each archive feeds Bronze, the checksums and the statuses.
    contents = archive_contents(wanted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summaries = contents.where(F.col("line_no").isNull())
        present = summaries.select("archive_path")
        loads = period_loads(spark, tables_dir, years, quarters, prefix, contents=contents)
        loads = loads.join(F.broadcast(present), loads["path"] == present["archive_path"], "left_semi")
        # Periods with no link or archive are only reported by a full run.
        loads = loads.persist()
        good = loads.where(F.col("status") != "erro").select("path", "ano", "trimestre")
        lines = contents.where(F.col("line_no").isNotNull()).join(F.broadcast(good), contents["archive_path"] == good["path"])
        bronze = lines.select(
            F.format_string(f"{prefix}_0%d%d.txt", F.col("trimestre"), F.col("ano")).alias("source_file"),
            "line_no", "line", F.col("ano").alias("file_year"), F.col("trimestre").alias("file_quarter"),
        )
        # An archive is unzipped whole by one task and holds one period, so a
        # task writes at most one file per archive; the raw lines are written
        # where they were unzipped, without a shuffle.
        replaced = good.select(F.col("ano").alias("file_year"), F.col("trimestre").alias("file_quarter"))
        write_layer(bronze, f"{lake}/{BRONZE}", replaced, sort_within=("line_no",), rebalance=False)
        manifests = loads.where(F.col("status") != "erro").select(
            F.col("archive_url").alias("source_url"), "source_file", "linhas", "sha256",
            F.current_timestamp().alias("load_timestamp"),
            F.col("ano").alias("file_year"), F.col("trimestre").alias("file_quarter"),
        )
        (
            manifest_json(manifests).coalesce(1).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_year", "file_quarter").json(f"{lake}/{BRONZE_MANIFESTS}")
        )
        statuses = loads.select(
            "ano", "trimestre", "status", "source_file", "linhas", "sha256",
            F.current_timestamp().alias("run_at"), F.col("ano").alias("file_year"), F.col("trimestre").alias("file_quarter"),
        )
        write_layer(statuses, f"{lake}/{status_table}")
        loads.unpersist()
    finally:
        contents.unpersist()


def ingest_quarterly_archives(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    years=DEFAULT_YEARS,
    quarters=DEFAULT_QUARTERS,
    prefix: str = FILE_PREFIX,
    fail_on_error: bool = False,
) -> DataFrame:
    """Load each configured quarter's archive into Bronze idempotently and
    report one status per quarter.

    Every period is tried; with ``fail_on_error`` an :class:`IngestionFailed`
    is raised afterwards if any period ended in erro.
    """
    lake = workspace(spark, tables_dir, lake_dir)
    archives = _archives(spark, tables_dir, "path", "modification_time", "content")
    load_resolved(spark, tables_dir, lake, archives, years, quarters, prefix)
    # Periods without a link or a landed archive: erro, old data untouched.
    links = resolve_archive_links(spark, tables_dir, years, quarters, prefix)
    resolved = _resolved_archives(links, archives.select("path", "modification_time"))
    missing = resolved.where(F.col("path").isNull()).select(
        "ano", "trimestre", F.lit("erro").alias("status"), F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("linhas"), F.lit(None).cast("string").alias("sha256"),
        F.current_timestamp().alias("run_at"), F.col("ano").alias("file_year"), F.col("trimestre").alias("file_quarter"),
    )
    write_layer(missing, f"{lake}/{LOAD_STATUS}")
    try:
        refresh_dictionary_archive(spark, tables_dir, lake)
    except Exception as exc:
        log.warning("dictionary refresh failed: %s", exc)
    stored = read_layer(spark, f"{lake}/{LOAD_STATUS}")
    grid = period_grid(spark, years, quarters)
    out = stored.join(F.broadcast(grid), ["ano", "trimestre"], "left_semi").select(
        "ano", "trimestre", "status", "source_file", "linhas", "sha256"
    )
    if fail_on_error:
        failed = sorted(f"{r.ano}Q{r.trimestre}" for r in out.where(F.col("status") == "erro").collect())
        if failed:
            raise IngestionFailed(f"periods not loaded: {failed}")
    return out


def summarize_load_statuses(
    spark: SparkSession, tables_dir: str, years=DEFAULT_YEARS, quarters=DEFAULT_QUARTERS, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Quarters per load status and the sorted list of failed quarters."""
    loads = period_loads(spark, tables_dir, years, quarters, prefix)
    status = F.col("status")
    return loads.agg(
        F.count_if(status == "baixado").alias("novos"),
        F.count_if(status == "substituido").alias("substituidos"),
        F.count_if(status == "sem_mudanca").alias("sem_mudanca"),
        F.count_if(status == "erro").alias("erros"),
        F.sort_array(F.collect_list(F.when(status == "erro", period_label(F.col("ano"), F.col("trimestre"))))).alias("failed"),
    )


def _bronze_periods(spark, tables_dir, prefix):
    lines = read_table(spark, tables_dir, "survey_lines", "source_file")
    return lines.select(
        file_year(F.col("source_file"), prefix).alias("ano"), file_quarter(F.col("source_file"), prefix).alias("trimestre")
    ).where(F.col("ano").isNotNull())


def verify_bronze_against_manifests(spark: SparkSession, tables_dir: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """Bronze line count of each period against its manifest's line count."""
    bronze = _bronze_periods(spark, tables_dir, prefix).groupBy("ano", "trimestre").agg(F.count(F.lit(1)).alias("bronze_lines"))
    manifests = read_manifests(spark, tables_dir, prefix).where(F.col("valid") & F.col("ano").isNotNull())
    counts = manifests.groupBy("ano", "trimestre").agg(
        F.max_by("linhas", F.struct("load_timestamp", "path")).alias("manifest_lines")
    )
    joined = bronze.join(counts, ["ano", "trimestre"], "full")
    return joined.select(
        "ano",
        "trimestre",
        F.coalesce("bronze_lines", F.lit(0)).cast("bigint").alias("bronze_lines"),
        "manifest_lines",
        F.when(F.col("manifest_lines").isNotNull(), F.coalesce("bronze_lines", F.lit(0)) == F.col("manifest_lines")).alias(
            "matches"
        ),
    )


def data_freshness(spark: SparkSession, tables_dir: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """First and last covered quarter, their number, and the latest load time."""
    covered = _bronze_periods(spark, tables_dir, prefix).distinct().select(
        F.struct("ano", "trimestre").alias("p"), F.lit(None).cast("timestamp").alias("ts")
    )
    loads = read_manifests(spark, tables_dir, prefix).where(F.col("valid")).select(
        F.lit(None).cast(covered.schema["p"].dataType).alias("p"), F.col("load_timestamp").alias("ts")
    )
    both = covered.unionByName(loads).agg(
        F.min("p").alias("_first"), F.max("p").alias("_last"), F.count("p").alias("periods"), F.max("ts").alias("last_load")
    )
    return both.select(
        F.when(F.col("_first").isNotNull(), period_label(F.col("_first.ano"), F.col("_first.trimestre"))).alias("first_period"),
        F.when(F.col("_last").isNotNull(), period_label(F.col("_last.ano"), F.col("_last.trimestre"))).alias("last_period"),
        "periods",
        "last_load",
    )


def diff_period_revisions(spark: SparkSession, tables_dir: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """What a republication changed: plain versus revised text of a quarter,
    compared as multisets of records."""
    archives = period_archives(_archives(spark, tables_dir, "path", "content"), prefix)
    pattern = rf"^{prefix}_0([1-4])([0-9]{{4}})(_[0-9]+)?[.]zip$"
    name = file_name(F.col("archive_path"))
    summaries = archive_summaries(archives).where(F.col("error").isNull()).select(
        "archive_path",
        F.regexp_extract(name, pattern, 2).cast("int").alias("ano"),
        F.regexp_extract(name, pattern, 1).cast("int").alias("trimestre"),
        (F.regexp_extract(name, pattern, 3) != "").alias("revised"),
        name.alias("archive"),
    )
    plain = summaries.where(~F.col("revised")).select("ano", "trimestre", F.col("archive_path").alias("plain_path"))
    revised = summaries.where(F.col("revised")).select(
        "ano", "trimestre", F.col("archive_path").alias("revised_path"), F.col("archive").alias("revised_archive")
    )
    pairs = plain.join(revised, ["ano", "trimestre"])
    sides = pairs.select("ano", "trimestre", "revised_archive", F.col("plain_path").alias("archive_path"), F.lit(True).alias("is_plain")).unionByName(
        pairs.select("ano", "trimestre", "revised_archive", F.col("revised_path").alias("archive_path"), F.lit(False).alias("is_plain"))
    )
    wanted = archives.join(F.broadcast(sides.select("archive_path").withColumnRenamed("archive_path", "path")), "path", "left_semi")
    records = archive_contents(wanted).where(F.col("line_no").isNotNull()).select(
        "archive_path", strip_cr(F.col("line")).alias("rec")
    )
    keyed = records.select(
        "archive_path", F.octet_length("rec").alias("k_len"), F.unhex(F.md5("rec")).alias("k_md5"), F.xxhash64("rec").alias("k_xx")
    )
    tagged = keyed.join(F.broadcast(sides), "archive_path")
    per_record = tagged.groupBy("ano", "trimestre", "revised_archive", "k_len", "k_md5", "k_xx").agg(
        F.count_if(F.col("is_plain")).alias("cp"), F.count_if(~F.col("is_plain")).alias("cr")
    )
    common = F.least("cp", "cr")
    out = per_record.groupBy("ano", "trimestre", "revised_archive").agg(
        F.sum("cp").cast("bigint").alias("plain_lines"),
        F.sum("cr").cast("bigint").alias("revised_lines"),
        F.sum(common).cast("bigint").alias("common"),
        F.sum(F.col("cp") - common).cast("bigint").alias("only_plain"),
        F.sum(F.col("cr") - common).cast("bigint").alias("only_revised"),
    )
    # A pair whose texts are both empty still gets its row.
    return pairs.select("ano", "trimestre", "revised_archive").join(out, ["ano", "trimestre", "revised_archive"], "left").select(
        "ano", "trimestre", "revised_archive",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("plain_lines", "revised_lines", "common", "only_plain", "only_revised")],
    )
