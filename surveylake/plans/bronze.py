"""Bronze jobs: decoding, quality checks and inspection of the raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.periods import file_quarter, file_year, period_grid
from surveylake.functions.records import head_text
from surveylake.operators.decode import (
    KEY_COLUMNS,
    decode_fixed_width as decode_lines,
    decode_quality,
    null_rule_counts,
)
from surveylake.plans.inputs import SurveyTables
from surveylake.presets import DEFAULT_QUARTERS, DEFAULT_YEARS, FILE_PREFIX


def decode_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layout field of every raw line as trimmed text, without cleaning."""
    survey = SurveyTables(spark, tables_dir)
    return decode_lines(survey.lines(), survey.fields)


def check_decode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspect lines per source file: blank, short, bad fields, period mismatch."""
    survey = SurveyTables(spark, tables_dir)
    return decode_quality(survey.tagged(), survey.fields, survey.min_bytes)


def nullify_special_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per variable, the Silver values set to NULL as blank, unparsable or special."""
    survey = SurveyTables(spark, tables_dir)
    return null_rule_counts(survey.first_copies(), survey.fields, survey.special_codes)


def drop_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of each group of byte-identical records within a file."""
    survey = SurveyTables(spark, tables_dir)
    tagged = survey.tagged().select("source_file", "line_no", *KEY_COLUMNS)
    return tagged.groupBy("source_file", *KEY_COLUMNS).agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("copies")
    ).select("source_file", "line_no", "copies")


def _preview(lines: DataFrame, n: int) -> DataFrame:
    return lines.orderBy("line_no").limit(n).select(
        "line_no",
        F.octet_length("line").cast("int").alias("n_bytes"),
        head_text(F.col("line"), 200).alias("head"),
    )


def preview_records(
    spark: SparkSession, tables_dir: str, source_file: str | None = None, n: int = 10
) -> DataFrame:
    """The first ``n`` lines of one Bronze file (default: the earliest period's)."""
    lines = SurveyTables(spark, tables_dir).lines()
    if source_file is None:
        first = (
            lines.select("source_file", file_year(F.col("source_file")).alias("y"), file_quarter(F.col("source_file")).alias("q"))
            .where(F.col("y").isNotNull())
            .groupBy()
            .agg(F.min(F.struct("y", "q", "source_file")).alias("p"))
            .select("p.source_file")
        )
        chosen = lines.join(F.broadcast(first), "source_file", "left_semi")
    else:
        chosen = lines.where(F.col("source_file") == source_file)
    return _preview(chosen, n)


def inspect_latest_period(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten raw lines of the latest period's file."""
    lines = SurveyTables(spark, tables_dir).lines()
    named = lines.select(
        "source_file", "line_no", "line",
        file_year(F.col("source_file")).alias("y"), file_quarter(F.col("source_file")).alias("q"),
    ).where(F.col("y").isNotNull())
    latest = named.groupBy().agg(F.max(F.struct("y", "q")).alias("p")).select("p.y", "p.q")
    chosen = named.join(F.broadcast(latest), ["y", "q"], "left_semi")
    return chosen.orderBy("line_no").limit(n).select(
        "source_file",
        "line_no",
        F.octet_length("line").cast("int").alias("n_bytes"),
        head_text(F.col("line"), 200).alias("head"),
    )


def find_missing_periods(
    spark: SparkSession,
    tables_dir: str,
    years=DEFAULT_YEARS,
    quarters=DEFAULT_QUARTERS,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Configured quarters with no Bronze text."""
    present = (
        SurveyTables(spark, tables_dir)
        .table("survey_lines", "source_file")
        .select(file_year(F.col("source_file"), prefix).alias("ano"), file_quarter(F.col("source_file"), prefix).alias("trimestre"))
        .where(F.col("ano").isNotNull())
        .distinct()
    )
    return period_grid(spark, years, quarters).join(present, ["ano", "trimestre"], "left_anti")
