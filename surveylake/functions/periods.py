"""Survey periods (year, quarter) and the file names that carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.presets import DEFAULT_QUARTERS, DEFAULT_YEARS, FILE_PREFIX


def _text_pattern(prefix: str) -> str:
    return rf"^{prefix}_0([1-4])([0-9]{{4}})[.]txt$"


def file_year(source_file: Column, prefix: str = FILE_PREFIX) -> Column:
    """Year of a period text named <prefix>_0<q><yyyy>.txt; NULL for other names."""
    y = F.regexp_extract(source_file, _text_pattern(prefix), 2)
    return F.when(y != "", y.cast("int"))


def file_quarter(source_file: Column, prefix: str = FILE_PREFIX) -> Column:
    q = F.regexp_extract(source_file, _text_pattern(prefix), 1)
    return F.when(q != "", q.cast("int"))


def period_label(year: Column, quarter: Column) -> Column:
    """'YYYYQn' label of a period."""
    return F.format_string("%dQ%d", year, quarter)


def period_grid(
    spark: SparkSession,
    years=DEFAULT_YEARS,
    quarters=DEFAULT_QUARTERS,
) -> DataFrame:
    """Every configured (year, quarter) combination; a small parameter table."""
    rows = [(int(y), int(q)) for y in years for q in quarters]
    return spark.createDataFrame(rows, "ano INT, trimestre INT")


def archive_name_pattern(year: Column, quarter: Column, prefix: str = FILE_PREFIX) -> Column:
    """Regex for a period archive name: <prefix>_0<q><yyyy>.zip or with a _<digits> revision."""
    return F.concat(
        F.lit(f"^{prefix}_0"), quarter.cast("string"), year.cast("string"), F.lit(r"(_[0-9]+)?[.]zip$")
    )
