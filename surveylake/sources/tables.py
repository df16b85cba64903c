"""Named input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the survey inputs.  Reading with a schema skips the
# footer-inference job Spark otherwise runs on every read, and a file whose
# column types drifted fails the scan instead of changing the plan.
INPUT_SCHEMAS = {
    "survey_lines": "source_file STRING, line_no BIGINT, line BINARY",
    "layout": "variable STRING, start INT, width INT, type STRING, description STRING",
    "state_regions": "uf INT, region_code INT, region_name STRING",
    "codebook": "year INT, variable STRING, code INT, label STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path to read a table as a stream, which takes a single file only through a pattern."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one input table; ``columns`` prunes the scan to what the job needs."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
