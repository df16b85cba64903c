"""The layer store: Parquet tables kept by survey period and replaced run by run.

Every write puts its rows into a new folder, ``data/run=<id>``, and only then
appends one commit row per period it loaded, with the number of rows, zero
included. Readers take each period from the run that its latest commit names.
A run stopped before its commit therefore changes nothing, a period that lost
all its rows reads as empty, and loading one quarter never touches the others.
Folders of runs that no latest commit names can be removed at any time.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD_COLUMNS = ("file_year", "file_quarter")
COMMIT_DDL = (
    "file_year INT, file_quarter INT, run STRING, rows BIGINT, row_schema STRING, committed_at TIMESTAMP"
)
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_layer(
    df: DataFrame,
    path: str,
    periods: DataFrame | None = None,
    sort_within=(),
    rebalance: bool = True,
) -> None:
    """Replace periods of the layer at ``path`` by the rows of ``df``.

    ``periods`` lists the periods being loaded; those without rows in ``df``
    become empty. By default only periods with rows are replaced.

    Rows are first clustered by period with a rebalance: adaptive execution
    splits a large period over tasks and merges small ones, so each task writes
    few, well-sized files. Callers whose tasks already hold one period each pass
    ``rebalance=False``. Files are sorted by period and then ``sort_within``;
    with the period first, the writer keeps that order.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex
    folder = f"{path}/data/run={run}"
    rows = df
    if rebalance and spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        rows = rows.hint("rebalance", *PERIOD_COLUMNS)
    if sort_within:
        rows = rows.sortWithinPartitions(*PERIOD_COLUMNS, *sort_within)
    rows.write.partitionBy(*PERIOD_COLUMNS).parquet(folder)

    loaded = spark.read.schema(df.schema).parquet(folder).select(*PERIOD_COLUMNS, F.lit(1).alias("n"))
    if periods is not None:
        loaded = loaded.union(periods.select(*PERIOD_COLUMNS, F.lit(0)))
    commits = loaded.groupBy(*PERIOD_COLUMNS).agg(F.sum("n").cast("bigint").alias("rows")).select(
        *[F.col(c).cast("int") for c in PERIOD_COLUMNS],
        F.lit(run).alias("run"),
        "rows",
        F.lit(df.schema.json()).alias("row_schema"),
        F.current_timestamp().alias("committed_at"),
    )
    # One file, so that all periods of a run are committed together.
    commits.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def committed(spark: SparkSession, path: str) -> DataFrame:
    """The latest commit of each period: its run, number of rows and their schema."""
    if not path_exists(spark, f"{path}/commits"):
        return spark.createDataFrame([], COMMIT_DDL)
    commits = spark.read.schema(COMMIT_DDL).parquet(f"{path}/commits")
    latest = F.max_by(F.struct("run", "rows", "row_schema", "committed_at"), F.struct("committed_at", "run"))
    return commits.groupBy(*PERIOD_COLUMNS).agg(latest.alias("c")).select(*PERIOD_COLUMNS, "c.*")


def read_layer(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The committed rows of a layer.

    Periods written with different columns are matched by name; a column that a
    period lacks is NULL there. A layer never written gives no rows if ``schema``
    is given, and FileNotFoundError otherwise.
    """
    # One row per period, however large the periods are.
    periods = committed(spark, path).orderBy(*PERIOD_COLUMNS).collect()
    if not periods:
        if schema is None:
            raise FileNotFoundError(f"no committed layer at {path}")
        return spark.createDataFrame([], schema)
    folders: dict[str, list[str]] = {}
    for p in periods:
        year, quarter = (NULL_PARTITION if p[c] is None else p[c] for c in PERIOD_COLUMNS)
        parts = folders.setdefault(p["row_schema"], [])
        if p["rows"]:
            parts.append(f"{path}/data/run={p['run']}/file_year={year}/file_quarter={quarter}")
    frames = []
    for row_schema, parts in folders.items():
        columns = T.StructType.fromJson(json.loads(row_schema))
        if parts:
            rows = spark.read.schema(columns).option("basePath", f"{path}/data").parquet(*parts)
            frames.append(rows.select(*columns.names))
        else:
            frames.append(spark.createDataFrame([], columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
