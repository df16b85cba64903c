"""Reading corpus tables, drawing bounded samples and writing intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveylake.session import join_lookup, shared_dir


def read_corpus(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<tables_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet").select(*columns)


def new_folder(spark: SparkSession) -> str:
    """Path for a new table below ``<spark.checkpoint.dir>/surveylake/llm``; to be removed once the job's result is stored."""
    return f"{shared_dir(spark)}/surveylake/llm/{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder in the cluster's shared folder, and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int, stratum: str | None = None) -> DataFrame:
    """At most ``rows`` rows of ``df`` with different non-null ``key`` values.

    Keys are taken in the order of their hash, so the choice depends on the
    keys alone. With ``stratum``, its values take turns, so that rare ones are
    represented too. The keys are chosen before any wide column is read.
    """
    of = [F.lit(0) if stratum is None else F.col(stratum)]
    ids = df.select(F.col(key), of[0].alias("_stratum")).where(F.col(key).isNotNull()).distinct()
    order: list[Column] = [F.xxhash64(key), F.col(key)]
    if stratum is not None:
        # Counts by the leading bits of the hashes show where the last key lies, so that only a few more have to be sorted.
        ids = ids.withColumn("_bin", F.shiftright(order[0], 48))
        bins = ids.groupBy("_stratum", "_bin").agg(F.count(F.lit(1)).alias("_keys"))
        before = F.sum("_keys").over(Window.partitionBy("_stratum").orderBy("_bin")) - F.col("_keys")
        last = bins.withColumn("_before", before).where(F.col("_before") < rows).groupBy("_stratum").agg(F.max("_bin").alias("_last"))
        ids = join_lookup(ids, last, "_stratum", "inner").where("_bin <= _last")
        ids = ids.withColumn("_turn", F.row_number().over(Window.partitionBy("_stratum").orderBy(*order)))
        ids = ids.where(F.col("_turn") <= rows)
        order = [F.col("_turn"), *order]
    ids = ids.orderBy(*order).limit(rows).select(key).distinct()
    return df.join(F.broadcast(ids), key, "left_semi").dropDuplicates([key])


def with_positions(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with each row's ``position`` in its group, from 0, and the group's ``size``.

    Rows are dealt by ranges of (group, order), so that a large group is spread
    over many tasks. Each task numbers its own rows, and the counts of the
    tasks before it add up to where they start. ``group`` has no nulls.
    """
    rows = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The lower 33 bits of the id count the rows of a task.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = written(rows.select("*", F.spark_partition_id().alias("_task"), row.alias("_row")))
    tasks = rows.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(before, F.lit(0)) - F.col("_first")
    tasks = written(tasks.select(group, "_task", offset.alias("_offset"), F.sum("_rows").over(whole).alias("size")))
    placed = join_lookup(rows, tasks, [group, "_task"], "inner").withColumn("position", F.col("_row") + F.col("_offset"))
    return placed.select(*df.columns, "position", "size")
