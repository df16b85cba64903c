"""Session-level helpers: the shared work folder and size-checked lookup joins."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table joined by broadcast; bigger ones fall back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def _checkpoint_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        # A single-machine session with no shared folder: make one for this run.
        base = tempfile.mkdtemp(prefix="surveylake-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``) for written tables and state."""
    return _checkpoint_base(spark)


def workspace(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> str:
    """Folder holding the layers, models and stream state built from ``tables_dir``.

    An explicit ``lake_dir`` wins; otherwise a folder under the shared checkpoint
    folder is named after the input, so inputs never mix.
    """
    if lake_dir:
        return lake_dir.rstrip("/")
    absolute = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    tag = re.sub(r"[^A-Za-z0-9._-]", "_", os.path.basename(absolute.rstrip("/")))
    digest = hashlib.md5(absolute.encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/surveylake/{tag}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: set the context's folder from the shared one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than needed."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a lookup table, broadcasting it only after checking its size.

    Lookups above ``max_rows`` rows are joined by shuffle instead, so a lookup
    that grows with the data never overwhelms executor memory.
    """
    if row_count_at_most(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder.

    Used where one derived frame feeds several branches of a job, so the raw
    input is decoded once instead of once per branch; a lost executor re-reads
    the checkpoint instead of recomputing from the raw lines.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
