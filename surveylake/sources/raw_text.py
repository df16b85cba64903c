"""Bronze text files read directly, as byte records with exact line numbers.

Lines are split at LF only (a lone CR does not split) and kept as bytes: the
text reader does not validate UTF-8, so casting its lines to binary gives the
record bytes unchanged, and fields are sliced before any decoding.

Spark gives no line numbers.  Each split of a file is a contiguous run of
lines, so a line's number is the count of lines in the file's earlier splits
plus its position in its split.  The counts come from one small aggregation
per (file, split) and an offset table with one row per split; no file is ever
sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_raw_text(lines: DataFrame, path: str) -> None:
    """Write lines (source_file, line_no, line) as one text file per source file, in
    a new folder ``path``, with their bytes as they are and an LF after each."""
    text = lines.select("source_file", "line_no", F.col("line").cast("string").alias("value"))
    # A file is written in line order by one task, as releases are published.
    ordered = text.repartition("source_file").sortWithinPartitions("source_file", "line_no")
    ordered.drop("line_no").write.partitionBy("source_file").option("lineSep", "\n").text(path)


def scan_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, line_no, line) for every line of the text files at ``path``.

    The files carry their names, or lie in folders ``source_file=<name>`` with one file each.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    name = "source_file" if "source_file" in text.columns else "_metadata.file_name"
    rows = text.select(
        F.col("value").cast("binary").alias("line"),
        F.col(name).alias("source_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(offsets, ["_path", "_block"])
    return numbered.select(
        "source_file",
        (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).cast("bigint").alias("line_no"),
        "line",
    )
