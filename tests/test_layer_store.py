"""The layer store's writes, on small rows built by the test."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from surveylake.sources.layers import committed, read_layer, write_layer


def _rows(spark):
    ids = spark.range(0, 40_000, numPartitions=4)
    return ids.select(
        (F.col("id") % 3 + 2023).cast("int").alias("file_year"),
        (F.col("id") % 4 + 1).cast("int").alias("file_quarter"),
        F.concat(F.lit("f"), (F.col("id") % 5).cast("string")).alias("source_file"),
        (F.xxhash64("id") % 1_000_000).alias("line_no"),
    )


def test_files_are_clustered_by_period_and_sorted(spark, tmp_path):
    out = str(tmp_path / "layer")
    write_layer(_rows(spark), out, sort_within=("source_file", "line_no"))
    files = glob.glob(os.path.join(out, "data", "run=*", "file_year=*", "file_quarter=*", "*.parquet"))
    periods = {os.path.dirname(f) for f in files}
    assert len(periods) == 12 and len(files) == 12
    for f in files:
        t = pq.read_table(f, columns=["source_file", "line_no"]).to_pydict()
        key = list(zip(t["source_file"], t["line_no"]))
        assert key == sorted(key)
    assert read_layer(spark, out).count() == 40_000


def test_rewrite_replaces_only_its_periods(spark, tmp_path):
    out = str(tmp_path / "layer")
    rows = _rows(spark)

    def counts():
        per = read_layer(spark, out).groupBy("file_year", "file_quarter").count().collect()
        return {(r.file_year, r.file_quarter): r["count"] for r in per}

    write_layer(rows, out)
    before = counts()
    write_layer(rows.where("file_year = 2024 AND file_quarter = 1").limit(10), out)
    after = counts()
    assert after[(2024, 1)] == 10
    assert {k: n for k, n in after.items() if k != (2024, 1)} == {k: n for k, n in before.items() if k != (2024, 1)}


def test_stopped_run_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "layer")
    write_layer(_rows(spark), out)
    before = sorted(map(tuple, committed(spark, out).collect()))
    # Data without a commit is what a run leaves that stops half-way.
    _rows(spark).limit(3).write.partitionBy("file_year", "file_quarter").parquet(f"{out}/data/run=stopped")
    assert read_layer(spark, out).count() == 40_000
    assert sorted(map(tuple, committed(spark, out).collect())) == before


def test_emptied_period_reads_as_empty(spark, tmp_path):
    out = str(tmp_path / "layer")
    rows = _rows(spark)
    write_layer(rows, out)
    write_layer(rows.limit(0), out, periods=spark.createDataFrame([(2024, 1)], "file_year INT, file_quarter INT"))
    left = {(r.file_year, r.file_quarter) for r in read_layer(spark, out).distinct().collect()}
    assert len(left) == 11 and (2024, 1) not in left
    assert committed(spark, out).where("file_year = 2024 AND file_quarter = 1").first().rows == 0


def test_periods_may_differ_in_columns_and_lack_a_number(spark, tmp_path):
    out = str(tmp_path / "layer")
    write_layer(spark.createDataFrame([(2023, 1, 7)], "file_year INT, file_quarter INT, a INT"), out)
    write_layer(spark.createDataFrame([(None, None, "x")], "file_year INT, file_quarter INT, b STRING"), out)
    got = {(r.file_year, r.file_quarter, r.a, r.b) for r in read_layer(spark, out).collect()}
    assert got == {(2023, 1, 7, None), (None, None, None, "x")}


def test_layer_never_written(spark, tmp_path):
    assert read_layer(spark, str(tmp_path / "none"), "a INT").count() == 0
    with pytest.raises(FileNotFoundError):
        read_layer(spark, str(tmp_path / "none"))
