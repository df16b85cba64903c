"""The run-log monitor against its batch statement, and its replay."""

from surveylake.plans import ingestion_sql
from surveylake.streaming.run_log_monitor import monitor_run_log_stream
from tests.oracle import assert_matches


def test_monitor_equals_batch_and_replays(spark, data_root, lake):
    tables = f"{data_root}/sf0.01"
    first = monitor_run_log_stream(spark, tables, lake)
    assert_matches(first, tables, ingestion_sql.MONITOR_RUN_LOG_STREAM)
    again = sorted(map(tuple, monitor_run_log_stream(spark, tables, lake).collect()))
    assert again == sorted(map(tuple, first.collect()))


def test_monitor_reads_a_folder_of_part_files(spark, data_root, tmp_path):
    from surveylake.streaming.run_log_monitor import monitor_run_log_stream

    spark.read.parquet(f"{data_root}/odd/run_log.parquet").repartition(3).write.parquet(str(tmp_path / "t/run_log.parquet"))
    parts = monitor_run_log_stream(spark, str(tmp_path / "t"), str(tmp_path / "a"))
    whole = monitor_run_log_stream(spark, f"{data_root}/odd", str(tmp_path / "b"))
    assert parts.count() == whole.count() == 60
