"""Tests for partitioned writes, which stream rows to files while the task is still reading."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flagfall.sinks.partitioned import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    write_partitioned,
)
from tests.support import (
    rows,
    make_open_file_probe,
    override_setting,
    sorted_rows,
    simulate_crash,
)


def test_writes_one_file_per_partition_above_open_file_limit(spark, base):
    num_partitions = 2 * MAX_OPEN_FILES
    df = spark.range(500, numPartitions=1).withColumn(
        "part", F.col("id") % num_partitions
    )
    write_partitioned(df, base / "numbers", ["part"])
    stored = spark.read.parquet((base / "numbers").path)
    assert sorted_rows(stored) == [
        (number, number % num_partitions) for number in range(500)
    ]
    assert len(stored.inputFiles()) == num_partitions


def test_write_restores_session_setting(spark, base):
    with simulate_crash(DataFrameWriter, "parquet"):
        write_partitioned(spark.range(1), base / "stopped", [])
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with override_setting(spark, OPEN_FILES_SETTING, 2):
        write_partitioned(spark.range(1), base / "written", [])
        assert spark.conf.get(OPEN_FILES_SETTING) == "2"


def test_concurrent_write_keeps_setting_after_earlier_write_finishes(
    spark, base, monkeypatch
):
    first_started = Event()
    second_started = Event()
    observed_settings = []

    def mock_parquet(writer, path, mode):
        if path.endswith("first"):
            first_started.set()
            second_started.wait(60)
        else:
            second_started.set()
            first_write.result()
            observed_settings.append(spark.conf.get(OPEN_FILES_SETTING))

    monkeypatch.setattr(DataFrameWriter, "parquet", mock_parquet)
    with ThreadPoolExecutor(1) as pool:
        first_write = pool.submit(write_partitioned, spark.range(1), base / "first", [])
        first_started.wait(60)
        write_partitioned(spark.range(1), base / "second", [])
    assert observed_settings == [str(MAX_OPEN_FILES)]
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_table_write_does_not_buffer_task_rows(spark, store, tmp_path):
    stored = store.save("trips", make_open_file_probe(spark, tmp_path), ["part"])
    assert rows(stored.agg(F.count("*"), F.max("open_files"))) == [(1_500_000, 3)]
