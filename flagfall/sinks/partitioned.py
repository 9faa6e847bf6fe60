"""Write partitioned Parquet with concurrent output writers to avoid sorting by partition."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from flagfall.storage import Location

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16

_lock = threading.Lock()
_active_writes: Counter[JavaObject] = Counter()


def write_partitioned(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str],
    mode: str = "error",
    **options: object,
) -> None:
    """Write Parquet files, with each task keeping one file open per output partition.

    By default, a Spark task sorts all of its rows by partition, uncompressed, even if they share
    one partition. An open file buffers at most one compressed row group. A task falls back to
    sorting its remaining rows once it reaches ``MAX_OPEN_FILES``, or the session's
    ``OPEN_FILES_SETTING`` if that is already set.
    """
    with _enable_concurrent_writers(rows.sparkSession):
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            folder.path, mode=mode
        )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Keep ``OPEN_FILES_SETTING`` set until the session's last concurrent write finishes.

    Spark reads the setting during both planning and execution, so it must not be unset in between.
    """
    session = spark._jsparkSession
    with _lock:
        owns_setting = (
            session in _active_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _active_writes[session] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _active_writes[session] -= 1
                if not _active_writes[session]:
                    del _active_writes[session]
                    spark.conf.unset(OPEN_FILES_SETTING)
