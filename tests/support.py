"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import gzip
import io
import uuid
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest

from flagfall.definitions import prepend_ctes
from flagfall.session import override_settings
from flagfall.sources.dataset import TABLE_SCHEMAS
from flagfall.sources.local import create_local_dataframe

_DEFAULT_TRIP = {
    "service string": "yellow",
    "file_month string": "2025-11",
    "vendorid bigint": 1,
    "pickup_at timestamp_ntz": "2025-11-18 08:00:00",
    "dropoff_at timestamp_ntz": "2025-11-18 08:10:00",
    "pulocationid bigint": 1,
    "dolocationid bigint": 2,
    "passenger_count bigint": 1,
    "ratecodeid bigint": 1,
    "payment_type bigint": 1,
    "trip_distance double": 2.0,
    "fare_amount double": 10.0,
    "tip_amount double": 2.0,
    "tolls_amount double": 0.0,
    "total_amount double": 12.0,
}


def make_trips(spark, *overrides):
    """Build one trip per dict, overriding the default values. Timestamps may be ISO strings."""

    def get_value(column, trip):
        name, data_type = column.split()
        value = trip.get(name, _DEFAULT_TRIP[column])
        is_timestamp_str = data_type == "timestamp_ntz" and isinstance(value, str)
        return datetime.fromisoformat(value) if is_timestamp_str else value

    trips = [
        [get_value(column, trip) for column in _DEFAULT_TRIP] for trip in overrides
    ]
    return create_local_dataframe(spark, trips, ", ".join(_DEFAULT_TRIP))


def make_zones(spark, *zones):
    """Build a zone lookup DataFrame from ``(locationid, borough, zone)`` tuples."""
    return create_local_dataframe(
        spark, [(*zone, None) for zone in zones], TABLE_SCHEMAS["taxi_zones"]
    )


def rows(df, *columns):
    """Collect rows as tuples in DataFrame order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df, *columns):
    """Return the result of ``rows`` in ascending order, nulls first."""
    return sorted(rows(df, *columns), key=lambda row: [(v is not None, v) for v in row])


def write_csv(path: Path, *lines: str) -> None:
    """Write lines to a file, compressed if its name ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def list_data_files(table) -> set[str]:
    """Return the table's current data files."""
    return set(table.read().inputFiles())


def make_open_file_probe(spark, output_dir):
    """Build a single-task DataFrame that tracks the files opened while it is being written.

    Each row has a ``part`` from 0 to 2 and ``open_files``, the number of uncommitted files under
    ``output_dir`` when its batch was generated. The data exceeds the buffers between Python and
    Spark, so the last batches are generated only after Spark has consumed the first.
    """

    def generate_batches(_):
        parts = pa.array([i % 3 for i in range(50_000)])
        for _ in range(30):
            file_count = len(
                list(Path(output_dir).glob("**/_temporary/attempt_*/*/part-*"))
            )
            yield pa.record_batch(
                {"part": parts, "open_files": pa.repeat(file_count, len(parts))}
            )

    return spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "part bigint, open_files bigint"
    )


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts every row evaluation."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def count_jobs(spark, action) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def override_setting(spark, key, value):
    """Override one session setting for the duration of a ``with`` block."""
    return override_settings(spark, {key: value})


@contextmanager
def simulate_crash(owner, method, calls_before=0):
    """Simulate a crash: allow ``calls_before`` calls to ``method`` and abort the block on the next."""
    crash = SimpleNamespace(happened=False, calls=0)
    original_method = getattr(owner, method)

    def call_or_crash(*args, **kwargs):
        if crash.calls == calls_before:
            crash.happened = True
            raise InterruptedError
        crash.calls += 1
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
        patch.setattr(owner, method, call_or_crash)
        yield crash


def connect(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics ignore NaN, which leads DuckDB to drop comparisons that NaN would fail.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query(data_dir, sql):
    """Run a DuckDB query and return its rows. The query may use the library's shared CTEs."""
    with connect(data_dir) as connection:
        return connection.execute(prepend_ctes(sql)).fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame and the query result have the same column names, types and rows."""
    with connect(data_dir) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        assert connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall() == []
        assert connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall() == []
