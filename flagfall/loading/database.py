"""Load monthly batches of trips into a relational database."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.columns import replace_nans_with_null
from flagfall.sinks.jdbc import JdbcStore
from flagfall.sinks.table import Table
from flagfall.workspace import new_output_path

JDBC_URL_CONF_KEY = "spark.flagfall.jdbc.url"

# Default credentials for a development database.
DEFAULT_USER = "root"
DEFAULT_PASSWORD = "root"


def replace_then_append(batches: Iterable[DataFrame], target: Table) -> None:
    """Overwrite the target with the first batch and append the rest, storing NaN as null."""
    for index, batch in enumerate(batches):
        write = target.append if index else target.replace
        write(replace_nans_with_null(batch))


def get_session_database(spark: SparkSession) -> JdbcStore:
    """Connect to the database at ``spark.flagfall.jdbc.url``, or a new embedded one if unset.

    The ``user``, ``password`` and ``driver`` options are read from the same config prefix. The
    embedded database is Derby, which ships with Spark. It is only accessible in-process, so it
    requires a local-mode session.
    """
    defaults = {"user": DEFAULT_USER, "password": DEFAULT_PASSWORD, "driver": None}
    options = {
        key: spark.conf.get(f"spark.flagfall.jdbc.{key}", defaults[key])
        for key in defaults
    }
    if url := spark.conf.get(JDBC_URL_CONF_KEY, None):
        return JdbcStore.connect(spark, url, **options)
    db_dir = new_output_path(spark, "database")
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if not is_local_mode or db_dir.file_system.getScheme() != "file":
        raise RuntimeError(
            f"set {JDBC_URL_CONF_KEY} to a database that all executors can reach"
        )
    path = db_dir.hadoop_path.toUri().getPath()
    # Derby would otherwise write its log into the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}.log"
    )
    return JdbcStore.connect(spark, f"jdbc:derby:{path};create=true", **options)
