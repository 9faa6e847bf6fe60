"""Command-line options shared by multiple commands."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from flagfall.jobs import Job
from flagfall.loading.database import DEFAULT_PASSWORD, DEFAULT_USER
from flagfall.sinks.jdbc import JdbcStore

PASSWORD_ENV_VAR = "FLAGFALL_JDBC_PASSWORD"


def add_jdbc_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--user", default=DEFAULT_USER, help="the database user")
    parser.add_argument(
        "--password",
        default=os.environ.get(PASSWORD_ENV_VAR, DEFAULT_PASSWORD),
        help=f"the user's password; ${PASSWORD_ENV_VAR} keeps it off the command line",
    )
    parser.add_argument(
        "--driver", help="the JDBC driver class, such as org.postgresql.Driver"
    )


def connect_jdbc_store(spark: SparkSession, options: Namespace) -> JdbcStore:
    connection_args = options.user, options.password, options.driver
    return JdbcStore.connect(spark, options.jdbc_url, *connection_args)


def add_job_arguments(parser: ArgumentParser, job: Job) -> None:
    """Expose job-specific parameters as command-line options."""
    for name, default in _get_scalar_defaults(job).items():
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )
    if "connection" in inspect.signature(job).parameters:
        parser.add_argument("--jdbc-url", help="the database, if not the session's")
        add_jdbc_arguments(parser)


def build_job_kwargs(
    spark: SparkSession, job: Job, options: Namespace
) -> dict[str, object]:
    """Build a job's kwargs from the ``add_job_arguments`` options and ``--warehouse``."""
    kwargs = {name: getattr(options, name) for name in _get_scalar_defaults(job)}
    if "output_dir" in inspect.signature(job).parameters:
        kwargs["output_dir"] = options.warehouse
    if getattr(options, "jdbc_url", None):
        kwargs["connection"] = connect_jdbc_store(spark, options)
    return kwargs


def _get_scalar_defaults(job: Job) -> dict[str, int | str]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if isinstance(p.default, int | str)}
