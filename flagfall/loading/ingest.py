"""Ingest a single source file into a table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Literal

from flagfall.schemas import CsvProfile
from flagfall.sinks.table import Table
from flagfall.sources.files import InvalidFileError, read_source, translate_read_errors
from flagfall.sources.naming import infer_profile
from flagfall.storage import Location
from flagfall.workspace import ScratchDir

logger = logging.getLogger(__name__)

Mode = Literal["replace", "append"]


@dataclass(frozen=True)
class LoadResult:
    """The result of loading a file. The table was modified only if the status is ``loaded``."""

    path: str
    status: Literal["loaded", "absent", "refused"]
    reason: str | None = None


def report_missing_file(path: str) -> LoadResult:
    """Log a warning for a missing file and return an ``absent`` result."""
    logger.warning("%s has not been delivered", path)
    return LoadResult(path, "absent")


def report_load_result(path: str, refusal: str | None) -> LoadResult:
    """Log and return a ``refused`` result if a rejection reason is given, otherwise ``loaded``."""
    if refusal:
        logger.warning("refused %s: %s", path, refusal)
        return LoadResult(path, "refused", refusal)
    logger.info("loaded %s", path)
    return LoadResult(path, "loaded")


def ingest(
    base: Location,
    path: str,
    target: Table,
    profile: CsvProfile | None = None,
    mode: Mode = "replace",
) -> LoadResult:
    """Load the CSV or Parquet file at ``path``, relative to the landing directory ``base``.

    By default, the profile is inferred from ``path`` alone. Replace mode is idempotent; append mode
    does not deduplicate, so a rerun duplicates the rows. The target is left unchanged if the file
    is missing or rejected, or if the job fails.
    """
    write = {"replace": target.replace, "append": target.append}[mode]
    file = base.resolve(path)
    if not file.exists():
        return report_missing_file(path)
    try:
        with ScratchDir(base.spark) as scratch, translate_read_errors(file):
            write(read_source(file, profile or infer_profile(path), scratch))
    except InvalidFileError as error:
        return report_load_result(path, refusal=str(error))
    return report_load_result(path, refusal=None)
