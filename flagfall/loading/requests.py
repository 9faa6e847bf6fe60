"""Loader entry point: resolve request options to a source file, CSV profile and target table."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flagfall.concurrency import map_concurrently
from flagfall.loading.ingest import Mode, LoadResult, report_missing_file, ingest
from flagfall.schemas import CsvProfile
from flagfall.sinks.table import DEFAULT_BATCH_SIZE, Store
from flagfall.sources import naming
from flagfall.sources.local import create_local_dataframe
from flagfall.storage import Location

_LOG_SCHEMA = """
    request_id bigint, path string, file_format string, profile string, target_table string,
    status string, row_count bigint, is_current boolean"""


@dataclass(frozen=True)
class LoadRequest:
    """Options for a single load. Without a ``url``, the source is a monthly yellow trips file."""

    year: int = naming.DEFAULT_YEAR
    month: int = naming.DEFAULT_MONTH
    url: str | None = None
    is_zones: bool = False
    target_table: str = "yellow_taxi_data"
    batch_size: int = DEFAULT_BATCH_SIZE

    @property
    def path(self) -> str:
        return (
            naming.monthly_path(self.year, self.month) if self.url is None else self.url
        )

    @property
    def profile(self) -> CsvProfile:
        return naming.infer_profile(self.path, self.is_zones)


def load(
    request: LoadRequest, base: Location, store: Store, mode: Mode = "replace"
) -> LoadResult:
    """Load the requested file from the landing directory ``base`` into its table in ``store``."""
    target = store.table(request.target_table, batch_size=request.batch_size)
    return ingest(base, request.path, target, request.profile, mode)


def read_requests(df: DataFrame) -> dict[int, LoadRequest]:
    """Collect load requests keyed by ``request_id``, using defaults for null options."""
    options = df.withColumnsRenamed(
        {"load_year": "year", "load_month": "month", "chunksize": "batch_size"}
    )
    requests = {}
    for row in options.collect():
        kwargs = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        request_id = kwargs.pop("request_id")
        requests[request_id] = LoadRequest(**kwargs)
    return requests


def run_requests(
    requests: Mapping[int, LoadRequest],
    base: Location,
    available_paths: Collection[str],
    store: Store,
) -> DataFrame:
    """Run replace-mode loads in id order and return a log with one row per request.

    Paths not in ``available_paths`` are reported as absent without being opened. A failed request
    does not block the others. ``row_count`` is the target's size after a load, and ``is_current``
    marks each target's latest successful load. Targets are independent, so they load concurrently.
    """
    requests = dict(sorted(requests.items()))
    ids_by_target = defaultdict(list)
    for request_id, request in requests.items():
        ids_by_target[request.target_table.lower()].append(request_id)

    def run_request(request: LoadRequest) -> tuple[str, int | None]:
        result = (
            load(request, base, store)
            if request.path in available_paths
            else report_missing_file(request.path)
        )
        if result.status != "loaded":
            return result.status, None
        return result.status, store.table(request.target_table).row_count()

    def run_sequentially(request_ids: list[int]) -> dict[int, tuple[str, int | None]]:
        return {
            request_id: run_request(requests[request_id]) for request_id in request_ids
        }

    results = ChainMap(
        *map_concurrently(base.spark, run_sequentially, ids_by_target.values())
    )
    last_loaded = {
        r.target_table: n for n, r in requests.items() if results[n][0] == "loaded"
    }
    log = [
        (
            request_id,
            request.path,
            naming.infer_format(request.path),
            request.profile.name,
            request.target_table,
            *results[request_id],
            last_loaded.get(request.target_table) == request_id,
        )
        for request_id, request in requests.items()
    ]
    return create_local_dataframe(base.spark, log, _LOG_SCHEMA)
