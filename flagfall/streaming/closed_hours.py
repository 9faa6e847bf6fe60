"""Publish each zone's hourly totals exactly once and route late trips to a separate table.

Spark's built-in watermark is unsuitable here: it silently drops late rows, and any future-dated
timestamp advances it. This stream keeps its open hourly windows in a small state table instead.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall.concurrency import run_concurrently
from flagfall.functions.amounts import sum_amount
from flagfall.functions.wallclock import hour_start, month_label
from flagfall.operators.columns import replace_nans_with_null
from flagfall.sinks.parquet import ParquetStore
from flagfall.storage import Location
from flagfall.streaming.progress import StreamConfig
from flagfall.streaming.tables import BY_BATCH, append_batch

_CLOCK_FILE = "_clock.json"


@dataclass(frozen=True)
class StreamClock:
    """The stream's current hour and the per-hour counts (``votes``) pending for its next update."""

    hour: str | None = None
    votes: Mapping[str, int] = field(default_factory=dict)

    def after(self, new_counts: Mapping[str, int], quorum: int) -> StreamClock:
        """Return the clock after adding ``new_counts``.

        Once the total reaches ``quorum``, advance to the median hour and reset the counts. The
        clock never moves backwards.
        """
        counts = Counter(self.votes) + Counter(new_counts)
        total = counts.total()
        if total < max(quorum, 1):
            return StreamClock(self.hour, counts)
        hours = sorted(counts)
        cumulative_counts = accumulate(counts[hour] for hour in hours)
        median = next(
            hour for hour, count in zip(hours, cumulative_counts) if 2 * count >= total
        )
        return StreamClock(max(median, self.hour or median))


class ClosedHourTotals:
    """Hourly aggregation that maintains the ``closed`` and ``late`` tables and open-window state.

    The stream clock is the median pickup hour of the latest batch, or of as many batches as are
    needed to reach ``quorum`` distinct pickup times. This makes it robust to a few meters with
    incorrect clocks, or one that repeats a timestamp. An hourly window closes once the clock is at
    least ``grace`` past its end.

    A trip is written to ``late`` with the reason ``hour_closed`` if its window closed in an earlier
    batch, ``no_pickup`` if its pickup time is null, or ``clock_ahead`` if its pickup month is later
    than its ``file_month``. Every trip is counted exactly once.
    """

    def __init__(
        self,
        store: ParquetStore,
        grace: timedelta = timedelta(hours=2),
        quorum: int = 20,
    ) -> None:
        self.grace = grace
        self.quorum = quorum
        self.closed = store.table("closed_hours", BY_BATCH)
        self.late = store.table("late_trips", BY_BATCH)
        # Alternate between two state directories so a replayed batch still has its input state.
        self._states = [store.folder / "hours_even", store.folder / "hours_odd"]
        self._last_batch_note = store.folder / "_last_batch"

    def start(self, trips: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start or resume the query on a stream of trips with normalized column names."""
        return config.start(trips, self.write_batch)

    def write_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Route late trips to ``late``, aggregate the rest by hour, and publish closed windows."""
        previous_state_dir = self._states[(batch_id - 1) % 2]
        open_totals, clock = (
            _read_state(previous_state_dir) if batch_id else (None, StreamClock())
        )
        trips = replace_nans_with_null(trips).withColumn(
            "reason",
            F.when(F.isnull("pickup_at"), "no_pickup")
            .when(self._is_ahead(), "clock_ahead")
            .when(self._is_late(clock), "hour_closed"),
        )
        clock = self._advanced(clock, trips)

        partials = _to_partial_totals(trips.filter(F.isnull("reason")))
        totals = _aggregate_totals(
            partials.unionByName(open_totals) if batch_id else partials
        )
        is_closed = self._is_closed("hour_start", clock)
        state_dir = self._states[batch_id % 2]
        run_concurrently(
            trips.sparkSession,
            lambda: totals.filter(~is_closed).write.parquet(
                state_dir.path, mode="overwrite"
            ),
            lambda: append_batch(self.closed, totals.filter(is_closed), batch_id),
            lambda: append_batch(
                self.late, trips.filter(F.col("reason").isNotNull()), batch_id
            ),
        )
        (state_dir / _CLOCK_FILE).write_text(json.dumps(vars(clock)))
        self._last_batch_note.write_text(str(batch_id))

    def account(self) -> DataFrame:
        """Return trips and revenue by zone, hour and ``status`` (closed, open or a late reason)."""
        open_totals, _ = _read_state(
            self._states[int(self._last_batch_note.read_text()) % 2]
        )
        return (
            self.closed.read()
            .select(F.lit("closed").alias("status"), *open_totals.columns)
            .union(open_totals.select(F.lit("open"), "*"))
            .union(
                _aggregate_totals(
                    _to_partial_totals(self.late.read(), "reason"), "reason"
                )
            )
        )

    def _is_ahead(self) -> Column:
        return month_label("pickup_at") > F.col("file_month")

    def _is_late(self, clock: StreamClock) -> Column:
        return self._is_closed("pickup_at", clock)

    def _advanced(self, clock: StreamClock, trips: DataFrame) -> StreamClock:
        return clock.after(
            _count_distinct_pickups_by_hour(trips.filter(~self._is_ahead())),
            self.quorum,
        )

    def _is_closed(self, time_column: str, clock: StreamClock) -> Column:
        if clock.hour is None:
            return F.lit(False)
        return F.col(time_column) < self._first_open_hour(
            F.lit(clock.hour).cast("timestamp_ntz")
        )

    def _first_open_hour(self, hour: Column) -> Column:
        return hour_start(hour - self.grace)


class FeedHourTotals(ClosedHourTotals):
    """Hourly aggregation for a live feed whose trips have a trusted ``received_at`` timestamp.

    The stream clock is the hour of the latest arrival, so meter timestamps do not affect it. A trip
    is marked ``hour_closed`` if its window had expired on arrival, or ``clock_ahead`` if its pickup
    time is more than ``max_lead`` after its arrival. Only windows within ``grace`` and ``max_lead``
    of the clock can therefore be open. If batches are in arrival order, results are independent of
    batch boundaries. An out-of-order batch produces more late trips but never reopens a window.
    """

    def __init__(
        self,
        store: ParquetStore,
        grace: timedelta = timedelta(hours=2),
        max_lead: timedelta = timedelta(minutes=15),
    ) -> None:
        super().__init__(store, grace)
        self.max_lead = max_lead

    def _is_ahead(self) -> Column:
        return F.col("pickup_at") > F.col("received_at") + self.max_lead

    def _is_late(self, clock: StreamClock) -> Column:
        expired_on_arrival = F.col("pickup_at") < self._first_open_hour(
            hour_start("received_at")
        )
        return expired_on_arrival | super()._is_late(clock)

    def _advanced(self, clock: StreamClock, trips: DataFrame) -> StreamClock:
        latest_hour = hour_start(F.max("received_at")).cast("string")
        return StreamClock(
            *trips.agg(F.greatest(latest_hour, F.lit(clock.hour))).first()
        )


def _read_state(state_dir: Location) -> tuple[DataFrame, StreamClock]:
    clock = StreamClock(**json.loads((state_dir / _CLOCK_FILE).read_text()))
    return state_dir.spark.read.parquet(state_dir.pattern), clock


def _count_distinct_pickups_by_hour(trips: DataFrame) -> dict[str, int]:
    """Count the distinct pickup times for each hour in the batch."""
    by_hour = trips.groupBy(hour_start("pickup_at").cast("string"))
    return dict(by_hour.agg(F.count_distinct("pickup_at")).collect())


def _to_partial_totals(trips: DataFrame, *keys: str) -> DataFrame:
    hour = hour_start("pickup_at").alias("hour_start")
    return trips.select(
        *keys, "pulocationid", hour, F.lit(1).alias("trips"), "total_amount"
    )


def _aggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys, "pulocationid", "hour_start").agg(
        F.sum("trips").alias("trips"), sum_amount("total_amount")
    )
