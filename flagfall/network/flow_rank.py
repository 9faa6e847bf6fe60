"""Weighted PageRank: the stationary distribution of a random walk over observed trips."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.network.edges import count_trip_flows
from flagfall.sources.local import create_local_dataframe, create_local_lookup
from flagfall.workspace import checkpoint

DAMPING = 0.85

# Convergence tolerance for the residual norm, relative to the right-hand side.
TOLERANCE = 1e-11


def compute_zone_flow_rank(
    trips: DataFrame, zones: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Return each zone's outgoing trip count and PageRank ``score``. Scores sum to 1.

    Teleportation and dangling nodes both spread rank uniformly, so the scores are proportional to
    the solution of ``x - damping * compute_inflow(x) = 1``. Each call runs one Spark job.
    """
    spark = trips.sparkSession
    flows = checkpoint(count_trip_flows(trips, zones))
    out_trips_by_zone = dict(flows.groupBy("source").sum("trips").collect())
    zone_ids = sorted(row.locationid for row in zones.select("locationid").collect())
    out_trips = np.array(
        [out_trips_by_zone.get(zone_id, 0) for zone_id in zone_ids], dtype=np.int64
    )

    def compute_inflow(scores: np.ndarray) -> np.ndarray:
        score_per_trip = zip(zone_ids, scores / np.maximum(out_trips, 1), strict=True)
        contributions = flows.join(
            create_local_lookup(spark, score_per_trip, "source bigint, share double"),
            "source",
        )
        inflows = dict(
            contributions.groupBy("target").agg(F.expr("sum(share * trips)")).collect()
        )
        return np.array([inflows.get(zone_id, 0.0) for zone_id in zone_ids])

    scores = _solve_gmres(
        lambda x: x - damping * compute_inflow(x), np.ones(len(zone_ids))
    )
    ranks = zip(zone_ids, out_trips, scores / scores.sum(), strict=True)
    return create_local_dataframe(
        spark, ranks, "locationid bigint, out_trips bigint, score double"
    )


def _solve_gmres(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for ``x`` using GMRES (Saad and Schultz, 1986).

    This needs about a third as many matrix-vector products as power iteration.
    """
    solution = direction = rhs
    basis = products = np.empty((len(rhs), 0))
    for _ in rhs:
        direction = np.linalg.qr(np.column_stack([basis, direction]))[0][:, -1]
        basis = np.column_stack([basis, direction])
        direction = matvec(direction)
        products = np.column_stack([products, direction])
        coefficients = np.linalg.lstsq(products, rhs, rcond=None)[0]
        solution = basis @ coefficients
        if np.linalg.norm(products @ coefficients - rhs) <= TOLERANCE * np.linalg.norm(
            rhs
        ):
            break
    return solution
