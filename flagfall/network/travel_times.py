"""All-pairs shortest travel times between zones over observed routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.wallclock import trip_seconds
from flagfall.limits import RIDE_SECONDS
from flagfall.network.edges import filter_known_zone_edges
from flagfall.operators.joins import join_lookup
from flagfall.operators.ranking import exact_percentiles
from flagfall.schemas import ROUTE
from flagfall.workspace import ScratchDir, checkpoint

MIN_LEG_TRIPS = 3

# Path cost is seconds * _COST_PER_SECOND + legs, so one integer min also breaks ties by leg count.
_COST_PER_SECOND = 2**24


def compute_median_leg_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute median ``seconds`` per inter-zone route with at least ``MIN_LEG_TRIPS`` trips."""
    durations = trips.select(*ROUTE, trip_seconds().alias("duration")).filter(
        F.col("duration").between(*RIDE_SECONDS)
        & (F.col("pulocationid") != F.col("dolocationid"))
    )
    medians = exact_percentiles(
        durations, ROUTE, "duration", {"seconds": 50}, few_values=True
    )
    return filter_known_zone_edges(
        medians.filter(F.col("n") >= MIN_LEG_TRIPS).drop("n"), zones
    )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the shortest travel time for each reachable zone pair, breaking ties by fewest legs.

    Runs Bellman-Ford from all zones at once. Each iteration extends only the paths improved by the
    previous one, until no path improves.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edge_costs = scratch.store(
            edges.select(
                "source",
                "target",
                (F.col("seconds") * _COST_PER_SECOND + 1).alias("cost"),
            )
        )
        paths = edge_costs.withColumn("improved", F.lit(True))
        while True:
            paths = checkpoint(_relax_edges(paths, edge_costs))
            if paths.filter("improved").isEmpty():
                break
    return paths.select(
        F.col("source").alias("from_locationid"),
        F.col("target").alias("to_locationid"),
        F.expr(f"cost DIV {_COST_PER_SECOND}").alias("travel_seconds"),
        (F.col("cost") % _COST_PER_SECOND).cast("int").alias("legs"),
    )


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend improved paths by one edge, keep the minimum cost per pair, and flag improvements."""
    next_edges = edges.toDF("target", "next", "leg_cost")
    extended_paths = join_lookup(
        paths.filter("improved"), next_edges, ["target"]
    ).selectExpr(
        "source", "next AS target", "cost + leg_cost AS cost", "NULL AS known_cost"
    )
    known_paths = paths.selectExpr("source", "target", "cost", "cost AS known_cost")
    return (
        known_paths.union(extended_paths.filter("source != target"))
        .groupBy("source", "target")
        .agg(
            F.min("cost").alias("cost"),
            (~F.min("cost").eqNullSafe(F.min("known_cost"))).alias("improved"),
        )
    )
