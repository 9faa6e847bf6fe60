"""Jobs that run the graph analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.network import communities, flow_rank, travel_times
from flagfall.sources.dataset import Dataset


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank, weighted by observed trip counts."""
    dataset = Dataset(spark, data_dir)
    return flow_rank.compute_zone_flow_rank(dataset.all_trips(), dataset.zones())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between zones as shortest paths over observed routes."""
    dataset = Dataset(spark, data_dir)
    return travel_times.find_shortest_paths(
        travel_times.compute_median_leg_times(dataset.all_trips(), dataset.zones())
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones that are densely connected by green taxi trips."""
    dataset = Dataset(spark, data_dir)
    return communities.detect_zone_communities(dataset.trips("green"), dataset.zones())
