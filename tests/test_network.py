"""Tests for the graph jobs against dense-matrix reference algorithms."""

import numpy as np
import pytest

from flagfall.network import communities, jobs, travel_times
from flagfall.sources.local import create_local_dataframe
from tests.support import make_trips, make_zones, query, sorted_rows


def get_zone_ids(data_dir):
    return [
        zone
        for (zone,) in query(data_dir, "SELECT locationid FROM taxi_zones ORDER BY 1")
    ]


def build_dense_matrix(ids, entries, fill=0.0):
    matrix = np.full((len(ids), len(ids)), fill)
    for source, target, value in entries:
        matrix[ids.index(source), ids.index(target)] = value
    return matrix


def build_trip_count_matrix(data_dir, condition):
    count_sql = f"SELECT pulocationid, dolocationid, count(*) FROM routed_trips WHERE {condition}"
    return build_dense_matrix(
        get_zone_ids(data_dir), query(data_dir, f"{count_sql} GROUP BY ALL")
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = [(n, n + 1, 100) for n in range(6)] + [(0, 3, 300), (0, 6, 601)]
    edges_df = create_local_dataframe(
        spark, edges, "source bigint, target bigint, seconds bigint"
    )
    assert sorted_rows(travel_times.find_shortest_paths(edges_df))[5] == (0, 6, 600, 4)


def test_detects_communities_across_boroughs(spark):
    zones = make_zones(spark, *((n, "AB"[n % 2], None) for n in range(1, 8)))
    routes = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4)] * 5 + [(3, 4), (7, 7)]
    trips = make_trips(
        spark, *({"pulocationid": a, "dolocationid": b} for a, b in routes)
    )
    actual = sorted_rows(
        communities.detect_zone_communities(trips, zones), "locationid", "community"
    )
    assert actual == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4)]


def test_graph_without_edges_has_no_communities(spark, empty_data):
    assert jobs.zone_communities(spark, empty_data).isEmpty()
