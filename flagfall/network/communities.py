"""Detect communities of zones with heavy mutual traffic by optimizing Newman's modularity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from flagfall.network.edges import count_trip_flows
from flagfall.operators.ranking import top_n_per_key
from flagfall.sources.local import create_local_dataframe, create_local_lookup
from flagfall.workspace import checkpoint

# A move that improves modularity by less than this is not worth another pass.
MIN_MODULARITY_GAIN = 5e-5

ZoneMapping = Mapping[int, int]


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each connected zone's ``linked_trips`` and ``community`` (smallest member id).

    Communities are initialized from boroughs. As in the Louvain method (Blondel et al., 2008), the
    search moves individual zones, then merges whole communities, until neither improves modularity.
    Modularity increases monotonically and ties are broken by id, so the result is deterministic.
    """
    flows = count_trip_flows(trips, zones).filter("source != target")
    edges = checkpoint(flows.union(flows.select("target", "source", "trips")))
    weighted_degrees = dict(edges.groupBy("source").sum("trips").collect())
    boroughs = dict(zones.select("locationid", "borough").collect())

    communities = _label_by_min_zone_id(
        {zone: boroughs[zone] for zone in weighted_degrees}
    )
    singletons = {zone: zone for zone in weighted_degrees}
    while improved := (
        _run_louvain_pass(edges, weighted_degrees, communities, singletons)
        or _run_louvain_pass(edges, weighted_degrees, communities, communities)
    ):
        communities = improved

    rows = [
        (zone, weighted_degrees[zone], label)
        for zone, label in _label_by_min_zone_id(communities).items()
    ]
    schema = "locationid bigint, linked_trips bigint, community bigint"
    return create_local_dataframe(trips.sparkSession, rows, schema)


def _label_by_min_zone_id(groups: Mapping[int, object]) -> ZoneMapping:
    min_zone_ids: dict[object, int] = {}
    return {
        zone: min_zone_ids.setdefault(groups[zone], zone) for zone in sorted(groups)
    }


def _run_louvain_pass(
    edges: DataFrame,
    weighted_degrees: ZoneMapping,
    communities: ZoneMapping,
    supernodes: ZoneMapping,
) -> ZoneMapping | None:
    """Run one pass of supernode (zone group) moves; return new communities, or None if no gain."""
    supernode_weights = Counter()
    community_weights = Counter()
    for zone, weight in weighted_degrees.items():
        supernode_weights[supernodes[zone]] += weight
        community_weights[communities[zone]] += weight
    membership = create_local_lookup(
        edges.sparkSession,
        [
            (
                zone,
                supernodes[zone],
                supernode_weights[supernodes[zone]],
                label,
                community_weights[label],
            )
            for zone, label in communities.items()
        ],
        "source bigint, unit bigint, weight bigint, home bigint, home_weight bigint",
    )
    moves = _find_best_moves(edges, membership, community_weights.total()).collect()
    destinations = _select_compatible_moves(moves, community_weights)
    if not destinations:
        return None
    return {
        zone: destinations.get(supernodes[zone], label)
        for zone, label in communities.items()
    }


def _find_best_moves(
    edges: DataFrame, membership: DataFrame, total_weight: int
) -> DataFrame:
    """Find each supernode's best ``destination`` by modularity gain, assuming no others move."""
    target_membership = membership.toDF(
        "target", "other", "other_weight", "destination", "destination_weight"
    )
    community_edges = (
        edges.join(membership, "source")
        .join(target_membership, "target")
        .filter("unit != other")
        .groupBy(
            "unit", "weight", "home", "home_weight", "destination", "destination_weight"
        )
        .agg(F.sum("trips").alias("tie"))
    )
    internal_weight = F.expr("sum(IF(destination = home, tie, 0))").over(
        Window.partitionBy("unit")
    )
    expected_gain = (
        F.col("weight")
        / total_weight
        * F.expr("destination_weight - (home_weight - weight)")
    )
    candidates = (
        community_edges.withColumn("tie_gain", F.col("tie") - internal_weight)
        .withColumn("gain", (F.col("tie_gain") - expected_gain) * 2 / total_weight)
        .filter(f"destination != home AND gain > {MIN_MODULARITY_GAIN}")
    )
    return top_n_per_key(candidates, ["unit"], [F.desc("gain"), "destination"])


def _select_compatible_moves(
    moves: Sequence[Row], community_weights: Counter[int]
) -> dict[int, int]:
    """Return destinations by supernode for moves guaranteed to improve modularity together.

    A community either gains or loses supernodes in a pass, so edges between moved supernodes can
    only add to the gain. Each move is rechecked against the weights after higher-gain moves.
    """
    weights = community_weights.copy()
    total_weight = community_weights.total()
    destinations = {}
    shrinking = set()
    growing = set()
    for move in sorted(moves, key=lambda move: (-move.gain, move.unit)):
        weight_diff = weights[move.destination] - (weights[move.home] - move.weight)
        improves_modularity = move.tie_gain * total_weight > move.weight * weight_diff
        if (
            improves_modularity
            and move.home not in growing
            and move.destination not in shrinking
        ):
            destinations[move.unit] = move.destination
            weights.update({move.home: -move.weight, move.destination: move.weight})
            shrinking.add(move.home)
            growing.add(move.destination)
    return destinations
