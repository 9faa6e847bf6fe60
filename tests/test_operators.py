"""Tests for joins, order statistics and column functions."""

import math
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flagfall.functions.amounts import to_hundredths, sum_amount
from flagfall.functions.labels import zone_label
from flagfall.functions.wallclock import hour_start, month_label, trip_seconds
from flagfall.operators.joins import join_lookup
from flagfall.operators.ranking import exact_percentiles, top_n_per_key
from flagfall.sinks.parquet import ParquetStore
from flagfall.sources.local import create_local_dataframe
from tests.support import (
    make_trips,
    make_zones,
    get_query_plan,
    rows,
    override_setting,
    sorted_rows,
)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr("flagfall.operators.joins.MAX_BROADCAST_BYTES", 0)
    with override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 != 0 THEN int(id) END AS key"
    return spark.range(0, 6_000, 1, 32).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    lookup_df = spark.range(3_000).selectExpr("nullif(id, 0) AS key", "-id AS value")
    return ParquetStore.at(spark).save("a lookup 100%", lookup_df)


def test_small_lookup_is_broadcast_with_auto_broadcast_disabled(spark, skewed, lookup):
    with override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "BroadcastHashJoin" in get_query_plan(
            join_lookup(skewed, lookup, ["key"])
        )


@pytest.mark.parametrize("count", [10, 1_000_000])
def test_broadcast_decision_uses_row_count_without_input_files(spark, skewed, count):
    with override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_query_plan(
            join_lookup(skewed, spark.range(count).toDF("key"), ["key"])
        )
    assert ("BroadcastHashJoin" in plan) == (count == 10)


def test_broadcast_decision_uses_row_count_not_file_size(spark, store, skewed):
    lookup_df = store.save("keys", spark.range(500_000).selectExpr("id DIV 100 AS key"))
    with override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "Broadcast" not in get_query_plan(
            join_lookup(skewed, lookup_df, ["key"])
        )
        assert "Broadcast" in get_query_plan(
            join_lookup(skewed, lookup_df.filter("key < 9"), ["key"])
        )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how, nulls_match):
    joined = join_lookup(skewed, lookup, ["key"], how, nulls_match)
    condition = (
        skewed.key.eqNullSafe(lookup.key) if nulls_match else skewed.key == lookup.key
    )
    assert "Broadcast" not in get_query_plan(joined)
    assert sorted_rows(joined) == sorted_rows(
        skewed.join(lookup, condition, how).drop(lookup.key)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_salting_spreads_hot_key_across_tasks(spark, skewed, lookup):
    with override_setting(spark, "spark.sql.adaptive.enabled", False):
        joined = join_lookup(skewed, lookup, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = dict(rows(joined.filter("key = 7").groupBy("task").count()))
    assert max(rows_per_task.values()) < sum(rows_per_task.values()) / 2


@pytest.mark.parametrize("few_values", [False, True])
def test_exact_percentiles_match_full_sort(spark, few_values):
    rng = random.Random(2)
    pairs = [
        (rng.choice([None, 1, 1, 1, 2]), rng.randint(-(10**digits), 10**digits))
        for digits in range(19)
        for _ in range(160)
    ]
    pairs += [(3, 2**63 - 1), (4, -(2**63)), (4, 0)]
    groups = defaultdict(list)
    for key, value in sorted(pairs, key=lambda pair: pair[1]):
        groups[key].append(value)
    percentiles = {"p1": 1, "p25": 25, "p50": 50, "p100": 100}

    df = create_local_dataframe(spark, pairs, "key bigint, value bigint")
    assert set(
        rows(exact_percentiles(df, ["key"], "value", percentiles, few_values))
    ) == {
        (
            key,
            len(group),
            *(group[math.ceil(p * len(group) / 100) - 1] for p in percentiles.values()),
        )
        for key, group in groups.items()
    }


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    assert ", 2, Partial" in get_query_plan(top_n_per_key(skewed, ["key"], ["id"], 2))


def test_amounts_are_summed_in_whole_cents(spark):
    amounts = [0.29, 1.15, -8.2, 0.125, -0.125, math.nan, None]
    df = create_local_dataframe(spark, [(amount,) for amount in amounts], "x double")
    assert [n for (n,) in rows(df, to_hundredths("x"))] == [
        29,
        115,
        -820,
        13,
        -13,
        None,
        None,
    ]
    assert rows(df.agg(sum_amount("x"))) == [(-6.76,)]
    assert rows(df.filter("isnan(x)").agg(sum_amount("x"))) == [(None,)]


def test_zone_label_keeps_separator_when_name_is_null(spark):
    zones = make_zones(spark, (1, "Unknown", None), (2, None, None), (3, "A", "B "))
    assert rows(zones, zone_label()) == [("Unknown | ",), (" | ",), ("A | B ",)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    dst_gap_trip = {"pickup_at": "2025-03-09 02:30", "dropoff_at": "2025-03-09 03:10"}
    with override_setting(spark, "spark.sql.session.timeZone", zone):
        trips = make_trips(spark, dst_gap_trip)
        actual = rows(
            trips, hour_start("pickup_at"), month_label("pickup_at"), trip_seconds()
        )
    assert actual == [(datetime(2025, 3, 9, 2), "2025-03", 2_400)]
