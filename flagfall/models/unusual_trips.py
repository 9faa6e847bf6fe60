"""Compute trip anomaly scores to detect meter faults and overcharges.

Each measure of a trip gets a robust z-score relative to its peer group. Baselines use medians and
quartiles, so the outliers themselves do not distort them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.amounts import residual_cents, to_hundredths_double
from flagfall.functions.wallclock import trip_seconds
from flagfall.operators.columns import replace_nans_with_null
from flagfall.operators.joins import join_lookup
from flagfall.operators.ranking import histogram_percentiles
from flagfall.schemas import ROUTE

# Values are discretized into 2% bins on a signed log scale (asinh) that is defined at zero.
BINS_PER_LOG_UNIT = 50

# Differences within 10% are never anomalous, even in zero-variance peer groups such as flat fares.
MIN_SPREAD_BINS = 5

# Peer groups smaller than this fall back to the global baseline.
MIN_PEER_GROUP_SIZE = 10

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Grouping expressions that define the peer group for each measure. 12 bins span about 25%.
_PEER_GROUP_KEYS = {
    "distance": ROUTE,
    "duration": ["ceil(distance_step / 12)"],
    "fare": ["ratecodeid", "ceil(distance_step / 12)"],
    "total": ["ceil(fare_step / 12)"],
    "unexplained_charge": ["vendorid"],
}

_OUTPUT_COLS = (
    "service",
    "vendorid",
    "pickup_at",
    "dropoff_at",
    *ROUTE,
    "trip_distance",
    "fare_amount",
    "total_amount",
)


def fit_baselines(trips: DataFrame) -> DataFrame:
    """Compute ``median`` and ``spread`` per ``measure`` and ``peers`` group (null means global)."""
    stack_args = ", ".join(
        f"'{name}', {name}_peers, {name}_step" for name in _PEER_GROUP_KEYS
    )
    histogram = (
        _with_binned_measures(trips)
        .selectExpr(
            f"stack({len(_PEER_GROUP_KEYS)}, {stack_args}) AS (measure, peers, step)"
        )
        .filter(F.col("step").isNotNull())
        .groupBy("measure", "peers", "step")
        .agg(F.count("*").alias("n"))
        .withColumn("peers", F.explode(F.array("peers", F.lit(None))))
        .groupBy("measure", "peers", "step")
        .agg(F.sum("n").alias("n"))
    )
    quartiles = {"q1": 25, "median": 50, "q3": 75}
    spread = F.greatest(
        (F.col("q3") - F.col("q1")) / _NORMAL_IQR, F.lit(MIN_SPREAD_BINS)
    )
    return (
        histogram_percentiles(
            histogram, ["measure", "peers"], "step", quartiles, few_values=True
        )
        .filter(F.isnull("peers") | (F.col("n") >= MIN_PEER_GROUP_SIZE))
        .select("measure", "peers", "median", spread.alias("spread"))
    )


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each trip with its ``score``, the largest absolute z-score against the baselines.

    ``reason`` names the measure that deviates most. Normal trips score below 3, and scores above
    10 warrant review. Missing values do not contribute to the score.
    """
    global_baselines = {
        row.measure: row for row in baselines.filter(F.isnull("peers")).collect()
    }
    scored = _with_binned_measures(trips).withColumns(
        {"score": F.lit(0.0), "reason": F.lit("none")}
    )
    for name, global_baseline in sorted(global_baselines.items()):
        peer_baselines = baselines.filter(F.col("measure") == name).select(
            F.col("peers").alias(f"{name}_peers"), "median", "spread"
        )
        median = F.coalesce("median", F.lit(global_baseline.median))
        spread = F.coalesce("spread", F.lit(global_baseline.spread))
        deviation = F.abs(F.col(f"{name}_step") - median) / spread
        reason = F.when(deviation > F.col("score"), name).otherwise(F.col("reason"))
        scored = (
            join_lookup(scored, peer_baselines, [f"{name}_peers"], "left")
            .withColumns({"score": F.greatest("score", deviation), "reason": reason})
            .drop("median", "spread")
        )
    return scored.select(*_OUTPUT_COLS, "score", "reason")


def _with_binned_measures(trips: DataFrame) -> DataFrame:
    """Add each measure's bin (``<measure>_step``) and peer group hash (``<measure>_peers``)."""
    measures = {
        "distance": F.col("trip_distance"),
        "duration": trip_seconds() / 60,
        "fare": F.col("fare_amount"),
        "total": F.col("total_amount"),
        "unexplained_charge": residual_cents(trips.columns, to_hundredths_double)
        / 1_000,
    }
    bin_cols = {f"{name}_step": _log_bin(value) for name, value in measures.items()}
    peer_group_cols = {
        f"{name}_peers": F.xxhash64(*(F.expr(f"coalesce({key}, -1)") for key in keys))
        for name, keys in _PEER_GROUP_KEYS.items()
    }
    return (
        replace_nans_with_null(trips).withColumns(bin_cols).withColumns(peer_group_cols)
    )


def _log_bin(value: Column) -> Column:
    # Spark's asinh is infinite for large negative values and for values whose square overflows.
    magnitude = F.asinh(F.least(F.abs(value), F.lit(1e150)))
    return (F.signum(value) * magnitude * BINS_PER_LOG_UNIT).cast("int")
