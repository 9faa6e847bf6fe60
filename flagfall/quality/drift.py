"""Distribution drift between consecutive monthly files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.joins import join_lookup
from flagfall.operators.ranking import with_running_totals
from flagfall.workspace import checkpoint

AMOUNT_COLUMNS = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
CATEGORICAL_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "payment_type",
    "pulocationid",
    "dolocationid",
)

_COMPARISON_KEYS = ["service", "file_month", "column_name", "previous_month"]


def monthly_file_drift(trips: DataFrame) -> DataFrame:
    """Compute each column's ``drift`` (0 to 1) between a file and the service's previous file.

    Uses the Kolmogorov-Smirnov distance for amounts and the total variation distance for
    categorical columns. Null and NaN are ignored, and drift is null if either file has no values.
    Trips are scanned once to build a histogram, and proportions are compared as exact fractions.
    """
    histogram = _build_paired_histogram(trips)
    amount_counts = histogram.dropna(subset="amount")
    cumulative_counts = with_running_totals(
        amount_counts, _COMPARISON_KEYS, "amount", ["new", "old"]
    )
    totals = checkpoint(
        histogram.groupBy(*_COMPARISON_KEYS).agg(
            F.sum("new").alias("new_overall"), F.sum("old").alias("old_overall")
        )
    )
    category_counts = join_lookup(
        histogram.dropna(subset="code"), totals, _COMPARISON_KEYS
    )

    scaled_ks = (
        F.max(_scaled_share_difference("new_so_far", "old_so_far"))
        .cast("double")
        .alias("gap")
    )
    scaled_tvd = (
        F.sum(_scaled_share_difference("new", "old")).cast("double") / 2
    ).alias("gap")
    distances = cumulative_counts.groupBy(*_COMPARISON_KEYS).agg(scaled_ks)
    distances = distances.union(
        category_counts.groupBy(*_COMPARISON_KEYS).agg(scaled_tvd)
    )
    return totals.join(distances, _COMPARISON_KEYS, "left").select(
        *_COMPARISON_KEYS,
        F.col("new_overall").alias("value_count"),
        F.col("old_overall").alias("previous_count"),
        F.try_divide(
            "gap", _decimal_product("new_overall", "old_overall").cast("double")
        ).alias("drift"),
    )


def _build_paired_histogram(trips: DataFrame) -> DataFrame:
    """Count each ``amount`` or ``code`` in a file (``new``) and in the previous file (``old``).

    Missing values keep a row with a count of 0, so that an all-null column is still reported.
    """
    stack_rows = [f"'{name}', nanvl({name}, NULL), NULL" for name in AMOUNT_COLUMNS]
    stack_rows += [f"'{name}', NULL, {name}" for name in CATEGORICAL_COLUMNS]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, amount, code)"
    histogram = checkpoint(
        trips.selectExpr("service", "file_month AS month", stack_expr)
        .groupBy("service", "month", "column_name", "amount", "code")
        .agg(F.count(F.coalesce("amount", "code")).alias("n"))
    )
    previous_month = F.lag("file_month").over(
        Window.partitionBy("service").orderBy("file_month")
    )
    month_pairs = (
        histogram.select("service", F.col("month").alias("file_month"))
        .distinct()
        .withColumn("previous_month", previous_month)
        .dropna()
        .withColumn("month", F.explode(F.array("file_month", "previous_month")))
    )
    return (
        join_lookup(histogram, month_pairs, ["service", "month"])
        .groupBy(*_COMPARISON_KEYS, "amount", "code")
        .agg(
            F.expr("sum(IF(month = file_month, n, 0)) AS new"),
            F.expr("sum(IF(month = previous_month, n, 0)) AS old"),
        )
    )


def _scaled_share_difference(new_column: str, old_column: str) -> Column:
    """Return the absolute difference of two proportions, multiplied by both files' totals."""
    return F.abs(
        _decimal_product(new_column, "old_overall")
        - _decimal_product(old_column, "new_overall")
    )


def _decimal_product(left: str, right: str) -> Column:
    return F.col(left).cast("decimal(18, 0)") * F.col(right).cast("decimal(18, 0)")
