"""Order statistics that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale bands per power of two: each spans about 1%, and all 64-bit values fit in 8,100 bands.
_BANDS_PER_OCTAVE = 64


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``place``.

    Spark applies the limit to each input partition before the shuffle, so a hot key contributes at
    most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def with_running_totals(
    histogram: DataFrame, keys: Sequence[str], value_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add a running total ``<measure>_so_far`` and a group total ``<measure>_overall`` per key.

    The input must have one row per key and non-null value. Running totals follow ascending
    ``value_col`` and are computed within narrow value bands. Only the band totals are shuffled to
    a single task, regardless of how many distinct values a key has.
    """
    magnitude = F.log2(F.abs(F.col(value_col).cast("double")) + 1) * _BANDS_PER_OCTAVE
    band = (F.signum(value_col) * magnitude).cast("int")
    # Struct fields are compared null-safely, so the join preserves groups with null keys.
    banded_df = histogram.withColumn("_band", F.struct(*keys, band.alias("_number")))

    band_window = Window.partitionBy("_band").orderBy(value_col)
    key_window = Window.partitionBy(*(F.col("_band")[key] for key in keys))
    offset_window = key_window.orderBy("_band._number")
    offsets_df = (
        banded_df.groupBy("_band")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_band",
            *(
                (F.sum(m).over(offset_window) - F.col(m)).alias(f"{m}_before")
                for m in measures
            ),
            *(F.sum(m).over(key_window).alias(f"{m}_overall") for m in measures),
        )
    )
    return banded_df.join(offsets_df, "_band").select(
        *histogram.columns,
        *(
            (F.col(f"{m}_before") + F.sum(m).over(band_window)).alias(f"{m}_so_far")
            for m in measures
        ),
        *(f"{m}_overall" for m in measures),
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    few_values: bool = False,
) -> DataFrame:
    """Compute the row count ``n`` and exact nearest-rank percentiles per key.

    Each percentile is the value at ascending position ``ceil(percentile * n / 100)``.
    ``percentiles`` is keyed by output column name, and ``value_col`` must not contain nulls. Rows
    are first counted per value, so only a histogram is shuffled. Set ``few_values`` if a filter
    guarantees low cardinality, such as the seconds of a day: one window per key is then enough.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))
    return histogram_percentiles(histogram, keys, value_col, percentiles, few_values)


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    few_values: bool = False,
) -> DataFrame:
    """Compute ``exact_percentiles`` from a histogram with a count ``n`` per key and value."""
    if few_values:
        key_window = Window.partitionBy(*keys)
        cumulative_df = histogram.withColumns(
            {
                "n_so_far": F.sum("n").over(key_window.orderBy(value_col)),
                "n_overall": F.sum("n").over(key_window),
            }
        )
    else:
        cumulative_df = with_running_totals(histogram, keys, value_col, ["n"])

    def compute_percentile(percentile: int) -> Column:
        return F.min(
            F.when(
                F.col("n_so_far") * 100 >= F.col("n_overall") * percentile,
                F.col(value_col),
            )
        )

    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(
            compute_percentile(percentile).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
