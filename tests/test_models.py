"""Tests for model training and evaluation on held-out trips."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flagfall.defaults import FIRST_DAY, TRAINING_END
from flagfall.models import forecast, jobs, trips, unusual_trips, zone_kinds
from flagfall.sources.dataset import Dataset
from flagfall.sources.local import create_local_dataframe
from tests.support import make_trips, query, rows, sorted_rows

PLAUSIBLE_DISTANCE_FILTER = "trip_distance > 0 AND trip_distance < 100"
FARE_FILTER = f"service = 'yellow' AND {PLAUSIBLE_DISTANCE_FILTER} AND fare_amount > 0 AND fare_amount <= 500"
RIDE_FILTER = f"service = 'green' AND {PLAUSIBLE_DISTANCE_FILTER} AND seconds BETWEEN 60 AND 10800"
CARD_TRIPS_FILTER = (
    "service = 'yellow' AND payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0"
)


def scalar(data_dir, expression, condition):
    return query(data_dir, f"SELECT {expression} FROM trips WHERE {condition}")[0][0]


def test_generous_tip_model_meets_auc_threshold(spark, medium_data):
    scored = jobs.predict_generous_tip(spark, medium_data).toArrow().to_pandas()
    n_pos = scored.is_generous.sum()
    n_neg = (~scored.is_generous).sum()
    rank_sum = scored.probability.rank()[scored.is_generous].sum()
    assert (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) >= 0.72


def test_holdout_trips_do_not_leak_into_training(spark, base):
    holdout = {"pickup_at": "2025-12-01", "fare_amount": 400.0, "tip_amount": 0.0}
    trips_df = make_trips(
        spark, {}, {}, holdout, {**holdout, "pulocationid": None, "ratecodeid": 77}
    )
    fares = trips.predict_fare(trips_df, TRAINING_END, base / "fare")
    assert [fare for (fare,) in rows(fares, "predicted_fare")] == pytest.approx(
        [10, 10]
    )
    tips = trips.predict_generous_tip(trips_df, TRAINING_END, base / "tip")
    assert rows(tips, "is_generous", "probability") == [(False, 1.0), (False, 1.0)]


def test_fare_model_learns_separate_coefficient_per_zone(spark, base):
    fares = {zone: 10.0 + 30 * (zone % 2) for zone in range(1_500)}
    trips_df = make_trips(
        spark, *({"pulocationid": z, "fare_amount": f} for z, f in fares.items())
    )
    train_df = trips_df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100))))
    trips.FARE_MODEL.fit(train_df, base / "model")
    predicted = trips.FARE_MODEL.predict(trips_df, base / "model")
    assert dict(rows(predicted, "pulocationid", "prediction")) == pytest.approx(
        fares, rel=0.03
    )


def test_fit_raises_when_not_converged(spark, small_data, monkeypatch):
    monkeypatch.setattr("flagfall.models.linear.MAX_PASSES", 3)
    with pytest.raises(RuntimeError, match="not converged"):
        jobs.predict_generous_tip(spark, small_data)


@pytest.mark.parametrize(
    ("predict", "prior"), [(trips.predict_fare, 15), (trips.predict_generous_tip, 0.5)]
)
def test_empty_training_set_saves_model_that_predicts_prior(
    spark, base, predict, prior
):
    scored = predict(
        make_trips(spark, {"pickup_at": "2025-12-01"}), TRAINING_END, base / "model"
    )
    assert scored.first()[-1] == pytest.approx(prior)
    assert PipelineModel.load((base / "model").path).stages


def test_holdout_pickups_do_not_leak_into_forecast(spark, small_data):
    def collect_forecasts(pickups):
        result = forecast.forecast_zone_pickups(
            pickups, data.zones(), FIRST_DAY, TRAINING_END
        )
        return sorted_rows(result.drop("actual_pickups"))

    data = Dataset(spark, small_data)
    train_df = data.all_trips().where("pickup_at < '2025-12-01'")
    assert collect_forecasts(data.all_trips()) == collect_forecasts(train_df)


def test_forecast_is_robust_to_outlier_day(spark):
    days = [(zone, FIRST_DAY + timedelta(n), 100) for zone in (1, 2) for n in range(91)]
    days[0] = (1, FIRST_DAY, 1_000_000)
    history = create_local_dataframe(
        spark, days, "locationid bigint, pickup_date date, pickups bigint"
    )
    forecasts = [
        value
        for (value,) in rows(forecast.fit_weekly_pattern(history), "forecast_pickups")
    ]
    assert forecasts == pytest.approx([100] * 14, rel=0.05)


@pytest.mark.parametrize(("before", "after"), [(0, 1_000), (1_000, 0), (20, 60)])
def test_forecast_adapts_to_level_shift_after_eight_days(spark, before, after):
    days = [
        (1, FIRST_DAY + timedelta(n), before if n < 83 else after) for n in range(91)
    ]
    days += [(2, day, 100) for _, day, _ in days]
    history = create_local_dataframe(
        spark, days, "locationid bigint, pickup_date date, pickups bigint"
    )
    forecasts = [row[-1] for row in sorted_rows(forecast.fit_weekly_pattern(history))]
    assert forecasts == pytest.approx([after] * 7 + [100] * 7, rel=0.05)


def test_cluster_count_does_not_exceed_distinct_profiles(spark, empty_data):
    zones = [(3, 30, [1.0, 0.0]), (1, 60, [0.5, 0.5]), (2, 40, [1.0, 0.0])]
    profiles = create_local_dataframe(
        spark, zones, "pulocationid long, trips long, profile array<double>"
    )
    assert sorted_rows(zone_kinds.cluster_profiles(profiles)) == [
        (1, 60, 1, 0.0),
        (2, 40, 2, 0.0),
        (3, 30, 2, 0.0),
    ]
    assert jobs.cluster_zones_by_hour(spark, empty_data).isEmpty()


def test_injected_anomalies_score_high_with_expected_reason(spark, medium_data, store):
    normal_df = Dataset(spark, medium_data).all_trips()
    baselines = unusual_trips.fit_baselines(normal_df.where("file_month < '2025-12'"))
    baselines = store.save("baselines", baselines)
    holdout_df = normal_df.where("file_month = '2025-12'")
    assert (
        unusual_trips.score_trips(holdout_df, baselines)
        .agg(F.median("score"))
        .first()[0]
        < 2
    )

    # These anomalies are synthetic.
    surcharge = F.col("fare_amount") * 20
    anomalies = {
        "duration": {"dropoff_at": F.expr("dropoff_at + INTERVAL 2 DAYS")},
        "fare": {
            name: F.col(name) + surcharge for name in ("fare_amount", "total_amount")
        },
        "unexplained_charge": {"extra": F.lit(100.0)},
    }
    for reason, overrides in anomalies.items():
        scored = unusual_trips.score_trips(holdout_df.withColumns(overrides), baselines)
        is_detected = (F.col("score") > 10) & (F.col("reason") == reason)
        assert scored.agg(F.avg(is_detected.cast("int"))).first()[0] > 0.9


def test_extreme_values_get_high_finite_scores(spark, store):
    outliers = [
        {"trip_distance": 1e17},
        {"fare_amount": 1e17},
        {"total_amount": -1.7e308},
    ]
    trips_df = make_trips(spark, *[{}] * 20, *outliers)
    baselines = store.save("baselines", unusual_trips.fit_baselines(trips_df))
    scores = sorted_rows(unusual_trips.score_trips(trips_df, baselines), "score")
    assert [10 < score < np.inf for (score,) in scores] == [False] * 20 + [True] * 3
