"""Queries that train models on valid trips and return their results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.clock import timestamp_literal
from tripmart.models import anomalies, clusters, forecast, tariff
from tripmart.models.duration import DurationModel, filter_duration_outliers
from tripmart.operators.days import DateRange
from tripmart.operators.trips import ROUTE_IDS
from tripmart.plans.common import (
    LAST_MONTH_START,
    REPORTING_QUARTER,
    create_temp_lake,
    raw_trips,
    trips,
    zones,
)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's tariff: base fare, price per mile and price per minute."""
    return tariff.fit_vendor_tariffs(trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on trips before the quarter's last month, save and reload the model, and score all later trips."""
    trips_df = filter_duration_outliers(trips(spark, data_dir))
    zones_df = zones(spark, data_dir)
    is_training = f"pickup_datetime < {timestamp_literal(LAST_MONTH_START)}"
    model_table = create_temp_lake(spark).table("models", "trip_duration")
    DurationModel.fit(trips_df.filter(is_training), zones_df).save(model_table)
    predictions = DurationModel.load(model_table).predict(
        trips_df.filter(f"NOT {is_training}"), zones_df
    )
    return predictions.selectExpr(
        "pickup_datetime",
        *ROUTE_IDS,
        "trip_distance",
        "trip_duration_minutes AS actual_minutes",
        "predicted_minutes",
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone for the quarter's last week from the preceding twelve weeks."""
    training_range = DateRange(
        REPORTING_QUARTER.first, REPORTING_QUARTER.last - timedelta(weeks=1)
    )
    return forecast.forecast_next_week(
        trips(spark, data_dir), zones(spark, data_dir), training_range
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by daily demand profile, such as commuter, office, nightlife and airport."""
    return clusters.cluster_zone_profiles(
        trips(spark, data_dir), zones(spark, data_dir)
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and reason for every raw row, including rejects, relative to comparable valid trips."""
    return anomalies.compute_anomaly_scores(
        raw_trips(spark, data_dir), zones(spark, data_dir)
    )
