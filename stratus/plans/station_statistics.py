"""Statistical jobs over served station files, as ``(session, data folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import climate, neighbours, statistics
from stratus.plans import acquire
from stratus.plans.station_analysis import SITE_MONTH, monthly_averages, observations
from stratus.schema import HOURLY_COLUMNS, field_name, resolve_measures
from stratus.session import work_dir
from stratus.sources import station_lines as sl
from stratus.sources.tables import Tables

_DRY = resolve_measures("DryBulbTemperature")
_FIT = resolve_measures("WetBulb, DryBulb, DewPoint")


def sigma_clipped_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dry-bulb means per location after iterative three-sigma clipping."""
    return statistics.sigma_clipped_means(observations(spark, data_dir, _DRY, identity=SITE_MONTH))


def wet_bulb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location linear model of wet-bulb from dry-bulb and dew-point temperature."""
    return statistics.wet_bulb_fit(observations(spark, data_dir, _FIT, identity=SITE_MONTH))


def wet_bulb_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet-bulb estimates for rows missing it, from the location's model."""
    obs = observations(spark, data_dir, _FIT, identity=SITE_MONTH)
    return statistics.wet_bulb_imputation(obs, statistics.wet_bulb_fit(obs))


def temperature_trend_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warming or cooling per location: slope of monthly mean dry-bulb per decade."""
    return statistics.temperature_trend(monthly_averages(spark, data_dir))


def monthly_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dry-bulb means with gaps filled by linear interpolation."""
    return statistics.monthly_gap_interpolation(monthly_averages(spark, data_dir))


def approx_distinct_stations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per month."""
    return statistics.approx_distinct_stations_per_month(observations(spark, data_dir, (), identity=("date", "station")))


def approx_dry_bulb_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of dry-bulb temperature per location and month."""
    obs = observations(spark, data_dir, _DRY, identity=SITE_MONTH).where(F.col("month").isNotNull())
    return statistics.approx_quantiles(obs, ["lat", "lon", "month"], "DryBulbTemperature", [0.5, 0.9], ["p50", "p90"])


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations holding at least one percent of all reports."""
    return statistics.busiest_locations(observations(spark, data_dir, (), identity=SITE_MONTH))


def approx_wind_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of wind speed per location."""
    obs = observations(spark, data_dir, resolve_measures("HourlyWindSpeed"), identity=SITE_MONTH)
    return statistics.approx_quantiles(obs, ["lat", "lon"], "WindSpeed", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def run_requested_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid run request: mean of monthly means per location of its own measures over its year's files.

    All sixteen measures are averaged once per (year folder, location, month)
    and then per (year folder, location); each run then picks its year and
    fields from that small table, so many runs cost one pass over the reports.
    Runs whose field list selects nothing are reported by run validation and
    produce no rows here.
    """
    t = Tables(spark, data_dir)
    obs = sl.clean_observations(t.station_files, t.file_lines, HOURLY_COLUMNS, identity=SITE_MONTH)
    years = t.station_files.select("file_id", sl.year_folder("url").alias("folder_year"))
    fields = [field_name(c) for c in HOURLY_COLUMNS]
    monthly = (
        obs.where(F.col("month").isNotNull())
        .join(years, "file_id")
        .groupBy("folder_year", "lat", "lon", "month")
        .agg(*[F.avg(f).alias(f) for f in fields])
    )
    means = monthly.groupBy("folder_year", "lat", "lon").agg(*[F.avg(f).alias(f) for f in fields])
    long = means.unpivot(["folder_year", "lat", "lon"], fields, "field", "value")
    checks = acquire.validate_run_requests(t.run_requests, t.listing_pages)
    ok_runs = checks.where(
        (F.col("problem").isNull() | (F.col("problem") == "too_few_files")) & F.col("fields_ok")
    ).select("run_id")
    from stratus.operators.runs import selected_measures

    wanted = (
        selected_measures(t.run_requests.join(ok_runs, "run_id", "left_semi"))
        .join(t.run_requests.select("run_id", F.col("year").alias("folder_year")), "run_id")
        .select("run_id", "folder_year", "field")
    )
    return wanted.join(long, ["folder_year", "field"]).select("run_id", "field", "lat", "lon", "value")


def results_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write monthly series and location observations as Parquet, read both back, return the series.

    Parquet keeps list order, NULL means and types exactly.  The observation
    lists read back are compared with what was written and a mismatch raises, so a
    lossy store cannot go unnoticed.
    """
    from stratus.plans.station_analysis import location_observations, monthly_series
    from stratus.sources import results

    out = out_dir or work_dir(spark, "results")
    series_path = os.path.join(out, "monthly_series")
    results.write_results(monthly_series(spark, data_dir), series_path)
    results.write_checked(location_observations(spark, data_dir), os.path.join(out, "location_observations"))
    return results.read_results(spark, series_path)



def colocation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations within one kilometre of each other, directly or by a chain, grouped into sites."""
    from stratus.operators import sites

    return sites.colocation_clusters(observations(spark, data_dir, (), identity=(*SITE_MONTH, "station")))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means groups of locations with similar twelve-month temperature profiles."""
    from stratus.operators import sites

    return sites.climate_clusters(monthly_averages(spark, data_dir))


def monthly_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's mean dry-bulb temperature per location."""
    from stratus.operators import sites

    return sites.monthly_mean_forecast(monthly_averages(spark, data_dir))


def reading_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's deviation from its station's normal for the month and hour."""
    from stratus.operators import sites

    return sites.reading_anomalies(observations(spark, data_dir, _DRY, identity=("date", "station")))


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each month was than usual for its location and time of year."""
    return climate.monthly_anomalies(monthly_averages(spark, data_dir, "DryBulbTemperature"))


def neighbour_bias_check(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Each station's monthly difference from the stations around it at the same hours."""
    return neighbours.neighbour_bias(observations(spark, data_dir, _DRY, identity=(*SITE_MONTH, "station")), radius_km)


def fill_hourly_gaps(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Estimates of missing hourly temperatures from the stations around."""
    return neighbours.fill_hourly_gaps(observations(spark, data_dir, _DRY, identity=(*SITE_MONTH, "station")), radius_km)


def weather_type_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with rain, fog, thunderstorms and other weather per location and month."""
    weather = resolve_measures("PresentWeatherType")
    return climate.weather_type_days(observations(spark, data_dir, (), weather, identity=SITE_MONTH), *weather)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which directions and how strongly the wind blows at each location."""
    return climate.wind_rose(observations(spark, data_dir, resolve_measures("WindSpeed, WindDirection"), identity=("lat", "lon")))
