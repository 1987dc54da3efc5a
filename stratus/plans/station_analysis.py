"""Analysis jobs over served station files (``station_files`` + ``file_lines``).

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.  The chain mirrors the analysis: parse
and type the reports, average per location and month, average the monthly
means per location, then reshape the result into map layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import climate, layers, surface
from stratus.schema import DEFAULT_REQUIRED_FIELDS, HOURLY_COLUMNS, field_name, resolve_measures
from stratus.sources import station_lines as sl
from stratus.session import work_dir
from stratus.sources.tables import Tables

# Raw texts carried into the per-location report lists.
DEFAULT_RAW_MEASURES = resolve_measures(DEFAULT_REQUIRED_FIELDS)


HEATMAP_COLUMNS = ["field", "lat", "lon", "x", "y", "value", "lo", "hi", "norm", "title"]

# Identity texts needed by location-and-month summaries.
SITE_MONTH = ("date", "lat", "lon")


def observations(
    spark: SparkSession,
    data_dir: str,
    measures: tuple[str, ...] | list[str] = HOURLY_COLUMNS,
    raw_measures: tuple[str, ...] | list[str] = (),
    identity: tuple[str, ...] = tuple(sl.IDENTITY_FIELDS.values()),
) -> DataFrame:
    """Clean observation rows carrying only the identity texts and measures a job reads."""
    t = Tables(spark, data_dir)
    return sl.clean_observations(t.station_files, t.file_lines, measures, raw_measures=raw_measures, identity=identity)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed report rows of well-headed served files, all sixteen measures as doubles."""
    return observations(spark, data_dir)


def header_check_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header check and line counts of every served file."""
    t = Tables(spark, data_dir)
    return sl.header_check_files(t.station_files, t.file_lines)


def monthly_averages(
    spark: SparkSession, data_dir: str, required_fields: str = DEFAULT_REQUIRED_FIELDS
) -> DataFrame:
    """Mean of each selected measure per location text and month."""
    measures = resolve_measures(required_fields)
    obs = observations(spark, data_dir, measures, identity=SITE_MONTH)
    return climate.monthly_averages(obs, [field_name(c) for c in measures])


def all_measures_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly averages of all sixteen hourly measures at once (field list ``Hourly``)."""
    return monthly_averages(spark, data_dir, "Hourly")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's monthly means of the default measures as one list ordered by month."""
    fields = climate.measure_fields()
    return climate.monthly_series(monthly_averages(spark, data_dir), fields)


def location_means(
    spark: SparkSession, data_dir: str, required_fields: str = DEFAULT_REQUIRED_FIELDS
) -> DataFrame:
    """Mean of monthly means per location for the selected measures."""
    fields = climate.measure_fields(required_fields)
    return climate.location_means(monthly_averages(spark, data_dir, required_fields), fields)


def location_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report per location as one sorted list of date and raw default-measure texts."""
    obs = observations(spark, data_dir, measures=(), raw_measures=DEFAULT_RAW_MEASURES, identity=SITE_MONTH)
    return climate.location_observations(obs, DEFAULT_RAW_MEASURES)


def location_observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of :func:`location_observations`: one row per report, no per-location list."""
    obs = observations(spark, data_dir, measures=(), raw_measures=DEFAULT_RAW_MEASURES, identity=SITE_MONTH)
    return climate.location_observation_rows(obs, DEFAULT_RAW_MEASURES)


def unpivot_measures(
    spark: SparkSession, data_dir: str, required_fields: str = DEFAULT_REQUIRED_FIELDS
) -> DataFrame:
    """Location means as one row per measure and location, NULL values kept."""
    fields = climate.measure_fields(required_fields)
    return climate.unpivot_measures(location_means(spark, data_dir, required_fields), fields)


def field_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One list of ``(lat, lon, value)`` per measure."""
    return layers.field_layers(unpivot_measures(spark, data_dir))


def point_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric map points per measure."""
    return layers.point_layer(unpivot_measures(spark, data_dir))


def heatmap_rows(
    spark: SparkSession, data_dir: str, required_fields: str = DEFAULT_REQUIRED_FIELDS
) -> DataFrame:
    """Heatmap rows per measure, each scaled between its own minimum and maximum."""
    return layers.heatmap_layer(layers.point_layer(unpivot_measures(spark, data_dir, required_fields)))


def heatmap_layer(
    spark: SparkSession, data_dir: str, required_fields: str = DEFAULT_REQUIRED_FIELDS, out_dir: str | None = None
) -> DataFrame:
    """Heatmap layers written with one folder per measure; returns the rows as written."""
    out = out_dir or work_dir(spark, "layers")
    rows = heatmap_rows(spark, data_dir, required_fields)
    layers.write_layers(rows, out)
    return spark.read.schema(rows.schema).parquet(out).select(*HEATMAP_COLUMNS)


def heatmap_surface(spark: SparkSession, data_dir: str, radius_km: float = 300.0) -> DataFrame:
    """Each measure on a one-degree grid, estimated from the locations around each grid point."""
    return surface.heatmap_surface(point_layer(spark, data_dir), radius_km)


def measure_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per location and month, and how many carry each default measure."""
    measures = resolve_measures(DEFAULT_REQUIRED_FIELDS)
    obs = observations(spark, data_dir, measures, identity=(*SITE_MONTH, "station"))
    counts = dict(zip(("n_dry", "n_wet", "n_wind"), [field_name(c) for c in measures]))
    return climate.measure_completeness(obs, counts)


def monthly_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, stations and locations per calendar month."""
    return climate.monthly_station_counts(observations(spark, data_dir, measures=(), identity=(*SITE_MONTH, "station")))


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed report lines of served files with their stored text."""
    t = Tables(spark, data_dir)
    return sl.station_lines(t.station_files, t.file_lines, keep_raw=True)


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly columns each run request's field list selects, in schema order."""
    from stratus.operators.runs import selected_measures

    return selected_measures(Tables(spark, data_dir).run_requests)
