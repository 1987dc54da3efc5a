"""Climate summaries of clean observation rows.

A location is the exact coordinate text pair ``(lat, lon)``: co-located
stations merge and ``40.5`` differs from ``40.50``.  Every report counts, with
no report-type filter and no deduplication beyond redelivered line copies.

All means are plain ``avg`` aggregates, which Spark computes partially on the
map side before the exchange, so a hot location (one site can carry a tenth
of all reports) reduces to one partial row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.schema import DEFAULT_REQUIRED_FIELDS, field_name, resolve_measures

LOCATION = ["lat", "lon"]


def measure_fields(required_fields: str | None = DEFAULT_REQUIRED_FIELDS) -> list[str]:
    """Output names (Hourly prefix removed) of the measures a field list selects."""
    return [field_name(c) for c in resolve_measures(required_fields)]


def monthly_averages(observations: DataFrame, fields: list[str], by: tuple[str, ...] = (), files: DataFrame | None = None) -> DataFrame:
    """Mean of each measure per ``(lat, lon, month)``, skipping NULLs measure by measure.

    ``by`` names columns, such as a run or a year folder, whose reports are kept apart.

    Rows without a month (unreadable dates) do not contribute.  A group whose
    values are all missing for a measure keeps its row with a NULL mean.

    ``files`` has a row per file and ``by``, and names the file by the other columns,
    which ``observations`` has instead of ``by``.  A file that belongs to many ``by`` is then summed once.
    """
    if files is not None:
        return _monthly_averages_of_files(observations, fields, by, files)
    return (
        observations.where(F.col("month").isNotNull())
        .groupBy(*by, *LOCATION, "month")
        .agg(*[F.avg(f).alias(f) for f in fields])
    )


def _monthly_averages_of_files(observations: DataFrame, fields: list[str], by: tuple[str, ...], files: DataFrame) -> DataFrame:
    name = [c for c in files.columns if c not in by]
    sums = observations.where(F.col("month").isNotNull()).groupBy(*name, *LOCATION, "month").agg(
        *[F.struct(F.sum(f).alias("total"), F.count(f).alias("n")).alias(f) for f in fields]
    )
    return files.join(sums, name).groupBy(*by, *LOCATION, "month").agg(
        *[F.try_divide(F.sum(f"{f}.total"), F.sum(f"{f}.n")).alias(f) for f in fields]
    )


def monthly_series(monthly: DataFrame, fields: list[str]) -> DataFrame:
    """Each location's monthly means as one list ordered by month, NULL means kept.

    A location has at most one element per calendar month, so each list is
    bounded by the length of the record, not by the number of reports.
    """
    element = F.struct("month", *fields)
    return monthly.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.sort_array(F.collect_list(element)).alias("series"),
    )


def location_means(monthly: DataFrame, fields: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted mean of each location's monthly means (mean of means, not pooled), apart for each ``by``."""
    return monthly.groupBy(*by, *LOCATION).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        *[F.avg(f).alias(f) for f in fields],
    )


def location_observation_rows(observations: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Long form of the per-location report lists: one row per report.

    This is the scalable shape: it never puts a location into a single value,
    so a hot site spreads over many tasks.  ``location_observations`` folds it
    into one list per location when a consumer needs that shape.
    """
    return observations.select(
        *LOCATION, "date", *[F.col(c).alias(field_name(c)) for c in raw_columns]
    )


def location_observations(observations: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Every report of each location with its date and raw measure texts, as one sorted list.

    Duplicates are kept; the list is sorted by date and then the measure texts,
    NULLs first.  The whole list of a location is one value, so its size is
    bounded by that location's report count.
    """
    rows = location_observation_rows(observations, raw_columns)
    names = [field_name(c) for c in raw_columns]
    return rows.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sort_array(F.collect_list(F.struct("date", *names))).alias("obs"),
    )


def unpivot_measures(means: DataFrame, fields: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(field, lat, lon)``, and ``by``, from the wide location means, NULL values kept."""
    return means.unpivot([*by, *LOCATION], fields, "field", "value").select(*by, "field", *LOCATION, "value")


def measure_completeness(observations: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Reports per ``(lat, lon, month)`` and how many carry each measure.

    ``fields`` maps an output count column to the measure it counts.
    """
    return (
        observations.where(F.col("month").isNotNull())
        .groupBy(*LOCATION, "month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count(m).alias(name) for name, m in fields.items()],
            F.count_distinct("station").alias("n_stations"),
        )
    )


def monthly_station_counts(observations: DataFrame) -> DataFrame:
    """Reports, distinct stations and distinct locations per calendar month.

    A location with a NULL part still counts: the pair is hashed as a struct,
    whose NULL fields are values, not a missing pair.
    """
    return (
        observations.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("station").alias("n_stations"),
            F.count_distinct(F.struct(*LOCATION)).alias("n_locations"),
        )
    )


COMPASS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()


def monthly_anomalies(monthly: DataFrame, value: str = "DryBulbTemperature") -> DataFrame:
    """How far each monthly mean is from the location's plain mean of that calendar month over all years."""
    usual = Window.partitionBy("lat", "lon", F.substring("month", 6, 2))
    normal = F.avg(value).over(usual)
    return monthly.where(F.col(value).isNotNull()).select(
        "lat", "lon", "month", F.col(value).alias("value"), normal.alias("normal"),
        (F.col(value) - normal).alias("anomaly"), F.count("*").over(usual).cast("int").alias("n_years"),
    )


def wind_rose(observations: DataFrame) -> DataFrame:
    """Share of reports and mean speed per location and wind direction (16 compass points, or ``calm``).

    Directions are angles, so their average says nothing; a direction halfway
    between two points counts for the clockwise one.
    """
    point = F.floor((F.col("WindDirection") + 11.25) / 22.5) % 16
    sector = F.when(F.col("WindSpeed") == 0, "calm").otherwise(F.get(F.array(*map(F.lit, COMPASS)), point.cast("int")))
    blowing = (F.col("WindSpeed") > 0) & F.col("WindDirection").between(0, 360)
    counts = observations.where((F.col("WindSpeed") == 0) | blowing).groupBy("lat", "lon", sector.alias("sector")).agg(
        F.count("*").alias("n"), F.avg("WindSpeed").alias("mean_speed")
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lat", "lon"))
    return counts.select("lat", "lon", "sector", "n", share.alias("share"), "mean_speed")


def weather_type_days(observations: DataFrame, weather: str = "HourlyPresentWeatherType") -> DataFrame:
    """Days and reports with each kind of weather per location and month.

    A report lists its weather as entries such as ``+TSRA:03``, separated by white
    space or ``|``.  Without a leading sign and what follows a colon, an entry is a run of
    two-letter codes (``TS`` thunderstorm, ``RA`` rain); any other entry says nothing.  A
    code counts once per report however often it is named, and once per day in ``n_days``.
    """
    entries = F.transform(F.split(weather, r"[\s|]+"), lambda e: F.regexp_replace(e, r"(?s)^[+-]|:.*", ""))
    known = F.filter(entries, lambda e: e.rlike(r"\A(?:[A-Z]{2})+\z"))
    codes = F.array_distinct(F.flatten(F.transform(known, lambda e: F.regexp_extract_all(e, F.lit("[A-Z]{2}"), F.lit(0)))))
    place = ["lat", "lon", "month", "code"]
    reports = observations.where("month is not null").select("lat", "lon", "month", F.to_date("obs_time").alias("day"), F.explode(codes).alias("code"))
    days = reports.groupBy(*place, "day").agg(F.count("*").alias("n"))
    return days.groupBy(*place).agg(F.count("*").cast("int").alias("n_days"), F.sum("n").alias("n_reports"))
