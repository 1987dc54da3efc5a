"""Stations compared with their neighbours at the same hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.values import lenient_number, month_label
from stratus.operators.sites import neighbour_pairs
from stratus.session import saved


def _hours_and_surroundings(observations: DataFrame, radius_km: float, value: str) -> tuple[DataFrame, DataFrame]:
    """Hourly means of stations (station, pid, hour, v), and the number and sum of those around each position (pid, hour, n, total).

    A station stands at its most frequent position, ties going to the smallest latitude,
    then longitude; stations without one are left out.

    Reports are first summed by station, position text and hour.  Neighbours are found
    between positions, not stations, and their hourly sums are joined by position and
    hour; a station's own mean is among those around its position.  So a site with many
    stations costs a row each, not a pair each.
    """
    place = [lenient_number("lat").alias("lat"), lenient_number("lon").alias("lon")]
    hour = F.col("obs_time") - F.make_dt_interval(mins=F.minute("obs_time"), secs=F.second("obs_time"))  # no time zone comes in
    usable = F.when(F.col("obs_time").isNotNull(), F.col(value))
    hourly = observations.where("station is not null").select("station", *place, hour.alias("hour"), usable.alias("v"))
    hourly = saved(hourly.groupBy("station", "lat", "lon", "hour").agg(F.count("*").alias("n_rows"), F.count("v").alias("n"), F.sum("v").alias("v")), "hourly")

    counts = hourly.where("lat is not null and lon is not null").groupBy("station", "lat", "lon").agg(F.sum("n_rows").alias("n"))
    positions = counts.groupBy("station").agg(F.min_by(F.struct("lat", "lon"), F.struct(-F.col("n"), "lat", "lon")).alias("p"))
    stations = saved(positions.select("station", "p.lat", "p.lon", F.xxhash64("p.lat", "p.lon").alias("pid")), "positions")
    points = stations.select("pid", "lat", "lon").distinct()
    pairs = neighbour_pairs(points, radius_km)
    near = pairs.union(pairs.select("dst", "src")).union(points.select("pid", "pid")).toDF("pid", "at")

    values = hourly.where("n > 0").groupBy("station", "hour").agg((F.sum("v") / F.sum("n")).alias("v")).join(stations.select("station", "pid"), "station")
    sites = values.groupBy("pid", "hour").agg(F.count("*").alias("n"), F.sum("v").alias("total"))
    around = sites.withColumnRenamed("pid", "at").join(near, "at").groupBy("pid", "hour").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return values, around


def _monthly_bias(values: DataFrame, around: DataFrame) -> DataFrame:
    others = F.col("n") - 1
    compared = values.join(around.where("n > 1"), ["pid", "hour"]).withColumn("diff", F.col("v") - (F.col("total") - F.col("v")) / others)
    return compared.groupBy("station", "pid", month_label("hour").alias("month")).agg(F.count("*").alias("n_hours"), F.avg("diff").alias("bias"), F.max(F.abs("diff")).alias("max_diff"))


def neighbour_bias(observations: DataFrame, radius_km: float = 50.0, value: str = "DryBulbTemperature") -> DataFrame:
    """Per station and month, how far its hourly means are from those of the stations within ``radius_km``.

    ``bias`` is the mean difference over the hours in which at least one neighbour
    reports too (``n_hours``), ``max_diff`` the largest.
    """
    return _monthly_bias(*_hours_and_surroundings(observations, radius_km, value)).drop("pid")


def fill_hourly_gaps(observations: DataFrame, radius_km: float = 50.0, value: str = "DryBulbTemperature") -> DataFrame:
    """Estimates for the hours in which a station has no value, but at least one station within ``radius_km`` has.

    An estimate is the mean of the neighbours' hourly means plus the station's own bias
    of that month (see :func:`neighbour_bias`), so a station that is usually two degrees
    warmer stays so.  Months in which it never reports together with a neighbour have no
    bias and get no estimates.
    """
    values, around = (saved(df, "hours") for df in _hours_and_surroundings(observations, radius_km, value))
    bias = _monthly_bias(values, around).select("station", "pid", "month", "bias")
    hours = around.withColumn("month", month_label("hour")).join(bias, ["pid", "month"])
    gaps = hours.join(values.select("station", "hour"), ["station", "hour"], "left_anti")
    return gaps.select("station", "hour", F.col("n").alias("n_neighbours"), (F.col("total") / F.col("n") + F.col("bias")).alias("value"))
