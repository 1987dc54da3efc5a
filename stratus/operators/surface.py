"""A map surface between stations: values on a regular grid, estimated from the locations around each grid point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.sites import EARTH_RADIUS_KM, great_circle_km


def _columns_within(y: Column, row: Column, radius_km: float) -> Column:
    """Degrees of longitude, to either side, that can lie within the radius on the grid row at latitude ``row``."""
    apart = F.pow(F.sin(F.radians(row - y) / 2), 2)
    reach = F.pow(F.sin(F.lit(radius_km / (2 * EARTH_RADIUS_KM))), 2) - apart
    share = F.try_divide(reach, F.cos(F.radians(y)) * F.cos(F.radians(row)))
    # Near a pole every longitude is close.  Half a hundredth of a degree covers rounding.
    return F.when(share.isNull() | (share >= 1), 180.0).when(share <= 0, 0.005).otherwise(F.degrees(2 * F.asin(F.sqrt(share))) + 0.005)


def heatmap_surface(points: DataFrame, radius_km: float = 300.0) -> DataFrame:
    """Mean value, weighted by the inverse square of the distance, at every one-degree cell centre near a point.

    Each point (``field, x, y, value``) is handed to the grid points within
    ``radius_km`` of it, at most a few dozen away from the poles, and their sums
    combine before the shuffle; no pairs of points are formed.  The grid wraps at the
    180th meridian.  Points that lie on a grid point alone decide its value.
    Points outside the map (x beyond 180, y beyond 90 degrees) are left out.
    """
    on_map = points.where("x between -180 and 180 and y between -90 and 90 and value is not null").select("field", "x", "y", "value")
    tall = radius_km / (EARTH_RADIUS_KM * 3.141592653589793 / 180) + 0.005
    lowest, highest = F.greatest(F.ceil(F.col("y") - tall - 0.5), F.lit(-90)), F.least(F.floor(F.col("y") + tall - 0.5), F.lit(89))
    rows = on_map.where(lowest <= highest).withColumn("row", F.explode(F.sequence(lowest, highest))).withColumn("gy", F.col("row") + 0.5)
    wide = rows.withColumn("wide", _columns_within(F.col("y"), F.col("gy"), radius_km))
    first, last = F.ceil(F.col("x") - F.col("wide") - 0.5), F.floor(F.col("x") + F.col("wide") - 0.5)
    last = F.least(last, first + 359)  # once around at most
    cells = wide.where(first <= last).withColumn("column", F.explode(F.sequence(first, last)))
    cells = cells.withColumn("gx", F.pmod(F.col("column") + 180, F.lit(360)) - 179.5)

    near = cells.withColumn("km", great_circle_km(F.col("y"), F.col("x"), F.col("gy"), F.col("gx"))).where(F.col("km") <= radius_km)
    weight = F.when(F.col("km") > 0, 1 / (F.col("km") * F.col("km")))
    value = F.col("value")
    sums = near.groupBy("field", F.col("gx").alias("x"), F.col("gy").alias("y")).agg(
        F.count("*").alias("n_points"), F.avg(F.when(F.col("km") == 0, value)).alias("here"),
        (F.sum(weight * value) / F.sum(weight)).alias("around"), F.min(value).alias("low"), F.max(value).alias("high"),
    )
    estimate = F.coalesce("here", F.greatest(F.least("around", "high"), F.col("low")))  # rounding can't leave the range
    return sums.select("field", "x", "y", "n_points", estimate.alias("value"))
