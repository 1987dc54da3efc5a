"""Map layers per measure: the data behind a heatmap of location means.

Input is the long ``(field, lat, lon, value)`` table of location means.  The
scale of a heatmap is per field.  A layer has one row per location (bounded
by the number of sites, not by the number of reports), so the per-field range
is a window over the field's rows, computed in the same pass as the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.values import lenient_number


def field_layers(long_means: DataFrame) -> DataFrame:
    """One row per field listing every location with its value, sorted by lat then lon text.

    NULL values stay in the list.  A layer has one element per location, so it
    grows with the number of sites, not with the number of reports.
    """
    return long_means.groupBy("field").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.sort_array(F.collect_list(F.struct("lat", "lon", "value"))).alias("points"),
    )


def point_layer(long_means: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Numeric map points: x = longitude, y = latitude, with a WKT ``POINT (x y)``.

    Rows with a missing value or a coordinate that is not a plain number are
    left out.  Coordinate texts that differ only in form remain separate rows.
    ``by`` names further columns to keep, such as a run whose layers are its own.
    """
    x = lenient_number("lon")
    y = lenient_number("lat")
    return (
        long_means.select(*by, "field", "lat", "lon", x.alias("x"), y.alias("y"), "value")
        .where(F.col("value").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull())
        .withColumn(
            "wkt",
            F.concat(F.lit("POINT ("), F.col("x").cast("string"), F.lit(" "), F.col("y").cast("string"), F.lit(")")),
        )
    )


def heatmap_layer(points: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each point's value scaled linearly between its field's minimum and maximum, apart for each ``by``.

    ``norm`` is ``(value - lo) / (hi - lo)``, and 0 when a field has a single
    distinct value; ``title`` names the layer.
    """
    bounds = points.groupBy(*by, "field").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    span = F.col("hi") - F.col("lo")
    return (
        points.join(bounds, [*by, "field"])
        .select(
            *by, "field", "lat", "lon", "x", "y", "value", "lo", "hi",
            F.when(span == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("lo")) / span).alias("norm"),
            F.concat(F.col("field"), F.lit(" Heatmap")).alias("title"),
        )
    )


def write_layers(layers: DataFrame, path: str) -> None:
    """Write heatmap rows with one folder per field, replacing earlier output whole."""
    layers.write.mode("overwrite").partitionBy("field").parquet(path)
