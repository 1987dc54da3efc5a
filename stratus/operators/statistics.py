"""Statistical summaries over clean observations and monthly means.

Every heavy step is an aggregate that Spark computes partially before the
shuffle (sums, counts, mergeable sketches), so a hot location costs one
partial row per task.  Python runs only where an iteration per group is
needed (sigma clipping), and then on a pre-aggregated, bounded form of the
group: the distinct readings with their counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.values import month_from_index, month_index
from stratus.operators.joins import join_keys_null_safe

LOCATION = ["lat", "lon"]

# Clipping threshold in population standard deviations.
SIGMA = 3.0
# Minimum number of rows for a per-location wet-bulb fit.
MIN_FIT_ROWS = 10
# Relative size below which the fit's normal equations count as singular.
SINGULAR_TOLERANCE = 1e-10


def _clip_group(values: np.ndarray, counts: np.ndarray, sigma: float) -> tuple[float, int, int, int]:
    kept = np.ones(len(values), dtype=bool)
    rounds = 0
    while True:
        n = counts[kept].sum()
        mean = float((values[kept] * counts[kept]).sum() / n)
        std = float(np.sqrt((counts[kept] * (values[kept] - mean) ** 2).sum() / n))
        drop = kept & (np.abs(values - mean) > sigma * std)
        if not drop.any():
            total = int(counts.sum())
            return mean, int(n), total - int(n), rounds
        kept &= ~drop
        rounds += 1


def sigma_clipped_means(observations: DataFrame, value: str = "DryBulbTemperature", sigma: float = SIGMA) -> DataFrame:
    """Per ``(lat, lon, month)``: mean after repeatedly discarding readings beyond ``sigma`` standard deviations.

    Each pass computes the mean and population standard deviation of the kept
    readings and drops those further than ``sigma`` deviations; passes repeat
    until none is dropped.  Readings are first reduced to ``(value, count)``
    per group, exact for the weighted statistics and bounded by the number of
    distinct readings (instruments report at a fixed precision), so even the
    busiest location's month is a small group for the per-group loop.
    """
    keys = [*LOCATION, "month"]
    counted = (
        observations.where(F.col("month").isNotNull() & F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )

    def clip(pdf: pd.DataFrame) -> pd.DataFrame:
        mean, kept, dropped, rounds = _clip_group(pdf["v"].to_numpy(float), pdf["c"].to_numpy(np.int64), sigma)
        head = pdf.iloc[0]
        return pd.DataFrame(
            {"lat": [head["lat"]], "lon": [head["lon"]], "month": [head["month"]], "mean": [mean],
             "n_kept": [kept], "n_dropped": [dropped], "rounds": [rounds]}
        )

    schema = "lat string, lon string, month string, mean double, n_kept bigint, n_dropped bigint, rounds int"
    return counted.groupBy(*keys).applyInPandas(clip, schema)


def wet_bulb_fit(observations: DataFrame, min_rows: int = MIN_FIT_ROWS) -> DataFrame:
    """Least-squares ``wet = a + b * dry + c * dew`` per location with at least ``min_rows`` complete rows.

    The normal equations are built from sums (partially aggregated) and solved
    in closed form on centred moments; coefficients are NULL when the design is
    singular (no unique minimiser).  ``rmse`` comes from a second pass over the
    rows with the fitted coefficients, so it is exact rather than derived from
    cancelling sums.
    """
    rows = observations.where(
        F.col("WetBulbTemperature").isNotNull()
        & F.col("DryBulbTemperature").isNotNull()
        & F.col("DewPointTemperature").isNotNull()
    ).select(*LOCATION, F.col("DryBulbTemperature").alias("x1"), F.col("DewPointTemperature").alias("x2"),
             F.col("WetBulbTemperature").alias("y"))
    sums = rows.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        F.covar_pop("x1", "x1").alias("s11"), F.covar_pop("x2", "x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"),
    ).where(F.col("n") >= min_rows)
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("s11") > 0) & (F.col("s22") > 0) & (det > F.lit(SINGULAR_TOLERANCE) * F.col("s11") * F.col("s22"))
    b = F.when(unique, (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det)
    c = F.when(unique, (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det)
    coef = sums.select(*LOCATION, "n", b.alias("b"), c.alias("c"), "m1", "m2", "my").withColumn(
        "a", F.col("my") - F.col("b") * F.col("m1") - F.col("c") * F.col("m2")
    )
    residual = F.col("y") - F.col("a") - F.col("b") * F.col("x1") - F.col("c") * F.col("x2")
    model = coef.where(F.col("a").isNotNull()).select(*LOCATION, "a", "b", "c")
    sse = join_keys_null_safe(rows, model, LOCATION).groupBy(*LOCATION).agg(
        F.sqrt(F.avg(residual * residual)).alias("rmse")
    )
    return join_keys_null_safe(coef, sse, LOCATION, "left").select(*LOCATION, "n", "a", "b", "c", "rmse")


def wet_bulb_imputation(observations: DataFrame, fit: DataFrame) -> DataFrame:
    """Estimated wet-bulb temperature for rows missing it, from the location's fitted model."""
    need = observations.where(
        F.col("WetBulbTemperature").isNull()
        & F.col("DryBulbTemperature").isNotNull()
        & F.col("DewPointTemperature").isNotNull()
    )
    model = fit.where(F.col("a").isNotNull()).select(*LOCATION, "a", "b", "c")
    return join_keys_null_safe(need, model, LOCATION).select(
        "file_id", "line_no", *LOCATION,
        (F.col("a") + F.col("b") * F.col("DryBulbTemperature") + F.col("c") * F.col("DewPointTemperature")).alias("wet_est"),
    )


def temperature_trend(monthly: DataFrame, value: str = "DryBulbTemperature", min_months: int = 12, min_span: int = 23) -> DataFrame:
    """Least-squares slope of monthly means over time, per decade, for locations with a long enough record."""
    pts = monthly.where(F.col(value).isNotNull()).select(*LOCATION, month_index("month").alias("t"), F.col(value).alias("y"))
    per = pts.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        (F.max("t") - F.min("t")).alias("span"),
        F.covar_pop("t", "y").alias("cty"),
        F.var_pop("t").alias("vt"),
    )
    return per.where((F.col("n_months") >= min_months) & (F.col("span") >= min_span)).select(
        *LOCATION, "n_months", (F.lit(120.0) * F.col("cty") / F.col("vt")).alias("slope_per_decade")
    )


def monthly_gap_interpolation(monthly: DataFrame, value: str = "DryBulbTemperature") -> DataFrame:
    """Every month between a location's first and last month, gaps filled by straight-line interpolation.

    A location's months are bounded by its record length, so the per-location
    window is small whatever the number of reports.
    """
    known = monthly.select(*LOCATION, month_index("month").alias("t"), F.col(value).alias("v"))
    span = known.groupBy(*LOCATION).agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
    grid = span.select(*LOCATION, F.explode(F.sequence("t0", "t1")).alias("t"))
    # A location can have two rows for one month only if its input repeats; keep one value per month.
    values = known.groupBy(*LOCATION, "t").agg(F.first("v", ignorenulls=True).alias("v"))
    full = join_keys_null_safe(grid, values, [*LOCATION, "t"], "left")
    before = Window.partitionBy(*LOCATION).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*LOCATION).orderBy("t").rowsBetween(0, Window.unboundedFollowing)
    known_t = F.when(F.col("v").isNotNull(), F.col("t"))
    marked = (
        full.withColumn("t_prev", F.last(known_t, ignorenulls=True).over(before))
        .withColumn("v_prev", F.last("v", ignorenulls=True).over(before))
        .withColumn("t_next", F.first(known_t, ignorenulls=True).over(after))
        .withColumn("v_next", F.first("v", ignorenulls=True).over(after))
    )
    interpolated = F.col("v_prev") + (F.col("v_next") - F.col("v_prev")) * (F.col("t") - F.col("t_prev")) / (
        F.col("t_next") - F.col("t_prev")
    )
    can_fill = F.col("v").isNull() & F.col("t_prev").isNotNull() & F.col("t_next").isNotNull()
    return marked.select(
        *LOCATION,
        month_from_index("t").alias("month"),
        F.when(F.col("v").isNotNull(), F.col("v")).when(can_fill, interpolated).alias("value"),
        can_fill.alias("filled"),
    )


def approx_distinct_stations_per_month(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per month (relative error about ``rsd``)."""
    return (
        observations.where(F.col("month").isNotNull() & F.col("station").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("station", rsd).alias("n_stations"))
    )


def approx_quantiles(observations: DataFrame, keys: list[str], value: str, qs: list[float], names: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: count and approximate quantiles from a mergeable quantile summary (rank error about 1/accuracy)."""
    q = F.percentile_approx(value, qs, accuracy)
    return (
        observations.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(*keys, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])
    )


def busiest_locations(observations: DataFrame, share: float = 0.01) -> DataFrame:
    """Location texts holding at least ``share`` of all reports, with their counts.

    Counts per location are exact and partially aggregated; the total is a
    scalar subquery evaluated once, so no join is needed to compare with it.
    """
    counts = observations.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("n_est"))
    total = observations.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n_est") >= F.lit(share) * total).select(*LOCATION, "n_est")
