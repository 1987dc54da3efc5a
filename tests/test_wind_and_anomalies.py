"""Hand-computed wind roses and monthly anomalies."""

import datetime as dt

from stratus.operators import climate


def test_wind_rose(spark):
    rows = [("1", "2", 0.0, 90.0), ("1", "2", 4.0, 360.0), ("1", "2", 6.0, 0.0), ("1", "2", 5.0, 11.25), ("1", "2", 5.0, None), ("1", "2", None, 10.0), (None, "2", 3.0, 348.75)]
    got = climate.wind_rose(spark.createDataFrame(rows, "lat string, lon string, WindSpeed double, WindDirection double")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("1", "2", "calm", 1, 0.25, 0.0), ("1", "2", "N", 2, 0.5, 5.0), ("1", "2", "NNE", 1, 0.25, 5.0), (None, "2", "N", 1, 1.0, 3.0)], key=str
    )


def test_monthly_anomalies(spark):
    rows = [("1", "2", "2001-01", 10.0), ("1", "2", "2002-01", 14.0), ("1", "2", "2002-02", 5.0), ("1", "2", "2003-01", None)]
    got = climate.monthly_anomalies(spark.createDataFrame(rows, "lat string, lon string, month string, DryBulbTemperature double")).orderBy("month").collect()
    assert [tuple(r)[2:] for r in got] == [("2001-01", 10.0, 12.0, -2.0, 2), ("2002-01", 14.0, 12.0, 2.0, 2), ("2002-02", 5.0, 5.0, 0.0, 1)]


def test_weather_codes_count_once_per_report_and_day(spark):
    texts = [  # made-up weather texts
        (1, "+TSRA:03 RA:61|-RA"), (1, "RA"), (2, "|FG:2 |s BR:1"), (2, "++RA RAX ra R RA1"), (3, ":RA"), (3, None), (3, ""), (None, "RA"),
    ]
    rows = [(None, "1", d and "2002-01", d and dt.datetime(2002, 1, d, i), t) for i, (d, t) in enumerate(texts)]
    observations = spark.createDataFrame(rows, "lat string, lon string, month string, obs_time timestamp_ntz, HourlyPresentWeatherType string")
    got = {r.code: (r.lat, r.month, r.n_days, r.n_reports) for r in climate.weather_type_days(observations).collect()}
    assert got == {"TS": (None, "2002-01", 1, 1), "RA": (None, "2002-01", 1, 2), "FG": (None, "2002-01", 1, 1), "BR": (None, "2002-01", 1, 1)}
