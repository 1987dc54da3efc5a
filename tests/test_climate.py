"""Climate summaries on hand-built reports with known answers."""

import pytest
from builders import BASE, golden_tables, obs, station_tables

from stratus.operators import climate, layers
from stratus.schema import resolve_measures
from stratus.sources import station_lines as sl

DEFAULT = resolve_measures("WindSpeed, BulbTemperature")
FIELDS = ["DryBulbTemperature", "WetBulbTemperature", "WindSpeed"]


@pytest.fixture(scope="module")
def golden(spark):
    station_files, file_lines = golden_tables(spark)
    obs_df = sl.clean_observations(station_files, file_lines, DEFAULT, raw_measures=DEFAULT)
    monthly = climate.monthly_averages(obs_df, FIELDS)
    means = climate.location_means(monthly, FIELDS)
    return obs_df, monthly, means


def _by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_monthly_averages_skip_flags_and_keep_location_texts(golden):
    _, monthly, _ = golden
    got = _by_key(monthly.collect(), "lat", "lon", "month")
    assert len(got) == 5
    jan = got[("40.5", "-73.9", "2002-01")]
    # Flagged texts (12s, M) are missing, not repaired.
    assert (jan.DryBulbTemperature, jan.WetBulbTemperature, jan.WindSpeed) == (20.0, 8.0, 6.0)
    feb = got[("40.5", "-73.9", "2002-02")]
    assert (feb.DryBulbTemperature, feb.WetBulbTemperature, feb.WindSpeed) == (60.0, None, 10.0)
    # Co-located stations merge; a zero wind counts.
    merged = got[("51.48", "-0.45", "2002-01")]
    assert (merged.DryBulbTemperature, merged.WetBulbTemperature, merged.WindSpeed) == (45.0, None, 2.0)
    # 40.50 is another location than 40.5, and January 2003 is another month.
    assert got[("40.50", "-73.9", "2002-01")].DryBulbTemperature == -4.0
    assert got[("40.50", "-73.9", "2003-01")].DryBulbTemperature == -6.0


def test_location_means_are_means_of_monthly_means(golden):
    _, _, means = golden
    got = _by_key(means.collect(), "lat", "lon")
    first = got[("40.5", "-73.9")]
    assert first.DryBulbTemperature == 40.0  # a pooled mean would give 30
    assert first.n_months == 2
    assert got[("51.48", "-0.45")].WetBulbTemperature is None
    assert got[("40.50", "-73.9")].WetBulbTemperature == -6.0


def test_heatmap_norms(golden):
    _, _, means = golden
    long = climate.unpivot_measures(means, FIELDS)
    assert long.count() == 9
    heat = layers.heatmap_layer(layers.point_layer(long))
    rows = _by_key(heat.collect(), "field", "lat")
    assert len(rows) == 8
    assert rows[("DryBulbTemperature", "40.5")].norm == pytest.approx(0.9)
    assert rows[("DryBulbTemperature", "51.48")].norm == 1.0
    assert rows[("DryBulbTemperature", "40.50")].norm == 0.0
    assert rows[("WindSpeed", "40.50")].norm == pytest.approx(1 / 6)
    assert ("WetBulbTemperature", "51.48") not in rows
    assert rows[("WindSpeed", "40.5")].title == "WindSpeed Heatmap"
    points = _by_key(layers.point_layer(long).collect(), "field", "lat")
    point = points[("DryBulbTemperature", "40.50")]
    assert (point.x, point.y, point.wkt) == (-73.9, 40.5, "POINT (-73.9 40.5)")


def test_single_value_field_has_zero_norm(spark):
    station_files, file_lines = station_tables(
        spark, {1: (f"{BASE}/2002/A.csv", 200, [obs("A", "2002-01-01T00:00:00", "1", "2", "5", "5", "5")])}
    )
    o = sl.clean_observations(station_files, file_lines, DEFAULT)
    long = climate.unpivot_measures(climate.location_means(climate.monthly_averages(o, FIELDS), FIELDS), FIELDS)
    assert {r.norm for r in layers.heatmap_layer(layers.point_layer(long)).collect()} == {0.0}


def test_wind_direction_is_a_plain_mean(spark):
    lines = [
        obs("A", "2002-01-01T00:00:00", "1", "2", HourlyWindDirection="350"),
        obs("A", "2002-01-02T00:00:00", "1", "2", HourlyWindDirection="10"),
    ]
    station_files, file_lines = station_tables(spark, {1: (f"{BASE}/2002/A.csv", 200, lines)})
    o = sl.clean_observations(station_files, file_lines, resolve_measures("Hourly"))
    row = climate.monthly_averages(o, ["WindDirection"]).collect()[0]
    assert row.WindDirection == 180.0


def test_location_observations_keep_duplicates_sorted(golden):
    obs_df, _, _ = golden
    lists = _by_key(climate.location_observations(obs_df, DEFAULT).collect(), "lat", "lon")
    assert {k: v.n_obs for k, v in lists.items()} == {
        ("40.5", "-73.9"): 4,
        ("51.48", "-0.45"): 2,
        ("40.50", "-73.9"): 2,
    }
    site = lists[("51.48", "-0.45")].obs
    assert [(e.date, e.DryBulbTemperature, e.WetBulbTemperature, e.WindSpeed) for e in site] == [
        ("2002-01-10T06:00:00", "40", None, "0"),
        ("2002-01-10T06:00:00", "50", "*", "4"),
    ]


def test_monthly_series_keeps_null_months_in_order(golden):
    _, monthly, _ = golden
    series = _by_key(climate.monthly_series(monthly, FIELDS).collect(), "lat", "lon")
    s = series[("40.5", "-73.9")].series
    assert [e.month for e in s] == ["2002-01", "2002-02"]
    assert s[1].WetBulbTemperature is None


def test_field_layers_list_every_location(golden):
    _, _, means = golden
    got = _by_key(layers.field_layers(climate.unpivot_measures(means, FIELDS)).collect(), "field")
    wet = got[("WetBulbTemperature",)]
    assert wet.n_points == 3
    assert [p.lat for p in wet.points] == ["40.5", "40.50", "51.48"]
    assert wet.points[2].value is None
