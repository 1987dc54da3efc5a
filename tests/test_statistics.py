"""Statistical operators against brute-force versions on small made-up inputs."""

import math

import numpy as np
import pytest
from builders import BASE, obs, station_tables

from stratus.operators import climate, statistics
from stratus.schema import resolve_measures
from stratus.sources import station_lines as sl

FIT = resolve_measures("WetBulb, DryBulb, DewPoint")


def _obs(spark, files):
    station_files, file_lines = station_tables(spark, files)
    return sl.clean_observations(station_files, file_lines, resolve_measures("Hourly"))


def _clip_brute(values, sigma=3.0):
    kept = list(values)
    rounds = 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
        nxt = [v for v in kept if abs(v - m) <= sigma * s]
        if len(nxt) == len(kept):
            return m, len(kept), len(values) - len(kept), rounds
        kept = nxt
        rounds += 1


def test_sigma_clipping_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.normal(50, 5, 400)] + [200, 190, -80, 120]
    lines = [obs("A", f"2002-01-{1 + i % 28:02d}T{i % 24:02d}:00:00", "1", "2", str(v)) for i, v in enumerate(values)]
    lines.append(obs("A", "2002-02-01T00:00:00", "1", "2", "7"))  # one reading: nothing to clip
    got = {r.month: r for r in statistics.sigma_clipped_means(_obs(spark, {1: (f"{BASE}/2002/A.csv", 200, lines)})).collect()}
    mean, kept, dropped, rounds = _clip_brute(values)
    jan = got["2002-01"]
    assert jan.mean == pytest.approx(mean) and (jan.n_kept, jan.n_dropped, jan.rounds) == (kept, dropped, rounds)
    assert rounds >= 1
    assert (got["2002-02"].mean, got["2002-02"].n_kept, got["2002-02"].rounds) == (7.0, 1, 0)


def test_wet_bulb_fit_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    dry = rng.uniform(20, 90, 60).round(0)
    dew = (dry - rng.uniform(0, 20, 60)).round(0)
    wet = (0.6 * dry + 0.35 * dew + 1.5 + rng.normal(0, 0.5, 60)).round(1)
    lines = [
        obs("A", f"2002-01-{1 + i % 28:02d}T00:00:00", "1", "2", str(d), str(w), HourlyDewPointTemperature=str(p))
        for i, (d, w, p) in enumerate(zip(dry, wet, dew))
    ]
    # Dew point always dry - 3: no unique fit at this site.
    lines += [obs("B", "2002-01-01T00:00:00", "3", "4", str(t), str(t - 1), HourlyDewPointTemperature=str(t - 3))
              for t in range(40, 55)]
    lines += [obs("C", "2002-01-01T00:00:00", "5", "6", "50", "40", HourlyDewPointTemperature="30")] * 5
    lines.append(obs("A", "2002-02-01T00:00:00", "1", "2", "70", "", HourlyDewPointTemperature="60"))
    lines.append(obs("C", "2002-02-01T00:00:00", "5", "6", "70", "", HourlyDewPointTemperature="60"))
    o = _obs(spark, {1: (f"{BASE}/2002/A.csv", 200, lines)})
    fit = {r.lat: r for r in statistics.wet_bulb_fit(o).collect()}
    design = np.column_stack([np.ones(60), dry, dew])
    coef, *_ = np.linalg.lstsq(design, wet, rcond=None)
    rmse = math.sqrt(np.mean((wet - design @ coef) ** 2))
    a = fit["1"]
    assert (a.a, a.b, a.c) == pytest.approx(tuple(coef), rel=1e-6)
    assert a.rmse == pytest.approx(rmse, rel=1e-6) and a.n == 60
    assert fit["3"].a is None and fit["3"].n == 15
    assert "5" not in fit  # fewer than ten rows

    imputed = statistics.wet_bulb_imputation(o, statistics.wet_bulb_fit(o)).collect()
    assert [r.lat for r in imputed] == ["1"]
    assert imputed[0].wet_est == pytest.approx(coef[0] + coef[1] * 70 + coef[2] * 60, rel=1e-6)


def test_trend_and_gap_interpolation(spark):
    months = [(2000 + i // 12, 1 + i % 12) for i in range(30) if i not in (5, 6, 7)]
    lines = [obs("A", f"{y}-{m:02d}-10T00:00:00", "1", "2", str(10 + 0.5 * i)) for i, (y, m) in enumerate(months)]
    o = _obs(spark, {1: (f"{BASE}/2002/A.csv", 200, lines)})
    monthly = climate.monthly_averages(o, ["DryBulbTemperature"])
    trend = statistics.temperature_trend(monthly).collect()[0]
    t = np.array([12 * y + m for y, m in months], float)
    y = np.array([10 + 0.5 * i for i in range(len(months))])
    assert trend.slope_per_decade == pytest.approx(120 * np.polyfit(t, y, 1)[0])
    filled = {r.month: r for r in statistics.monthly_gap_interpolation(monthly).collect()}
    assert len(filled) == 30
    assert filled["2000-06"].filled and filled["2000-06"].value == pytest.approx(12.0 + 0.5 * 1 / 4)
    assert not filled["2000-05"].filled
