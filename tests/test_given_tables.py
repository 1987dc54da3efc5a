"""Jobs without reference SQL, on the given tables, against brute-force answers.

The observation rows for the brute force come from the reference SQL run by
DuckDB, so they do not share the Spark parser; the statistics are then
computed row by row in Python.
"""

import io
import math
import os
import zipfile
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from stratus.plans import station_statistics
from stratus.plans.station_sql import OBSERVATIONS_CTE
from stratus.sources import archives as zips
from stratus.sources.tables import read_table
from stratus.testing import duckdb_rows


@pytest.fixture(scope="module")
def obs_rows(medium_dir):
    names, rows = duckdb_rows(
        medium_dir,
        f"WITH {OBSERVATIONS_CTE} SELECT station, lat, lon, month, DryBulbTemperature, WetBulbTemperature, "
        "DewPointTemperature, WindSpeed FROM obs",
    )
    return [dict(zip(names, r)) for r in rows]


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_sigma_clipping(spark, medium_dir, obs_rows):
    groups = defaultdict(list)
    for r in obs_rows:
        if r["month"] is not None and r["DryBulbTemperature"] is not None:
            groups[(r["lat"], r["lon"], r["month"])].append(r["DryBulbTemperature"])
    got = {(r.lat, r.lon, r.month): r for r in station_statistics.sigma_clipped_monthly_means(spark, medium_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        kept, rounds = list(values), 0
        while True:
            m = sum(kept) / len(kept)
            s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
            nxt = [v for v in kept if abs(v - m) <= 3 * s]
            if len(nxt) == len(kept):
                break
            kept, rounds = nxt, rounds + 1
        row = got[key]
        assert (row.n_kept, row.n_dropped, row.rounds) == (len(kept), len(values) - len(kept), rounds)
        assert row.mean == pytest.approx(m, rel=1e-9)


def test_wet_bulb_fit(spark, medium_dir, obs_rows):
    groups = defaultdict(list)
    for r in obs_rows:
        if None not in (r["WetBulbTemperature"], r["DryBulbTemperature"], r["DewPointTemperature"]):
            groups[(r["lat"], r["lon"])].append((r["DryBulbTemperature"], r["DewPointTemperature"], r["WetBulbTemperature"]))
    got = {(r.lat, r.lon): r for r in station_statistics.wet_bulb_fit(spark, medium_dir).collect()}
    assert set(got) == {k for k, v in groups.items() if len(v) >= 10}
    for key, row in got.items():
        data = np.array(groups[key])
        design = np.column_stack([np.ones(len(data)), data[:, 0], data[:, 1]])
        if np.linalg.matrix_rank(design) < 3:
            assert row.a is None
            continue
        coef, *_ = np.linalg.lstsq(design, data[:, 2], rcond=None)
        assert (row.a, row.b, row.c) == pytest.approx(tuple(coef), rel=1e-6, abs=1e-6)
        assert row.rmse == pytest.approx(math.sqrt(np.mean((data[:, 2] - design @ coef) ** 2)), rel=1e-6, abs=1e-9)


def test_approximate_quantiles_and_counts(spark, medium_dir, obs_rows):
    dry = defaultdict(list)
    wind = defaultdict(list)
    stations = defaultdict(set)
    for r in obs_rows:
        if r["month"] is not None and r["DryBulbTemperature"] is not None:
            dry[(r["lat"], r["lon"], r["month"])].append(r["DryBulbTemperature"])
        if r["WindSpeed"] is not None:
            wind[(r["lat"], r["lon"])].append(r["WindSpeed"])
        if r["month"] is not None and r["station"] is not None:
            stations[r["month"]].add(r["station"])
    for row in station_statistics.approx_dry_bulb_quantiles(spark, medium_dir).collect():
        values = dry[(row.lat, row.lon, row.month)]
        assert row.n == len(values) and _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p90, 0.9)
    for row in station_statistics.approx_wind_percentiles(spark, medium_dir).collect():
        values = wind[(row.lat, row.lon)]
        assert all(_rank_ok(values, v, q) for v, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)))
    est = {r.month: r.n_stations for r in station_statistics.approx_distinct_stations_per_month(spark, medium_dir).collect()}
    assert set(est) == set(stations)
    assert all(abs(est[m] - len(s)) <= 0.15 * len(s) for m, s in stations.items())


def test_colocation_clusters(spark, medium_dir, obs_rows):
    counts = defaultdict(lambda: defaultdict(int))
    for r in obs_rows:
        try:
            y, x = float(r["lat"]), float(r["lon"])
        except (TypeError, ValueError):
            continue
        if r["station"] is not None and math.isfinite(x) and math.isfinite(y):
            counts[r["station"]][(y, x)] += 1
    pos = {s: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for s, c in counts.items()}
    names = sorted(pos)
    parent = {s: s for s in names}

    def find(s):
        while parent[s] != s:
            s = parent[s]
        return s

    for i, a in enumerate(names):
        for b in names[i + 1:]:
            (y1, x1), (y2, x2) = pos[a], pos[b]
            p1, p2 = math.radians(y1), math.radians(y2)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(x2 - x1) / 2) ** 2
            if 2 * 6371.0088 * math.asin(min(1, math.sqrt(h))) <= 1.0:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    got = {r.station: (r.cluster_id, r.cluster_size) for r in station_statistics.colocation_clusters(spark, medium_dir).collect()}
    sizes = defaultdict(int)
    for s in names:
        sizes[find(s)] += 1
    assert got == {s: (find(s), sizes[find(s)]) for s in names}


def test_archive_member_inventory(spark, medium_dir):
    expected = {}
    for d in pq.read_table(os.path.join(medium_dir, "archive_drops.parquet")).to_pylist():
        try:
            zf = zipfile.ZipFile(io.BytesIO(d["content"]))
            if zf.testzip() is not None:
                continue
        except Exception:
            continue
        for info in zf.infolist():
            if info.is_dir():
                continue
            text = zf.read(info).decode("utf-8", errors="replace")
            lines = text.split("\n") if text else []
            if lines and lines[-1] == "":
                lines.pop()
            lines = [x[:-1] if x.endswith("\r") else x for x in lines]
            data = info.filename.endswith(".csv") and "/" not in info.filename
            heads = sum(1 for x in lines if x.split(",", 1)[0] in ('"STATION"', "STATION"))
            blank = sum(1 for x in lines if not x.strip())
            expected[(d["archive_id"], info.filename)] = (len(lines), (len(lines) - heads - blank) if data else None)
    got = {(r.archive_id, r.member): (r.n_lines, r.n_data)
           for r in zips.archive_members(read_table(spark, medium_dir, "archive_drops")).collect()}
    assert got == expected


def test_wet_bulb_imputation(spark, medium_dir):
    names, rows = duckdb_rows(
        medium_dir,
        f"WITH {OBSERVATIONS_CTE} SELECT file_id, line_no, lat, lon, DryBulbTemperature AS dry, "
        "DewPointTemperature AS dew, WetBulbTemperature AS wet FROM obs",
    )
    fit_rows = defaultdict(list)
    for r in rows:
        if None not in (r[4], r[5], r[6]):
            fit_rows[(r[2], r[3])].append((r[4], r[5], r[6]))
    coef = {}
    for key, data in fit_rows.items():
        data = np.array(data)
        design = np.column_stack([np.ones(len(data)), data[:, 0], data[:, 1]])
        if len(data) >= 10 and np.linalg.matrix_rank(design) == 3:
            coef[key] = np.linalg.lstsq(design, data[:, 2], rcond=None)[0]
    expected = {
        (r[0], r[1]): coef[(r[2], r[3])] @ np.array([1.0, r[4], r[5]])
        for r in rows
        if r[6] is None and r[4] is not None and r[5] is not None and (r[2], r[3]) in coef
    }
    got = {(r.file_id, r.line_no): r.wet_est for r in station_statistics.wet_bulb_imputation(spark, medium_dir).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(v, rel=1e-6, abs=1e-6) for k, v in expected.items())


def test_monthly_mean_forecast(spark, medium_dir):
    names, rows = duckdb_rows(
        medium_dir,
        f"WITH {OBSERVATIONS_CTE} SELECT lat, lon, month, avg(DryBulbTemperature) AS v FROM obs "
        "WHERE month IS NOT NULL GROUP BY lat, lon, month",
    )
    series = defaultdict(dict)
    for lat, lon, month, v in rows:
        if v is not None:
            series[(lat, lon)][month] = v
    got = {(r.lat, r.lon): r for r in station_statistics.monthly_mean_forecast(spark, medium_dir).collect()}
    assert set(got) == set(series)
    for key, months in series.items():
        clim = defaultdict(list)
        for m, v in months.items():
            clim[int(m[5:7])].append(v)
        clim = {c: sum(v) / len(v) for c, v in clim.items()}
        last = max(months)
        cal = int(last[5:7])
        nxt = cal % 12 + 1
        v = months[last]
        expected = clim[nxt] + 0.5 * (v - clim[cal]) if nxt in clim else v
        year, month = int(last[:4]) + (1 if cal == 12 else 0), nxt
        row = got[key]
        assert row.forecast == pytest.approx(expected) and row.last_month == last
        assert row.forecast_month == f"{year:04d}-{month:02d}" and row.n_months == len(months)


def test_climate_cluster_profiles(spark, medium_dir):
    names, rows = duckdb_rows(
        medium_dir,
        f"WITH {OBSERVATIONS_CTE} SELECT lat, lon, month, avg(DryBulbTemperature) AS v FROM obs "
        "WHERE month IS NOT NULL GROUP BY lat, lon, month",
    )
    per_cal = defaultdict(lambda: defaultdict(list))
    for lat, lon, month, v in rows:
        if v is not None:
            per_cal[(lat, lon)][int(month[5:7])].append(v)
    full = {k: [sum(c[m]) / len(c[m]) for m in range(1, 13)] for k, c in per_cal.items() if len(c) == 12}
    every = station_statistics.climate_clusters(spark, medium_dir).collect()
    assert sorted(((r.lat, r.lon) for r in every), key=str) == sorted({(lat, lon) for lat, lon, _, _ in rows}, key=str)
    got = [r for r in every if r.cluster is not None]
    assert {(r.lat, r.lon) for r in got} == set(full)
    k = len({r.cluster for r in got})
    assert 1 <= k <= 6 and all(0 <= r.cluster < 6 and r.distance >= 0 for r in got)
    for r in got:
        assert [r[f"m{m:02d}"] for m in range(1, 13)] == pytest.approx(full[(r.lat, r.lon)])
