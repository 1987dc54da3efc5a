"""The map surface and the comparison with neighbours against plain-Python versions; all values are made up."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from stratus.operators import neighbours, surface


def km(lat1, lon1, lat2, lon2):
    p, q, d = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("radius", [300.0, 40.0, 2500.0])
def test_surface_equals_brute_force(spark, radius):
    r = random.Random(2)
    near_edges = [(179.9, 10.2), (-179.95, 10.4), (0.0, 90.0), (120.0, 89.2), (-60.0, -89.9), (180.0, 0.0), (-180.0, -90.0)]
    on_grid = [(10.5, 20.5), (10.5, 20.5), (11.2, 20.5), (-179.5, 0.5)]
    places = near_edges + on_grid + [(r.uniform(-180, 180), r.uniform(-90, 90)) for _ in range(12)]
    points = [(f, x, y, r.uniform(-10, 40)) for f in ("a", "b") for x, y in places if f == "a" or r.random() < 0.5]
    outside = [("a", 200.0, 10.5, 9999.0), ("a", 10.5, -91.0, 9999.0), ("a", 10.5, 20.5, None)]
    got = {(f, x, y): (n, v) for f, x, y, n, v in surface.heatmap_surface(spark.createDataFrame(points + outside, "field string, x double, y double, value double"), radius).collect()}
    want = {}
    for field in ("a", "b"):
        for gx in range(-180, 180):
            for gy in range(-90, 90):
                x, y = gx + 0.5, gy + 0.5
                near = [(km(py, px, y, x), v) for f, px, py, v in points if f == field and abs(py - y) * 111 <= radius * 1.01 and km(py, px, y, x) <= radius]
                here = [v for d, v in near if d == 0]
                if near:
                    value = sum(here) / len(here) if here else sum(v / d**2 for d, v in near) / sum(1 / d**2 for d, _ in near)
                    want[field, x, y] = (len(near), pytest.approx(value, rel=1e-9))
    assert got == want


@pytest.fixture(scope="module")
def readings(spark):
    """Observations, and from plain Python the station positions, hourly means and differences from the neighbours."""
    r = random.Random(4)
    places = {"A": ("10.0", "179.9"), "B": ("10.1", "-179.9"), "C": ("10.0", "179.9"), "D": ("10.00", "179.90"), "E": ("50", "50"), "F": ("50.3", "50"), "G": ("50.6", "50"), "H": (None, "1"), "I": ("x", "1")}
    rows = []
    for s, (lat, lon) in places.items():
        for _ in range(60):
            t = dt.datetime(2002, r.choice([1, 2]), 3, r.randrange(8), r.randrange(60), r.randrange(60))
            rows.append((s, lat, lon, r.choice([t, t, t, None]), r.choice([None, float(r.randrange(-20, 40))])))
    rows += [("A", "0", "0", None, None)] * 20 + [("B", "10.1", "-179.9", dt.datetime(2002, 1, 3, 1), 5.0)] * 2 + [(None, "10", "179.9", dt.datetime(2002, 1, 3, 1), 500.0)]
    observations = spark.createDataFrame(rows, "station string, lat string, lon string, obs_time timestamp_ntz, DryBulbTemperature double")

    where, hourly = {}, defaultdict(list)
    number = lambda text: float(text) if text and text != "x" else None
    for s in places:
        seen = Counter((number(a), number(b)) for t, a, b, *_ in rows if t == s and number(a) is not None)
        if seen:
            where[s] = min(seen, key=lambda p: (-seen[p], p))
    for s, _, _, t, v in rows:
        if s in where and t and v is not None:
            hourly[s, t.replace(minute=0, second=0)].append(v)
    mean = {k: sum(v) / len(v) for k, v in hourly.items()}
    diffs = defaultdict(list)
    for (s, t), v in mean.items():
        others = [mean[o, t] for o in where if o != s and (o, t) in mean and km(*where[s], *where[o]) <= 50]
        if others:
            diffs[s, f"{t:%Y-%m}"].append(v - sum(others) / len(others))
    return observations, where, mean, diffs


def test_neighbour_bias_equals_brute_force(readings):
    observations, _, _, diffs = readings
    want = {k: (len(d), pytest.approx(sum(d) / len(d), abs=1e-9), pytest.approx(max(map(abs, d)), abs=1e-9)) for k, d in diffs.items()}
    got = {(a, b): tuple(c) for a, b, *c in neighbours.neighbour_bias(observations).collect()}
    assert got == want and {s for s, _ in want} == set("ABCDEFG")


def test_hourly_gaps_equal_brute_force(readings):
    observations, where, mean, diffs = readings
    want = {}
    for s in where:
        for t in {t for _, t in mean if (s, t) not in mean}:
            others = [mean[o, t] for o in where if o != s and (o, t) in mean and km(*where[s], *where[o]) <= 50]
            usual = diffs.get((s, f"{t:%Y-%m}"))
            if others and usual:
                want[s, t] = (len(others), pytest.approx(sum(others) / len(others) + sum(usual) / len(usual), abs=1e-9))
    got = {(a, b): tuple(c) for a, b, *c in neighbours.fill_hourly_gaps(observations).collect()}
    assert got == want and len(want) > 10
