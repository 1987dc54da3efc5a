"""Plan shape: analytic jobs stay in the JVM, scans read only what they need, results ignore row order."""

import random

from builders import BASE, obs, station_tables
from hypothesis import given, settings
from hypothesis import strategies as st

from stratus.operators import climate
from stratus.plans import station_analysis
from stratus.schema import resolve_measures
from stratus.sources import station_lines as sl

FIELDS = ["DryBulbTemperature", "WetBulbTemperature", "WindSpeed"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_plan_has_no_python_and_pruned_scans(spark, small_dir):
    for job in (station_analysis.monthly_averages, station_analysis.location_means, station_analysis.heatmap_rows,
                station_analysis.measure_completeness):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "FileScan parquet [file_id" in plan
        # The file table scan pushes the status filter down to Parquet.
        assert "EqualTo(http_status,200)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = station_analysis.monthly_averages(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans
    for s in scans:
        assert "served_at" not in s and "content_type" not in s


_values = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 28), st.one_of(st.integers(-40, 110).map(str), st.sampled_from(["", "M", "45s", " 7 "]))),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(_values, st.integers(0, 2**31 - 1))
def test_monthly_averages_ignore_row_order_and_partitioning(spark, rows, seed):
    lines = [obs(f"S{site}", f"2002-01-{day:02d}T00:00:00", str(site), "1", dry) for site, day, dry in rows]
    shuffled = lines[:]
    random.Random(seed).shuffle(shuffled)
    measures = resolve_measures("WindSpeed, BulbTemperature")

    def monthly(ls, parts):
        station_files, file_lines = station_tables(spark, {1: (f"{BASE}/2002/A.csv", 200, ls)})
        o = sl.clean_observations(station_files, file_lines.repartition(parts), measures)
        rows = climate.monthly_averages(o, FIELDS).collect()
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)

    assert monthly(lines, 1) == monthly(shuffled, 5)


def test_heatmap_job_writes_one_folder_per_field(spark, small_dir, tmp_path):
    import os

    rows = station_analysis.heatmap_layer(spark, small_dir, out_dir=str(tmp_path)).collect()
    folders = sorted(d for d in os.listdir(tmp_path) if d.startswith("field="))
    assert folders == sorted(f"field={f}" for f in {r.field for r in rows})
    assert len(rows) == station_analysis.heatmap_rows(spark, small_dir).count()
