"""Spark jobs against the reference SQL run by DuckDB on the same tables."""

import pytest

from stratus.plans import (
    archive_analysis,
    fetch_sql,
    fetching,
    map_sql,
    quality_sql,
    station_analysis,
    station_quality,
    station_sql,
    station_statistics,
)
from stratus.streaming import conditions
from stratus.testing import compare

CASES = [
    (station_analysis.select_measures, station_sql.SELECT_MEASURES_SQL),
    (station_analysis.clean_observations, station_sql.CLEAN_OBSERVATIONS_SQL),
    (station_analysis.header_check_files, station_sql.HEADER_CHECK_FILES_SQL),
    (station_analysis.monthly_averages, station_sql.MONTHLY_AVERAGES_SQL),
    (station_analysis.all_measures_monthly_averages, station_sql.ALL_MEASURES_MONTHLY_AVERAGES_SQL),
    (station_analysis.monthly_series, station_sql.MONTHLY_SERIES_SQL),
    (station_analysis.location_means, station_sql.LOCATION_MEANS_SQL),
    (station_analysis.location_observations, station_sql.LOCATION_OBSERVATIONS_SQL),
    (station_analysis.unpivot_measures, station_sql.UNPIVOT_MEASURES_SQL),
    (station_analysis.field_layers, station_sql.FIELD_LAYERS_SQL),
    (station_analysis.point_layer, station_sql.POINT_LAYER_SQL),
    (station_analysis.heatmap_layer, station_sql.HEATMAP_LAYER_SQL),
    (station_analysis.measure_completeness, station_sql.MEASURE_COMPLETENESS_SQL),
    (station_analysis.monthly_station_counts, station_sql.MONTHLY_STATION_COUNTS_SQL),
    (station_quality.quarantine_bad_lines, quality_sql.QUARANTINE_BAD_LINES_SQL),
    (station_quality.redelivered_line_chunks, quality_sql.REDELIVERED_LINE_CHUNKS_SQL),
    (station_quality.duplicate_observation_lines, quality_sql.DUPLICATE_OBSERVATION_LINES_SQL),
    (station_quality.flagged_value_census, quality_sql.FLAGGED_VALUE_CENSUS_SQL),
    (station_quality.station_file_coverage, quality_sql.STATION_FILE_COVERAGE_SQL),
    (station_quality.late_observation_lines, quality_sql.LATE_OBSERVATION_LINES_SQL),
    (station_quality.mirror_files, quality_sql.MIRROR_FILES_SQL),
    (station_quality.colocated_stations, quality_sql.COLOCATED_STATIONS_SQL),
    (station_quality.coordinate_text_variants, quality_sql.COORDINATE_TEXT_VARIANTS_SQL),
    (fetching.listing_page_links, fetch_sql.LISTING_PAGE_LINKS_SQL),
    (fetching.data_file_links, fetch_sql.DATA_FILE_LINKS_SQL),
    (fetching.file_manifest, fetch_sql.FILE_MANIFEST_SQL),
    (fetching.validate_run_requests, fetch_sql.VALIDATE_RUN_REQUESTS_SQL),
    (fetching.sample_files, fetch_sql.SAMPLE_FILES_SQL),
    (fetching.fetch_station_files, fetch_sql.FETCH_STATION_FILES_SQL),
    (fetching.run_acquire_summary, fetch_sql.RUN_ACQUIRE_SUMMARY_SQL),
    (fetching.dead_links, fetch_sql.DEAD_LINKS_SQL),
    (fetching.listing_year_inventory, fetch_sql.LISTING_YEAR_INVENTORY_SQL),
    (fetching.listing_snapshot_changes, fetch_sql.LISTING_SNAPSHOT_CHANGES_SQL),
    (archive_analysis.latest_archive_versions, fetch_sql.LATEST_ARCHIVE_VERSIONS_SQL),
    (station_analysis.heatmap_surface, map_sql.HEATMAP_SURFACE_SQL),
    (station_statistics.neighbour_bias_check, map_sql.NEIGHBOUR_BIAS_CHECK_SQL),
    (station_statistics.fill_hourly_gaps, map_sql.FILL_HOURLY_GAPS_SQL),
    (station_statistics.weather_type_days, map_sql.WEATHER_TYPE_DAYS_SQL),
    (conditions.stream_current_conditions, map_sql.CURRENT_CONDITIONS_SQL),
    (fetching.plan_mirror_refresh, map_sql.PLAN_MIRROR_REFRESH_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    only_spark, only_sql = compare(job(spark, small_dir), small_dir, sql)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


@pytest.mark.parametrize(
    "job, sql",
    [
        (station_analysis.monthly_averages, station_sql.MONTHLY_AVERAGES_SQL),
        (station_analysis.location_observations, station_sql.LOCATION_OBSERVATIONS_SQL),
        (station_quality.quarantine_bad_lines, quality_sql.QUARANTINE_BAD_LINES_SQL),
    ],
    ids=["monthly_averages", "location_observations", "quarantine_bad_lines"],
)
def test_matches_reference_sql_on_larger_tables(spark, medium_dir, job, sql):
    only_spark, only_sql = compare(job(spark, medium_dir), medium_dir, sql)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
