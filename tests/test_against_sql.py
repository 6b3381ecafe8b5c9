"""Compare each report with its DuckDB reference query, where one exists."""

import importlib
import importlib.util

import pytest

from kerbflow.reports import available_reports
from tests.awkward_tables import LANDMARKS
from tests.builders import write_tables
from tests.comparison import assert_matches_sql, run_checks_concurrently
from tests.sessions import LARGE_SCALE_CONF, create_session

REPORTS = available_reports()


def find_reference_sql(report_fn) -> str | None:
    module_name = f"{report_fn.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), report_fn.__name__.upper(), None
        )
    return None


REFERENCE_QUERIES = {
    name: sql
    for name, report_fn in REPORTS.items()
    if (sql := find_reference_sql(report_fn))
}
# Together, these reports cover every operator with special handling for hot keys or large lookup tables.
ADAPTIVE_REPORTS = [
    "frequent_routes",
    "geofence_exclusive_totals",
    "geofence_overlaps",
    "geofence_stream",
    "idling_episodes",
    "ingest_first_readings",
    "landmark_travel_times",
    "lane_importance",
    "lane_map_matching",
    "lane_traffic",
    "late_messages",
    "position_jumps",
    "repeated_readings",
    "speed_emission_curve",
    "timestep_mismatches",
    "track_repair",
    "vehicle_positions_stream",
    "vehicle_trips",
    "watermark_delay_sweep",
    "zone_analytics",
    "zone_crossings_stream",
    "zone_emission_shares",
    "zone_noise_levels",
    "zone_transitions",
    "zone_visits",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), landmarks=LANDMARKS)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_report(session, name, tables="awkward", settings=None):
        result_df = REPORTS[name](
            create_session(session, settings or {}), data_dirs[tables]
        )
        assert_matches_sql(result_df, REFERENCE_QUERIES[name], data_dirs[tables])

    yield from run_checks_concurrently(request, spark, check_report)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_report_matches_reference_sql(comparisons, request, name, tables):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize("settings", [LARGE_SCALE_CONF], ids=["as_at_scale"])
@pytest.mark.parametrize("name", ADAPTIVE_REPORTS)
def test_report_matches_reference_sql_with_large_scale_conf(
    comparisons, request, name, settings
):
    comparisons[request.node.nodeid].result()
