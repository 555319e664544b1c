"""Stored-star and extract jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from carestar.plans import extract_jobs, load_jobs, star_jobs

from .conftest import duck
from .helpers import assert_same

CASES = [
    (star_jobs.visits_view, star_jobs.VISITS_VIEW_SQL),
    (star_jobs.monthly_series, star_jobs.MONTHLY_SERIES_SQL),
    (star_jobs.kpi_totals, star_jobs.KPI_TOTALS_SQL),
    (star_jobs.top_facilities, star_jobs.TOP_FACILITIES_SQL),
    (star_jobs.facility_options, star_jobs.FACILITY_OPTIONS_SQL),
    (star_jobs.specialty_options, star_jobs.SPECIALTY_OPTIONS_SQL),
    (star_jobs.series_by_specialty, star_jobs.SERIES_BY_SPECIALTY_SQL),
    (star_jobs.monthly_series_by_facility, star_jobs.MONTHLY_SERIES_BY_FACILITY_SQL),
    (star_jobs.top_facilities_by_specialty, star_jobs.TOP_FACILITIES_BY_SPECIALTY_SQL),
    (star_jobs.check_foreign_keys, star_jobs.CHECK_FOREIGN_KEYS_SQL),
    (star_jobs.request_series, star_jobs.REQUEST_SERIES_SQL),
    (star_jobs.kpi_rates, star_jobs.KPI_RATES_SQL),
    (star_jobs.kpi_labels, star_jobs.KPI_LABELS_SQL),
    (star_jobs.kpis_by_facility, star_jobs.KPIS_BY_FACILITY_SQL),
    (star_jobs.top_facilities_ci, star_jobs.TOP_FACILITIES_CI_SQL),
    (star_jobs.facility_options_ci, star_jobs.FACILITY_OPTIONS_CI_SQL),
    (star_jobs.check_domain, star_jobs.CHECK_DOMAIN_SQL),
    (star_jobs.check_unique, star_jobs.CHECK_UNIQUE_SQL),
    (star_jobs.check_widths, star_jobs.CHECK_WIDTHS_SQL),
    (star_jobs.request_kpis, star_jobs.REQUEST_KPIS_SQL),
    (star_jobs.request_top_facilities, star_jobs.REQUEST_TOP_FACILITIES_SQL),
    (star_jobs.filter_visits, star_jobs.FILTER_VISITS_SQL),
    (extract_jobs.extract_monthly_series, extract_jobs.EXTRACT_MONTHLY_SERIES_SQL),
    (extract_jobs.quarantine_rows, extract_jobs.QUARANTINE_ROWS_SQL),
    (extract_jobs.quarantine_summary, extract_jobs.QUARANTINE_SUMMARY_SQL),
    (extract_jobs.dropped_rows, extract_jobs.DROPPED_ROWS_SQL),
    (extract_jobs.first_seen_facilities, extract_jobs.FIRST_SEEN_FACILITIES_SQL),
    (extract_jobs.extract_scan, extract_jobs.EXTRACT_SCAN_SQL),
    (extract_jobs.parse_period, extract_jobs.PARSE_PERIOD_SQL),
    (extract_jobs.parse_quantity, extract_jobs.PARSE_QUANTITY_SQL),
    (extract_jobs.split_facility, extract_jobs.SPLIT_FACILITY_SQL),
    (extract_jobs.trim_text, extract_jobs.TRIM_TEXT_SQL),
    (extract_jobs.clean_records, extract_jobs.CLEAN_RECORDS_SQL),
    (extract_jobs.duplicate_lines, extract_jobs.DUPLICATE_LINES_SQL),
    (extract_jobs.load_reconciliation, extract_jobs.LOAD_RECONCILIATION_SQL),
    (extract_jobs.late_rows, extract_jobs.LATE_ROWS_SQL),
    (extract_jobs.restatements, extract_jobs.RESTATEMENTS_SQL),
    (extract_jobs.series_as_of, extract_jobs.SERIES_AS_OF_SQL),
    (extract_jobs.facility_renames, extract_jobs.FACILITY_RENAMES_SQL),
    (extract_jobs.procedure_renames, extract_jobs.PROCEDURE_RENAMES_SQL),
    (extract_jobs.first_seen_procedures, extract_jobs.FIRST_SEEN_PROCEDURES_SQL),
    (extract_jobs.shared_facility_names, extract_jobs.SHARED_FACILITY_NAMES_SQL),
    (extract_jobs.ledger_check, extract_jobs.LEDGER_CHECK_SQL),
    (extract_jobs.pending_files, extract_jobs.PENDING_FILES_SQL),
    (extract_jobs.redelivered_files, extract_jobs.REDELIVERED_FILES_SQL),
    (extract_jobs.key_resolution, extract_jobs.KEY_RESOLUTION_SQL),
    (extract_jobs.care_type_upsert, extract_jobs.CARE_TYPE_UPSERT_SQL),
    (extract_jobs.new_facility_members, extract_jobs.NEW_FACILITY_MEMBERS_SQL),
    (extract_jobs.new_procedure_members, extract_jobs.NEW_PROCEDURE_MEMBERS_SQL),
    (extract_jobs.facility_upsert, extract_jobs.FACILITY_UPSERT_SQL),
    (extract_jobs.fact_build, extract_jobs.FACT_BUILD_SQL),
    (star_jobs.check_not_null, star_jobs.CHECK_NOT_NULL_SQL),
    (star_jobs.star_validation, star_jobs.STAR_VALIDATION_SQL),
    (extract_jobs.source_profile, extract_jobs.SOURCE_PROFILE_SQL),
    (extract_jobs.procedure_upsert, extract_jobs.PROCEDURE_UPSERT_SQL),
    (extract_jobs.reporting_gaps, extract_jobs.REPORTING_GAPS_SQL),
    (extract_jobs.file_history, extract_jobs.FILE_HISTORY_SQL),
    (extract_jobs.store_drift, extract_jobs.STORE_DRIFT_SQL),
]

WRITING = [
    (load_jobs.load_star, extract_jobs.LOAD_STAR_SQL),
    (load_jobs.dashboard_summary, extract_jobs.DASHBOARD_SUMMARY_SQL),
    (load_jobs.listed_file_load, extract_jobs.LISTED_FILE_LOAD_SQL),
    (load_jobs.incremental_load, extract_jobs.INCREMENTAL_LOAD_SQL),
    (load_jobs.load_stream, extract_jobs.LOAD_STREAM_SQL),
    (load_jobs.live_refresh, star_jobs.LIVE_REFRESH_SQL),
    (load_jobs.live_top_facilities, star_jobs.LIVE_TOP_FACILITIES_SQL),
    (load_jobs.live_kpis, star_jobs.LIVE_KPIS_SQL),
    (load_jobs.dashboard_snapshot, star_jobs.DASHBOARD_SNAPSHOT_SQL),
    (load_jobs.star_reset, extract_jobs.STAR_RESET_SQL),
    (load_jobs.star_repair, star_jobs.STAR_REPAIR_SQL),
    (load_jobs.set_aside_rows, star_jobs.SET_ASIDE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", WRITING, ids=[c[0].__name__ for c in WRITING])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_writing_jobs_match_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder).execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder).execute(sql).df())


def test_kpis_add_up(spark, sf01):
    totals = star_jobs.kpi_totals(spark, sf01).first()
    series_total = sum(r.total for r in star_jobs.monthly_series(spark, sf01).collect())
    assert totals.total == series_total
    rates = star_jobs.kpi_rates(spark, sf01).first()
    assert rates.ambulatory_pct == totals.ambulatory / totals.total * 100
    labels = star_jobs.kpi_labels(spark, sf01).first()
    assert labels.total_label == f"{totals.total:,}".replace(",", ".")
    assert labels.ambulatory_label == f"{totals.ambulatory / totals.total * 100:.1f}%"


def test_request_kpis_and_top_match_brute_force(spark, sf01):
    con = duck(sf01)
    view = f"({star_jobs.VISITS_VIEW_SQL})"
    selected = f"""
      FROM dashboard_requests r JOIN {view} v
        ON (r.facility_names IS NULL OR len(r.facility_names) = 0 OR list_contains(r.facility_names, v.facility_name))
       AND (r.specialties IS NULL OR len(r.specialties) = 0 OR list_contains(r.specialties, v.specialty))"""
    kpis = con.execute(f"""
      SELECT r.request_id, CAST(coalesce(s.total, 0) AS BIGINT) AS total,
             CAST(coalesce(s.amb, 0) AS BIGINT) AS ambulatory, CAST(coalesce(s.emer, 0) AS BIGINT) AS emergency,
             CASE WHEN coalesce(s.total, 0) = 0 THEN 0.0 ELSE s.amb / s.total * 100 END AS ambulatory_pct,
             CASE WHEN coalesce(s.total, 0) = 0 THEN 0.0 ELSE s.emer / s.total * 100 END AS emergency_pct
      FROM dashboard_requests r LEFT JOIN (
        SELECT r.request_id, sum(v.quantity)::DOUBLE AS total,
               coalesce(sum(v.quantity) FILTER (WHERE category = 'Ambulatorial'), 0)::DOUBLE AS amb,
               coalesce(sum(v.quantity) FILTER (WHERE category = 'Emergencia'), 0)::DOUBLE AS emer
        {selected} GROUP BY r.request_id) s USING (request_id)""").df()
    assert_same(star_jobs.request_kpis(spark, sf01), kpis)
    top = con.execute(f"""
      SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY total DESC, facility_name) AS INT) AS rank,
             facility_name, total
      FROM (SELECT r.request_id, v.facility_name, CAST(sum(v.quantity) AS BIGINT) AS total {selected}
            GROUP BY 1, 2) QUALIFY rank <= 10""").df()
    assert_same(star_jobs.request_top_facilities(spark, sf01), top)


def test_case_insensitive_ranking_ignores_case(spark, sf01):
    top = star_jobs.top_facilities_ci(spark, sf01).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(r.name_key == r.name_key.lower().rstrip(" ") for r in top)
    options = star_jobs.facility_options_ci(spark, sf01).collect()
    assert len({r.name_key for r in options}) == len(options)
    assert len(options) <= star_jobs.facility_options(spark, sf01).count()


def test_approximate_distinct_within_five_percent(spark, sf01):
    approx = {(r.period, r.category): r.facilities for r in star_jobs.active_facilities_approx(spark, sf01).collect()}
    exact = duck(sf01).execute(
        f"SELECT period, category, count(DISTINCT facility_code) AS n FROM ({star_jobs.VISITS_VIEW_SQL}) v GROUP BY 1, 2"
    ).fetchall()
    assert len(exact) == len(approx)
    for period, category, n in exact:
        key = (period if not hasattr(period, "date") else period.date(), category)
        assert abs(approx[key] - n) <= 0.05 * n


def test_filter_visits_binds_values(spark, sf01):
    view = star_jobs.visits_view(spark, sf01)
    # An injection-like value is made up for the test: it must match nothing.
    assert star_jobs.filter_visits(spark, sf01, ["x' OR 1=1"], []).count() == 0
    assert star_jobs.filter_visits(spark, sf01, [], None).count() == view.count()
    assert star_jobs.filter_visits(spark, sf01, [None], None).count() == 0


def test_case_insensitive_filter_and_options(spark, sf01):
    from carestar.operators import analytics
    from carestar.operators.star import visit_summary
    from carestar.sources.tables import read_stored_star

    view = star_jobs.visits_view(spark, sf01)
    exact = analytics.filter_visits(view, ["Hospital Regional do Planalto Central"], None)
    folded = analytics.filter_visits(view, ["HOSPITAL REGIONAL DO PLANALTO CENTRAL   "], None, case_insensitive=True)
    assert folded.count() >= exact.count() > 0
    keys = {r.facility_name.lower().rstrip(" ") for r in folded.select("facility_name").distinct().collect()}
    assert keys == {"hospital regional do planalto central"}
    specialties = analytics.options(visit_summary(read_stored_star(spark, sf01)), "specialty", case_insensitive=True)
    assert [r.position for r in specialties.collect()] == list(range(1, specialties.count() + 1))
