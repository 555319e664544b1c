"""Jobs over the stored star: the dashboard figures, requests and integrity checks.

Each job takes a SparkSession and the folder holding the stored tables
(``stored_facilities``, ``stored_procedures``, ``stored_care_types``,
``stored_visits``, ``dashboard_requests``) and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carestar.operators import analytics, quality, requests
from carestar.operators.star import visit_summary, visits_view as _visits_view
from carestar.sources.tables import read_stored_star, read_table


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return visit_summary(read_stored_star(spark, folder))


def visits_view(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised visit view of the stored star."""
    return _visits_view(read_stored_star(spark, folder))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Total visits per month and care category."""
    return analytics.monthly_series(_summary(spark, folder))


def series_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per care category for every specialty."""
    return analytics.monthly_series(_summary(spark, folder), ["specialty"])


def monthly_series_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals per care category for every facility name."""
    return analytics.monthly_series(_summary(spark, folder), ["facility_name"])


def kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand, ambulatory and emergency totals."""
    return analytics.kpi_totals(_summary(spark, folder))


def kpi_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Ambulatory and emergency shares in percent."""
    return analytics.kpi_rates(_summary(spark, folder))


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    """KPI card labels."""
    return analytics.kpi_labels(_summary(spark, folder))


def kpis_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """KPI totals and shares for every facility name."""
    return analytics.with_rates(analytics.kpi_totals(_summary(spark, folder), ["facility_name"])).select(
        "facility_name", "total", "ambulatory", "emergency", "ambulatory_pct", "emergency_pct"
    )


def top_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten facility names with the most visits."""
    return analytics.top_facilities(_summary(spark, folder))


def top_facilities_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """The ten facility names with the most visits in every specialty."""
    return analytics.top_facilities_by(_summary(spark, folder), "specialty")


def top_facilities_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten facilities with names compared ignoring case and trailing spaces."""
    return analytics.top_facilities_ci(_summary(spark, folder))


def facility_options(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct facility names that have visits."""
    return analytics.options(_summary(spark, folder), "facility_name")


def specialty_options(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct specialties that have visits."""
    return analytics.options(_summary(spark, folder), "specialty")


def facility_options_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Facility choices compared ignoring case and trailing spaces."""
    return analytics.facility_options_ci(_summary(spark, folder))


def active_facilities_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct facilities per month and category."""
    return analytics.active_facilities_approx(_summary(spark, folder))


# Example filter choice used when the job runs without parameters.
EXAMPLE_FACILITIES = ["Hospital Regional do Planalto Central"]
EXAMPLE_SPECIALTIES: list[str] = []


def filter_visits(
    spark: SparkSession,
    folder: str,
    facilities: Sequence[str] | None = None,
    specialties: Sequence[str] | None = None,
) -> DataFrame:
    """Visits matching one filter choice (by default the example choice)."""
    if facilities is None and specialties is None:
        facilities, specialties = EXAMPLE_FACILITIES, EXAMPLE_SPECIALTIES
    return analytics.filter_visits(_visits_view(read_stored_star(spark, folder)), facilities, specialties)


def _requests(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    sels = requests.selections(read_table(spark, folder, "dashboard_requests"))
    return sels, requests.request_cube(_summary(spark, folder))


def request_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of every dashboard request."""
    return requests.request_series(*_requests(spark, folder))


def request_top_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten facilities of every dashboard request."""
    return requests.request_top_facilities(*_requests(spark, folder))


def request_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPI totals and rates of every dashboard request."""
    return requests.request_kpis(*_requests(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns of the stored star."""
    return quality.check_not_null(read_stored_star(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values in the stored star."""
    return quality.check_unique(read_stored_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose keys have no dimension row."""
    return quality.check_foreign_keys(read_stored_star(spark, folder))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Negative quantities and categories outside the allowed two."""
    return quality.check_domain(read_stored_star(spark, folder))


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Text longer than its declared width."""
    return quality.check_widths(read_stored_star(spark, folder))


def star_validation(spark: SparkSession, folder: str) -> DataFrame:
    """All checks as one gate: violations per rule."""
    return quality.star_validation(read_stored_star(spark, folder))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
VISITS_VIEW_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_visits)
SELECT f.visit_id, f.period, CAST(year(f.period) AS INT) AS year, CAST(month(f.period) AS INT) AS month,
       d.facility_code, d.facility_name, p.procedure_code, p.procedure_name, p.group_name AS specialty,
       f.complexity, c.care_type_name, c.category, f.quantity
FROM f
JOIN stored_facilities d ON d.facility_id = f.facility_id
JOIN stored_procedures p ON p.procedure_id = f.procedure_id
JOIN stored_care_types c ON c.care_type_id = f.care_type_id
"""

MONTHLY_SERIES_SQL = f"""
SELECT period, category, CAST(sum(quantity) AS BIGINT) AS total
FROM ({VISITS_VIEW_SQL}) v GROUP BY period, category
"""

KPI_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(quantity) FILTER (WHERE category = 'Ambulatorial'), 0) AS BIGINT) AS ambulatory,
       CAST(coalesce(sum(quantity) FILTER (WHERE category = 'Emergencia'), 0) AS BIGINT) AS emergency
FROM ({VISITS_VIEW_SQL}) v
"""

TOP_FACILITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, facility_name) AS INT) AS rank, facility_name, total
FROM (SELECT facility_name, CAST(sum(quantity) AS BIGINT) AS total FROM ({VISITS_VIEW_SQL}) v GROUP BY facility_name)
QUALIFY rank <= 10
"""

FACILITY_OPTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY facility_name NULLS FIRST) AS INT) AS position, facility_name
FROM (SELECT DISTINCT facility_name FROM ({VISITS_VIEW_SQL}) v)
"""

SPECIALTY_OPTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY specialty NULLS FIRST) AS INT) AS position, specialty
FROM (SELECT DISTINCT specialty FROM ({VISITS_VIEW_SQL}) v)
"""

SERIES_BY_SPECIALTY_SQL = f"""
SELECT specialty, period, category, CAST(sum(quantity) AS BIGINT) AS total
FROM ({VISITS_VIEW_SQL}) v GROUP BY specialty, period, category
"""

MONTHLY_SERIES_BY_FACILITY_SQL = f"""
SELECT facility_name, period, category, CAST(sum(quantity) AS BIGINT) AS total
FROM ({VISITS_VIEW_SQL}) v GROUP BY facility_name, period, category
"""

TOP_FACILITIES_BY_SPECIALTY_SQL = f"""
SELECT specialty, CAST(row_number() OVER (PARTITION BY specialty ORDER BY total DESC, facility_name) AS INT) AS rank,
       facility_name, total
FROM (SELECT specialty, facility_name, CAST(sum(quantity) AS BIGINT) AS total
      FROM ({VISITS_VIEW_SQL}) v GROUP BY specialty, facility_name)
QUALIFY rank <= 10
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_visits)
SELECT visit_id, 'facility_id' AS column_name, facility_id AS value FROM f
 WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM stored_facilities)
UNION ALL
SELECT visit_id, 'procedure_id', procedure_id FROM f
 WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM stored_procedures)
UNION ALL
SELECT visit_id, 'care_type_id', care_type_id FROM f
 WHERE care_type_id IS NOT NULL AND care_type_id NOT IN (SELECT care_type_id FROM stored_care_types)
"""

REQUEST_SERIES_SQL = f"""
WITH v AS ({VISITS_VIEW_SQL})
SELECT r.request_id, v.period, v.category, CAST(sum(v.quantity) AS BIGINT) AS total
FROM dashboard_requests r JOIN v
  ON (r.facility_names IS NULL OR len(r.facility_names) = 0 OR list_contains(r.facility_names, v.facility_name))
 AND (r.specialties IS NULL OR len(r.specialties) = 0 OR list_contains(r.specialties, v.specialty))
GROUP BY r.request_id, v.period, v.category
"""

_KPI_SUMS = """CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(quantity) FILTER (WHERE category = 'Ambulatorial'), 0) AS BIGINT) AS ambulatory,
       CAST(coalesce(sum(quantity) FILTER (WHERE category = 'Emergencia'), 0) AS BIGINT) AS emergency"""

_RATES = """CASE WHEN total = 0 THEN 0.0 ELSE ambulatory::DOUBLE / total::DOUBLE * 100 END AS ambulatory_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE emergency::DOUBLE / total::DOUBLE * 100 END AS emergency_pct"""

KPI_RATES_SQL = f"""
SELECT {_RATES} FROM ({KPI_TOTALS_SQL}) k
"""

KPI_LABELS_SQL = f"""
SELECT total, replace(format('{{:,}}', total), ',', '.') AS total_label,
       printf('%.1f', ambulatory_pct) || '%' AS ambulatory_label,
       printf('%.1f', emergency_pct) || '%' AS emergency_label
FROM (SELECT *, {_RATES} FROM ({KPI_TOTALS_SQL}) k)
"""

KPIS_BY_FACILITY_SQL = f"""
SELECT facility_name, total, ambulatory, emergency, {_RATES}
FROM (SELECT facility_name, {_KPI_SUMS} FROM ({VISITS_VIEW_SQL}) v GROUP BY facility_name)
"""

TOP_FACILITIES_CI_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, name_key) AS INT) AS rank, name_key, total, spellings
FROM (SELECT lower(rtrim(facility_name, ' ')) AS name_key, CAST(sum(quantity) AS BIGINT) AS total,
             count(DISTINCT facility_name) AS spellings
      FROM ({VISITS_VIEW_SQL}) v GROUP BY 1)
QUALIFY rank <= 10
"""

FACILITY_OPTIONS_CI_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name_key NULLS FIRST) AS INT) AS position, name_key, spellings
FROM (SELECT lower(rtrim(facility_name, ' ')) AS name_key, count(DISTINCT facility_name) AS spellings
      FROM ({VISITS_VIEW_SQL}) v GROUP BY 1)
"""

CHECK_DOMAIN_SQL = """
SELECT 'stored_visits' AS table_name, 'quantity_non_negative' AS rule, visit_id AS row_id, CAST(quantity AS VARCHAR) AS value
FROM (SELECT DISTINCT visit_id, quantity FROM stored_visits) WHERE quantity < 0
UNION ALL
SELECT 'stored_care_types', 'category_domain', care_type_id, category FROM stored_care_types
WHERE category IS NOT NULL AND category NOT IN ('Ambulatorial', 'Emergencia')
"""

CHECK_UNIQUE_SQL = """
SELECT 'stored_facilities' AS table_name, 'facility_id' AS key_column, CAST(facility_id AS VARCHAR) AS key_value, count(*) AS rows
  FROM stored_facilities WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1
UNION ALL SELECT 'stored_facilities', 'facility_code', facility_code, count(*)
  FROM stored_facilities WHERE facility_code IS NOT NULL GROUP BY facility_code HAVING count(*) > 1
UNION ALL SELECT 'stored_procedures', 'procedure_id', CAST(procedure_id AS VARCHAR), count(*)
  FROM stored_procedures WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1
UNION ALL SELECT 'stored_procedures', 'procedure_code', procedure_code, count(*)
  FROM stored_procedures WHERE procedure_code IS NOT NULL GROUP BY procedure_code HAVING count(*) > 1
UNION ALL SELECT 'stored_care_types', 'care_type_id', CAST(care_type_id AS VARCHAR), count(*)
  FROM stored_care_types WHERE care_type_id IS NOT NULL GROUP BY care_type_id HAVING count(*) > 1
UNION ALL SELECT 'stored_care_types', 'care_type_code', care_type_code, count(*)
  FROM stored_care_types WHERE care_type_code IS NOT NULL GROUP BY care_type_code HAVING count(*) > 1
UNION ALL SELECT 'stored_visits', 'visit_id', CAST(visit_id AS VARCHAR), count(*)
  FROM stored_visits WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1
"""

CHECK_WIDTHS_SQL = """
SELECT table_name, row_id, column_name, length FROM (
  SELECT 'stored_facilities' AS table_name, facility_id AS row_id, 'facility_code' AS column_name,
         CAST(length(rtrim(facility_code, ' ')) AS INT) AS length, 7 AS width FROM stored_facilities
  UNION ALL SELECT 'stored_facilities', facility_id, 'facility_name', length(rtrim(facility_name, ' ')), 200 FROM stored_facilities
  UNION ALL SELECT 'stored_procedures', procedure_id, 'procedure_code', length(rtrim(procedure_code, ' ')), 10 FROM stored_procedures
  UNION ALL SELECT 'stored_procedures', procedure_id, 'procedure_name', length(rtrim(procedure_name, ' ')), 250 FROM stored_procedures
  UNION ALL SELECT 'stored_procedures', procedure_id, 'group_code', length(rtrim(group_code, ' ')), 2 FROM stored_procedures
  UNION ALL SELECT 'stored_procedures', procedure_id, 'group_name', length(rtrim(group_name, ' ')), 150 FROM stored_procedures
  UNION ALL SELECT 'stored_procedures', procedure_id, 'subgroup_code', length(rtrim(subgroup_code, ' ')), 4 FROM stored_procedures
  UNION ALL SELECT 'stored_care_types', care_type_id, 'care_type_code', length(rtrim(care_type_code, ' ')), 2 FROM stored_care_types
  UNION ALL SELECT 'stored_care_types', care_type_id, 'care_type_name', length(rtrim(care_type_name, ' ')), 100 FROM stored_care_types
  UNION ALL SELECT 'stored_care_types', care_type_id, 'category', length(rtrim(category, ' ')), 20 FROM stored_care_types
  UNION ALL SELECT 'stored_visits', visit_id, 'complexity', length(rtrim(complexity, ' ')), 30
    FROM (SELECT DISTINCT visit_id, complexity FROM stored_visits)
  UNION ALL SELECT 'stored_visits', visit_id, 'org_form_code', length(rtrim(org_form_code, ' ')), 10
    FROM (SELECT DISTINCT visit_id, org_form_code FROM stored_visits)
) WHERE length > width
"""

_REQUEST_SELECTED = f"""
FROM dashboard_requests r JOIN ({VISITS_VIEW_SQL}) v
  ON (r.facility_names IS NULL OR len(r.facility_names) = 0 OR list_contains(r.facility_names, v.facility_name))
 AND (r.specialties IS NULL OR len(r.specialties) = 0 OR list_contains(r.specialties, v.specialty))
"""

REQUEST_KPIS_SQL = f"""
SELECT request_id, total, ambulatory, emergency, {_RATES}
FROM (SELECT r.request_id, coalesce(s.total, 0) AS total, coalesce(s.ambulatory, 0) AS ambulatory,
             coalesce(s.emergency, 0) AS emergency
      FROM dashboard_requests r LEFT JOIN (SELECT r.request_id, {_KPI_SUMS} {_REQUEST_SELECTED} GROUP BY r.request_id) s
      USING (request_id))
"""

REQUEST_TOP_FACILITIES_SQL = f"""
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY total DESC, facility_name) AS INT) AS rank,
       facility_name, total
FROM (SELECT r.request_id, v.facility_name, CAST(sum(v.quantity) AS BIGINT) AS total {_REQUEST_SELECTED} GROUP BY 1, 2)
QUALIFY rank <= 10
"""

FILTER_VISITS_SQL = f"""
SELECT * FROM ({VISITS_VIEW_SQL}) v WHERE facility_name IN ('Hospital Regional do Planalto Central')
"""

CHECK_NOT_NULL_SQL = """
SELECT table_name, column_name, nulls FROM (
  SELECT 'stored_facilities' AS table_name, unnest(['facility_id', 'facility_code', 'facility_name']) AS column_name,
         unnest([count(*) FILTER (WHERE facility_id IS NULL), count(*) FILTER (WHERE facility_code IS NULL),
                 count(*) FILTER (WHERE facility_name IS NULL)]) AS nulls FROM stored_facilities
  UNION ALL
  SELECT 'stored_procedures', unnest(['procedure_id', 'procedure_code', 'procedure_name', 'group_code', 'group_name',
                                      'subgroup_code']),
         unnest([count(*) FILTER (WHERE procedure_id IS NULL), count(*) FILTER (WHERE procedure_code IS NULL),
                 count(*) FILTER (WHERE procedure_name IS NULL), count(*) FILTER (WHERE group_code IS NULL),
                 count(*) FILTER (WHERE group_name IS NULL), count(*) FILTER (WHERE subgroup_code IS NULL)])
  FROM stored_procedures
  UNION ALL
  SELECT 'stored_care_types', unnest(['care_type_id', 'care_type_code', 'care_type_name', 'category']),
         unnest([count(*) FILTER (WHERE care_type_id IS NULL), count(*) FILTER (WHERE care_type_code IS NULL),
                 count(*) FILTER (WHERE care_type_name IS NULL), count(*) FILTER (WHERE category IS NULL)])
  FROM stored_care_types
  UNION ALL
  SELECT 'stored_visits', unnest(['visit_id', 'period', 'facility_id', 'procedure_id', 'care_type_id', 'complexity',
                                  'org_form_code', 'quantity']),
         unnest([count(*) FILTER (WHERE visit_id IS NULL), count(*) FILTER (WHERE period IS NULL),
                 count(*) FILTER (WHERE facility_id IS NULL), count(*) FILTER (WHERE procedure_id IS NULL),
                 count(*) FILTER (WHERE care_type_id IS NULL), count(*) FILTER (WHERE complexity IS NULL),
                 count(*) FILTER (WHERE org_form_code IS NULL), count(*) FILTER (WHERE quantity IS NULL)])
  FROM stored_visits
) WHERE nulls > 0
"""

STAR_VALIDATION_SQL = f"""
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 'not_null' AS rule, (SELECT count(*) FROM ({CHECK_NOT_NULL_SQL})) AS violations
  UNION ALL SELECT 'unique', (SELECT count(*) FROM ({CHECK_UNIQUE_SQL}))
  UNION ALL SELECT 'foreign_key', (SELECT count(*) FROM ({CHECK_FOREIGN_KEYS_SQL}))
  UNION ALL SELECT 'domain', (SELECT count(*) FROM ({CHECK_DOMAIN_SQL}))
  UNION ALL SELECT 'width', (SELECT count(*) FROM ({CHECK_WIDTHS_SQL})))
"""

# The live refresh ends with the batch figures over the whole fact table.
LIVE_REFRESH_SQL = MONTHLY_SERIES_SQL
LIVE_TOP_FACILITIES_SQL = TOP_FACILITIES_SQL
LIVE_KPIS_SQL = f"""
SELECT total, ambulatory, emergency, {_RATES} FROM ({KPI_TOTALS_SQL}) k
"""

DASHBOARD_SNAPSHOT_SQL = f"""
WITH k AS ({REQUEST_KPIS_SQL}),
t AS (SELECT request_id, facility_name AS top_facility FROM ({REQUEST_TOP_FACILITIES_SQL}) x WHERE rank = 1),
s AS (SELECT request_id, count(*) AS series_rows FROM ({REQUEST_SERIES_SQL}) y GROUP BY request_id)
SELECT k.request_id, k.total, k.ambulatory, k.emergency, k.ambulatory_pct, k.emergency_pct,
       replace(format('{{:,}}', k.total), ',', '.') AS total_label,
       printf('%.1f', k.ambulatory_pct) || '%' AS ambulatory_label,
       printf('%.1f', k.emergency_pct) || '%' AS emergency_label,
       t.top_facility, CAST(coalesce(s.series_rows, 0) AS BIGINT) AS series_rows,
       strftime(timezone('UTC', r.requested_at), '%d/%m/%Y %H:%M:%S') AS as_of
FROM k JOIN dashboard_requests r USING (request_id) LEFT JOIN t USING (request_id) LEFT JOIN s USING (request_id)
"""

# Facts that stay in the stored star once faulty and repeated rows are out.
STAR_REPAIR_SQL = """
WITH f AS (
  SELECT facility_code AS code, min(facility_id) AS id FROM stored_facilities
  WHERE facility_name IS NOT NULL AND length(rtrim(facility_code, ' ')) <= 7 AND length(rtrim(facility_name, ' ')) <= 200 GROUP BY 1),
p AS (
  SELECT procedure_code AS code, min(procedure_id) AS id FROM stored_procedures
  WHERE length(rtrim(procedure_code, ' ')) <= 10 AND length(rtrim(procedure_name, ' ')) <= 250 AND length(rtrim(group_code, ' ')) <= 2
    AND length(rtrim(group_name, ' ')) <= 150 AND length(rtrim(subgroup_code, ' ')) <= 4 GROUP BY 1),
c AS (
  SELECT care_type_code AS code, min(care_type_id) AS id FROM stored_care_types
  WHERE length(rtrim(care_type_code, ' ')) <= 2 AND length(rtrim(care_type_name, ' ')) <= 100
    AND category IN ('Ambulatorial', 'Emergencia') GROUP BY 1)
SELECT v.visit_id, v.period, f.id AS facility_id, p.id AS procedure_id, c.id AS care_type_id,
       v.complexity, v.org_form_code, v.quantity
FROM (SELECT DISTINCT * FROM stored_visits) v
JOIN stored_facilities sf USING (facility_id) JOIN f ON f.code = sf.facility_code
JOIN stored_procedures sp USING (procedure_id) JOIN p ON p.code = sp.procedure_code
JOIN stored_care_types sc USING (care_type_id) JOIN c ON c.code = sc.care_type_code
WHERE v.visit_id IS NOT NULL AND v.period IS NOT NULL AND v.quantity >= 0
  AND length(rtrim(v.complexity, ' ')) <= 30 AND length(rtrim(v.org_form_code, ' ')) <= 10
"""

# Rows that a repair sets aside, each with the first rule it breaks.
SET_ASIDE_ROWS_SQL = """
WITH f AS (
  SELECT *, CASE WHEN facility_code IS NULL OR facility_name IS NULL THEN 'not_null'
    WHEN length(rtrim(facility_code, ' ')) > 7 OR length(rtrim(facility_name, ' ')) > 200 THEN 'width' END AS fault
  FROM stored_facilities),
p AS (
  SELECT *, CASE WHEN procedure_code IS NULL OR procedure_name IS NULL OR group_code IS NULL OR group_name IS NULL
      OR subgroup_code IS NULL THEN 'not_null'
    WHEN length(rtrim(procedure_code, ' ')) > 10 OR length(rtrim(procedure_name, ' ')) > 250 OR length(rtrim(group_code, ' ')) > 2
      OR length(rtrim(group_name, ' ')) > 150 OR length(rtrim(subgroup_code, ' ')) > 4 THEN 'width' END AS fault
  FROM stored_procedures),
c AS (
  SELECT *, CASE WHEN care_type_code IS NULL OR care_type_name IS NULL OR category IS NULL THEN 'not_null'
    WHEN category NOT IN ('Ambulatorial', 'Emergencia') THEN 'domain'
    WHEN length(rtrim(care_type_code, ' ')) > 2 OR length(rtrim(care_type_name, ' ')) > 100 THEN 'width' END AS fault
  FROM stored_care_types),
members AS (
  SELECT 'stored_facilities' AS table_name, facility_id AS row_id, facility_code AS code, fault FROM f
  UNION ALL SELECT 'stored_procedures', procedure_id, procedure_code, fault FROM p
  UNION ALL SELECT 'stored_care_types', care_type_id, care_type_code, fault FROM c),
kept AS (SELECT table_name, code, min(row_id) AS kept_id FROM members WHERE fault IS NULL GROUP BY ALL),
homes AS (SELECT m.table_name, m.row_id FROM members m JOIN kept USING (table_name, code)),
visits AS (
  SELECT visit_id, CASE
    WHEN period IS NULL OR facility_id IS NULL OR procedure_id IS NULL OR care_type_id IS NULL OR complexity IS NULL
      OR org_form_code IS NULL OR quantity IS NULL THEN 'not_null'
    WHEN facility_id NOT IN (SELECT row_id FROM homes WHERE table_name = 'stored_facilities')
      OR procedure_id NOT IN (SELECT row_id FROM homes WHERE table_name = 'stored_procedures')
      OR care_type_id NOT IN (SELECT row_id FROM homes WHERE table_name = 'stored_care_types') THEN 'foreign_key'
    WHEN quantity < 0 THEN 'domain'
    WHEN length(rtrim(complexity, ' ')) > 30 OR length(rtrim(org_form_code, ' ')) > 10 THEN 'width' END AS fault
  FROM (SELECT DISTINCT * FROM stored_visits))
SELECT table_name, row_id, coalesce(fault, 'unique') AS reason
FROM members LEFT JOIN kept USING (table_name, code) WHERE fault IS NOT NULL OR row_id <> kept_id
UNION ALL SELECT 'stored_visits', visit_id, fault FROM visits WHERE fault IS NOT NULL
"""
