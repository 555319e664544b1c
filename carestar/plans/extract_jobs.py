"""Jobs over the landed extract: scan, cleaning, quarantine, dimensions, facts and audits.

Each job takes a SparkSession and the folder holding ``extract_lines`` (and,
where needed, ``loaded_files`` and the stored dimensions) and returns a
DataFrame. Lines are classified exactly as a fresh load classifies them, so every
audit agrees with what :func:`carestar.plans.load.load_star` would write.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.parsing import care_category
from carestar.operators import audits, quality
from carestar.operators.cleaning import trim_text as _trim_text, with_clean_values
from carestar.operators.dimensions import (
    FACILITY_ATTRIBUTES,
    PROCEDURE_ATTRIBUTES,
    additions,
    append_members,
    first_seen,
    first_seen_facilities as build_first_seen_facilities,
    first_seen_procedures as build_first_seen_procedures,
    missing_care_types,
    new_members,
)
from carestar.operators.facts import key_resolution as _key_resolution
from carestar.operators.star import visit_summary
from carestar.plans import load
from carestar.plans.star_jobs import VISITS_VIEW_SQL
from carestar.schemas import RAW_COLUMNS
from carestar.session import new_work_dir
from carestar.sources import extract as src
from carestar.sources.csv import landed_csv_lines
from carestar.sources.tables import read_stored_star, read_table


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_lines")


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded lines of a fresh load, with their seed category."""
    lines = load.classified_arrival_lines(_extract(spark, folder))
    return lines.filter(F.col("status") == "loaded").withColumn(
        "category", care_category(F.col("care_type_code"))
    )


def extract_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines once per distinct file, raw strings, with arrival rank."""
    return src.scan(_extract(spark, folder))


def parse_period(spark: SparkSession, folder: str) -> DataFrame:
    """Month text parsed to its first day, with status."""
    lines = src.data_lines(_extract(spark, folder), with_clean_values)
    return lines.select(
        "file_name", "line_no", F.col("raw.year_month").alias("year_month"), "period", F.col("period_status").alias("status")
    )


def parse_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity text parsed to an integer, with status."""
    lines = src.data_lines(_extract(spark, folder), with_clean_values)
    return lines.select(
        "file_name", "line_no", F.col("raw.quantity_raw").alias("quantity_raw"), "quantity",
        F.col("quantity_status").alias("status"),
    )


def split_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Facility field split into code and untrimmed name."""
    lines = src.data_lines(_extract(spark, folder), with_clean_values)
    return lines.select("file_name", "line_no", "facility_code", "facility_name", "parsed")


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """The five trimmed text columns next to the untouched code columns."""
    return src.data_lines(_extract(spark, folder), _trim_text).select(
        "file_name", "line_no", "complexity", "group_name", "procedure_name", "care_type_code",
        "org_form_code", "group_code", "subgroup_code", "procedure_code",
    )


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines whose facility field splits."""
    extract = _extract(spark, folder)
    ranks = F.broadcast(src.file_ranks(extract).select("file_name", "file_rank"))
    cleaned = src.data_lines(extract, with_clean_values).filter(F.col("parsed"))
    return cleaned.join(ranks, "file_name").select(
        F.col("file_rank").cast("int"), "file_name", "line_no", "period", "facility_code", "facility_name",
        "complexity", "group_code", "group_name", "subgroup_code", "procedure_code", "procedure_name",
        "quantity", "care_type_code", "org_form_code",
    )


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the lines a fresh load must not take, with all raw columns; returns their first failing reasons."""
    path = new_work_dir(spark, "quarantine")
    load.quarantine_rows(load.classified_arrival_lines(_extract(spark, folder))).write.parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "reason")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines and their quantity per file and reason, for review before a reload."""
    return audits.quarantine_summary(load.classified_arrival_lines(_extract(spark, folder)))


def dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines a fresh load drops silently for lack of a facility code."""
    return audits.dropped_rows(load.classified_arrival_lines(_extract(spark, folder)))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: read, dropped, quarantined, loaded and cumulative loaded lines."""
    extract = _extract(spark, folder)
    return audits.reconciliation(load.classified_arrival_lines(extract), src.landed_files(extract))


def extract_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly total per care category of a fresh load of the whole extract.

    Every loaded line resolves to its dimension members by construction, so
    the series is summed straight from the loaded lines.
    """
    return (
        _loaded(spark, folder)
        .groupBy("period", "category")
        .agg(F.sum("quantity").cast("long").alias("total"))
    )


def first_seen_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Facility dimension of a fresh load, with each member's first line."""
    loaded = load.classified_arrival_lines(_extract(spark, folder)).filter(F.col("status") == "loaded")
    return build_first_seen_facilities(loaded).select("facility_id", "facility_code", "facility_name", "first_file", "first_line")


def first_seen_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure dimension of a fresh load."""
    loaded = load.classified_arrival_lines(_extract(spark, folder)).filter(F.col("status") == "loaded")
    return build_first_seen_procedures(loaded).select(
        "procedure_id", "procedure_code", "procedure_name", "group_code", "group_name", "subgroup_code"
    )


def load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and overlong names and groups among the members of a fresh load."""
    loaded = load.classified_arrival_lines(_extract(spark, folder)).filter(F.col("status") == "loaded")
    return quality.attribute_gaps(build_first_seen_facilities(loaded), build_first_seen_procedures(loaded))


def fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of a fresh load with surrogate keys."""
    frames = load.fresh_load_frames(_extract(spark, folder))
    return frames.facts.select(
        "visit_id", "period", "facility_id", "procedure_id", F.col("care_type_id").cast("int"),
        "complexity", "org_form_code", "quantity",
    )


def _loaded_beside(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Lines a load takes when only the stored dimension ``table`` exists, and that dimension."""
    stored = read_table(spark, folder, table)
    known = {"stored_facilities": "facility_dim", "stored_procedures": "procedure_dim"}[table]
    lines = load.classified_arrival_lines(_extract(spark, folder), **{known: stored})
    return lines.filter(F.col("status") == "loaded"), stored


def new_facility_members(spark: SparkSession, folder: str) -> DataFrame:
    """Facility codes of the extract that the stored dimension lacks."""
    loaded, stored = _loaded_beside(spark, folder, "stored_facilities")
    return new_members(loaded, stored, "facility_code", FACILITY_ATTRIBUTES).select(
        "facility_code", "facility_name", "first_file", "first_line", "lines"
    )


def new_procedure_members(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure codes of the extract that the stored dimension lacks."""
    loaded, stored = _loaded_beside(spark, folder, "stored_procedures")
    return new_members(loaded, stored, "procedure_code", PROCEDURE_ATTRIBUTES).select(
        "procedure_code", *PROCEDURE_ATTRIBUTES, "lines"
    )


def _own_copy(spark: SparkSession, folder: str, table: str) -> str:
    """A copy of a stored dimension that a job may append to; the data folder stays as it is."""
    path = new_work_dir(spark, table)
    read_table(spark, folder, table).write.parquet(path)
    return path


def facility_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Appends new codes with fresh ids to a copy of the stored facilities; returns all of it."""
    loaded, _ = _loaded_beside(spark, folder, "stored_facilities")
    return append_members(
        spark,
        _own_copy(spark, folder, "stored_facilities"),
        lambda stored: additions(stored, loaded, "facility_code", FACILITY_ATTRIBUTES, "facility_id"),
    )


def procedure_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Appends new codes with fresh ids to a copy of the stored procedures; returns all of it."""
    loaded, _ = _loaded_beside(spark, folder, "stored_procedures")
    return append_members(
        spark,
        _own_copy(spark, folder, "stored_procedures"),
        lambda stored: additions(stored, loaded, "procedure_code", PROCEDURE_ATTRIBUTES, "procedure_id"),
    )


def care_type_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Appends the missing seed codes to a copy of the stored care types; returns all of it."""
    return append_members(spark, _own_copy(spark, folder, "stored_care_types"), missing_care_types)


def key_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ids of each cleaned line's codes, with misses listed."""
    cleaned = src.data_lines(_extract(spark, folder), with_clean_values).filter(F.col("parsed"))
    return _key_resolution(
        cleaned,
        read_table(spark, folder, "stored_facilities"),
        read_table(spark, folder, "stored_procedures"),
        read_table(spark, folder, "stored_care_types"),
    )


def facility_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Facility names on loaded lines that differ from the first-seen name."""
    return audits.renames(_loaded(spark, folder), "facility_code", "facility_name")


def procedure_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure names on loaded lines that differ from the first-seen name."""
    return audits.renames(_loaded(spark, folder), "procedure_code", "procedure_name")


def shared_facility_names(spark: SparkSession, folder: str) -> DataFrame:
    """Facility names held by two or more codes in a fresh load's dimension."""
    members = first_seen(_loaded(spark, folder), "facility_code", FACILITY_ATTRIBUTES)
    return audits.shared_names(members)


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical lines inside one file."""
    return audits.duplicate_lines(src.data_lines(_extract(spark, folder)))


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file profile before loading."""
    extract = _extract(spark, folder)
    return audits.source_profile(src.landed_files(extract), src.data_lines(extract, with_clean_values))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded lines of files that arrived after their month was first reported."""
    return audits.late_rows(_loaded(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a facility that reported before and after sent no loaded line."""
    return audits.reporting_gaps(_loaded(spark, folder))


def restatements(spark: SparkSession, folder: str) -> DataFrame:
    """First-reported versus final totals per month and category."""
    return audits.restatements(_loaded(spark, folder))


# Example arrival cutoff used when the job runs without parameters.
EXAMPLE_CUTOFF = datetime(2022, 7, 1, tzinfo=timezone.utc)


def series_as_of(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    """Monthly totals per category as known at an arrival cutoff."""
    return audits.series_as_of(_loaded(spark, folder), cutoff or EXAMPLE_CUTOFF)


def _line_counts(extract: DataFrame) -> DataFrame:
    return src.data_lines(extract).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def ledger_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger files committed twice or no longer landed."""
    return audits.ledger_check(read_table(spark, folder, "loaded_files"), _extract(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files the ledger has no commit for, ranked by arrival."""
    extract = _extract(spark, folder)
    return audits.pending_files(src.landed_files(extract), _line_counts(extract), read_table(spark, folder, "loaded_files"))


def _loaded_from_committed(extract: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines a fresh load would take from the files of the ledger alone."""
    committed = extract.join(ledger.select("file_name").distinct(), "file_name", "left_semi")
    return load.classified_arrival_lines(committed).filter(F.col("status") == "loaded")


def file_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with the run that committed it and the lines and quantity it added."""
    extract, ledger = _extract(spark, folder), read_table(spark, folder, "loaded_files")
    return audits.file_history(src.landed_files(extract), _loaded_from_committed(extract, ledger), ledger)


def store_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Months and facilities where the stored star disagrees with the files it was loaded from."""
    loaded = _loaded_from_committed(_extract(spark, folder), read_table(spark, folder, "loaded_files"))
    return audits.store_drift(loaded, visit_summary(read_stored_star(spark, folder)))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the landed CSV files in the raw columns, malformed lines flagged."""
    return landed_csv_lines(read_table(spark, folder, "csv_files")).select(
        "file_name", "line_no", "received_at", "malformed", *RAW_COLUMNS
    )


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files landed more than once and whether the ledger holds them."""
    extract = _extract(spark, folder)
    return audits.redelivered_files(
        src.landed_files(extract), _line_counts(extract), read_table(spark, folder, "loaded_files")
    )


# Reference SQL (DuckDB) over extract_lines, used by the tests.
_WS = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)"
_WS_CLASS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}]"

CLASSIFIED_LINES_SQL = f"""
WITH lines AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS copy_no
    FROM extract_lines WHERE line_no > 1) WHERE copy_no = 1
), cleaned AS (
  SELECT file_name, line_no, received_at, year_month, facility_raw, quantity_raw,
    CASE WHEN regexp_full_match(year_month, '[0-9]{{4}}(0[1-9]|1[0-2])')
         THEN make_date(CAST(substr(year_month, 1, 4) AS INT), CAST(substr(year_month, 5, 2) AS INT), 1) END AS period,
    CASE WHEN regexp_full_match(trim(quantity_raw, {_WS}), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(quantity_raw, {_WS}) AS INTEGER) END AS quantity,
    NULLIF(regexp_extract(facility_raw, '(?s)^([0-9]{{7}}){_WS_CLASS}+(.*)$', 1), '') AS facility_code,
    CASE WHEN regexp_extract(facility_raw, '(?s)^([0-9]{{7}}){_WS_CLASS}+(.*)$', 1) <> ''
         THEN regexp_extract(facility_raw, '(?s)^([0-9]{{7}}){_WS_CLASS}+(.*)$', 2) END AS facility_name,
    trim(complexity, {_WS}) AS complexity, group_code, trim(group_name, {_WS}) AS group_name, subgroup_code,
    procedure_code, trim(procedure_name, {_WS}) AS procedure_name,
    trim(care_type_code, {_WS}) AS care_type_code, trim(org_form_code, {_WS}) AS org_form_code
  FROM lines
), ruled AS (
  SELECT *, {{'r': received_at, 'f': file_name, 'l': line_no}} AS pos,
    CASE
      WHEN year_month IS NOT NULL AND year_month <> '' AND period IS NULL THEN 'bad_month'
      WHEN quantity IS NULL THEN 'bad_quantity'
      WHEN facility_code IS NULL THEN NULL
      WHEN year_month IS NULL OR year_month = '' THEN 'missing_month'
      WHEN quantity < 0 THEN 'negative_quantity'
      WHEN care_type_code IS NULL OR care_type_code NOT IN ('01','02','03','04','05','06','99') THEN 'unknown_care_type'
      WHEN complexity IS NULL OR org_form_code IS NULL OR procedure_code IS NULL THEN 'missing_value'
      WHEN length(complexity) > 30 OR length(org_form_code) > 10 THEN 'too_long'
    END AS line_reason
  FROM cleaned
), firsts AS (
  SELECT *,
    min(CASE WHEN facility_code IS NOT NULL AND line_reason IS NULL AND length(facility_name) <= 200 THEN pos END)
      OVER (PARTITION BY facility_code) AS fac_first,
    min(CASE WHEN facility_code IS NOT NULL AND line_reason IS NULL AND procedure_name <> ''
                  AND length(procedure_name) <= 250 THEN pos END)
      OVER (PARTITION BY procedure_code) AS proc_first
  FROM ruled
)
SELECT *,
  coalesce(line_reason, CASE WHEN facility_code IS NOT NULL AND ({{member}}) THEN 'bad_member' END) AS reason,
  CASE WHEN coalesce(line_reason, CASE WHEN facility_code IS NOT NULL AND ({{member}}) THEN 'bad_member' END)
            IS NOT NULL THEN 'quarantined'
       WHEN facility_code IS NULL THEN 'dropped' ELSE 'loaded' END AS status
FROM firsts
"""

_FRESH_FACILITY = "(fac_first IS NULL OR pos < fac_first)"
_FRESH_PROCEDURE = "(proc_first IS NULL OR pos < proc_first)"
_NEW_FACILITY = (
    "(facility_code NOT IN (SELECT facility_code FROM stored_facilities WHERE facility_code IS NOT NULL)"
    f" AND {_FRESH_FACILITY})"
)
_NEW_PROCEDURE = (
    "(procedure_code NOT IN (SELECT procedure_code FROM stored_procedures WHERE procedure_code IS NOT NULL)"
    f" AND {_FRESH_PROCEDURE})"
)
# Lines classified beside both stored dimensions, or beside one of them.
STORED_CLASSIFIED_LINES_SQL = CLASSIFIED_LINES_SQL.replace("{member}", f"{_NEW_FACILITY} OR {_NEW_PROCEDURE}")
FACILITY_CLASSIFIED_LINES_SQL = CLASSIFIED_LINES_SQL.replace("{member}", f"{_NEW_FACILITY} OR {_FRESH_PROCEDURE}")
PROCEDURE_CLASSIFIED_LINES_SQL = CLASSIFIED_LINES_SQL.replace("{member}", f"{_FRESH_FACILITY} OR {_NEW_PROCEDURE}")
CLASSIFIED_LINES_SQL = CLASSIFIED_LINES_SQL.replace("{member}", f"{_FRESH_FACILITY} OR {_FRESH_PROCEDURE}")

EXTRACT_MONTHLY_SERIES_SQL = f"""
SELECT period, CASE WHEN care_type_code = '01' THEN 'Ambulatorial' ELSE 'Emergencia' END AS category,
       CAST(sum(quantity) AS BIGINT) AS total
FROM ({CLASSIFIED_LINES_SQL}) j WHERE status = 'loaded' GROUP BY 1, 2
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT file_name, reason, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM ({CLASSIFIED_LINES_SQL}) j WHERE status = 'quarantined' GROUP BY 1, 2
"""

QUARANTINE_ROWS_SQL = f"""
SELECT file_name, line_no, reason FROM ({CLASSIFIED_LINES_SQL}) j WHERE status = 'quarantined'
"""

DROPPED_ROWS_SQL = f"""
SELECT file_name, line_no, facility_raw, CASE WHEN facility_raw IS NULL THEN 'null' ELSE 'format' END AS reason
FROM ({CLASSIFIED_LINES_SQL}) j WHERE status = 'dropped'
"""

FIRST_SEEN_FACILITIES_SQL = f"""
WITH loaded AS (SELECT * FROM ({CLASSIFIED_LINES_SQL}) j WHERE status = 'loaded'),
m AS (SELECT facility_code, arg_min({{'v': facility_name}}, pos).v AS facility_name, min(pos) AS p FROM loaded GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY p) AS BIGINT) AS facility_id, facility_code, facility_name,
       p.f AS first_file, p.l AS first_line
FROM m
"""

LOAD_STAR_SQL = f"""
WITH loaded AS (SELECT * FROM ({CLASSIFIED_LINES_SQL}) j WHERE status = 'loaded'),
fac AS (SELECT facility_code, arg_min({{'v': facility_name}}, pos).v AS dim_name FROM loaded GROUP BY 1),
proc AS (SELECT procedure_code, arg_min({{'v': procedure_name}}, pos).v AS dim_proc, arg_min({{'v': group_name}}, pos).v AS specialty
         FROM loaded GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS visit_id, period, l.facility_code,
       fac.dim_name AS facility_name, l.procedure_code, proc.dim_proc AS procedure_name, proc.specialty,
       complexity, org_form_code, care_type_code,
       CASE WHEN care_type_code = '01' THEN 'Ambulatorial' ELSE 'Emergencia' END AS category,
       quantity, file_name, line_no
FROM loaded l JOIN fac USING (facility_code) JOIN proc USING (procedure_code)
"""

_DATA_LINES_SQL = """
SELECT * EXCLUDE (copy_no) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS copy_no
  FROM extract_lines WHERE line_no > 1) WHERE copy_no = 1
"""

_FILE_RANKS_SQL = """
SELECT file_name, min(received_at) AS received_at,
       CAST(count(*) FILTER (WHERE line_no = 1) AS INT) AS copies,
       CAST(row_number() OVER (ORDER BY min(received_at), file_name) AS INT) AS file_rank
FROM extract_lines GROUP BY file_name
"""

EXTRACT_SCAN_SQL = f"""
SELECT r.file_rank, d.file_name, d.line_no, d.received_at, d.year_month, d.facility_raw, d.complexity,
       d.group_code, d.group_name, d.subgroup_code, d.procedure_code, d.procedure_name, d.quantity_raw,
       d.care_type_code, d.care_type_label, d.org_form_code
FROM ({_DATA_LINES_SQL}) d JOIN ({_FILE_RANKS_SQL}) r USING (file_name)
"""

PARSE_PERIOD_SQL = f"""
SELECT file_name, line_no, year_month,
       CASE WHEN regexp_full_match(year_month, '[0-9]{{4}}(0[1-9]|1[0-2])')
            THEN make_date(CAST(substr(year_month, 1, 4) AS INT), CAST(substr(year_month, 5, 2) AS INT), 1) END AS period,
       CASE WHEN year_month IS NULL OR year_month = '' THEN 'missing'
            WHEN regexp_full_match(year_month, '[0-9]{{4}}(0[1-9]|1[0-2])') THEN 'ok' ELSE 'invalid' END AS status
FROM ({_DATA_LINES_SQL}) d
"""

PARSE_QUANTITY_SQL = f"""
SELECT file_name, line_no, quantity_raw, q AS quantity,
       CASE WHEN quantity_raw IS NULL OR t = '' THEN 'missing' WHEN q IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM (SELECT *, trim(quantity_raw, {_WS}) AS t,
             CASE WHEN regexp_full_match(trim(quantity_raw, {_WS}), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(quantity_raw, {_WS}) AS INTEGER) END AS q
      FROM ({_DATA_LINES_SQL}) d)
"""

SPLIT_FACILITY_SQL = f"""
SELECT file_name, line_no, facility_code, facility_name, facility_code IS NOT NULL AS parsed
FROM ({CLASSIFIED_LINES_SQL}) j
"""

TRIM_TEXT_SQL = f"""
SELECT file_name, line_no, trim(complexity, {_WS}) AS complexity, trim(group_name, {_WS}) AS group_name,
       trim(procedure_name, {_WS}) AS procedure_name, trim(care_type_code, {_WS}) AS care_type_code,
       trim(org_form_code, {_WS}) AS org_form_code, group_code, subgroup_code, procedure_code
FROM ({_DATA_LINES_SQL}) d
"""

CLEAN_RECORDS_SQL = f"""
SELECT r.file_rank, j.file_name, j.line_no, j.period, j.facility_code, j.facility_name, j.complexity, j.group_code,
       j.group_name, j.subgroup_code, j.procedure_code, j.procedure_name, j.quantity, j.care_type_code, j.org_form_code
FROM ({CLASSIFIED_LINES_SQL}) j JOIN ({_FILE_RANKS_SQL}) r USING (file_name)
WHERE j.facility_code IS NOT NULL
"""

DUPLICATE_LINES_SQL = f"""
SELECT file_name, min(line_no) AS first_line, count(*) AS occurrences
FROM ({_DATA_LINES_SQL}) d
GROUP BY file_name, year_month, facility_raw, complexity, group_code, group_name, subgroup_code, procedure_code,
         procedure_name, quantity_raw, care_type_code, care_type_label, org_form_code
HAVING count(*) > 1
"""

LOAD_RECONCILIATION_SQL = f"""
WITH c AS (SELECT file_name, count(*) AS read, count(*) FILTER (WHERE status = 'dropped') AS dropped,
                  count(*) FILTER (WHERE status = 'quarantined') AS quarantined,
                  count(*) FILTER (WHERE status = 'loaded') AS loaded
           FROM ({CLASSIFIED_LINES_SQL}) j GROUP BY file_name)
SELECT r.file_rank AS batch, r.file_name, CAST(coalesce(read, 0) AS BIGINT) AS read,
       CAST(coalesce(dropped, 0) AS BIGINT) AS dropped, CAST(coalesce(quarantined, 0) AS BIGINT) AS quarantined,
       CAST(coalesce(loaded, 0) AS BIGINT) AS loaded,
       CAST(sum(coalesce(loaded, 0)) OVER (ORDER BY r.file_rank) AS BIGINT) AS cumulative_loaded,
       coalesce(read, 0) = coalesce(dropped, 0) + coalesce(quarantined, 0) + coalesce(loaded, 0) AS balanced
FROM ({_FILE_RANKS_SQL}) r LEFT JOIN c USING (file_name)
"""

_LOADED_SQL = f"""
SELECT *, CASE WHEN care_type_code = '01' THEN 'Ambulatorial' ELSE 'Emergencia' END AS category
FROM ({CLASSIFIED_LINES_SQL}) j WHERE status = 'loaded'
"""

LATE_ROWS_SQL = f"""
WITH l AS ({_LOADED_SQL}), f AS (SELECT period, min(received_at) AS first_arrival FROM l GROUP BY period)
SELECT l.period, l.file_name, l.received_at, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(floor(date_diff('microseconds', f.first_arrival, l.received_at) / 86400000000) AS INT) AS delay_days
FROM l JOIN f USING (period) WHERE l.received_at > f.first_arrival
GROUP BY l.period, l.file_name, l.received_at, f.first_arrival
"""

RESTATEMENTS_SQL = f"""
WITH l AS ({_LOADED_SQL}), f AS (SELECT period, min(received_at) AS first_arrival FROM l GROUP BY period)
SELECT period, category,
       CAST(coalesce(sum(quantity) FILTER (WHERE received_at = first_arrival), 0) AS BIGINT) AS first_total,
       CAST(sum(quantity) AS BIGINT) AS final_total,
       CAST(sum(quantity) - coalesce(sum(quantity) FILTER (WHERE received_at = first_arrival), 0) AS BIGINT) AS change
FROM l JOIN f USING (period) GROUP BY period, category
"""

SERIES_AS_OF_SQL = f"""
SELECT period, category, CAST(sum(quantity) AS BIGINT) AS total
FROM ({_LOADED_SQL}) l WHERE received_at <= TIMESTAMPTZ '2022-07-01 00:00:00+00'
GROUP BY period, category
"""

FACILITY_RENAMES_SQL = f"""
WITH l AS ({_LOADED_SQL}),
first AS (SELECT facility_code, arg_min({{'v': facility_name}}, pos).v AS first_name FROM l GROUP BY 1)
SELECT l.facility_code, l.facility_name AS other_name, first.first_name, count(*) AS lines, min(l.period) AS first_period
FROM l JOIN first USING (facility_code) WHERE l.facility_name IS DISTINCT FROM first.first_name
GROUP BY 1, 2, 3
"""

PROCEDURE_RENAMES_SQL = f"""
WITH l AS ({_LOADED_SQL}),
first AS (SELECT procedure_code, arg_min({{'v': procedure_name}}, pos).v AS first_name FROM l GROUP BY 1)
SELECT l.procedure_code, l.procedure_name AS other_name, first.first_name, count(*) AS lines, min(l.period) AS first_period
FROM l JOIN first USING (procedure_code) WHERE l.procedure_name IS DISTINCT FROM first.first_name
GROUP BY 1, 2, 3
"""

FIRST_SEEN_PROCEDURES_SQL = f"""
WITH l AS ({_LOADED_SQL}),
m AS (SELECT procedure_code, arg_min({{'v': procedure_name}}, pos).v AS procedure_name, arg_min({{'v': group_code}}, pos).v AS group_code,
             arg_min({{'v': group_name}}, pos).v AS group_name, arg_min({{'v': subgroup_code}}, pos).v AS subgroup_code, min(pos) AS p
      FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY p) AS BIGINT) AS procedure_id, procedure_code, procedure_name, group_code,
       group_name, subgroup_code
FROM m
"""

SHARED_FACILITY_NAMES_SQL = f"""
SELECT facility_name, count(*) AS codes, list_sort(list(facility_code)) AS facility_codes
FROM ({FIRST_SEEN_FACILITIES_SQL}) f GROUP BY facility_name HAVING count(*) > 1
"""

LEDGER_CHECK_SQL = """
SELECT l.file_name, CAST(count(*) AS INT) AS entries, min(committed_at) AS first_commit, max(committed_at) AS last_commit,
       bool_or(e.file_name IS NOT NULL) AS landed
FROM loaded_files l LEFT JOIN (SELECT DISTINCT file_name FROM extract_lines) e USING (file_name)
GROUP BY l.file_name
HAVING count(*) > 1 OR NOT bool_or(e.file_name IS NOT NULL)
"""

PENDING_FILES_SQL = f"""
WITH files AS ({_FILE_RANKS_SQL}),
lines AS (SELECT file_name, count(*) AS lines FROM ({_DATA_LINES_SQL}) d GROUP BY file_name),
pending AS (SELECT * FROM files WHERE file_name NOT IN (SELECT file_name FROM loaded_files))
SELECT CAST(row_number() OVER (ORDER BY received_at, file_name) AS INT) AS rank, file_name, received_at,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, copies
FROM pending LEFT JOIN lines USING (file_name)
"""

REDELIVERED_FILES_SQL = f"""
WITH files AS ({_FILE_RANKS_SQL}),
lines AS (SELECT file_name, count(*) AS lines FROM ({_DATA_LINES_SQL}) d GROUP BY file_name)
SELECT file_name, received_at, copies, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       file_name IN (SELECT file_name FROM loaded_files) AS in_ledger
FROM files LEFT JOIN lines USING (file_name) WHERE copies > 1
"""

KEY_RESOLUTION_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_LINES_SQL}) j WHERE facility_code IS NOT NULL),
f AS (SELECT facility_code, min(facility_id) AS facility_id FROM stored_facilities WHERE facility_code IS NOT NULL GROUP BY 1),
p AS (SELECT procedure_code, min(procedure_id) AS procedure_id FROM stored_procedures WHERE procedure_code IS NOT NULL GROUP BY 1),
t AS (SELECT care_type_code, min(care_type_id) AS care_type_id FROM stored_care_types WHERE care_type_code IS NOT NULL GROUP BY 1)
SELECT c.file_name, c.line_no, f.facility_id, p.procedure_id, t.care_type_id,
       list_filter([CASE WHEN f.facility_id IS NULL THEN 'facility' END,
                    CASE WHEN p.procedure_id IS NULL THEN 'procedure' END,
                    CASE WHEN t.care_type_id IS NULL THEN 'care_type' END], lambda x: x IS NOT NULL) AS missing
FROM c LEFT JOIN f USING (facility_code) LEFT JOIN p USING (procedure_code) LEFT JOIN t USING (care_type_code)
"""

CARE_TYPE_UPSERT_SQL = """
WITH seed(seed_order, care_type_code, care_type_name, category) AS (VALUES
  (1, '01', 'Eletivo', 'Ambulatorial'),
  (2, '02', 'Urgência', 'Emergencia'),
  (3, '03', 'Acidente no local trabalho ou a serviço da empresa', 'Emergencia'),
  (4, '04', 'Acidente no trajeto para o trabalho', 'Emergencia'),
  (5, '05', 'Outros tipo de acidente de trânsito', 'Emergencia'),
  (6, '06', 'Outros tipos lesões/envenenamentos por agentes químicos/físicos', 'Emergencia'),
  (7, '99', 'Informação inexistente  (bpa-c)', 'Emergencia'))
SELECT care_type_id, care_type_code, care_type_name, category FROM stored_care_types
UNION ALL
SELECT (SELECT coalesce(max(care_type_id), 0) FROM stored_care_types) + row_number() OVER (ORDER BY seed_order),
       care_type_code, care_type_name, category
FROM seed WHERE care_type_code NOT IN (SELECT care_type_code FROM stored_care_types WHERE care_type_code IS NOT NULL)
"""

NEW_FACILITY_MEMBERS_SQL = f"""
WITH l AS (SELECT * FROM ({FACILITY_CLASSIFIED_LINES_SQL}) j WHERE status = 'loaded'
           AND facility_code NOT IN (SELECT facility_code FROM stored_facilities WHERE facility_code IS NOT NULL))
SELECT facility_code, arg_min({{'v': facility_name}}, pos).v AS facility_name, min(pos).f AS first_file, min(pos).l AS first_line,
       count(*) AS lines
FROM l GROUP BY facility_code
"""

NEW_PROCEDURE_MEMBERS_SQL = f"""
WITH l AS (SELECT * FROM ({PROCEDURE_CLASSIFIED_LINES_SQL}) j WHERE status = 'loaded'
           AND procedure_code NOT IN (SELECT procedure_code FROM stored_procedures WHERE procedure_code IS NOT NULL))
SELECT procedure_code, arg_min({{'v': procedure_name}}, pos).v AS procedure_name, arg_min({{'v': group_code}}, pos).v AS group_code,
       arg_min({{'v': group_name}}, pos).v AS group_name, arg_min({{'v': subgroup_code}}, pos).v AS subgroup_code, count(*) AS lines
FROM l GROUP BY procedure_code
"""

FACILITY_UPSERT_SQL = f"""
SELECT facility_id, facility_code, facility_name FROM stored_facilities
UNION ALL
SELECT (SELECT coalesce(max(facility_id), 0) FROM stored_facilities)
         + row_number() OVER (ORDER BY n.p), n.facility_code, n.facility_name
FROM (SELECT facility_code, arg_min({{'v': facility_name}}, pos).v AS facility_name, min(pos) AS p
      FROM ({FACILITY_CLASSIFIED_LINES_SQL}) j
      WHERE status = 'loaded'
        AND facility_code NOT IN (SELECT facility_code FROM stored_facilities WHERE facility_code IS NOT NULL)
      GROUP BY facility_code) n
"""

FACT_BUILD_SQL = f"""
WITH l AS ({_LOADED_SQL}),
fac AS (SELECT facility_code, row_number() OVER (ORDER BY p) AS facility_id
        FROM (SELECT facility_code, min(pos) AS p FROM l GROUP BY 1)),
proc AS (SELECT procedure_code, row_number() OVER (ORDER BY p) AS procedure_id
         FROM (SELECT procedure_code, min(pos) AS p FROM l GROUP BY 1))
SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS visit_id, period, CAST(facility_id AS BIGINT) AS facility_id,
       CAST(procedure_id AS BIGINT) AS procedure_id,
       CAST(CASE care_type_code WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 3 WHEN '04' THEN 4
                                WHEN '05' THEN 5 WHEN '06' THEN 6 WHEN '99' THEN 7 END AS INT) AS care_type_id,
       complexity, org_form_code, quantity
FROM l JOIN fac USING (facility_code) JOIN proc USING (procedure_code)
"""

SOURCE_PROFILE_SQL = f"""
WITH files AS ({_FILE_RANKS_SQL}),
j AS ({CLASSIFIED_LINES_SQL}),
d AS ({_DATA_LINES_SQL}),
per AS (
  SELECT j.file_name, count(*) AS lines,
         count(*) FILTER (WHERE j.year_month IS NULL) AS null_year_month,
         count(*) FILTER (WHERE j.facility_raw IS NULL) AS null_facility,
         count(*) FILTER (WHERE j.quantity_raw IS NULL) AS null_quantity,
         count(*) FILTER (WHERE d.care_type_code IS NULL) AS null_care_type,
         count(*) FILTER (WHERE j.facility_raw IS NOT NULL AND j.facility_code IS NULL) AS facility_misses,
         count(*) FILTER (WHERE j.year_month IS NOT NULL AND j.year_month <> '' AND j.period IS NULL) AS bad_months,
         count(*) FILTER (WHERE j.quantity_raw IS NOT NULL AND j.quantity IS NULL) AS bad_quantities,
         count(*) FILTER (WHERE j.care_type_code IS NOT NULL
                            AND j.care_type_code NOT IN ('01','02','03','04','05','06','99')) AS unknown_care_types,
         count(DISTINCT j.period) AS months
  FROM j JOIN d USING (file_name, line_no) GROUP BY j.file_name),
rep AS (
  SELECT file_name, sum(n - 1) AS repeated_lines FROM (
    SELECT file_name, count(*) AS n FROM d
    GROUP BY file_name, year_month, facility_raw, complexity, group_code, group_name, subgroup_code, procedure_code,
             procedure_name, quantity_raw, care_type_code, care_type_label, org_form_code) GROUP BY file_name)
SELECT f.file_name, f.received_at, f.copies,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(null_year_month, 0) AS BIGINT) AS null_year_month,
       CAST(coalesce(null_facility, 0) AS BIGINT) AS null_facility, CAST(coalesce(null_quantity, 0) AS BIGINT) AS null_quantity,
       CAST(coalesce(null_care_type, 0) AS BIGINT) AS null_care_type,
       CAST(coalesce(facility_misses, 0) AS BIGINT) AS facility_misses, CAST(coalesce(bad_months, 0) AS BIGINT) AS bad_months,
       CAST(coalesce(bad_quantities, 0) AS BIGINT) AS bad_quantities,
       CAST(coalesce(unknown_care_types, 0) AS BIGINT) AS unknown_care_types,
       CAST(coalesce(repeated_lines, 0) AS BIGINT) AS repeated_lines, CAST(coalesce(months, 0) AS INT) AS months
FROM files f LEFT JOIN per USING (file_name) LEFT JOIN rep USING (file_name)
"""

PROCEDURE_UPSERT_SQL = f"""
SELECT procedure_id, procedure_code, procedure_name, group_code, group_name, subgroup_code FROM stored_procedures
UNION ALL
SELECT (SELECT coalesce(max(procedure_id), 0) FROM stored_procedures) + row_number() OVER (ORDER BY n.p),
       n.procedure_code, n.procedure_name, n.group_code, n.group_name, n.subgroup_code
FROM (SELECT procedure_code, arg_min({{'v': procedure_name}}, pos).v AS procedure_name,
             arg_min({{'v': group_code}}, pos).v AS group_code, arg_min({{'v': group_name}}, pos).v AS group_name,
             arg_min({{'v': subgroup_code}}, pos).v AS subgroup_code, min(pos) AS p
      FROM ({PROCEDURE_CLASSIFIED_LINES_SQL}) j
      WHERE status = 'loaded'
        AND procedure_code NOT IN (SELECT procedure_code FROM stored_procedures WHERE procedure_code IS NOT NULL)
      GROUP BY procedure_code) n
"""

# The streaming load ends with the same rows as a fresh load.
LOAD_STREAM_SQL = LOAD_STAR_SQL

# The listed-file job loads every landed file in file-name order: positions order by name.
LISTED_FILE_LOAD_SQL = LOAD_STAR_SQL.replace(
    "{'r': received_at, 'f': file_name, 'l': line_no}", "{'r': file_name, 'f': file_name, 'l': line_no}"
)

REPORTING_GAPS_SQL = f"""
WITH present AS (SELECT DISTINCT facility_code, period FROM ({_LOADED_SQL}) l),
spans AS (SELECT facility_code, min(period) AS first, max(period) AS last FROM present GROUP BY 1),
months AS (SELECT facility_code, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS period FROM spans)
SELECT m.facility_code, m.period AS missing_period,
       (SELECT max(p.period) FROM present p WHERE p.facility_code = m.facility_code AND p.period < m.period)
         AS last_reported,
       CAST(date_diff('month', (SELECT max(p.period) FROM present p
                                WHERE p.facility_code = m.facility_code AND p.period < m.period), m.period) AS INT)
         AS months_since_last
FROM months m
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.facility_code = m.facility_code AND p.period = m.period)
"""

_ALL_LINES = "FROM extract_lines WHERE line_no > 1"
_PENDING_LINES = f"{_ALL_LINES} AND file_name NOT IN (SELECT file_name FROM loaded_files)"

_COMMITTED_LINES = f"{_ALL_LINES} AND file_name IN (SELECT file_name FROM loaded_files)"

# Landed files, the first run that committed each, and what a load of committed files takes from them.
FILE_HISTORY_SQL = f"""
WITH landed AS (SELECT file_name, min(received_at) AS received_at FROM extract_lines GROUP BY 1),
commits AS (SELECT * FROM loaded_files WHERE file_name IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY committed_at NULLS LAST, run_id NULLS LAST) = 1),
added AS (SELECT file_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
          FROM ({CLASSIFIED_LINES_SQL.replace(_ALL_LINES, _COMMITTED_LINES)}) j WHERE status = 'loaded' GROUP BY 1)
SELECT file_name, received_at, run_id, committed_at, coalesce(lines, 0) AS lines, coalesce(quantity, 0) AS quantity
FROM landed LEFT JOIN commits USING (file_name) LEFT JOIN added USING (file_name)
"""

# Sums of committed files and of the stored star, where they differ.
STORE_DRIFT_SQL = f"""
WITH source AS (
  SELECT period, facility_code, count(*) AS visits, coalesce(sum(quantity), 0) AS quantity
  FROM ({CLASSIFIED_LINES_SQL.replace(_ALL_LINES, _COMMITTED_LINES)}) j WHERE status = 'loaded' GROUP BY 1, 2),
store AS (
  SELECT period, facility_code, count(*) AS visits, coalesce(sum(quantity), 0) AS quantity FROM ({VISITS_VIEW_SQL}) v GROUP BY 1, 2)
SELECT coalesce(a.period, b.period) AS period, coalesce(a.facility_code, b.facility_code) AS facility_code,
       coalesce(a.visits, 0) AS source_visits, coalesce(b.visits, 0) AS store_visits,
       CAST(coalesce(a.quantity, 0) AS BIGINT) AS source_quantity, CAST(coalesce(b.quantity, 0) AS BIGINT) AS store_quantity
FROM source a FULL JOIN store b
  ON a.period IS NOT DISTINCT FROM b.period AND a.facility_code IS NOT DISTINCT FROM b.facility_code
WHERE coalesce(a.visits, 0) <> coalesce(b.visits, 0) OR coalesce(a.quantity, 0) <> coalesce(b.quantity, 0)
"""

# Store tables before and after a reset.
STAR_RESET_SQL = f"""
WITH v AS ({LOAD_STAR_SQL}), sizes(table_name, rows_before, rows_after, last_id) AS (
  SELECT 'dim_facility', (SELECT count(*) FROM stored_facilities), (SELECT count(DISTINCT facility_code) FROM v),
         (SELECT count(DISTINCT facility_code) FROM v)
  UNION ALL SELECT 'dim_procedure', (SELECT count(*) FROM stored_procedures), (SELECT count(DISTINCT procedure_code) FROM v),
         (SELECT count(DISTINCT procedure_code) FROM v)
  UNION ALL SELECT 'dim_care_type', (SELECT count(*) FROM stored_care_types), 7, 7
  UNION ALL SELECT 'fact_visit', (SELECT count(*) FROM stored_visits), (SELECT count(*) FROM v), (SELECT count(*) FROM v)
  UNION ALL SELECT 'ledger', (SELECT count(*) FROM loaded_files), (SELECT count(DISTINCT file_name) FROM extract_lines), NULL)
SELECT table_name, rows_before, rows_after, nullif(last_id, 0) AS last_id FROM sizes
"""

# Facts that an incremental load appends to the stored star.
INCREMENTAL_LOAD_SQL = f"""
WITH l AS (SELECT * FROM ({STORED_CLASSIFIED_LINES_SQL.replace(_ALL_LINES, _PENDING_LINES)}) j WHERE status = 'loaded'),
sf AS (SELECT facility_code, min(facility_id) AS facility_id FROM stored_facilities
       WHERE facility_code IS NOT NULL GROUP BY 1),
nf AS (SELECT facility_code, (SELECT coalesce(max(facility_id), 0) FROM stored_facilities)
              + row_number() OVER (ORDER BY p) AS facility_id
       FROM (SELECT facility_code, min(pos) AS p FROM l WHERE facility_code NOT IN (SELECT facility_code FROM sf)
             GROUP BY 1)),
sp AS (SELECT procedure_code, min(procedure_id) AS procedure_id FROM stored_procedures
       WHERE procedure_code IS NOT NULL GROUP BY 1),
np AS (SELECT procedure_code, (SELECT coalesce(max(procedure_id), 0) FROM stored_procedures)
              + row_number() OVER (ORDER BY p) AS procedure_id
       FROM (SELECT procedure_code, min(pos) AS p FROM l WHERE procedure_code NOT IN (SELECT procedure_code FROM sp)
             GROUP BY 1)),
care AS (SELECT care_type_code, min(care_type_id) AS care_type_id FROM ({CARE_TYPE_UPSERT_SQL}) u GROUP BY 1)
SELECT CAST((SELECT coalesce(max(visit_id), 0) FROM stored_visits) + row_number() OVER (ORDER BY l.pos) AS BIGINT)
         AS visit_id,
       l.period, CAST(f.facility_id AS BIGINT) AS facility_id, CAST(p.procedure_id AS BIGINT) AS procedure_id,
       CAST(c.care_type_id AS BIGINT) AS care_type_id, l.complexity, l.org_form_code, l.quantity, l.file_name, l.line_no
FROM l
JOIN (SELECT * FROM sf UNION ALL SELECT * FROM nf) f USING (facility_code)
JOIN (SELECT * FROM sp UNION ALL SELECT * FROM np) p USING (procedure_code)
JOIN care c USING (care_type_code)
"""

# Visits and quantity of the loaded lines per month, facility name, specialty and category.
DASHBOARD_SUMMARY_SQL = f"""
SELECT period, facility_name, specialty, category, count(*) AS visits, sum(quantity) AS total
FROM ({LOAD_STAR_SQL}) GROUP BY ALL
"""
