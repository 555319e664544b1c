"""Integrity checks on a small made-up star with one fault per rule."""

from __future__ import annotations

import datetime as dt

import pytest

from carestar.operators import quality
from carestar.sources.tables import Star


@pytest.fixture(scope="module")
def star(spark):
    facilities = spark.createDataFrame(
        [(1, "0000001", "Um"), (2, "0000002", None), (3, "0000001 ", "X" * 201 + "   "), (4, "0000004", "Y" * 199 + "    ")],
        "facility_id long, facility_code string, facility_name string",
    )
    procedures = spark.createDataFrame(
        [(1, "0101000001", "A", "01", "G", "0101"), (1, "0101000002", "B", "01", "G", "0101")],
        "procedure_id long, procedure_code string, procedure_name string, group_code string, group_name string, subgroup_code string",
    )
    care = spark.createDataFrame(
        [(1, "01", "Eletivo", "Ambulatorial"), (2, "07", "Outro", "Outros"), (3, "02", "Urg", "emergencia")],
        "care_type_id long, care_type_code string, care_type_name string, category string",
    )
    d = dt.date(2020, 1, 1)
    visits = spark.createDataFrame(
        [
            (1, d, 1, 1, 1, "Alta", "01", 5),
            (1, d, 1, 1, 1, "Alta", "01", 5),  # a repeated row
            (2, d, 9, 1, 1, "Alta", "01", -1),
            (3, d, 1, 8, 7, "C" * 31, "01", 2),
            (4, None, 1, 1, 1, None, "01", 0),
        ],
        "visit_id long, period date, facility_id long, procedure_id long, care_type_id long, complexity string, org_form_code string, quantity int",
    )
    return Star(facilities, procedures, care, visits)


def test_not_null_counts_every_row(star):
    got = {(r.table_name, r.column_name): r.nulls for r in quality.check_not_null(star).collect()}
    assert got == {("stored_facilities", "facility_name"): 1, ("stored_visits", "period"): 1, ("stored_visits", "complexity"): 1}


def test_unique_compares_exact_text(star):
    got = {(r.table_name, r.key_column, r.key_value): r.rows for r in quality.check_unique(star).collect()}
    assert got == {("stored_procedures", "procedure_id", "1"): 2, ("stored_visits", "visit_id", "1"): 2}


def test_foreign_keys(star):
    got = sorted((r.visit_id, r.column_name, r.value) for r in quality.check_foreign_keys(star).collect())
    assert got == [(2, "facility_id", 9), (3, "care_type_id", 7), (3, "procedure_id", 8)]


def test_domain(star):
    got = sorted((r.table_name, r.rule, r.row_id, r.value) for r in quality.check_domain(star).collect())
    assert got == [
        ("stored_care_types", "category_domain", 2, "Outros"),
        ("stored_care_types", "category_domain", 3, "emergencia"),
        ("stored_visits", "quantity_non_negative", 2, "-1"),
    ]


def test_widths_ignore_trailing_spaces(star):
    got = sorted((r.table_name, r.row_id, r.column_name, r.length) for r in quality.check_widths(star).collect())
    assert got == [("stored_facilities", 3, "facility_name", 201), ("stored_visits", 3, "complexity", 31)]


def test_gate_reports_every_rule(star):
    got = {r.rule: (r.violations, r.passed) for r in quality.star_validation(star).collect()}
    assert got == {"not_null": (3, False), "unique": (2, False), "foreign_key": (3, False), "domain": (3, False), "width": (2, False)}
    with pytest.raises(quality.StarValidationError):
        quality.require_valid(star)
