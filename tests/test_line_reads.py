"""How often lines are parsed and read on their way into members, facts and summaries."""

from __future__ import annotations

import datetime as dt

import pytest

from carestar.operators.cleaning import with_clean_values
from carestar.operators.dimensions import first_seen_facilities
from carestar.operators.quality import StarValidationError, check_foreign_keys, missing_keys, require_valid
from carestar.operators.star import file_totals
from carestar.plans import load
from carestar.plans.maintenance import first_users
from carestar.schemas import RAW_COLUMNS
from carestar.sources.tables import STORED_VISITS_SCHEMA, Star


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_text_is_matched_once(spark):
    lines = spark.createDataFrame([tuple("" for _ in RAW_COLUMNS)], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    # One pattern each for the month, the quantity and the facility.
    assert optimized(with_clean_values(lines, at_once=True)).count("RLIKE") == 3


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_lines(spark, path: str):
    """Two loadable lines of one file and its header, all made up for the test."""
    line = dict.fromkeys(RAW_COLUMNS, "x") | {"year_month": "202401", "facility_raw": "0000001 A", "quantity_raw": " 2 ", "care_type_code": "01"}
    rows = [("a.csv", n, dt.datetime(2024, 2, 1), *line.values()) for n in (1, 2, 3)]
    columns = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    spark.createDataFrame(rows, f"file_name string, line_no long, received_at timestamp, {columns}").write.parquet(path)
    return spark.read.parquet(path)


def test_only_texts_asked_for_are_read(spark, tmp_path):
    months = with_clean_values(write_lines(spark, str(tmp_path / "lines"))).select("raw.year_month", "period", "period_status")
    assert "ReadSchema: struct<year_month:string>" in planned(months)
    assert [tuple(r) for r in months.distinct().collect()] == [("202401", dt.date(2024, 1, 1), "ok")]


def test_loads_keep_lines_and_facts_as_columns(spark, tmp_path):
    """Cached or checkpointed rows would take several times the room of the landed lines."""
    lines = load.kept_lines(load.for_loading(load.classified_arrival_lines(write_lines(spark, str(tmp_path / "lines")))))
    frames = load._materialise(load.build_fresh(lines, spark))
    for kept in (lines, frames.facts):
        assert "FileScan parquet" in planned(kept) and "InMemoryTableScan" not in planned(kept)
    assert sorted(r.visit_id for r in frames.facts.collect()) == [1, 2]
    load._release(frames)


def test_first_runs_of_members_are_found_without_sorting_facts(spark):
    facts = spark.createDataFrame([(1, 3, "b"), (1, 2, "c"), (1, 4, "a"), (2, 5, None), (2, 6, "a")], "facility_id long, visit_id long, load_run string")
    found = first_users(facts, "facility_id")
    assert {tuple(r) for r in found.collect()} == {(1, "c"), (2, None)}
    # The aggregate nearest to the facts is the last in the plan.
    assert [line for line in planned(found).splitlines() if "Aggregate" in line][-1].split("- ")[-1].startswith("HashAggregate")


def test_numbering_members_reads_no_lines(spark, tmp_path):
    path = str(tmp_path / "loaded")
    rows = [("0000002", "B", 1, "a.csv", 3), ("0000001", "A", 1, "a.csv", 2), ("0000002", "C", 2, "b.csv", 2)]
    spark.createDataFrame(rows, "facility_code string, facility_name string, batch_key int, file_name string, line_no long").write.parquet(path)
    members = first_seen_facilities(spark.read.parquet(path))
    assert "parquet" not in optimized(members)
    found = members.select("facility_id", "facility_code", "facility_name", "lines").collect()
    assert sorted(map(tuple, found)) == [(1, "0000001", "A", 1), (2, "0000002", "B", 2)]


def small_star(spark, visits) -> Star:
    return Star(
        spark.createDataFrame([(1, "0000001", "A"), (2, "0000002", "A")], "facility_id long, facility_code string, facility_name string"),
        spark.createDataFrame(
            [(1, "p", "P", "1", "S", "2"), (2, "q", "Q", "1", "S", "2")],
            "procedure_id long, procedure_code string, procedure_name string, group_code string, group_name string, subgroup_code string",
        ),
        spark.createDataFrame([(1, "01", "Eletivo", "Ambulatorial")], "care_type_id long, care_type_code string, care_type_name string, category string"),
        spark.createDataFrame(visits, STORED_VISITS_SCHEMA),
    )


def test_file_totals_sum_facts_by_specialty(spark):
    month = dt.date(2024, 1, 1)
    visits = [(1, month, 1, 1, 1, "x", "y", 2), (2, month, 1, 2, 1, "x", "y", 3), (3, month, 2, 1, 1, "x", "y", 4), (4, month, 2, 9, 1, "x", "y", 5)]
    totals = file_totals(small_star(spark, visits))
    grouped = [line for line in optimized(totals).splitlines() if "Aggregate [" in line]
    assert grouped and not any("procedure_id" in line for line in grouped)
    assert [tuple(r) for r in totals.collect()] == [(month, "A", "S", "Ambulatorial", 3, 9)]


def test_care_types_are_sent_to_the_facts(spark):
    """Dealing facts by care type would leave most of them to one task."""
    plan = optimized(file_totals(small_star(spark, [])))
    (join,) = [line for line in plan.splitlines() if "Join" in line and "care_type_id" in line]
    assert "strategy=broadcast" in join


def test_gate_looks_up_keys_not_facts(spark):
    month = dt.date(2024, 1, 1)
    keys = [(1, 1, 1), (7, 1, 1), (7, 9, 1), (None, 1, 8)]
    visits = [(i, month, *key, "x", "y", 2) for i, key in enumerate(keys)]
    star = small_star(spark, visits + visits[1:2])
    found = {tuple(r) for r in missing_keys(star).collect()}
    assert found == {("facility_id", 7, 2), ("procedure_id", 9, 1), ("care_type_id", 8, 1)}
    assert check_foreign_keys(star).count() == 4
    assert not any("Join" in line and "visit_id" in line for line in optimized(missing_keys(star)).splitlines())
    with pytest.raises(StarValidationError, match="'foreign_key', 4"):
        require_valid(star)
