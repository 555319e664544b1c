"""Line classifying, first-seen dimensions and fact numbering on made-up extract lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.operators import audits
from carestar.operators.quarantine import classify_lines
from carestar.plans import load
from carestar.sources.extract import data_lines, landed_files

from .fixtures import LONG_NAME, extract_df


@pytest.fixture(scope="module")
def extract(spark):
    return extract_df(spark)


@pytest.fixture(scope="module")
def classified(extract):
    return {(r.file_name, r.line_no): (r.status, r.reason) for r in load.classified_arrival_lines(extract).collect()}


def test_copies_count_once(extract):
    assert data_lines(extract).count() == 4 + 13 + 2
    files = {r.file_name: r.copies for r in landed_files(extract).collect()}
    assert files == {"jan.csv": 1, "feb.csv": 1, "mar.csv": 2, "empty.csv": 1}


def test_statuses_and_reasons(classified):
    assert classified[("jan.csv", 4)] == ("dropped", None)  # no seven-digit code
    assert classified[("jan.csv", 5)] == ("loaded", None)  # repeat of line 3, kept
    assert classified[("feb.csv", 5)] == ("quarantined", "unknown_care_type")
    assert classified[("feb.csv", 6)] == ("quarantined", "bad_quantity")  # bad quantity beats a bad facility
    assert classified[("feb.csv", 7)] == ("quarantined", "negative_quantity")
    assert classified[("feb.csv", 8)] == ("quarantined", "bad_member")  # overlong name before the good one
    assert classified[("feb.csv", 9)] == ("loaded", None)
    assert classified[("feb.csv", 10)] == ("quarantined", "bad_member")  # empty procedure name first
    assert classified[("feb.csv", 11)] == ("loaded", None)
    assert classified[("feb.csv", 12)] == ("quarantined", "missing_month")
    assert classified[("feb.csv", 13)] == ("quarantined", "bad_month")  # classified although the facility is null
    assert classified[("feb.csv", 14)] == ("dropped", None)
    assert classified[("mar.csv", 3)] == ("loaded", None)


def test_known_codes_are_never_bad_members(extract, spark):
    stored_fac = spark.createDataFrame([("0000060",)], "facility_code string")
    lines = classify_lines(load.arrival_lines(extract), stored_fac, None)
    got = {(r.file_name, r.line_no): r.status for r in lines.collect()}
    assert got[("feb.csv", 8)] == "loaded"


def test_fresh_star(extract, spark):
    frames = load.fresh_load_frames(extract)
    fac = sorted((r.facility_id, r.facility_code, r.facility_name) for r in frames.facilities.collect())
    assert fac == [
        (1, "0000020", "Hospital Água Clara"),
        (2, "0000010", "Posto Norte"),
        (3, "0000030", "Posto Norte"),
        (4, "0000040", "Unidade Sul"),
        (5, "0000060", "Clínica Nova"),
        (6, "0000050", "Zona Leste"),
    ]
    proc = sorted((r.procedure_id, r.procedure_code, r.procedure_name, r.group_name) for r in frames.procedures.collect())
    assert proc == [
        (1, "0301000001", "Consulta, retorno", "Clínicos"),
        (2, "0202000001", 'Exame "A"', "Diagnóstico"),
        (3, "0301000002", "Curativo", "Clínicos"),
        (4, "0301000009", "Retorno", "Clínicos"),
    ]
    visits = sorted(frames.visits.collect(), key=lambda r: r.visit_id)
    assert [v.visit_id for v in visits] == list(range(1, 11))
    assert [(v.file_name, v.line_no) for v in visits] == [
        ("jan.csv", 2), ("jan.csv", 3), ("jan.csv", 5),
        ("feb.csv", 2), ("feb.csv", 3), ("feb.csv", 4), ("feb.csv", 9), ("feb.csv", 11),
        ("mar.csv", 2), ("mar.csv", 3),
    ]
    # Later renames are ignored: the February line reports under the January name and group.
    feb = visits[3]
    assert (feb.facility_name, feb.specialty, feb.procedure_name, feb.category) == (
        "Hospital Água Clara", "Clínicos", "Consulta, retorno", "Emergencia"
    )
    assert LONG_NAME not in {v.facility_name for v in visits}


def test_visit_numbering_covers_all_loaded_lines(extract):
    frames = load.fresh_load_frames(extract)
    ids = sorted(r.visit_id for r in frames.facts.collect())
    assert ids == list(range(1, len(ids) + 1))
    assert len(ids) == 10


def test_reconciliation_balances(extract):
    report = {r.file_name: r for r in audits.reconciliation(load.classified_arrival_lines(extract), landed_files(extract)).collect()}
    assert [report[f].batch for f in ["jan.csv", "feb.csv", "mar.csv", "empty.csv"]] == [1, 2, 3, 4]
    assert all(r.balanced for r in report.values())
    assert (report["jan.csv"].read, report["jan.csv"].dropped, report["jan.csv"].loaded) == (4, 1, 3)
    assert report["empty.csv"].read == 0 and report["empty.csv"].cumulative_loaded == 10


def test_late_rows_and_restatements(extract):
    lines = load.classified_arrival_lines(extract).filter(F.col("status") == "loaded")
    from carestar.functions.parsing import care_category

    loaded = lines.withColumn("category", care_category(F.col("care_type_code")))
    late = [(r.period, r.file_name, r.lines, r.quantity, r.delay_days) for r in audits.late_rows(loaded).collect()]
    assert late == [(dt.date(2017, 1, 1), "mar.csv", 1, 10, 8)]
    rest = {(r.period, r.category): (r.first_total, r.final_total, r.change) for r in audits.restatements(loaded).collect()}
    assert rest[(dt.date(2017, 1, 1), "Emergencia")] == (14, 24, 10)
    assert rest[(dt.date(2017, 1, 1), "Ambulatorial")] == (18, 18, 0)


def test_load_star_writes_and_refuses_existing_store(extract, spark, tmp_path):
    store = str(tmp_path / "store")
    visits = load.load_star(spark, extract, store)
    assert visits.count() == 10
    quarantine = spark.read.parquet(f"{store}/quarantine")
    assert quarantine.count() == 7
    ledger = spark.read.parquet(f"{store}/ledger")
    assert sorted(r.file_name for r in ledger.collect()) == ["empty.csv", "feb.csv", "jan.csv", "mar.csv"]
    with pytest.raises(Exception):
        load.load_star(spark, extract, store)


def test_listed_load_checks_every_file_first(extract, spark, tmp_path):
    store = str(tmp_path / "listed")
    with pytest.raises(load.MissingFilesError):
        load.listed_file_load(spark, extract, ["feb.csv", "nope.csv"], store)
    assert not (tmp_path / "listed").exists()
    visits = load.listed_file_load(spark, extract, ["mar.csv", "jan.csv", "mar.csv"], store)
    got = sorted((r.visit_id, r.file_name, r.line_no) for r in visits.collect())
    assert got == [(1, "mar.csv", 2), (2, "mar.csv", 3), (3, "jan.csv", 2), (4, "jan.csv", 3), (5, "jan.csv", 5)]


def _line_key(row):
    return row.file_name, row.line_no


def test_both_deduplication_paths_agree(extract, spark):
    cores = spark.sparkContext.defaultParallelism
    few = data_lines(extract.coalesce(1))
    many = data_lines(extract.repartition(cores * 4))
    assert sorted(few.collect(), key=_line_key) == sorted(many.collect(), key=_line_key)
    assert many.count() == 19


def test_finding_copies_does_not_shuffle_all_lines(extract, spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # As with a table so large that Spark expects no side of a join to be small.
    spark.conf.set(threshold, "-1")
    try:
        plan = data_lines(extract)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
