"""Compaction, rollback and restoring of stores, and what a new batch reads, on made-up lines."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from carestar.plans import load, maintenance

from .fixtures import extract_df


def visits(spark, store):
    return sorted(load.read_store_visits(spark, store).collect(), key=str)


@pytest.fixture(scope="module")
def loaded_twice(spark, tmp_path_factory):
    """A store that took January and February, then March."""
    extract, store = extract_df(spark), str(tmp_path_factory.mktemp("stores") / "store")
    load.create_empty_store(spark, store)
    load.incremental_load(spark, extract.filter("file_name <> 'mar.csv'"), store, run_id="one")
    load.incremental_load(spark, extract, store, run_id="two")
    return extract, store


@pytest.fixture
def two_runs(loaded_twice, tmp_path):
    """A copy of that store for one test."""
    extract, store = loaded_twice
    return extract, shutil.copytree(store, str(tmp_path / "store"))


def test_compaction_keeps_rows_runs_and_reports(spark, two_runs):
    extract, store = two_runs
    before, reader = visits(spark, store), load.read_store_visits(spark, store)
    reports = sorted(load.load_runs(spark, store).collect())
    maintenance.compact_store(spark, store)
    assert visits(spark, store) == before == sorted(reader.collect(), key=str)
    assert sorted(load.load_runs(spark, store).collect()) == reports
    facts = load.read_store_table(spark, store, load.FACT_VISIT)
    assert {r.loaded_by: r["count"] for r in facts.groupBy("loaded_by").count().collect()} == {"one": 8, "two": 2}
    assert facts.select(load.RUN).distinct().count() == 1
    commits = load.read_commits(spark, store).count()
    maintenance.compact_store(spark, store)
    assert load.read_commits(spark, store).count() == commits
    assert load.incremental_load(spark, extract, store, partial_files=True).count() == 0
    old = maintenance.replaced_folders(spark, store, "0 seconds").collect()
    assert {(r.table_name, r.load_run) for r in old} >= {("fact_visit", "one"), ("fact_visit", "two")}
    assert all(r.table_name == "fact_visit" for r in old) and maintenance.replaced_folders(spark, store).count() == 0


@pytest.mark.parametrize("compacted", [False, True])
def test_rollback_makes_files_pending_again(spark, two_runs, compacted):
    extract, store = two_runs
    before = visits(spark, store)
    if compacted:
        maintenance.compact_store(spark, store)
    assert maintenance.rollback_run(spark, store, "two")
    left = visits(spark, store)
    assert left == [r for r in before if r.file_name != "mar.csv"]
    assert not maintenance.rollback_run(spark, store, "two") and not maintenance.rollback_run(spark, store, "unknown")
    used = {r.facility_code for r in left}
    assert {r.facility_code for r in load.read_store_star(spark, store).facilities.collect()} == used
    again = load.incremental_load(spark, extract, store)
    assert sorted(r.visit_id for r in again.collect()) == [11, 12]
    assert {r[1:] for r in visits(spark, store)} == {r[1:] for r in before}


def test_rollback_keeps_members_that_later_facts_use(spark, two_runs):
    _, store = two_runs
    before = visits(spark, store)
    assert maintenance.rollback_run(spark, store, "one")
    assert visits(spark, store) == [r for r in before if r.file_name == "mar.csv"] != []


def test_a_batch_reads_only_runs_that_took_its_files(spark, two_runs):
    _, store = two_runs
    files = spark.createDataFrame([("mar.csv",)], "file_name string")
    taken = load.taken_lines(spark, store, files)
    assert sorted(taken.collect()) == [("mar.csv", 2), ("mar.csv", 3)]
    read = [f for f in taken.inputFiles() if "/fact_visit/" in f or "/quarantine/" in f]
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert read and "PartitionFilters" in plan and "two" in plan
    assert load.taken_lines(spark, store, files.limit(0)).count() == 0


def test_next_visit_id_needs_no_facts(spark, two_runs, monkeypatch):
    _, store = two_runs
    runs = load.committed_runs(spark, store)
    monkeypatch.setattr(load, "read_store_table", None)
    assert load.last_visit_id(spark, store, runs) == 10


def test_restored_store_equals_fresh_load(spark, tmp_path):
    extract, store = extract_df(spark), str(tmp_path / "store")
    ledger = spark.createDataFrame(
        [("jan.csv", "a", 1), ("feb.csv", "b", 2), ("empty.csv", "b", 2), ("jan.csv", "b", 2), ("gone.csv", "c", 3)], "file_name string, run_id string, day int"
    ).select("file_name", F.timestamp_seconds(F.col("day") * 86400).alias("committed_at"), "run_id")
    maintenance.restore_store(spark, extract, ledger, store)
    fresh = load.fresh_load_frames(extract.filter("file_name <> 'mar.csv'")).visits
    assert visits(spark, store) == sorted(fresh.collect(), key=str)
    runs = {r.load_run: (r.files, r.loaded) for r in load.load_runs(spark, store).collect()}
    assert {k: v for k, v in runs.items() if not k.startswith("restored")} == {"a": (1, 3), "b": (3, 5), "c": (1, 0)}
    assert maintenance.rollback_run(spark, store, "b")
    assert {r.file_name for r in visits(spark, store)} == {"jan.csv"}
    assert sorted(r.visit_id for r in load.incremental_load(spark, extract, store).collect()) == list(range(9, 16))


def corrected_january(extract):
    """Made-up correction of January: every quantity is 5."""
    quantity = F.when(F.col("line_no") > 1, F.lit("5")).otherwise(F.col("quantity_raw"))
    return extract.filter("file_name = 'jan.csv'").withColumn("quantity_raw", quantity)


def summary_of(rows):
    """Count and sum per month, facility, specialty and category, in plain Python."""
    sums = {}
    for r in rows:
        visits_total = sums.setdefault((r.period, r.facility_name, r.specialty, r.category), [0, 0])
        visits_total[0] += 1
        visits_total[1] += r.quantity
    return sorted((*k, *v) for k, v in sums.items())


def summary(spark, store):
    return sorted(map(tuple, load.read_summary(spark, store).collect()))


def test_correction_replaces_only_its_file(spark, two_runs):
    extract, store = two_runs
    before, reader = visits(spark, store), load.read_store_visits(spark, store)
    new = maintenance.correct_files(spark, corrected_january(extract), store, run_id="better")
    after = visits(spark, store)
    others = [r for r in before if r.file_name != "jan.csv"]
    january = [r for r in after if r.file_name == "jan.csv"]
    assert [(r.visit_id, r[1:]) for r in after if r.file_name != "jan.csv"] == [(r.visit_id, r[1:]) for r in others]
    assert sorted(r.visit_id for r in january) == sorted(r.visit_id for r in new.collect()) == [11, 12, 13]
    assert {r.quantity for r in january} == {5}
    assert sorted(reader.collect(), key=str) == before
    star = load.read_store_star(spark, store)
    assert {r.facility_code for r in star.facilities.collect()} == {r.facility_code for r in after}
    assert load.incremental_load(spark, extract, store, partial_files=True).count() == 0
    assert summary(spark, store) == summary_of(after)


@pytest.mark.parametrize("compacted", [False, True])
def test_correction_twice_and_taken_back(spark, two_runs, compacted):
    extract, store = two_runs
    before = visits(spark, store)
    maintenance.correct_files(spark, corrected_january(extract), store, run_id="better")
    once = visits(spark, store)
    maintenance.correct_files(spark, corrected_january(extract), store, run_id="again")
    assert sorted(r[1:] for r in visits(spark, store)) == sorted(r[1:] for r in once)
    if compacted:
        maintenance.compact_store(spark, store)
    assert maintenance.rollback_run(spark, store, "again") and visits(spark, store) == once
    assert maintenance.rollback_run(spark, store, "better") and visits(spark, store) == before
    assert summary(spark, store) == summary_of(before)


def test_summary_is_the_same_after_one_or_several_runs(spark, two_runs, tmp_path):
    extract, store = two_runs
    load.load_star(spark, extract, str(tmp_path / "at-once"))
    assert summary(spark, store) == summary(spark, str(tmp_path / "at-once")) == summary_of(visits(spark, store))
    maintenance.rollback_run(spark, store, "two")
    assert summary(spark, store) == summary_of(visits(spark, store))
