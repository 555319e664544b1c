"""Replacing and repairing stores, on made-up lines and members."""

from __future__ import annotations

import pytest

from carestar.operators.quality import star_validation
from carestar.operators.repair import repair_star
from carestar.plans import load
from carestar.sources.csv import landed_csv_lines
from carestar.sources.tables import read_stored_star

from .fixtures import extract_df


def test_interrupted_reset_leaves_the_old_store(spark, tmp_path, monkeypatch):
    extract, store = extract_df(spark), str(tmp_path / "store")
    load.load_star(spark, extract.filter("file_name = 'jan.csv'"), store)
    old = load.read_store_visits(spark, store)
    before = sorted(old.collect())

    def fail(*_, **__):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(load, "_commit", fail)
        with pytest.raises(OSError):
            load.reset_store(spark, extract, store)
    assert sorted(load.read_store_visits(spark, store).collect()) == before

    first = {r.table_name: r for r in load.reset_store(spark, extract, store).collect()}
    assert (first["fact_visit"].rows_before, first["fact_visit"].rows_after, first["fact_visit"].last_id) == (3, 10, 10)
    assert (first["ledger"].rows_before, first["ledger"].rows_after, first["ledger"].last_id) == (1, 4, None)
    assert sorted(old.collect()) == before  # a reader that had begun keeps the old store
    assert load.read_store_visits(spark, store).count() == 10
    again = load.reset_store(spark, extract, store).collect()
    assert {(r.table_name, r.rows_after, r.last_id) for r in again} == {(r.table_name, r.rows_after, r.last_id) for r in first.values()}
    assert load.incremental_load(spark, extract, store).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_star_is_valid_and_stays_the_same(spark, data_root, scale):
    star = read_stored_star(spark, f"{data_root}/{scale}")
    repaired, removed = repair_star(star)
    assert all(r.passed for r in star_validation(repaired).collect())
    assert star.visits.select("visit_id").distinct().count() == (
        repaired.visits.count() + removed.filter("table_name = 'stored_visits'").select("row_id").distinct().count()
    )
    again, nothing = repair_star(repaired)
    assert nothing.count() == 0
    assert sorted(again.visits.collect(), key=str) == sorted(repaired.visits.collect(), key=str)


def test_csv_load_accounts_for_every_line(spark, data_root, tmp_path):
    files = spark.read.parquet(f"{data_root}/sf0.001/csv_files.parquet")
    lines, store = landed_csv_lines(files), str(tmp_path / "store")
    load.load_csv(spark, lines, files, store)
    report = spark.read.parquet(f"{store}/load_report").toPandas()
    assert len(report) == files.count()
    assert report["read"].sum() == lines.count()
    assert (report["read"] == report[["malformed", "dropped", "quarantined", "loaded"]].sum(axis=1)).all()
    assert spark.read.parquet(f"{store}/malformed").count() == report["malformed"].sum() > 0
