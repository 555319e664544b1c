"""Streaming load and live refresh equal their batch counterparts, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carestar.operators import analytics
from carestar.operators.star import visit_summary
from carestar.plans import load
from carestar.sources.tables import Star, read_stored_star
from carestar.streaming import live, loading

from .fixtures import extract_df
from .helpers import assert_same


def _land_files(extract, folder):
    """Write each landed file as its own Parquet file, in arrival order, as a landing folder would get them."""
    names = [r.file_name for r in extract.select("file_name", "received_at").distinct().orderBy("received_at", "file_name").collect()]
    for i, name in enumerate(names):
        extract.filter(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
        # File sources order by modification time: make arrival order explicit.
        for root, _, files in os.walk(os.path.join(folder, f"part{i:03d}")):
            for f in files:
                os.utime(os.path.join(root, f), (1_000_000 + i, 1_000_000 + i))


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    extract = extract_df(spark)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land_files(extract, landing)
    files = sorted(
        os.path.join(root, f) for root, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")
    )
    flat = str(tmp_path / "flat")
    os.makedirs(flat)
    for i, path in enumerate(files):
        target = os.path.join(flat, f"{i:03d}.parquet")
        os.link(path, target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))

    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "cp")
    first = loading.start_load_stream(spark, flat, store, checkpoint, files_per_trigger=2)
    first.awaitTermination()
    # A restart over the same landing folder loads nothing twice.
    second = loading.start_load_stream(spark, flat, store, checkpoint, files_per_trigger=2)
    second.awaitTermination()
    streamed = load.read_store_visits(spark, store)
    batch = load.fresh_load_frames(extract).visits
    assert_same(streamed, batch.toPandas())
    ledger = spark.read.parquet(os.path.join(store, load.LEDGER))
    assert ledger.count() == ledger.select("file_name").distinct().count() == 4


def test_incremental_rerun_loads_nothing(spark, tmp_path):
    extract = extract_df(spark)
    store = str(tmp_path / "store")
    load.create_empty_store(spark, store)
    new = load.incremental_load(spark, extract.filter(F.col("file_name") != "mar.csv"), store, run_id="one")
    assert new.count() == 8
    more = load.incremental_load(spark, extract, store, run_id="two")
    assert sorted(r.visit_id for r in more.collect()) == [9, 10]
    again = load.incremental_load(spark, extract, store, run_id="three")
    assert again.count() == 0
    assert_same(load.read_store_visits(spark, store), load.fresh_load_frames(extract).visits.toPandas())


def test_live_refresh_equals_batch(spark, sf001, tmp_path):
    tables = live.run_live_refresh(
        spark,
        os.path.join(sf001, "stored_visits.parquet"),
        lambda: read_stored_star(spark, sf001),
        str(tmp_path / "sink"),
        str(tmp_path / "cp"),
    )
    summary = visit_summary(read_stored_star(spark, sf001))
    assert_same(tables[live.SERIES], analytics.monthly_series(summary).toPandas())
    assert_same(tables[live.TOP_FACILITIES], analytics.top_facilities(summary).toPandas())
    kpis = analytics.with_rates(analytics.kpi_totals(summary))
    assert_same(tables[live.KPIS], kpis.toPandas())


def test_uncommitted_run_stays_invisible(spark, tmp_path):
    extract = extract_df(spark)
    store = str(tmp_path / "store")
    load.create_empty_store(spark, store)
    load.incremental_load(spark, extract.filter(F.col("file_name") != "mar.csv"), store)
    # A run that stopped after writing facts and ledger rows but before its commit row.
    stray = load.read_store_table(spark, store, load.FACT_VISIT).limit(1).withColumn("visit_id", F.lit(999).cast("long"))
    stray.withColumn(load.RUN, F.lit("stopped")).write.mode("append").partitionBy(load.RUN, "period").parquet(
        os.path.join(store, load.FACT_VISIT)
    )
    spark.createDataFrame(
        [("mar.csv", None, "stopped", "stopped")], "file_name string, committed_at timestamp, run_id string, load_run string"
    ).write.mode("append").partitionBy(load.RUN).parquet(os.path.join(store, load.LEDGER))
    assert load.read_store_table(spark, store, load.FACT_VISIT).filter("visit_id = 999").count() == 0
    more = load.incremental_load(spark, extract, store)
    assert sorted(r.visit_id for r in more.collect()) == [9, 10]
    assert_same(load.read_store_visits(spark, store), load.fresh_load_frames(extract).visits.toPandas())


def test_live_refresh_across_restarts_counts_each_visit_once(spark, sf001, tmp_path):
    facts = spark.read.parquet(os.path.join(sf001, "stored_visits.parquet"))
    landing = str(tmp_path / "facts")
    # Three arriving files: early months, later months, then a repeat of one early month.
    early = F.col("period") < F.lit("2021-01-01").cast("date")
    first, second = facts.filter(early), facts.filter(~early | F.col("period").isNull())
    first.coalesce(1).write.parquet(os.path.join(landing, "a"))
    second.coalesce(1).write.parquet(os.path.join(landing, "b"))
    flat = str(tmp_path / "flat")
    os.makedirs(flat)

    def land(name: str, i: int) -> None:
        for root, _, files in os.walk(os.path.join(landing, name)):
            for f in files:
                if f.endswith(".parquet"):
                    target = os.path.join(flat, f"{i:03d}.parquet")
                    os.link(os.path.join(root, f), target)

    land("a", 0)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "cp")
    def dims():
        return read_stored_star(spark, sf001)

    seen = live.run_live_refresh(spark, flat, dims, sink, checkpoint)
    before = seen[live.KPIS].first()
    assert before.total == sum(r.total for r in seen[live.SERIES].collect())
    land("b", 1)
    first.filter(F.col("period") == F.lit("2019-06-01").cast("date")).coalesce(1).write.parquet(
        os.path.join(landing, "c")
    )
    land("c", 2)

    def dims_during_refresh():
        # While a refresh is under way, readers still get the one before, whole.
        during = live.read_dashboard(spark, sink)
        assert during[live.KPIS].first() == before
        assert sum(r.total for r in during[live.SERIES].collect()) == before.total
        return dims()

    tables = live.run_live_refresh(spark, flat, dims_during_refresh, sink, checkpoint)
    summary = visit_summary(read_stored_star(spark, sf001))
    assert_same(tables[live.SERIES], analytics.monthly_series(summary).toPandas())
    assert_same(tables[live.KPIS], analytics.with_rates(analytics.kpi_totals(summary)).toPandas())


def test_refresh_without_new_facts_finds_new_members(spark, sf001, tmp_path):
    star = read_stored_star(spark, sf001)
    hidden = star.visits.groupBy("facility_id").count().orderBy(F.desc("count")).first().facility_id
    partial = Star(star.facilities.filter(F.col("facility_id") != hidden), star.procedures, star.care_types, star.visits)
    source = os.path.join(sf001, "stored_visits.parquet")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "cp")
    before = live.run_live_refresh(spark, source, lambda: partial, sink, checkpoint)[live.KPIS].first()
    after = live.run_live_refresh(spark, source, lambda: star, sink, checkpoint)
    assert after[live.KPIS].first().total > before.total
    assert_same(after[live.SERIES], analytics.monthly_series(visit_summary(star)).toPandas())


def test_load_runs_report_each_committed_run(spark, tmp_path):
    extract = extract_df(spark)
    store = str(tmp_path / "store")
    load.create_empty_store(spark, store)
    load.incremental_load(spark, extract.filter(F.col("file_name") != "mar.csv"), store, run_id="one")
    load.incremental_load(spark, extract, store, run_id="two")
    runs = {r.load_run: r for r in load.load_runs(spark, store).collect()}
    assert set(runs) == {"one", "two"}
    assert (runs["one"].files, runs["one"].loaded, runs["one"].quarantined, runs["one"].dropped) == (3, 8, 7, 2)
    assert (runs["two"].files, runs["two"].read, runs["two"].loaded) == (1, 2, 2)
