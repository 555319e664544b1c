"""Landed input that is split, repeated or incomplete in unusual ways."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carestar.plans import load, star_jobs
from carestar.sources.csv import read_listed_extracts
from carestar.sources.extract import data_lines
from carestar.streaming import loading

from .fixtures import extract_df
from .helpers import assert_same


def test_stream_loads_a_file_whose_lines_arrive_in_two_parts(spark, tmp_path):
    extract = extract_df(spark)
    landing, store, checkpoint = (str(tmp_path / name) for name in ("landing", "store", "checkpoint"))
    os.makedirs(landing)
    for i, part in enumerate([F.col("line_no") <= 3, F.col("line_no") > 3]):
        extract.where(part).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        (path,) = (tmp_path / f"part{i}").glob("*.parquet")
        os.link(path, os.path.join(landing, f"{i}.parquet"))
        # One part per run, with a restart between them.
        loading.start_load_stream(spark, landing, store, checkpoint, files_per_trigger=1).awaitTermination()
    loading.start_load_stream(spark, landing, store, checkpoint, files_per_trigger=1).awaitTermination()
    columns = ["file_name", "line_no", "quantity", "facility_code"]
    batch = load.fresh_load_frames(extract).visits.select(columns)
    assert_same(load.read_store_visits(spark, store).select(columns), batch.toPandas())


def test_single_repeated_lines_are_read_once(spark):
    # Made-up lines: one repeats, without its file having been landed twice.
    extract = extract_df(spark)
    extra = extract.where("file_name = 'jan.csv' and line_no = 4")
    keys = ["file_name", "line_no"]
    got = data_lines(extract.unionByName(extra)).groupBy(keys).count().collect()
    assert len(got) == extract.where("line_no > 1").select(keys).distinct().count()
    assert all(r["count"] == 1 for r in got)


def test_missing_group_names_are_reported_but_load(spark, tmp_path):
    extract = extract_df(spark).withColumn("group_name", F.lit(None).cast("string"))
    store = str(tmp_path / "store")
    assert load.load_star(spark, extract, store).count() > 0
    gaps = load.read_store_table(spark, store, load.MEMBER_GAPS).collect()
    assert [(r.table_name, r.column_name) for r in gaps] == [("stored_procedures", "group_name")]


def test_folder_in_a_file_list_is_refused(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "jan.csv").write_text("h\n1,2,3,4,5,6,7,8,9,10,11,12\n", encoding="latin-1")
    with pytest.raises(ValueError, match="folders"):
        read_listed_extracts(spark, [str(tmp_path / "landed")])


def test_request_totals_do_not_depend_on_json_settings(spark, sf001):
    expected = star_jobs.request_kpis(spark, sf001).toPandas()
    spark.conf.set("spark.sql.jsonGenerator.ignoreNullFields", "false")
    try:
        assert_same(star_jobs.request_kpis(spark, sf001), expected)
    finally:
        spark.conf.unset("spark.sql.jsonGenerator.ignoreNullFields")
