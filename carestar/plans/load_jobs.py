"""Jobs that write: loads, the streaming load, the live refresh and the dashboard snapshot.

Each job takes a SparkSession and the data folder, writes into a fresh
folder under the session's checkpoint root (``spark.checkpoint.dir``) and
returns what it produced, read back from what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.ordering import positions
from carestar.plans import load, maintenance, snapshot
from carestar.session import new_work_dir
from carestar.sources.csv import landed_csv_lines
from carestar.sources.tables import read_stored_star, read_table
from carestar.streaming import live, loading


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh load of the whole landed extract; returns the loaded visits."""
    store = new_work_dir(spark, "load-star")
    return load.load_star(spark, read_table(spark, folder, "extract_lines"), store)


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the landed extract; returns the summary kept beside its facts, from which every dashboard choice is answered."""
    store = new_work_dir(spark, "summary")
    load.load_star(spark, read_table(spark, folder, "extract_lines"), store)
    return load.read_summary(spark, store)


def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh load of the landed CSV files, malformed lines set aside; returns the loaded visits."""
    files = read_table(spark, folder, "csv_files")
    return load.load_csv(spark, landed_csv_lines(files), files, new_work_dir(spark, "csv-load"))


def star_reset(spark: SparkSession, folder: str) -> DataFrame:
    """A store with the stored star, replaced by a fresh load of the extract; rows before and after per table.

    The stored tables stay as they are: the star goes into a fresh store first.
    """
    store = new_work_dir(spark, "reset")
    load.create_store(read_stored_star(spark, folder), read_table(spark, folder, "loaded_files"), store)
    return load.reset_store(spark, read_table(spark, folder, "extract_lines"), store)


def star_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired copy of the stored star in a new store; returns its facts."""
    return load.repair_store(read_stored_star(spark, folder), new_work_dir(spark, "repair"))


def set_aside_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that a repair takes out of the stored star, with the rule each breaks, read from the repaired store."""
    store = new_work_dir(spark, "repair")
    load.repair_store(read_stored_star(spark, folder), store)
    return spark.read.parquet(os.path.join(store, load.SET_ASIDE)).select("table_name", "row_id", "reason")


def files_by_name(extract: DataFrame) -> DataFrame:
    """Every landed file with its position in file-name order, built on the cluster."""
    names = extract.select("file_name").distinct()
    return positions(names, ["file_name"], "list_index")


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per committed run of a store restored from the ledger and the landed extract."""
    return load.load_runs(spark, _restored_store(spark, folder))


def _restored_store(spark: SparkSession, folder: str) -> str:
    store = new_work_dir(spark, "restored")
    maintenance.restore_store(spark, read_table(spark, folder, "extract_lines"), read_table(spark, folder, "loaded_files"), store)
    return store


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compacts a store of many runs; visits and quantity per load run and month, read from the new files."""
    store = _restored_store(spark, folder)
    maintenance.compact_store(spark, store)
    facts = load.read_store_table(spark, store, load.FACT_VISIT).groupBy(F.col("loaded_by").alias("run_id"), "period")
    return facts.agg(F.count("*").alias("visits"), F.sum("quantity").alias("quantity"))


def run_rollback(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Takes one load run back, by default the latest that committed a landed file; returns the remaining visits."""
    store = _restored_store(spark, folder)
    if run_id is None:
        landed = read_table(spark, folder, "extract_lines").select("file_name").distinct()
        ledger = read_table(spark, folder, "loaded_files").join(landed, "file_name", "left_semi")
        entry = F.struct("committed_at", F.col(load.RUN).alias("run_id"))
        last = maintenance.first_runs(ledger).agg(F.max(entry).alias("last")).first()["last"]
        run_id = last and last["run_id"]
    if run_id is not None:
        maintenance.rollback_run(spark, store, run_id)
    return load.read_store_visits(spark, store)


def listed_file_load(spark: SparkSession, folder: str, file_names: list[str] | None = None) -> DataFrame:
    """Fresh load of listed files in list order; by default every landed file in name order."""
    extract = read_table(spark, folder, "extract_lines")
    names = file_names if file_names is not None else files_by_name(extract)
    store = new_work_dir(spark, "listed-load")
    return load.listed_file_load(spark, extract, names, store)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Pending files of the extract loaded on top of the stored star; returns the new facts.

    The stored tables stay as they are: the star goes into a fresh store first.
    """
    store = new_work_dir(spark, "incremental")
    load.create_store(read_stored_star(spark, folder), read_table(spark, folder, "loaded_files"), store)
    return load.incremental_load(spark, read_table(spark, folder, "extract_lines"), store)


def load_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming load of the landed lines; returns the loaded visits."""
    work = new_work_dir(spark, "load-stream")
    return loading.load_stream(
        spark,
        os.path.join(folder, "extract_lines.parquet"),
        os.path.join(work, "store"),
        os.path.join(work, "checkpoint"),
    )


def _live(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    work = new_work_dir(spark, "live")
    return live.run_live_refresh(
        spark,
        os.path.join(folder, "stored_visits.parquet"),
        lambda: read_stored_star(spark, folder),
        os.path.join(work, "sink"),
        os.path.join(work, "checkpoint"),
    )


def live_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series kept current while facts stream in (final state)."""
    return _live(spark, folder)[live.SERIES]


def live_top_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten facilities kept current while facts stream in (final state)."""
    return _live(spark, folder)[live.TOP_FACILITIES]


def live_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPI cards kept current while facts stream in (final state)."""
    return _live(spark, folder)[live.KPIS]


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's KPI cards from one snapshot, with series and rankings written alongside."""
    out = new_work_dir(spark, "snapshot")
    return snapshot.dashboard_snapshot(
        spark, read_stored_star(spark, folder), read_table(spark, folder, "dashboard_requests"), out
    ).withColumn("series_rows", F.col("series_rows").cast("long"))
