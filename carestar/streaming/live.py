"""Live dashboard: series, top ten and KPI cards kept current as facts stream in.

Facts stream from the fact table's folder. Each visit counts once: the
stream deduplicates ``visit_id`` (no watermark, because a fact for an old
month still counts however late it arrives) and emits only facts it has not
seen (append mode). Its state, the seen ids, lies on the executors' disks
(RocksDB), so it may outgrow their memory.

Every trigger adds its new facts to running sums per (period, facility_id,
procedure_id, care_type_id), so its work does not grow with the triggers
before it. The dashboard tables (``series``, ``top_facilities``, ``kpis``)
follow from the sums and freshly read dimension tables. A second stream of
clock ticks starts a refresh even if no fact arrives, so that facts whose member is
added later show up with the next trigger. Each refresh writes
its sums and tables to a folder of its own and then publishes the folder with
one last write: readers (:func:`read_dashboard`) always see three tables of
the same refresh. A trigger replayed after a failure starts from the sums
before it and counts nothing twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carestar.operators import analytics
from carestar.sources.tables import STORED_VISITS_SCHEMA, Star
from carestar.streaming.loading import stream_table

SERIES = "series"
TOP_FACILITIES = "top_facilities"
KPIS = "kpis"

REFRESH_INTERVAL = "30 seconds"


def summary_from_sums(sums: DataFrame, star: Star) -> DataFrame:
    """Running sums per key ids joined to the current dimensions (the visit summary layout)."""
    fac = star.facilities.select("facility_id", "facility_code", "facility_name")
    proc = star.procedures.select("procedure_id", "procedure_code", F.col("group_name").alias("specialty"))
    care = star.care_types.select("care_type_id", "care_type_name", "category")
    return sums.join(fac, "facility_id").join(proc, "procedure_id").join(care, "care_type_id")


def refresh_tables(summary: DataFrame) -> dict[str, DataFrame]:
    """The three dashboard tables of one refresh."""
    kpis = analytics.with_rates(analytics.kpi_totals(summary)).select(
        "total", "ambulatory", "emergency", "ambulatory_pct", "emergency_pct"
    )
    return {
        SERIES: analytics.monthly_series(summary),
        TOP_FACILITIES: analytics.top_facilities(summary),
        KPIS: kpis,
    }


SUMS = "sums"
SUM_KEYS = ["period", "facility_id", "procedure_id", "care_type_id"]
SUMS_SCHEMA = "period date, facility_id long, procedure_id long, care_type_id long, total long, visits long"
PUBLISHED = "published"
PUBLISHED_SCHEMA = "folder string, epoch long"
# Older refreshes written by the running stream are removed.
KEPT_REFRESHES = 10
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def last_refresh(spark: SparkSession, sink: str, before: int | None = None) -> str | None:
    """Folder of the latest published refresh (before a given trigger), or None."""
    try:
        published = spark.read.schema(PUBLISHED_SCHEMA).parquet(os.path.join(sink, PUBLISHED))
    except AnalysisException:
        return None
    if before is not None:
        published = published.filter(F.col("epoch") < before)
    row = published.orderBy(F.desc("epoch"), F.desc("folder")).first()
    return row.folder if row else None


def read_dashboard(spark: SparkSession, sink: str) -> dict[str, DataFrame]:
    """The three dashboard tables of the latest refresh."""
    folder = last_refresh(spark, sink)
    if folder is None:
        raise FileNotFoundError(f"no refresh published in {sink}")
    return {name: spark.read.parquet(os.path.join(sink, folder, name)) for name in (SERIES, TOP_FACILITIES, KPIS)}


def _remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def start_live_refresh(
    spark: SparkSession,
    facts_source: str,
    read_dimensions: Callable[[], Star],
    sink: str,
    checkpoint: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start the live refresh.

    ``read_dimensions`` returns the current dimension tables; it is called on
    every trigger. ``interval`` is the refresh period; ``None`` processes what
    is available now and stops. ``sink`` and ``checkpoint`` belong together: a
    new checkpoint needs a new sink.
    """
    made: list[tuple[int, str]] = []

    def publish(sums: DataFrame, epoch: int) -> None:
        name = f"refresh-{epoch}-{uuid.uuid4().hex[:12]}"
        folder = os.path.join(sink, name)
        sums.write.parquet(os.path.join(folder, SUMS))
        stored = spark.read.schema(SUMS_SCHEMA).parquet(os.path.join(folder, SUMS))
        for table, rows in refresh_tables(summary_from_sums(stored, read_dimensions())).items():
            rows.write.parquet(os.path.join(folder, table))
        row = spark.createDataFrame([(name, epoch)], PUBLISHED_SCHEMA).coalesce(1)
        row.write.mode("append").partitionBy("epoch").parquet(os.path.join(sink, PUBLISHED))
        made.append((epoch, name))
        while len(made) > KEPT_REFRESHES:
            old_epoch, old_name = made.pop(0)
            _remove_folder(spark, os.path.join(sink, PUBLISHED, f"epoch={old_epoch}"))
            _remove_folder(spark, os.path.join(sink, old_name))

    def refresh(batch: DataFrame, epoch: int) -> None:
        earlier = last_refresh(spark, sink, before=epoch)
        if earlier is None:
            raise ValueError(f"{sink} holds refreshes of another checkpoint")
        sums = spark.read.schema(SUMS_SCHEMA).parquet(os.path.join(sink, earlier, SUMS))
        new = batch.filter("visit_id is not null").groupBy(*SUM_KEYS).agg(F.sum("quantity").alias("total"), F.count(F.lit(1)).alias("visits"))
        both = sums.unionByName(new).groupBy(*SUM_KEYS)
        publish(both.agg(F.sum("total").alias("total"), F.sum("visits").alias("visits")), epoch)

    if last_refresh(spark, sink) is None:
        publish(spark.createDataFrame([], SUMS_SCHEMA), -1)

    facts = stream_table(spark, facts_source, STORED_VISITS_SCHEMA)
    new_facts = facts.select("visit_id", *SUM_KEYS, "quantity").dropDuplicates(["visit_id"])
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    ticks = ticks.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in new_facts.schema))
    writer = new_facts.unionByName(ticks).writeStream.outputMode("append").foreachBatch(refresh).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    # A stream keeps the settings it was started with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def run_live_refresh(
    spark: SparkSession,
    facts_source: str,
    read_dimensions: Callable[[], Star],
    sink: str,
    checkpoint: str,
) -> dict[str, DataFrame]:
    """Process every fact available now and return the three refreshed tables."""
    query = start_live_refresh(spark, facts_source, read_dimensions, sink, checkpoint, interval=None)
    query.awaitTermination()
    return read_dashboard(spark, sink)
