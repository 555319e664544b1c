"""Dashboard snapshot: every request's KPI cards, series and ranking from one star snapshot.

The request cube (sums per facility name, specialty, period and category) is
checkpointed once; the series, the top ten and the KPI cards of every request
are all computed from that one materialised cube, so they agree even if the
star is appended to while the job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.labels import utc_stamp
from carestar.operators import analytics, requests
from carestar.operators.star import visit_summary
from carestar.sources.tables import Star

SERIES = "request_series"
TOP = "request_top_facilities"
KPIS = "request_kpis"

SNAPSHOT_COLUMNS = [
    "request_id",
    "total",
    "ambulatory",
    "emergency",
    "ambulatory_pct",
    "emergency_pct",
    "total_label",
    "ambulatory_label",
    "emergency_label",
    "top_facility",
    "series_rows",
    "as_of",
]


def dashboard_snapshot(spark: SparkSession, star: Star, dashboard_requests: DataFrame, out: str) -> DataFrame:
    """Write each request's series and top ten under ``out`` and return its KPI cards."""
    cube = requests.request_cube(visit_summary(star)).checkpoint(eager=True)
    sels = requests.selections(dashboard_requests)

    requests.request_series(sels, cube).write.parquet(os.path.join(out, SERIES))
    requests.request_top_facilities(sels, cube).write.parquet(os.path.join(out, TOP))
    series = spark.read.parquet(os.path.join(out, SERIES))
    top = spark.read.parquet(os.path.join(out, TOP))

    series_rows = series.groupBy("request_id").agg(F.count(F.lit(1)).alias("series_rows"))
    first = top.filter(F.col("rank") == 1).select("request_id", F.col("facility_name").alias("top_facility"))
    cards = analytics.with_labels(requests.request_kpis(sels, cube))
    stamps = sels.select("request_id", utc_stamp(F.col("requested_at")).alias("as_of"))
    result = (
        cards.join(first, "request_id", "left")
        .join(series_rows, "request_id", "left")
        .join(stamps, "request_id")
        .withColumn("series_rows", F.coalesce(F.col("series_rows"), F.lit(0)).cast("long"))
        .select(*SNAPSHOT_COLUMNS)
    )
    result.write.parquet(os.path.join(out, KPIS))
    return spark.read.parquet(os.path.join(out, KPIS))
