"""Every dashboard request answered at once.

A request is a pair of lists (facility names, specialties); a null or empty
list sets no condition and null elements match nothing. Requests that ask for
the same pair share one *selection*, identified by a canonical text key, so
repeated choices are computed once.

Visits are first summed per (facility_name, specialty, period, category).
Selections naming facilities are exploded to one row per name and joined to
that cube by name (then checked against their specialty list). A specialty
holds a large part of the cube, so for selections naming only specialties, and
for the unfiltered one, the cube is first summed to the columns a result needs.
No request is ever paired with visits outside its choice, and the per-request
results are joined back by selection key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.analytics import TOP_N, kpi_sums, rank_order, with_rates
from carestar.operators.ordering import top_n_per_group


def _condition(values: Column) -> Column:
    """Canonical condition of one list: null for no condition, else sorted distinct non-null values."""
    kept = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))
    return F.when(values.isNotNull() & (F.size(values) > 0), kept)


def selections(requests: DataFrame) -> DataFrame:
    """request_id -> selection key and its two canonical conditions."""
    fac = _condition(F.col("facility_names"))
    spec = _condition(F.col("specialties"))
    return requests.select(
        "request_id",
        "requested_at",
        fac.alias("fac_cond"),
        spec.alias("spec_cond"),
    ).withColumn("sel_key", F.to_json(F.struct(F.col("fac_cond").alias("f"), F.col("spec_cond").alias("s")), {"ignoreNullFields": "true"}))


UNFILTERED_KEY = "{}"


def request_cube(summary: DataFrame) -> DataFrame:
    """Sum of quantity per facility name, specialty, period and category."""
    return summary.groupBy("facility_name", "specialty", "period", "category").agg(
        F.sum("total").cast("long").alias("total")
    )


def selected_sums(cube: DataFrame, sels: DataFrame, by: list[str]) -> DataFrame:
    """Total of every distinct selection (``sel_key``) per value of the ``by`` columns."""

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, *by).agg(F.sum("total").cast("long").alias("total"))

    distinct = sels.select("sel_key", "fac_cond", "spec_cond").dropDuplicates(["sel_key"])
    by_facility = (
        distinct.filter(F.col("fac_cond").isNotNull())
        .select("sel_key", "spec_cond", F.explode("fac_cond").alias("facility_name"))
        .join(cube, "facility_name")
        .filter(F.col("spec_cond").isNull() | F.coalesce(F.array_contains("spec_cond", F.col("specialty")), F.lit(False)))
    )
    by_specialty = (
        distinct.filter(F.col("fac_cond").isNull() & F.col("spec_cond").isNotNull())
        .select("sel_key", F.explode("spec_cond").alias("specialty"))
        .join(summed(cube, "specialty"), "specialty")
    )
    # The unfiltered selection has a constant key; the final join by key drops it when no
    # request asks for it.
    everything = summed(cube).withColumn("sel_key", F.lit(UNFILTERED_KEY))
    cols = ["sel_key", *by, "total"]
    matched = by_facility.select(*cols).unionByName(by_specialty.select(*cols)).unionByName(everything.select(*cols))
    return summed(matched, "sel_key")


def request_series(sels: DataFrame, cube: DataFrame) -> DataFrame:
    """Per request: sum of quantity per period and category of its selected visits."""
    return sels.select("request_id", "sel_key").join(selected_sums(cube, sels, ["period", "category"]), "sel_key").select(
        "request_id", "period", "category", "total"
    )


def request_top_facilities(sels: DataFrame, cube: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per request: the ``n`` facility names with the largest selected totals."""
    ranked = top_n_per_group(selected_sums(cube, sels, ["facility_name"]), ["sel_key"], n, rank_order())
    return sels.select("request_id", "sel_key").join(ranked, "sel_key").select(
        "request_id", "rank", "facility_name", "total"
    )


def request_kpis(sels: DataFrame, cube: DataFrame) -> DataFrame:
    """Per request (all of them): KPI totals and rates; zeros when nothing is selected."""
    per_selection = selected_sums(cube, sels, ["category"]).groupBy("sel_key").agg(*kpi_sums())
    joined = sels.select("request_id", "sel_key").join(per_selection, "sel_key", "left").na.fill(
        0, ["total", "ambulatory", "emergency"]
    )
    return with_rates(joined).select(
        "request_id", "total", "ambulatory", "emergency", "ambulatory_pct", "emergency_pct"
    )
