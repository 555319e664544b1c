"""The denormalised visit view over a star, and its pre-aggregated summary.

Stored facts may repeat (a batch appended twice): each ``visit_id`` counts
once. Facts whose facility, procedure or care type has no dimension row are
left out (inner joins), as the view of the star defines them.

Every dashboard figure is a sum of quantity grouped by dimension attributes,
so :func:`visit_summary` first sums distinct facts per (period, facility_id,
procedure_id, care_type_id) and joins the dimensions to that much smaller
table. Catalyst does not push aggregates below joins by itself; doing it here
means the dimension joins never see raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.quality import distinct_visits
from carestar.sources.tables import Star

VIEW_COLUMNS = [
    "visit_id",
    "period",
    "year",
    "month",
    "facility_code",
    "facility_name",
    "procedure_code",
    "procedure_name",
    "specialty",
    "complexity",
    "care_type_name",
    "category",
    "quantity",
]


def _dims(star: Star) -> tuple[DataFrame, DataFrame, DataFrame]:
    fac = star.facilities.select("facility_id", "facility_code", "facility_name")
    proc = star.procedures.select(
        "procedure_id", "procedure_code", "procedure_name", F.col("group_name").alias("specialty")
    )
    # A handful of care types. Spark cannot tell and would deal all facts into that many parts.
    care = F.broadcast(star.care_types.select("care_type_id", "care_type_name", "category"))
    return fac, proc, care


def visits_view(star: Star) -> DataFrame:
    """One row per distinct stored visit with all three dimension rows present."""
    fac, proc, care = _dims(star)
    facts = distinct_visits(star.visits.select(
        "visit_id", "period", "facility_id", "procedure_id", "care_type_id", "complexity", "quantity"
    ))
    return (
        facts.join(fac, "facility_id")
        .join(proc, "procedure_id")
        .join(care, "care_type_id")
        .withColumn("year", F.year("period"))
        .withColumn("month", F.month("period"))
        .select(*VIEW_COLUMNS)
    )


def visit_summary(star: Star) -> DataFrame:
    """Sum of quantity and count of distinct visits per period and dimension member.

    Columns: period, facility_code, facility_name, procedure_code, specialty,
    care_type_name, category, total (bigint), visits (bigint).
    """
    fac, proc, care = _dims(star)
    facts = distinct_visits(
        star.visits.select("visit_id", "period", "facility_id", "procedure_id", "care_type_id", "quantity")
    )
    summed = facts.groupBy("period", "facility_id", "procedure_id", "care_type_id").agg(
        F.sum("quantity").cast("long").alias("total"), F.count(F.lit(1)).alias("visits")
    )
    return (
        summed.join(fac, "facility_id")
        .join(proc, "procedure_id")
        .join(care, "care_type_id")
        .select(
            "period",
            "facility_code",
            "facility_name",
            "procedure_code",
            "specialty",
            "care_type_name",
            "category",
            "total",
            "visits",
        )
    )


def file_totals(star: Star, *by: str) -> DataFrame:
    """Visits and sum of quantity per month, facility name, specialty, category and column of ``by``.

    Each row of ``star.visits`` counts, so visit ids must not repeat. A specialty has many
    procedures, so facts are first summed by specialty, category and facility id; only these
    sums are joined to facility names.
    """
    fac, proc, care = _dims(star)
    keys = ["period", "facility_id", "specialty", "category", *by]
    placed = star.visits.join(proc.select("procedure_id", "specialty"), "procedure_id").join(care, "care_type_id")
    summed = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"), F.sum("quantity").alias("total"))
    return summed.join(fac, "facility_id").groupBy("period", "facility_name", "specialty", "category", *by).agg(
        F.sum("visits").alias("visits"), F.sum("total").cast("long").alias("total")
    )
