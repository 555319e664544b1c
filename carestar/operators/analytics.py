"""Dashboard figures over the visit summary: series, KPI cards, rankings, filter choices.

All functions take the summary of :func:`carestar.operators.star.visit_summary`
(or any frame with the same columns), so each is one small aggregate over
pre-summed rows. ``by`` arguments compute the same figure for every value of
a dimension attribute at once, which is every single-choice dashboard view in
one job instead of one job per choice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.labels import percent_label, share, thousands_label
from carestar.operators.ordering import positions, top_n, top_n_per_group
from carestar.schemas import AMBULATORY, EMERGENCY

TOP_N = 10


def monthly_series(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of quantity per (by..., period, category); absent pairs have no row."""
    return summary.groupBy(*by, "period", "category").agg(F.sum("total").cast("long").alias("total"))


def _category_sum(category: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("category") == F.lit(category), F.col("total"))), F.lit(0)).cast("long")


def kpi_sums() -> list[Column]:
    """Grand, ambulatory and emergency totals; each 0 when nothing is summed."""
    return [
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
        _category_sum(AMBULATORY).alias("ambulatory"),
        _category_sum(EMERGENCY).alias("emergency"),
    ]


def with_rates(kpis: DataFrame) -> DataFrame:
    """Add ambulatory_pct and emergency_pct (part / total * 100; 0 when total is 0)."""
    return kpis.withColumn("ambulatory_pct", share(F.col("ambulatory"), F.col("total"))).withColumn(
        "emergency_pct", share(F.col("emergency"), F.col("total"))
    )


def kpi_totals(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """KPI totals, one row (or one per ``by`` group)."""
    if by:
        return summary.groupBy(*by).agg(*kpi_sums())
    return summary.agg(*kpi_sums())


def kpi_rates(summary: DataFrame) -> DataFrame:
    """Ambulatory and emergency shares of the grand total, in percent."""
    return with_rates(kpi_totals(summary)).select("ambulatory_pct", "emergency_pct")


def with_labels(kpis: DataFrame) -> DataFrame:
    """Add the KPI card labels to a frame with totals and rates."""
    return (
        kpis.withColumn("total_label", thousands_label(F.col("total")))
        .withColumn("ambulatory_label", percent_label(F.col("ambulatory_pct")))
        .withColumn("emergency_label", percent_label(F.col("emergency_pct")))
    )


def kpi_labels(summary: DataFrame) -> DataFrame:
    """Total and the two rate labels of the KPI cards."""
    return with_labels(with_rates(kpi_totals(summary))).select(
        "total", "total_label", "ambulatory_label", "emergency_label"
    )


def facility_totals(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of quantity per facility name (codes sharing a name merge)."""
    return summary.groupBy(*by, "facility_name").agg(F.sum("total").cast("long").alias("total"))


def rank_order() -> list[Column]:
    """Ranking order: total descending, then facility name in code-point order."""
    return [F.col("total").desc_nulls_last(), F.col("facility_name").asc_nulls_first()]


def top_facilities(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` facility names with the largest totals; ties by name."""
    return top_n(facility_totals(summary), n, rank_order()).select("rank", "facility_name", "total")


def top_facilities_by(summary: DataFrame, by: str, n: int = TOP_N) -> DataFrame:
    """The top ``n`` facility names within every value of ``by`` (for example each specialty)."""
    return top_n_per_group(facility_totals(summary, [by]), [by], n, rank_order()).select(
        by, "rank", "facility_name", "total"
    )


def options(summary: DataFrame, column: str, case_insensitive: bool = False) -> DataFrame:
    """Distinct values of ``column`` numbered in ascending code-point order.

    With ``case_insensitive`` the choices are comparison keys (see
    :func:`name_key`) with the number of exact spellings behind each.
    """
    if case_insensitive:
        keys = (
            summary.select(column)
            .distinct()
            .groupBy(name_key(F.col(column)).alias("name_key"))
            .agg(F.count(column).alias("spellings"))
        )
        return positions(keys, [F.col("name_key").asc_nulls_first()], "position").select(
            "position", "name_key", "spellings"
        )
    distinct = summary.select(column).distinct()
    return positions(distinct, [F.col(column).asc_nulls_first()], "position").select("position", column)


def name_key(name: Column) -> Column:
    """Case-insensitive comparison key: trailing spaces removed, then lower-cased."""
    return F.lower(F.rtrim(name))


def facility_options_ci(summary: DataFrame) -> DataFrame:
    """Filter choices with names compared ignoring case and trailing spaces."""
    return options(summary, "facility_name", case_insensitive=True)


def top_facilities_ci(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top facilities with names compared ignoring case and trailing spaces."""
    per_name = facility_totals(summary)
    per_key = per_name.groupBy(name_key(F.col("facility_name")).alias("name_key")).agg(
        F.sum("total").cast("long").alias("total"), F.count("facility_name").alias("spellings")
    )
    order = [F.col("total").desc_nulls_last(), F.col("name_key").asc_nulls_first()]
    return top_n(per_key, n, order).select("rank", "name_key", "total", "spellings")


def active_facilities_approx(summary: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct facility codes per (period, category), HyperLogLog++ sketches.

    With ``rsd`` = 1% the estimates stay well within 5% of the exact count.
    """
    return summary.groupBy("period", "category").agg(
        F.approx_count_distinct("facility_code", rsd).cast("double").alias("facilities")
    )


def filter_visits(
    view: DataFrame,
    facilities: Sequence[str] | None = None,
    specialties: Sequence[str] | None = None,
    case_insensitive: bool = False,
) -> DataFrame:
    """Visits whose facility name and specialty are in the given lists.

    A ``None`` or empty list sets no condition; values are bound as literals
    (never spliced into SQL text); ``None`` elements match nothing. Values
    compare exactly, or with ``case_insensitive`` by :func:`name_key` (case
    and trailing spaces ignored, accents kept).
    """

    def condition(column: str, values: Sequence[str]) -> Column:
        kept = [v for v in values if v is not None]
        if case_insensitive:
            return name_key(F.col(column)).isin([name_key(F.lit(v)) for v in kept])
        return F.col(column).isin(kept)

    out = view
    if facilities:
        out = out.filter(condition("facility_name", facilities))
    if specialties:
        out = out.filter(condition("specialty", specialties))
    return out
