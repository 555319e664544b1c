"""Repair of a star that fails validation.

Faulty dimension rows are set aside, members stored twice are merged into the one with the
smallest id, and facts move to the member that their id's code now stands for. Facts that
have no such member or are faulty themselves are set aside too. Nothing is lost silently:
every row that leaves the star is returned with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.quality import REQUIRED_COLUMNS, distinct_visits
from carestar.schemas import CATEGORIES, FACT_COLUMNS, ID_COLUMNS, WIDTHS
from carestar.sources.tables import Star

NATURAL_KEYS = {
    "stored_facilities": "facility_code",
    "stored_procedures": "procedure_code",
    "stored_care_types": "care_type_code",
}


def row_fault(table: str, homeless: Column | None = None) -> Column:
    """First fault of a row, named after the rule it breaks; null for a sound row.

    The order is ``not_null``, ``foreign_key``, ``domain``, ``width``. ``homeless`` tells whether
    a fact lacks a member.
    """
    missing = reduce(Column.__or__, (F.col(c).isNull() for c in REQUIRED_COLUMNS[table]))
    too_long = reduce(Column.__or__, (F.length(F.rtrim(c)) > n for c, n in WIDTHS[table].items()))
    fault = F.when(missing, "not_null")
    if homeless is not None:
        fault = fault.when(homeless, "foreign_key")
    if table == "stored_care_types":
        fault = fault.when(~F.col("category").isin(list(CATEGORIES)), "domain")
    if table == "stored_visits":
        fault = fault.when(F.col("quantity") < 0, "domain")
    return fault.when(too_long, "width")


def _set_aside(rows: DataFrame, table: str, reason: str = "fault") -> DataFrame:
    """Removed rows of any table in one layout, the row itself as JSON."""
    stored = F.to_json(F.struct(*REQUIRED_COLUMNS[table])).alias("row")
    return rows.select(F.lit(table).alias("table_name"), F.col(ID_COLUMNS[table]).alias("row_id"), F.col(reason).alias("reason"), stored)


def repair_members(members: DataFrame, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The members that stay, those removed, and the new id (``kept_id``) of every old one.

    An old id has a new one if a sound row with the same code exists, whatever became of
    the old row itself.
    """
    key, id_col = NATURAL_KEYS[table], ID_COLUMNS[table]
    judged = members.withColumn("fault", row_fault(table))
    staying = judged.filter("fault is null").groupBy(key).agg(F.min(id_col).alias("kept_id"))
    placed = judged.join(staying, key, "left")
    stays = F.col("fault").isNull() & (F.col(id_col) == F.col("kept_id"))
    removed = placed.filter(~stays).withColumn("fault", F.coalesce("fault", F.lit("unique")))
    moves = placed.filter("kept_id is not null").select(id_col, "kept_id")
    return placed.filter(stays).select(members.columns), _set_aside(removed, table), moves


def repair_star(star: Star) -> tuple[Star, DataFrame]:
    """The repaired star and the rows set aside (``table_name``, ``row_id``, ``reason``, ``row``).

    The reason is the first rule a row breaks (see :func:`row_fault`), or ``unique`` for a
    member merged into another with the same code. Ids must be unique within each dimension. Repeated copies of a fact count once and are
    not listed. Repairing a repaired star changes nothing. The facts are checkpointed, so
    both results read one computation.
    """
    dims = {"stored_facilities": star.facilities, "stored_procedures": star.procedures, "stored_care_types": star.care_types}
    kept, removed = {}, []
    facts = distinct_visits(star.visits.select(*FACT_COLUMNS))
    for table, members in dims.items():
        kept[table], gone, moves = repair_members(members, table)
        removed.append(gone)
        facts = facts.join(moves.withColumnRenamed("kept_id", f"kept_{ID_COLUMNS[table]}"), ID_COLUMNS[table], "left")
    new_ids = {ID_COLUMNS[table]: F.col(f"kept_{ID_COLUMNS[table]}") for table in dims}
    homeless = reduce(Column.__or__, (new_id.isNull() for new_id in new_ids.values()))
    facts = facts.withColumn("fault", row_fault("stored_visits", homeless)).checkpoint()
    removed.append(_set_aside(facts.filter("fault is not null"), "stored_visits"))
    visits = facts.filter("fault is null").withColumns(new_ids).select(*FACT_COLUMNS)
    repaired = Star(kept["stored_facilities"], kept["stored_procedures"], kept["stored_care_types"], visits)
    return repaired, reduce(DataFrame.unionByName, removed)
