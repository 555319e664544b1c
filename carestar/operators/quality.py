"""Integrity checks of a star schema, returned as violation rows.

Parquet tables enforce no key, reference, domain or width constraint, so each
rule is a query whose rows are the violations; an empty result passes. The
checks run over any :class:`~carestar.sources.tables.Star`, the stored one or
one a load is about to publish.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.text import strip_ws
from carestar.schemas import CATEGORIES, ID_COLUMNS, WIDTHS
from carestar.sources.tables import Star

UNIQUE_KEYS = [
    ("stored_facilities", "facility_id"),
    ("stored_facilities", "facility_code"),
    ("stored_procedures", "procedure_id"),
    ("stored_procedures", "procedure_code"),
    ("stored_care_types", "care_type_id"),
    ("stored_care_types", "care_type_code"),
    ("stored_visits", "visit_id"),
]

FOREIGN_KEYS = [
    ("facility_id", "facilities"),
    ("procedure_id", "procedures"),
    ("care_type_id", "care_types"),
]

REQUIRED_COLUMNS = {
    "stored_facilities": ["facility_id", "facility_code", "facility_name"],
    "stored_procedures": [
        "procedure_id",
        "procedure_code",
        "procedure_name",
        "group_code",
        "group_name",
        "subgroup_code",
    ],
    "stored_care_types": ["care_type_id", "care_type_code", "care_type_name", "category"],
    "stored_visits": [
        "visit_id",
        "period",
        "facility_id",
        "procedure_id",
        "care_type_id",
        "complexity",
        "org_form_code",
        "quantity",
    ],
}


def _tables(star: Star) -> dict[str, DataFrame]:
    return {
        "stored_facilities": star.facilities,
        "stored_procedures": star.procedures,
        "stored_care_types": star.care_types,
        "stored_visits": star.visits,
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(star: Star) -> DataFrame:
    """(table, column, nulls) for every required column holding nulls; every stored row counts."""
    per_table = []
    for table, df in _tables(star).items():
        cols = REQUIRED_COLUMNS[table]
        counts = df.agg(
            *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                        for c in cols
                    ]
                )
            ).alias("v")
        )
        per_table.append(
            stacked.select(F.lit(table).alias("table_name"), "v.column_name", F.col("v.nulls").cast("long").alias("nulls"))
        )
    return _union(per_table).filter(F.col("nulls") > 0)


def check_unique(star: Star) -> DataFrame:
    """(table, key column, value, rows) for key values that occur in more than one row."""
    tables = _tables(star)
    parts = []
    for table, key in UNIQUE_KEYS:
        parts.append(
            tables[table]
            .filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col(key).cast("string").alias("key_value"),
                F.col("rows").cast("long"),
            )
        )
    return _union(parts)


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Each stored visit once.

    Repeated rows of a visit are identical copies, so a distinct over the row
    is exact; it runs as a hash aggregate with a map-side partial step, and
    every check of one job shares the same exchange.
    """
    return visits.distinct()


def _visits(star: Star, columns: list[str], repeated: bool) -> DataFrame:
    """The fact columns a check needs, each visit once when stored rows may repeat."""
    facts = star.visits.select(*columns)
    return distinct_visits(facts) if repeated else facts


def check_foreign_keys(star: Star, references: Star | None = None, repeated: bool = True) -> DataFrame:
    """(visit_id, column, value) for fact keys with no row in their dimension.

    ``references`` supplies the dimensions to look keys up in when they are
    wider than the star being checked (a batch appended to a stored star).
    ``repeated=False`` skips deduplicating facts whose ids are unique by
    construction (a batch a load has just numbered); the unique rule still
    checks that.
    """
    facts = _visits(star, ["visit_id", *[column for column, _ in FOREIGN_KEYS]], repeated)
    ref = references or star
    dims = {"facilities": ref.facilities, "procedures": ref.procedures, "care_types": ref.care_types}
    parts = []
    for column, dim in FOREIGN_KEYS:
        ids = dims[dim].select(F.col(column)).filter(F.col(column).isNotNull())
        parts.append(
            facts.select("visit_id", column)
            .filter(F.col(column).isNotNull())
            .join(ids, column, "left_anti")
            .select("visit_id", F.lit(column).alias("column_name"), F.col(column).cast("long").alias("value"))
        )
    return _union(parts)


def missing_keys(star: Star, references: Star | None = None, repeated: bool = True) -> DataFrame:
    """(column, value, visits) for fact keys with no row in their dimension, as :func:`check_foreign_keys` finds them.

    Facts are counted by key first, so that no fact is shuffled to look its keys up.
    """
    facts = _visits(star, ["visit_id", *[column for column, _ in FOREIGN_KEYS]], repeated)
    parts = []
    for column, dim in FOREIGN_KEYS:
        keys = facts.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("visits"))
        missing = keys.join(getattr(references or star, dim).select(column), column, "left_anti")
        parts.append(missing.select(F.lit(column).alias("column_name"), F.col(column).cast("long").alias("value"), "visits"))
    return _union(parts)


def check_domain(star: Star, repeated: bool = True) -> DataFrame:
    """Negative quantities and categories outside the two allowed values."""
    negative = (
        _visits(star, ["visit_id", "quantity"], repeated)
        .filter(F.col("quantity") < 0)
        .select(
            F.lit("stored_visits").alias("table_name"),
            F.lit("quantity_non_negative").alias("rule"),
            F.col("visit_id").cast("long").alias("row_id"),
            F.col("quantity").cast("string").alias("value"),
        )
    )
    category = (
        star.care_types.filter(F.col("category").isNotNull() & ~F.col("category").isin(list(CATEGORIES)))
        .select(
            F.lit("stored_care_types").alias("table_name"),
            F.lit("category_domain").alias("rule"),
            F.col("care_type_id").cast("long").alias("row_id"),
            F.col("category").cast("string").alias("value"),
        )
    )
    return negative.unionByName(category)


def check_widths(star: Star, repeated: bool = True) -> DataFrame:
    """(table, row id, column, length) for text longer than its declared width.

    Trailing spaces do not count, as in fixed-width text columns.
    """
    parts = []
    for table, df in _tables(star).items():
        id_col = ID_COLUMNS[table]
        limits = WIDTHS[table]
        if table == "stored_visits":
            # Overlong rows are few, so only they are compared for repeats.
            overlong = reduce(Column.__or__, (F.length(F.rtrim(c)) > n for c, n in limits.items()))
            df = df.select(id_col, *limits).filter(overlong)
            df = distinct_visits(df) if repeated else df
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.length(F.rtrim(F.col(c))).cast("int").alias("length"),
                    F.lit(n).alias("width"),
                )
                for c, n in limits.items()
            ]
        )
        parts.append(
            df.select(F.col(id_col).cast("long").alias("row_id"), F.explode(entries).alias("e"))
            .filter(F.col("e.length") > F.col("e.width"))
            .select(F.lit(table).alias("table_name"), "row_id", "e.column_name", "e.length")
        )
    return _union(parts)


# Attributes that only describe a member and that no line rule covers. A load reports
# their gaps instead of refusing the batch.
DESCRIPTIVE_COLUMNS = ["facility_name", "procedure_name", "group_code", "group_name", "subgroup_code"]


def member_gaps(star: Star) -> DataFrame:
    """(table, column, missing, too_long) for descriptive attributes with gaps among the members."""
    parts = []
    for table in ("stored_facilities", "stored_procedures"):
        df = _tables(star)[table]
        for column in [c for c in DESCRIPTIVE_COLUMNS if c in df.columns]:
            width = WIDTHS[table].get(column)
            too_long = F.length(F.rtrim(column)) > width if width else F.lit(False)
            parts.append(
                df.agg(F.count_if(F.col(column).isNull()).alias("missing"), F.count_if(too_long).alias("too_long")).select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing", "too_long"
                )
            )
    return _union(parts).filter("missing + too_long > 0")


def attribute_gaps(facilities: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per descriptive column of new members: how many there are, lack a value, or exceed its width.

    A value of whitespace only is missing. Trailing spaces do not count towards the width.
    """
    parts = []
    for table, stored, members in (("dim_facility", "stored_facilities", facilities), ("dim_procedure", "stored_procedures", procedures)):
        columns = [c for c in DESCRIPTIVE_COLUMNS if c in members.columns]
        missing = {c: F.coalesce(strip_ws(F.col(c)) == "", F.lit(True)) for c in columns}
        counts = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("members"),
                F.count_if(missing[c]).alias("missing"),
                F.count_if(~missing[c] & (F.length(F.rtrim(c)) > WIDTHS[stored][c])).alias("overlong"),
            )
            for c in columns
        ]
        one_pass = members.agg(F.array(*counts).alias("counts"))
        parts.append(one_pass.select(F.lit(table).alias("table_name"), F.inline("counts")))
    return _union(parts)


RULES = ["not_null", "unique", "foreign_key", "domain", "width"]


def star_validation(star: Star, references: Star | None = None) -> DataFrame:
    """One row per rule with its violation count and whether it passes."""
    checks = {
        "not_null": check_not_null(star),
        "unique": check_unique(star),
        "foreign_key": check_foreign_keys(star, references),
        "domain": check_domain(star),
        "width": check_widths(star),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")
        for rule, df in checks.items()
    ]
    return _union(counts).withColumn("passed", F.col("violations") == 0)


class StarValidationError(RuntimeError):
    """Raised when a star fails its integrity gate; nothing is published."""


def _violations(check: Callable[[], DataFrame]) -> int:
    """How many violations a check finds, also if it counts visits with the same one together."""
    found = check()
    return found.agg(F.coalesce(F.sum("visits"), F.lit(0))).first()[0] if "visits" in found.columns else found.count()


def require_valid(
    star: Star, references: Star | None = None, repeated: bool = True, descriptive: bool = False
) -> list[tuple[str, int]]:
    """Run the gate; raise :class:`StarValidationError` listing failed rules, else return the counts.

    The five rules are counted as concurrent Spark jobs, so small stages of
    one rule overlap with those of the others. ``repeated`` is as in
    :func:`check_foreign_keys`. Gaps in ``DESCRIPTIVE_COLUMNS`` only fail a star
    with ``descriptive=True`` (see :func:`member_gaps`).
    """
    binding = F.lit(True) if descriptive else ~F.col("column_name").isin(DESCRIPTIVE_COLUMNS)
    checks = {
        "not_null": lambda: check_not_null(star).filter(binding),
        "unique": lambda: check_unique(star),
        "foreign_key": lambda: missing_keys(star, references, repeated),
        "domain": lambda: check_domain(star, repeated),
        "width": lambda: check_widths(star, repeated).filter(binding),
    }
    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        futures = {rule: pool.submit(_violations, build) for rule, build in checks.items()}
        rows = [(rule, int(future.result())) for rule, future in futures.items()]
    failed = [(rule, n) for rule, n in rows if n > 0]
    if failed:
        raise StarValidationError(f"star failed validation: {failed}")
    return rows
