"""Which extract lines a load takes, drops or quarantines, and why.

Every data line ends in exactly one of three states:

* ``dropped``: the facility field has no valid code and no earlier rule
  applies; the load leaves it out silently (but counts it).
* ``quarantined``: the first failing rule, in this order:
  ``bad_month`` and ``bad_quantity`` (applied even when the facility does not
  split), then ``missing_month``, ``negative_quantity``,
  ``unknown_care_type``, ``missing_value``, ``too_long`` and ``bad_member``.
* ``loaded``: everything else.

``bad_member`` protects the dimensions: a new facility code may only be
inserted from a line whose name fits the column (at most 200 characters), and
a new procedure code only from a line with a non-empty name of at most 250.
Lines of a new code that arrive before its first such line are quarantined.
"New" means absent from the target dimension, which is empty for a fresh load.

A line can only come before the first acceptable line of its code if its own name is
not acceptable. So the member rule looks at lines with such names alone, picked by their raw
text before anything is parsed; all others are classified where they are read. First
acceptable lines are found with hash aggregates, partially before the shuffle, so a code
holding a third of all lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import known_care_type
from carestar.functions.text import strip_ws
from carestar.operators.cleaning import with_clean_values
from carestar.operators.ordering import POSITION_FIELDS
from carestar.schemas import (
    COMPLEXITY_WIDTH,
    FACILITY_NAME_WIDTH,
    ORG_FORM_WIDTH,
    PROCEDURE_NAME_WIDTH,
)
from carestar.session import written_once

REASONS = [
    "bad_month",
    "bad_quantity",
    "missing_month",
    "negative_quantity",
    "unknown_care_type",
    "missing_value",
    "too_long",
    "bad_member",
]


def line_rule_reason() -> Column:
    """First failing line rule (all rules but ``bad_member``), over cleaned columns."""
    c = F.col
    return (
        F.when(c("period_status") == "invalid", F.lit("bad_month"))
        .when(c("quantity_status") != "ok", F.lit("bad_quantity"))
        .when(~c("parsed"), F.lit(None).cast("string"))
        .when(c("period_status") == "missing", F.lit("missing_month"))
        .when(c("quantity") < 0, F.lit("negative_quantity"))
        .when(~known_care_type(c("care_type_code")), F.lit("unknown_care_type"))
        .when(
            c("complexity").isNull() | c("org_form_code").isNull() | c("procedure_code").isNull(),
            F.lit("missing_value"),
        )
        .when(
            (F.length("complexity") > COMPLEXITY_WIDTH) | (F.length("org_form_code") > ORG_FORM_WIDTH),
            F.lit("too_long"),
        )
    )


def _first_acceptable(candidates: DataFrame, acceptable: dict[str, Column]) -> DataFrame:
    """Position of the first acceptable line (``first_ok``) of every code of every dimension.

    ``acceptable`` has the condition per code column. A ``member`` is the column and a code in it,
    so that one pass over the lines serves both dimensions.
    """
    members = F.array(*[F.when(ok, _member(key)) for key, ok in acceptable.items()])
    found = candidates.select(*POSITION_FIELDS, F.explode(members).alias("member")).filter("member is not null")
    per_file = found.groupBy("member", "batch_key", "file_name").agg(F.min("line_no").alias("line_no"))
    return per_file.groupBy("member").agg(F.min(F.struct(*POSITION_FIELDS)).alias("first_ok"))


def _may_be_doubtful() -> Column:
    """Whether the raw names of a line can be unacceptable; true for every line where one is."""
    procedure = F.length(F.coalesce(strip_ws(F.col("procedure_name")), F.lit("")))
    facility = F.length(F.coalesce("facility_raw", F.lit("")))
    return ~procedure.between(1, PROCEDURE_NAME_WIDTH) | (facility > FACILITY_NAME_WIDTH)


def _member(key: str) -> Column:
    return F.concat(F.lit(f"{key}="), key)


def classify_lines(
    lines: DataFrame,
    facility_dim: DataFrame | None = None,
    procedure_dim: DataFrame | None = None,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Clean and classify data lines.

    ``lines`` holds one copy of each data line with the twelve raw columns, ``file_name``,
    ``line_no`` and ``batch_key`` (the value that orders files: arrival time, or position in
    a given list). ``landed`` may give the same lines with their copies, which cost nothing
    to remove where only first lines are looked for. ``facility_dim`` and
    ``procedure_dim`` are the target dimensions (any frame with
    ``facility_code`` / ``procedure_code``); ``None`` means empty.

    Adds ``reason`` and ``status`` (loaded, dropped, quarantined).
    """
    landed = lines if landed is None else landed
    # Copies are alike, so the few lines picked here lose theirs without a look at all others.
    picked = landed.filter(_may_be_doubtful()).dropDuplicates(["file_name", "line_no"])
    rules, every, suspects = (
        with_clean_values(df, at_once=True).withColumn("line_reason", line_rule_reason()) for df in (lines, landed, picked)
    )
    candidate = F.col("parsed") & F.col("line_reason").isNull()
    acceptable = {
        "facility_code": F.length("facility_name") <= FACILITY_NAME_WIDTH,
        "procedure_code": F.length(F.coalesce("procedure_name", F.lit(""))).between(1, PROCEDURE_NAME_WIDTH),
    }
    doubtful = candidate & ~(acceptable["facility_code"] & acceptable["procedure_code"])
    # One row per code. Lines are often read several times, for members and for facts.
    first = written_once(_first_acceptable(every.filter(candidate), acceptable))

    compared, early = suspects.filter(doubtful), F.lit(False)
    for key, known in (("facility_code", facility_dim), ("procedure_code", procedure_dim)):
        named = first.select(F.col("member").alias(f"{key}_member"), F.col("first_ok").alias(f"{key}_first"))
        compared = compared.withColumn(f"{key}_member", _member(key)).join(named, f"{key}_member", "left")
        is_early = F.coalesce(F.struct(*POSITION_FIELDS) < F.col(f"{key}_first"), F.lit(True))
        if known is not None:
            stored = known.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(f"{key}_known", F.lit(True))
            compared = compared.join(stored, key, "left")
            is_early &= F.col(f"{key}_known").isNull()
        early |= is_early
    plain = rules.filter(~doubtful).withColumnRenamed("line_reason", "reason")
    compared = compared.withColumn("reason", F.when(early, F.lit("bad_member")))
    return plain.unionByName(compared.select(*plain.columns)).withColumn(
        "status",
        F.when(F.col("reason").isNotNull(), F.lit("quarantined"))
        .when(~F.col("parsed"), F.lit("dropped"))
        .otherwise(F.lit("loaded")),
    )
