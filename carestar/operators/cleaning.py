"""Cleaning of extract lines: parse, split and trim in one projection.

No row is removed here except, in :func:`clean_records`, lines whose facility
field has no valid code. Values that do not parse become null and carry a
status; the quarantine rules classify them afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import (
    facility_code,
    facility_name,
    parse_period,
    parse_quantity,
    period_status,
    quantity_status,
)
from carestar.functions.text import strip_ws
from carestar.schemas import RAW_COLUMNS, TRIMMED_COLUMNS

CLEAN_COLUMNS = [
    "period",
    "facility_code",
    "facility_name",
    "complexity",
    "group_code",
    "group_name",
    "subgroup_code",
    "procedure_code",
    "procedure_name",
    "quantity",
    "care_type_code",
    "org_form_code",
]


def trim_text(lines: DataFrame) -> DataFrame:
    """Strip whitespace around exactly the five trimmed text columns."""
    return lines.withColumns({c: strip_ws(F.col(c)) for c in TRIMMED_COLUMNS})


def with_clean_values(lines: DataFrame, at_once: bool = False) -> DataFrame:
    """Add parsed, split and trimmed values next to the raw line.

    Adds ``raw`` (struct of the twelve landed strings), ``period``,
    ``period_status``, ``quantity``, ``quantity_status``, ``parsed``,
    ``facility_code`` and ``facility_name``; the five trimmed columns replace
    their raw text. Other input columns pass through.

    Spark copies the expressions of a column into every later filter on it. For work with
    many filters that grows beyond what it can compile; ``at_once`` makes all values once
    per line instead, also those that nobody reads. Statuses and the facility name follow from
    the parsed values, so each text is parsed once.
    """
    passthrough = [c for c in lines.columns if c not in RAW_COLUMNS]

    # Kept as columns until the end, so that texts nobody asks for are not read.
    texts = {c: f"_{c}" for c in RAW_COLUMNS}
    raw = {c: F.col(text) for c, text in texts.items()}

    def clean() -> list[Column]:
        values = {
            "period": parse_period(raw["year_month"]),
            "quantity": parse_quantity(raw["quantity_raw"]),
            "facility_code": facility_code(raw["facility_raw"]),
        }
        plain = [c for c in CLEAN_COLUMNS if c not in values and c != "facility_name"]
        values |= {c: strip_ws(raw[c]) if c in TRIMMED_COLUMNS else raw[c] for c in plain}
        return [value.alias(name) for name, value in values.items()]

    kept = lines.select(*passthrough, *[F.col(c).alias(text) for c, text in texts.items()])
    values = [F.inline(F.array(F.struct(*clean())))] if at_once else clean()
    return kept.select("*", *values).withColumns(
        {
            "raw": F.struct(*[text.alias(c) for c, text in raw.items()]),
            "period_status": period_status(raw["year_month"], F.col("period")),
            "quantity_status": quantity_status(raw["quantity_raw"], F.col("quantity")),
            "facility_name": facility_name(raw["facility_raw"], F.col("facility_code")),
            "parsed": F.col("facility_code").isNotNull(),
        }
    ).drop(*texts.values())


def clean_records(lines: DataFrame) -> DataFrame:
    """Cleaned lines whose facility field splits; every other fault is kept for the quarantine."""
    return with_clean_values(lines).filter(F.col("parsed"))
