"""Scalar parsers for extract fields: month, quantity, facility and care type.

All of them are built-in column expressions, so they run inside whole-stage
code generation and never raise on bad text: a value that does not parse
gives null, and a separate status column says why.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.functions.text import WHITESPACE, WHITESPACE_CLASS, strip_ws
from carestar.schemas import AMBULATORY, CARE_TYPE_CODES, CARE_TYPE_SEED, EMERGENCY

# Exactly six ASCII digits, yyyyMM, month 01-12.
PERIOD_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"

# An optional sign followed by ASCII digits (leading zeros allowed).
QUANTITY_PATTERN = r"^[+-]?[0-9]+\z"

# Seven ASCII digits and a whitespace character. The name follows after all whitespace.
FACILITY_PATTERN = r"^[0-9]{7}" + WHITESPACE_CLASS


def _empty(col: Column) -> Column:
    return col.isNull() | (col == F.lit(""))


def parse_period(year_month: Column) -> Column:
    """First day of the month of a ``yyyyMM`` text, or null when not valid."""
    return F.when(
        year_month.rlike(PERIOD_PATTERN),
        F.make_date(
            F.substring(year_month, 1, 4).cast("int"), F.substring(year_month, 5, 2).cast("int"), F.lit(1)
        ),
    )


def _status(value: Column, missing: Column) -> Column:
    return F.when(value.isNotNull(), F.lit("ok")).when(missing, F.lit("missing")).otherwise(F.lit("invalid"))


def period_status(year_month: Column, period: Column | None = None) -> Column:
    """``ok``, ``missing`` (null or empty) or ``invalid``; ``period`` may give the parsed month, to parse it only once."""
    return _status(parse_period(year_month) if period is None else period, _empty(year_month))


def parse_quantity(quantity_raw: Column) -> Column:
    """Integer value of a space-padded count, or null when it is not a 32-bit integer."""
    trimmed = strip_ws(quantity_raw)
    return F.when(trimmed.rlike(QUANTITY_PATTERN), trimmed.try_cast("int"))


def quantity_status(quantity_raw: Column, quantity: Column | None = None) -> Column:
    """``ok``, ``missing`` (null or blank) or ``invalid``; ``quantity`` may give the parsed number, to parse it only once."""
    return _status(parse_quantity(quantity_raw) if quantity is None else quantity, _empty(strip_ws(quantity_raw)))


def facility_code(facility_raw: Column) -> Column:
    """The seven-digit code, or null when the field does not split."""
    return F.when(facility_raw.rlike(FACILITY_PATTERN), F.substring(facility_raw, 1, 7))


def facility_parsed(facility_raw: Column) -> Column:
    """Whether the facility field has the form code, whitespace, name."""
    return facility_code(facility_raw).isNotNull()


def facility_name(facility_raw: Column, code: Column | None = None) -> Column:
    """Everything after the separating whitespace, untrimmed; null when the field does not split.

    ``code`` may give the facility code found before, to match the field only once.
    """
    rest = F.ltrim(F.substr(facility_raw, F.lit(8)), F.lit(WHITESPACE))
    return F.when((facility_code(facility_raw) if code is None else code).isNotNull(), rest)


def care_category(care_type_code: Column) -> Column:
    """Seed category of a trimmed care-type code; null for codes outside the seed."""
    emergency_codes = [code for code, _, category in CARE_TYPE_SEED if category == EMERGENCY]
    return F.when(care_type_code == F.lit("01"), F.lit(AMBULATORY)).when(
        care_type_code.isin(emergency_codes), F.lit(EMERGENCY)
    )


def care_type_seed_id(care_type_code: Column) -> Column:
    """Seed id (1..7) of a trimmed care-type code; null for codes outside the seed."""
    expr = None
    for index, code in enumerate(CARE_TYPE_CODES, start=1):
        expr = (F.when if expr is None else expr.when)(care_type_code == F.lit(code), F.lit(index))
    return expr


def known_care_type(care_type_code: Column) -> Column:
    """Whether a trimmed care-type code is one of the seven seed codes (null is not)."""
    return F.coalesce(care_type_code.isin(CARE_TYPE_CODES), F.lit(False))
