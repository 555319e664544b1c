"""Display formatting for the KPI cards and the refresh stamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands_label(total: Column) -> Column:
    """Whole number with '.' between groups of three digits: 1234567 -> '1.234.567'."""
    return F.translate(F.format_number(total, 0), ",", ".")


def percent_label(rate: Column) -> Column:
    """One decimal, '.' as decimal point, '%' appended; ties round to even on the
    exact binary value (6.25 -> '6.2%')."""
    return F.concat(F.translate(F.format_number(rate, 1), ",", ""), F.lit("%"))


def share(part: Column, total: Column) -> Column:
    """``part / total * 100`` in double precision (divided first), 0.0 when total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        (part.cast("double") / total.cast("double")) * F.lit(100.0)
    )


def utc_stamp(ts: Column) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    in_day = F.pmod(seconds, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "dd/MM/yyyy"),
        (in_day / 3600).cast("int"),
        ((in_day % 3600) / 60).cast("int"),
        (in_day % 60).cast("int"),
    )
