"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return str(ts.date()) if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return str(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
        return tuple(v) if isinstance(v, list) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of ``df`` restricted to ``columns``, normalised and sorted."""
    out = [tuple(_value(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    """Spark result equals ``expected`` as a multiset of rows over the Spark columns."""
    actual = spark_df.toPandas()
    columns = list(actual.columns)
    got, want = rows(actual, columns), rows(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
