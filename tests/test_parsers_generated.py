"""The field parsers against plain-Python statements of their rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carestar.functions.parsing import facility_code, facility_name, parse_period, parse_quantity, quantity_status
from carestar.functions.text import WHITESPACE

SPACES = st.sampled_from(list(WHITESPACE))
LINE_ENDS = ["\n", "\r", "\r\n", "\x85", "\u2028", "\u2029"]
DIGITS = st.text(alphabet="0123456789", min_size=0, max_size=12)


def expected_quantity(raw):
    if raw is None:
        return None, "missing"
    text = raw.strip(WHITESPACE)
    if text == "":
        return None, "missing"
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) <= 2**31 - 1:
        return int(text), "ok"
    return None, "invalid"


def expected_period(raw):
    if raw is not None and re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", raw):
        return (int(raw[:4]), int(raw[4:]), 1)
    return None


def expected_facility(raw):
    if raw is None:
        return None, None
    m = re.fullmatch(r"([0-9]{7})[" + re.escape(WHITESPACE) + r"]+(.*)", raw, flags=re.S)
    return (m.group(1), m.group(2)) if m else (None, None)


quantities = st.one_of(
    st.none(),
    st.builds(lambda a, s, d, b: a + s + d + b, st.text(SPACES, max_size=3), st.sampled_from(["", "+", "-"]), DIGITS,
              st.text(SPACES, max_size=3)),
    st.text(alphabet="0123456789 .,_-+ab\t\xa0", max_size=8),
)

periods = st.one_of(
    st.none(),
    st.builds(lambda y, m: f"{y:04d}{m:02d}", st.integers(0, 9999), st.integers(0, 14)),
    st.just("000001"),
    st.text(alphabet="0123456789 -/\n\r", max_size=8),
    st.builds(lambda m, end: f"2017{m:02d}{end}", st.integers(0, 14), st.sampled_from(LINE_ENDS)),
)

facilities = st.one_of(
    st.none(),
    st.builds(lambda lead, code, sep, name: lead + code + sep + name,
              st.sampled_from(["", " "]), st.text(alphabet="0123456789", min_size=5, max_size=9),
              st.text(SPACES, max_size=3), st.text(alphabet="abcÁé XYZ\t ", max_size=10)),
)


@settings(max_examples=30, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(quantities, periods, facilities), min_size=40, max_size=60).map(
    lambda rows: rows + [("0", "000001", "0000001 ")] + [("5", "201701" + end, None) for end in LINE_ENDS]
))
def test_parsers_follow_their_rules(spark, rows):
    df = spark.createDataFrame(rows, "q string, p string, f string")
    got = df.select(
        parse_quantity(F.col("q")).alias("qv"),
        quantity_status(F.col("q")).alias("qs"),
        F.year(parse_period(F.col("p"))).alias("py"),
        F.month(parse_period(F.col("p"))).alias("pm"),
        F.dayofmonth(parse_period(F.col("p"))).alias("pd"),
        facility_code(F.col("f")).alias("fc"),
        facility_name(F.col("f")).alias("fn"),
    ).collect()
    for (q, p, f), r in zip(rows, got):
        assert (r.qv, r.qs) == expected_quantity(q), q
        got_period = None if r.py is None else (r.py, r.pm, r.pd)
        assert got_period == expected_period(p), p
        assert (r.fc, r.fn) == expected_facility(f), f
