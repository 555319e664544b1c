"""Scalar parsers, trimming and labels on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carestar.functions.labels import percent_label, share, thousands_label, utc_stamp
from carestar.functions.parsing import (
    care_category,
    care_type_seed_id,
    facility_code,
    facility_name,
    parse_period,
    parse_quantity,
    period_status,
    quantity_status,
)
from carestar.functions.text import strip_ws


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_period(spark):
    values = ["201701", "201712", "201713", "201700", "20171", "2017011", " 201701", "2017-1", "ano_mes", "", None]
    df = one_col(spark, values).select("v", parse_period(F.col("v")).alias("p"), period_status(F.col("v")).alias("s"))
    got = {r.v: (r.p, r.s) for r in df.collect()}
    assert got["201701"] == (dt.date(2017, 1, 1), "ok")
    assert got["201712"] == (dt.date(2017, 12, 1), "ok")
    for bad in ["201713", "201700", "20171", "2017011", " 201701", "2017-1", "ano_mes"]:
        assert got[bad] == (None, "invalid"), bad
    assert got[""] == (None, "missing")
    assert got[None] == (None, "missing")


def test_parse_quantity(spark):
    values = ["         18", "0", "-3", "+7", "007", "\t12\xa0", "abc", "1.0", "1_000", "1 0",
              "2147483647", "2147483648", "-2147483648", "", "   ", None]
    df = one_col(spark, values).select(
        "v", parse_quantity(F.col("v")).alias("q"), quantity_status(F.col("v")).alias("s")
    )
    got = {r.v: (r.q, r.s) for r in df.collect()}
    assert got["         18"] == (18, "ok")
    assert got["0"] == (0, "ok")
    assert got["-3"] == (-3, "ok")
    assert got["+7"] == (7, "ok")
    assert got["007"] == (7, "ok")
    assert got["\t12\xa0"] == (12, "ok")
    assert got["2147483647"] == (2147483647, "ok")
    assert got["-2147483648"] == (-2147483648, "ok")
    for bad in ["abc", "1.0", "1_000", "1 0", "2147483648"]:
        assert got[bad] == (None, "invalid"), bad
    for empty in ["", "   ", None]:
        assert got[empty] == (None, "missing"), empty


def test_split_facility(spark):
    values = [
        "0000020 Hospital Água Clara",
        "0000010\tPosto Norte",
        "0000040   Unidade Sul  ",
        "0000050\xa0Zona Leste",
        "0000001 ",
        " 0000001 Nome",
        "000001 Seis",
        "00000012 Oito",
        "0000001Nome",
        "0000030 HOSPITAL",
        None,
    ]
    df = one_col(spark, values).select(
        "v", facility_code(F.col("v")).alias("c"), facility_name(F.col("v")).alias("n")
    )
    got = {r.v: (r.c, r.n) for r in df.collect()}
    assert got["0000020 Hospital Água Clara"] == ("0000020", "Hospital Água Clara")
    assert got["0000010\tPosto Norte"] == ("0000010", "Posto Norte")
    assert got["0000040   Unidade Sul  "] == ("0000040", "Unidade Sul  ")
    assert got["0000050\xa0Zona Leste"] == ("0000050", "Zona Leste")
    assert got["0000001 "] == ("0000001", "")
    assert got["0000030 HOSPITAL"] == ("0000030", "HOSPITAL")
    for bad in [" 0000001 Nome", "000001 Seis", "00000012 Oito", "0000001Nome", None]:
        assert got[bad] == (None, None), bad


def test_strip_ws_keeps_inner_spaces(spark):
    values = ["  Média  ", "\tBásica\xa0", "\x85x y\x1c", "   ", "", None]
    got = [r.t for r in one_col(spark, values).select(strip_ws(F.col("v")).alias("t")).collect()]
    assert got == ["Média", "Básica", "x y", "", "", None]


def test_care_types(spark):
    codes = ["01", "02", "03", "04", "05", "06", "99", "07", "1", None]
    df = one_col(spark, codes).select(
        "v", care_category(F.col("v")).alias("c"), care_type_seed_id(F.col("v")).alias("i")
    )
    got = {r.v: (r.c, r.i) for r in df.collect()}
    assert got["01"] == ("Ambulatorial", 1)
    assert got["02"] == ("Emergencia", 2)
    assert got["99"] == ("Emergencia", 7)
    assert got["07"] == (None, None)
    assert got["1"] == (None, None)
    assert got[None] == (None, None)


def test_labels(spark):
    df = spark.createDataFrame(
        [(1234567, 6.25), (0, 0.0), (-1234, 0.05), (999, 100.0), (10**15, 33.35)], "t long, r double"
    )
    got = df.select(thousands_label(F.col("t")).alias("a"), percent_label(F.col("r")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [
        ("1.234.567", "6.2%"),
        ("0", "0.0%"),
        ("-1.234", "0.1%"),
        ("999", "100.0%"),
        ("1.000.000.000.000.000", f"{33.35:.1f}%"),
    ]


def test_share_divides_first(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (5, 0), (-2, 4)], "p long, t long")
    got = [r.s for r in df.select(share(F.col("p"), F.col("t")).alias("s")).collect()]
    assert got == [1 / 3 * 100, 0.0, 0.0, -2 / 4 * 100]


def test_utc_stamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 13, 9, 4, 34, 722879, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = df.select(utc_stamp(F.col("ts")).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "13/05/2024 09:04:34"
