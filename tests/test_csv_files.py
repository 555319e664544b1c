"""Landed CSV files held as bytes: each line checked against a reader written out character by character."""

from __future__ import annotations

import datetime as dt

import pytest

from carestar.plans import extract_jobs, load_jobs
from carestar.schemas import RAW_COLUMNS
from carestar.sources.csv import landed_csv_lines

from .conftest import duck
from .helpers import assert_same

GOOD = "201701,a,b,c,d,e,f,g,1,01,x,y"


def fields_of(line: str) -> list[str | None] | None:
    """Twelve fields, or None for a malformed line."""
    fields, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            text, at = "", at + 1
            while True:
                if at >= len(line):
                    return None
                if line[at] != '"':
                    text, at = text + line[at], at + 1
                elif line[at + 1 : at + 2] == '"':
                    text, at = text + '"', at + 2
                else:
                    at += 1
                    break
        else:
            end = line.find(",", at)
            end = len(line) if end < 0 else end
            text, at = line[at:end], end
            if '"' in text:
                return None
        fields.append(text or None)
        if at == len(line):
            return fields if len(fields) == len(RAW_COLUMNS) else None
        if line[at] != ",":
            return None
        at += 1


def expected_rows(name: str, content: bytes) -> list[tuple]:
    rows = []
    for number, line in enumerate(content.decode("latin-1").replace("\r\n", "\n").split("\n"), start=1):
        if number > 1 and line:
            fields = fields_of(line)
            rows.append((name, number, fields is None, *(fields or [None] * len(RAW_COLUMNS))))
    return rows


# Lines made up for the test, most of them deliberately broken.
ODD_LINES = [
    GOOD, "", '"201701","a, b","say ""hi""","","","","","",""""," 7","NA",', GOOD + ",z", "201701,a", '"open,' + GOOD,
    GOOD.replace("a", 'a"b'), GOOD.replace("a", '"a"b'), ",,,,,,,,,,,", '"', ",", "\x85" + GOOD, "é" * 20000 + GOOD, GOOD, GOOD + "\r",
]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_odd_lines(spark, end):
    content = end.join(["any header", *ODD_LINES]).encode("latin-1")
    stamp = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [("a.csv", stamp, content), ("header.csv", stamp, b"only"), ("empty.csv", stamp, b""), ("null.csv", stamp, None)],
        "file_name string, received_at timestamp, content binary",
    )
    got = landed_csv_lines(files).select("file_name", "line_no", "malformed", *RAW_COLUMNS).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected_rows("a.csv", content)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_and_load_match_plain_reader(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duck(folder)
    files = con.execute("SELECT file_name, content FROM csv_files").fetchall()
    want = [row for name, content in files for row in expected_rows(name, bytes(content))]
    scan = extract_jobs.csv_scan(spark, folder)
    got = scan.drop("received_at").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert any(row[2] for row in want)

    lines = scan.filter("not malformed").drop("malformed").toPandas()
    con.register("csv_lines", lines)
    sql = extract_jobs.LOAD_STAR_SQL.replace("FROM extract_lines", "FROM csv_lines")
    assert_same(load_jobs.csv_load(spark, folder), con.execute(sql).df())
