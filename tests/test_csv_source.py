"""Raw Latin-1 extract files: header skipped, fields by position, line numbers rebuilt across splits.

The rows are made up for the test, in the layout of a monthly extract.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from carestar.plans import load
from carestar.sources.csv import read_extract_csv, read_listed_extracts

HEADER = '"ano_mes","unidade","nivel","cod_grp","grp","cod_sub","cod_proc","proc","qtd","cod_car","car","cod_forma"'


def _write(path: str, rows: list[str]) -> None:
    with open(path, "w", encoding="latin-1", newline="\n") as fh:
        fh.write(HEADER + "\n")
        for row in rows:
            fh.write(row + "\n")


def _row(i: int, facility: str = "0000020 Hospital Água Clara") -> str:
    return (f'"201701","{facility}","Média ","03"," Clínicos","0301","0301000001",'
            f'"Consulta, retorno ""A"" ","{i:>11}","01","x","030101"')


def test_reads_latin1_fields_by_position(spark, tmp_path):
    path = str(tmp_path / "jan.csv")
    _write(path, [_row(7), _row(8, "0000010 Posto Norte"), '"201701","","","","","","","","","","",""'])
    rows = sorted(read_extract_csv(spark, [path]).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [2, 3, 4]
    first = rows[0]
    assert first.file_name == "jan.csv"
    assert first.facility_raw == "0000020 Hospital Água Clara"
    assert first.procedure_name == 'Consulta, retorno "A" '
    assert first.quantity_raw == "          7"
    assert first.complexity == "Média "
    # Only empty fields are null.
    assert rows[2].facility_raw is None and rows[2].year_month == "201701"


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    path = str(tmp_path / "big.csv")
    _write(path, [_row(i) for i in range(2, 2002)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = read_extract_csv(spark, [path])
        got = [(r.line_no, int(r.quantity_raw)) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 2000
    assert all(line == qty for line, qty in got)


def test_missing_listed_file_loads_nothing(spark, tmp_path):
    path = str(tmp_path / "jan.csv")
    _write(path, [_row(5)])
    with pytest.raises(AnalysisException):
        read_extract_csv(spark, [path, str(tmp_path / "missing.csv")]).collect()


def test_listed_csv_files_load_in_list_order(spark, tmp_path):
    jan, feb = str(tmp_path / "jan.csv"), str(tmp_path / "feb.csv")
    _write(jan, [_row(5, "0000020 Hospital Água Clara")])
    _write(feb, [_row(6, "0000020 Hospital Renomeado"), _row(9, "0000030 Posto Sul")])
    lines = read_listed_extracts(spark, [feb, jan, feb])
    from carestar.operators.quarantine import classify_lines

    frames = load.build_fresh(classify_lines(lines), spark)
    names = {r.facility_code: r.facility_name for r in frames.facilities.collect()}
    assert names == {"0000020": "Hospital Renomeado", "0000030": "Posto Sul"}
    visits = sorted((r.visit_id, os.path.basename(r.file_name), r.line_no) for r in frames.visits.collect())
    assert visits == [(1, "feb.csv", 2), (2, "feb.csv", 3), (3, "jan.csv", 2)]


def test_listed_paths_must_have_distinct_file_names(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    first, second = str(tmp_path / "a" / "jan.csv"), str(tmp_path / "b" / "jan.csv")
    _write(first, [_row(5)])
    _write(second, [_row(6)])
    with pytest.raises(ValueError):
        read_listed_extracts(spark, [first, second])
