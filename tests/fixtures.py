"""Small made-up extract lines in the landed layout, with the odd cases a load must handle.

All facility, procedure and file names here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from carestar.sources.extract import EXTRACT_COLUMNS

HEADER = ("competencia", "unidade", "nivel", "cod_grp", "grp", "cod_sub", "cod_proc", "proc", "qtd",
          "cod_car", "car", "cod_forma")

LONG_NAME = "X" * 205


def _t(day: int) -> dt.datetime:
    return dt.datetime(2017, 2, day, 10, 0, tzinfo=dt.timezone.utc)


def _line(ym, fac, cplx, gcode, gname, scode, pcode, pname, qty, care, org="030101"):
    return (ym, fac, cplx, gcode, gname, scode, pcode, pname, qty, care, "x", org)


# (file, received day, lines after the header)
FILES = [
    ("jan.csv", 1, [
        _line("201701", "0000020 Hospital Água Clara", "Média ", "03", " Clínicos", "0301", "0301000001",
              "Consulta, retorno ", "         18", "01"),
        _line("201701", "0000010 Posto Norte", "Básica", "02", "Diagnóstico", "0202", "0202000001",
              'Exame "A"', "          7", "02 "),
        _line("201701", "123 Sem Código", "Básica", "04", "Cirúrgicos", "0401", "0401000001", "Sutura",
              "        100", "01"),
        _line("201701", "0000010 Posto Norte", "Básica", "02", "Diagnóstico", "0202", "0202000001",
              'Exame "A"', "          7", "02"),
    ]),
    ("feb.csv", 5, [
        _line("201702", "0000020 Hospital Renomeado", "Média", "03", "Outro Grupo", "0301", "0301000001",
              "Outro nome", "         12", "99"),
        _line("201702", "0000030 Posto Norte", "Básica", "03", "Clínicos", "0301", "0301000002", "Curativo",
              "         16", "01"),
        _line("201702", "0000040   Unidade Sul", "Alta", "02", "Diagnóstico", "0202", "0202000001",
              'Exame "A"', "          0", "05"),
        # Odd rows: unknown care type, bad quantity with a bad facility, negative quantity.
        _line("201702", "0000040 Unidade Sul", "Alta", "02", "Diagnóstico", "0202", "0202000001",
              'Exame "A"', "          3", "07"),
        _line("201702", "12345 X", "Alta", "02", "Diagnóstico", "0202", "0202000001", 'Exame "A"', "abc", "01"),
        _line("201702", "0000040 Unidade Sul", "Alta", "02", "Diagnóstico", "0202", "0202000001",
              'Exame "A"', "-3", "01"),
        # A new facility whose first line has an overlong name, then a good one.
        _line("201702", "0000060 " + LONG_NAME, "Alta", "02", "Diagnóstico", "0202", "0202000001",
              'Exame "A"', "1", "01"),
        _line("201702", "0000060 Clínica Nova", "Alta", "02", "Diagnóstico", "0202", "0202000001",
              'Exame "A"', "2", "01"),
        # A new procedure whose first line has an empty name.
        _line("201702", "0000030 Posto Norte", "Básica", "03", "Clínicos", "0301", "0301000009", "  ",
              "4", "01"),
        _line("201702", "0000030 Posto Norte", "Básica", "03", "Clínicos", "0301", "0301000009", "Retorno",
              "5", "01"),
        _line("", "0000030 Posto Norte", "Básica", "03", "Clínicos", "0301", "0301000002", "Curativo", "1", "01"),
        _line("201713", None, "Básica", "03", "Clínicos", "0301", "0301000002", "Curativo", "1", "01"),
        _line("201702", None, "Básica", "03", "Clínicos", "0301", "0301000002", "Curativo", "1", "01"),
    ]),
    ("mar.csv", 9, [
        _line("201703", "0000050 Zona Leste", "Alta", "03", "Clínicos", "0301", "0301000002", "Curativo",
              "         20", "01"),
        # A late line for January.
        _line("201701", "0000050 Zona Leste", "Alta", "03", "Clínicos", "0301", "0301000002", "Curativo",
              "         10", "02"),
    ]),
    ("empty.csv", 12, []),
]

# Files landed twice: every line appears twice.
COPIED = {"mar.csv"}


def extract_rows() -> list[tuple]:
    rows = []
    for name, day, lines in FILES:
        copies = 2 if name in COPIED else 1
        for _ in range(copies):
            rows.append((name, 1, _t(day), *HEADER))
            for i, line in enumerate(lines, start=2):
                rows.append((name, i, _t(day), *line))
    return rows


def extract_df(spark):
    schema = ", ".join(
        f"{c} {'long' if c == 'line_no' else 'timestamp' if c == 'received_at' else 'string'}"
        for c in EXTRACT_COLUMNS
    )
    return spark.createDataFrame(extract_rows(), schema)
