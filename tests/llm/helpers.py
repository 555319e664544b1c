"""Rows that every corpus operator must cope with."""

# Made-up documents: nulls, empty and very long texts, repeated rows and repeated ids.
ODD_TEXTS = [
    (None, "A text without an id."),
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "12 34 !!"),
    (5, "Same row"),
    (5, "Same row"),
    (6, "x" * 70_000),
    (7, "word " * 20_000),
]
# Extra columns whose names operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, start string, part string, block string, words string"


def documents(spark, rows):
    """Documents with ``doc_id``, ``text`` and, if given, ``lang`` and ``source``."""
    filled = [(*row, *(None,) * (4 - len(row)), "a", "b", "c", "d") for row in rows]
    return spark.createDataFrame(filled, SCHEMA)
