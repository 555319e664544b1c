"""Raw monthly extracts as landed: Latin-1, comma-separated CSV files.

Files come as paths (:func:`read_extract_csv`) or as a table that holds each file's bytes
(:func:`landed_csv_lines`). Both give one row per line: ``file_name``, ``line_no``,
``received_at``, the twelve raw columns, ``malformed`` and ``line``, the text as landed.

Every line ends at a line feed, also inside quotes, and counts in ``line_no``. The header
(line 1) and empty lines give no row. A line must hold exactly twelve fields, each either
plain text without quotes or text in double quotes with inner quotes doubled. Any other
line is flagged as malformed and its twelve columns are null, so no value can shift into a
wrong column. Fields are strings; only empty ones are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.ordering import sequence_in_buckets
from carestar.schemas import RAW_COLUMNS

ENCODING = "ISO-8859-1"
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
RECORD = rf"\A{FIELD}(?:,{FIELD}){{{len(RAW_COLUMNS) - 1}}}\z"


def _unquoted(field: Column) -> Column:
    """A field without enclosing quotes, inner quotes single; null if empty."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` into the twelve raw columns and flag malformed lines; other columns stay."""
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    fields = F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(f"({FIELD}),"), F.lit(1))
    split = data.withColumn("fields", F.when(F.col("line").rlike(RECORD), fields))
    return split.select(
        *data.columns,
        F.col("fields").isNull().alias("malformed"),
        *[_unquoted(F.col("fields")[i]).alias(c) for i, c in enumerate(RAW_COLUMNS)],
    )


def landed_csv_lines(files: DataFrame) -> DataFrame:
    """Lines of files held as bytes in ``content``, beside ``file_name`` and ``received_at``."""
    text = F.decode("content", ENCODING)
    lines = files.select("file_name", "received_at", F.posexplode(F.split(text, "\r?\n")).alias("place", "line"))
    return parse_lines(lines.select("file_name", (F.col("place") + 1).cast("long").alias("line_no"), "received_at", "line"))


def read_extract_csv(spark: SparkSession, paths: Sequence[str], null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read extract files; a missing path fails the read before anything is loaded.

    ``null_tokens`` lists extra texts that mean null (for example ``NA``).

    No task reads a whole file: lines keep the order in which each input split is read,
    every split is one bucket of consecutive lines of one file (known by its byte offset),
    and a small summary with one row per split gives each bucket its first line number.
    """
    raw = spark.read.option("lineSep", "\n").text(list(paths))
    located = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.regexp_replace(F.decode(F.col("value").cast("binary"), ENCODING), r"\r\z", "").alias("line"),
    )
    numbered = sequence_in_buckets(located, ["file_path"], "block_start", "read_order", "line_no", restart_by=["file_path"])
    parsed = parse_lines(numbered.select("file_path", "file_name", "line_no", "received_at", "line"))
    if null_tokens:
        kept = {c: F.when(~F.col(c).isin(list(null_tokens)), F.col(c)) for c in RAW_COLUMNS}
        parsed = parsed.withColumns(kept)
    return parsed


def read_listed_extracts(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """Read files in the given order; ``batch_key`` is the list position.

    A path listed twice is read once, at its first position. Files are known
    by their name (as in the load ledger), so two listed paths may not share
    a file name. The order column lets the loads treat list order as arrival
    order.
    """
    order: dict[str, int] = {}
    names: dict[str, str] = {}
    for path in paths:
        if path in order:
            continue
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if name in names:
            raise ValueError(f"two listed paths share the file name {name!r}: {names[name]}, {path}")
        names[name] = path
        order[path] = len(order) + 1
    lines = read_extract_csv(spark, list(order), **options)
    found = {unquote(path.rsplit("/", 1)[-1]) for path in lines.inputFiles()}
    if unlisted := sorted(found - names.keys())[:20]:
        raise ValueError(f"listed paths must name files, not folders or patterns; found {unlisted}")
    positions = spark.createDataFrame(
        [(names_key, order[path]) for names_key, path in names.items()], "file_name string, list_index int"
    )
    # The list is held by the caller already, so its size is known: safe to broadcast.
    return lines.join(F.broadcast(positions), "file_name").withColumn("batch_key", F.col("list_index"))
