"""The landed extract: one row per text line of each landed file.

A landed file may have been delivered more than once; copies of a line are
identical rows (same file name and line number), so each distinct
``(file_name, line_no)`` is kept once. Line 1 of every file is its header.
Files that hold copies are found with a small aggregate, and only their lines
are shuffled. Tables with one row per landed file are broadcast: Spark cannot tell
their size beforehand and would shuffle every line to join them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from carestar.operators.ordering import positions
from carestar.schemas import RAW_COLUMNS

EXTRACT_COLUMNS = ["file_name", "line_no", "received_at", *RAW_COLUMNS]

# Landed lines: file, line number and arrival time, then the twelve raw strings.
EXTRACT_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
        *[StructField(c, StringType()) for c in RAW_COLUMNS],
    ]
)


def data_lines(
    extract: DataFrame, transform: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Every data line (line_no > 1) of every distinct file, one copy each.

    ``transform`` is per-line work (parsing, say) applied to the lines that are kept.

    Copies of a line are identical rows, so keeping one row per ``(file_name,
    line_no)`` is exact. Lines are not shuffled to find copies: each task
    counts its lines per file and marks their numbers, 64 to a bit mask, and a file
    with more lines than marked numbers holds copies. Only the lines of such
    files are deduplicated; every other line passes straight through.
    """
    lines = extract.filter(F.col("line_no") > 1)
    # A mask is one long, so this is a hash aggregate and sorts nothing.
    marked = F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(line_no & 63))")))
    repeated = F.broadcast(
        lines.groupBy("file_name", F.shiftright("line_no", 6).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("lines"), marked.alias("distinct_lines"))
        .filter(F.col("lines") > F.col("distinct_lines"))
        .select("file_name")
        .distinct()
    )
    copied = lines.join(repeated, "file_name", "left_semi").dropDuplicates(["file_name", "line_no"])
    once = lines.join(repeated, "file_name", "left_anti").unionByName(copied)
    return once if transform is None else transform(once)


def landed_files(extract: DataFrame) -> DataFrame:
    """One row per distinct landed file: arrival time and number of copies.

    ``copies`` counts occurrences of the header line; a header-only file is a
    file too.
    """
    return extract.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.when(F.col("line_no") == 1, F.lit(1))).cast("int").alias("copies"),
    )


def file_ranks(extract: DataFrame) -> DataFrame:
    """Distinct files numbered 1, 2, ... by arrival (received_at, then file_name)."""
    files = landed_files(extract)
    return positions(files, ["received_at", "file_name"], "file_rank")


def scan(extract: DataFrame) -> DataFrame:
    """The extract as landed: data lines once, twelve raw strings, with file rank."""
    ranks = F.broadcast(file_ranks(extract).select("file_name", "file_rank"))
    return data_lines(extract.select(*EXTRACT_COLUMNS)).join(ranks, "file_name").select(
        "file_rank", "file_name", "line_no", "received_at", *RAW_COLUMNS
    )
