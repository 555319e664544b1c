"""Dimension maintenance: first-seen members, new members and insert-only upserts.

A member's attributes come from the first loaded line of its code in load
order; later renames are ignored (a type-0 slowly changing dimension).
First lines are found per code, attributes and file with a hash aggregate, partially
on each task before the shuffle, and only these few rows are then compared by position.
A code holding a large share of all lines is therefore no hotter than any other.
Surrogate ids continue after the largest stored id, in order of first line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.operators.ordering import POSITION_FIELDS, sequence_ids
from carestar.schemas import CARE_TYPE_SEED
from carestar.session import written_once

FACILITY_ATTRIBUTES = ["facility_name"]
PROCEDURE_ATTRIBUTES = ["procedure_name", "group_code", "group_name", "subgroup_code"]


def first_seen(loaded: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per code: attributes from its first line, that line's position and its line count."""
    per_file = loaded.groupBy(key, *attributes, "batch_key", "file_name").agg(
        F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("lines")
    )
    first = F.min(F.struct(*POSITION_FIELDS, *attributes)).alias("_first")
    return per_file.groupBy(key).agg(first, F.sum("lines").alias("lines")).select(
        key,
        *[F.col(f"_first.{a}").alias(a) for a in attributes],
        F.col("_first.batch_key").alias("batch_key"),
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line"),
        "lines",
    )


def number_members(members: DataFrame, id_col: str, start: int | Column = 0) -> DataFrame:
    """Give members ids start+1, start+2, ... in order of their first line.

    Numbering reads the members twice; the checkpoint keeps that from reading all their lines twice.
    """
    return sequence_ids(written_once(members), ["batch_key", "first_file"], "first_line", id_col, start=start)


def first_seen_facilities(loaded: DataFrame) -> DataFrame:
    """Facility dimension of a fresh load, numbered from 1."""
    members = first_seen(loaded, "facility_code", FACILITY_ATTRIBUTES)
    return number_members(members, "facility_id")


def first_seen_procedures(loaded: DataFrame) -> DataFrame:
    """Procedure dimension of a fresh load, numbered from 1."""
    members = first_seen(loaded, "procedure_code", PROCEDURE_ATTRIBUTES)
    return number_members(members, "procedure_id")


def new_members(loaded: DataFrame, stored: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Codes of the loaded lines that the stored dimension lacks, as they would be inserted."""
    known = stored.select(key).filter(F.col(key).isNotNull())
    return first_seen(loaded.join(known, key, "left_anti"), key, attributes)


def max_id(stored: DataFrame, id_col: str) -> int:
    """Largest stored id (0 for an empty dimension): one scalar brought to the driver."""
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def additions(stored: DataFrame, loaded: DataFrame, key: str, attributes: list[str], id_col: str) -> DataFrame:
    """Rows that an insert-only upsert adds to the stored dimension: new codes with fresh ids."""
    fresh = new_members(loaded, stored, key, attributes)
    return number_members(fresh, id_col, start=max_id(stored, id_col)).select(id_col, key, *attributes)


def append_members(spark: SparkSession, path: str, missing: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append to the dimension stored at ``path`` the rows that ``missing`` finds it lacks.

    Stored rows are never rewritten, and a second call appends nothing. Returns the whole
    dimension, read back.
    """
    stored = spark.read.parquet(path)
    # Worked out before the write, which would otherwise change what it reads.
    rows = missing(stored).checkpoint()
    rows.select(*(F.col(f.name).cast(f.dataType) for f in stored.schema)).write.mode("append").parquet(path)
    return spark.read.schema(stored.schema).parquet(path)


def resolve_ids(stored: DataFrame, key: str, id_col: str) -> DataFrame:
    """Code -> id of a stored dimension; a code stored twice resolves to its smaller id."""
    return stored.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_col).alias(id_col))


def care_type_seed(spark: SparkSession) -> DataFrame:
    """The seven seed care types with ids 1..7."""
    rows = [(i, code, name, category) for i, (code, name, category) in enumerate(CARE_TYPE_SEED, start=1)]
    return spark.createDataFrame(
        rows, "care_type_id long, care_type_code string, care_type_name string, category string"
    )


def missing_care_types(stored: DataFrame) -> DataFrame:
    """Seed codes that the stored care types lack, numbered after the largest id in seed order."""
    seed = care_type_seed(stored.sparkSession).withColumnRenamed("care_type_id", "seed_order")
    missing = seed.join(stored.select("care_type_code"), "care_type_code", "left_anti")
    start = max_id(stored, "care_type_id")
    # The seed has seven rows: ordering it in one partition is free.
    numbered = missing.withColumn(
        "care_type_id",
        (F.lit(start) + F.row_number().over(Window.orderBy("seed_order"))).cast("long"),
    )
    return numbered.select("care_type_id", "care_type_code", "care_type_name", "category")


def upsert_care_types(stored: DataFrame) -> DataFrame:
    """Stored care types unchanged plus the seed codes they lack."""
    missing = missing_care_types(stored)
    return stored.select(*missing.columns).unionByName(missing)
