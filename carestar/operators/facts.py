"""Fact rows: surrogate keys for loaded lines and the loaded visit view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import care_category, care_type_seed_id
from carestar.operators.dimensions import resolve_ids
from carestar.operators.ordering import sequence_ids
from carestar.schemas import LOADED_VISIT_COLUMNS


def number_visits(loaded: DataFrame, start: int = 0) -> DataFrame:
    """visit_id = start+1, start+2, ... over loaded lines in load order.

    Repeated identical lines keep separate ids: numbering is by line position.
    """
    return sequence_ids(loaded, ["batch_key", "file_name"], "line_no", "visit_id", start=start)


def build_facts(
    numbered: DataFrame, facilities: DataFrame, procedures: DataFrame, lineage: bool = False
) -> DataFrame:
    """Fact rows of numbered loaded lines, with seed care-type ids.

    ``facilities`` and ``procedures`` map codes to ids (the dimension the lines
    were loaded into). Every loaded line resolves by construction. With
    ``lineage`` each fact keeps the file name and line number it came from.
    """
    fac = facilities.select("facility_code", "facility_id")
    proc = procedures.select("procedure_code", "procedure_id")
    return numbered.join(fac, "facility_code").join(proc, "procedure_code").select(
        "visit_id",
        "period",
        "facility_id",
        "procedure_id",
        care_type_seed_id(F.col("care_type_code")).alias("care_type_id"),
        "complexity",
        "org_form_code",
        "quantity",
        *(["file_name", "line_no"] if lineage else []),
    )


def loaded_visits(numbered: DataFrame, facilities: DataFrame, procedures: DataFrame) -> DataFrame:
    """The loaded visit view: each loaded line with its dimension attributes.

    Names come from the dimension (first-seen), not from the line.
    """
    fac = facilities.select("facility_code", F.col("facility_name").alias("dim_facility_name"))
    proc = procedures.select(
        "procedure_code",
        F.col("procedure_name").alias("dim_procedure_name"),
        F.col("group_name").alias("specialty"),
    )
    return (
        numbered.join(fac, "facility_code")
        .join(proc, "procedure_code")
        .select(
            "visit_id",
            "period",
            "facility_code",
            F.col("dim_facility_name").alias("facility_name"),
            "procedure_code",
            F.col("dim_procedure_name").alias("procedure_name"),
            "specialty",
            "complexity",
            "org_form_code",
            "care_type_code",
            care_category(F.col("care_type_code")).alias("category"),
            "quantity",
            "file_name",
            "line_no",
        )
        .select(*LOADED_VISIT_COLUMNS)
    )


def key_resolution(cleaned: DataFrame, facilities: DataFrame, procedures: DataFrame, care_types: DataFrame) -> DataFrame:
    """Stored surrogate ids for each cleaned line's codes, with the failed lookups listed."""
    fac = resolve_ids(facilities, "facility_code", "facility_id")
    proc = resolve_ids(procedures, "procedure_code", "procedure_id")
    care = resolve_ids(care_types, "care_type_code", "care_type_id")
    missing = F.filter(
        F.array(
            F.when(F.col("facility_id").isNull(), F.lit("facility")),
            F.when(F.col("procedure_id").isNull(), F.lit("procedure")),
            F.when(F.col("care_type_id").isNull(), F.lit("care_type")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        cleaned.join(fac, "facility_code", "left")
        .join(proc, "procedure_code", "left")
        .join(care, "care_type_code", "left")
        .select("file_name", "line_no", "facility_id", "procedure_id", "care_type_id", missing.alias("missing"))
    )
