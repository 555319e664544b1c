"""Reading the Parquet tables of a data folder and the stored star."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Stored facts: one row per loaded line (a batch appended twice repeats its rows).
STORED_VISITS_SCHEMA = (
    "visit_id long, period date, facility_id long, procedure_id long, care_type_id long, "
    "complexity string, org_form_code string, quantity int"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class Star:
    """The four tables of a star schema as DataFrames."""

    facilities: DataFrame
    procedures: DataFrame
    care_types: DataFrame
    visits: DataFrame


def read_stored_star(spark: SparkSession, folder: str) -> Star:
    """The star stored by earlier loads (``stored_*`` tables of a data folder)."""
    return Star(
        facilities=read_table(spark, folder, "stored_facilities"),
        procedures=read_table(spark, folder, "stored_procedures"),
        care_types=read_table(spark, folder, "stored_care_types"),
        visits=read_table(spark, folder, "stored_visits"),
    )
