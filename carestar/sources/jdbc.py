"""Relational-database tables as a source and a sink, through Spark's JDBC data source.

Writes go out in parallel from every partition in batches; reads can be split
into ranges of a numeric column so that executors read in parallel instead of
one task pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Write ``df`` to ``table``, replacing its content by default.

    ``column_types`` sets database column types on create (for example
    ``"complexity VARCHAR(30), org_form_code VARCHAR(10)"``).
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table (or a parenthesised query with an alias), split by ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def round_trip(
    df: DataFrame, url: str, table: str, id_column: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to ``table`` and read the whole table back, split by its id range."""
    write_jdbc(df, url, table, properties)
    bounds = df.agg({id_column: "min"}).first()[0], df.agg({id_column: "max"}).first()[0]
    if bounds[0] is None:
        return read_jdbc(df.sparkSession, url, table, properties)
    return read_jdbc(
        df.sparkSession, url, table, properties,
        partition_column=id_column, lower_bound=int(bounds[0]), upper_bound=int(bounds[1]) + 1,
    )
