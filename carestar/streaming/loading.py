"""Streaming load: landed extract lines arrive as files and are loaded file by file.

The stream reads the landed lines with their fixed schema. Each micro-batch
goes through :func:`carestar.plans.load.incremental_load`, which skips every
line that an earlier batch took (the lines of one landed file may arrive in
several batches), classifies the rest in arrival order,
appends new dimension members and facts after validating them, and records
each committed file in the ledger last. A restart therefore resumes from the
stream checkpoint, and a batch replayed after a failure adds nothing twice:
lines already committed are skipped, members keep the ids first given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carestar.plans.load import create_empty_store, incremental_load, new_run_id, read_store_visits, store_exists
from carestar.sources.extract import EXTRACT_SCHEMA


def stream_table(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A file-stream source over a folder of Parquet files or one Parquet table path."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not path.rstrip("/").endswith(".parquet"):
        return reader.parquet(path)
    # One table path: a glob that matches only it, under its parent folder.
    folder, name = os.path.split(path.rstrip("/"))
    pattern = name.replace(".", "[.]")
    return reader.option("basePath", folder).parquet(os.path.join(folder, pattern))


def start_load_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading landed lines from ``source`` into ``store``.

    ``available_now`` processes what has landed and stops; otherwise the
    stream keeps running and picks up new files as they land.
    """
    if not store_exists(spark, store):
        create_empty_store(spark, store)
    stream = stream_table(spark, source, EXTRACT_SCHEMA, files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(
            lambda batch, epoch: incremental_load(spark, batch, store, run_id=new_run_id(f"stream-{epoch}"), partial_files=True)
        )
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def load_stream(spark: SparkSession, source: str, store: str, checkpoint: str) -> DataFrame:
    """Run the streaming load over everything landed and return the loaded visits."""
    query = start_load_stream(spark, source, store, checkpoint, available_now=True)
    query.awaitTermination()
    return read_store_visits(spark, store)
