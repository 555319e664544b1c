"""Loads of landed extract lines into a star schema.

A load classifies every data line (loaded, dropped or quarantined), builds the
facility and procedure dimensions from first loaded lines, numbers facts in
load order, validates the star and only then writes it. The written store is
a folder of Parquet tables:

* ``dim_facility``, ``dim_procedure``, ``dim_care_type``
* ``fact_visit`` (also partitioned by ``period``; keeps ``file_name`` and
  ``line_no`` of each fact's source line)
* ``quarantine`` (raw columns and reason of every quarantined line)
* ``ledger`` (one row per committed file) and ``load_report`` (per-file counts)
* ``member_gaps`` (missing or overlong descriptive attributes of new members)
* ``summary`` (visits and quantity per month, facility name, specialty, category and file)
* ``removed`` (what corrections took out; only in stores that had one)
* ``malformed`` (text of lines that are no records; loads of CSV files only)
* ``commits`` (one row per committed load run)

Every table except ``commits`` is partitioned by ``load_run``, a label unique
to each run. A run writes all its tables first and its ``commits`` row last;
readers only see runs that have a ``commits`` row. A run stopped half-way (a
lost driver, a killed stream) therefore leaves nothing visible, and running
it again loads its files once. One writer works on a store at a time.

A commit may also hide earlier rows in the same write: a reset starts a new
generation, a rollback replaces one run, and a compaction takes over the facts of
all runs before it, and a correction takes out the rows of single files (see :mod:`carestar.plans.maintenance`). Each commit row carries
the largest visit id so far, so that a new batch is numbered without reading facts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.operators.audits import reconciliation
from carestar.operators.dimensions import (
    FACILITY_ATTRIBUTES,
    PROCEDURE_ATTRIBUTES,
    care_type_seed,
    first_seen,
    max_id,
    number_members,
    resolve_ids,
    upsert_care_types,
)
from carestar.operators.facts import build_facts, loaded_visits, number_visits
from carestar.operators.quality import distinct_visits, member_gaps, require_valid
from carestar.operators.quarantine import classify_lines
from carestar.operators.repair import repair_star
from carestar.operators.star import file_totals
from carestar.schemas import FACT_COLUMNS, LOADED_VISIT_COLUMNS, RAW_COLUMNS
from carestar.session import kept_lines
from carestar.sources.extract import EXTRACT_COLUMNS, data_lines, landed_files
from carestar.sources.tables import Star

DIM_FACILITY = "dim_facility"
DIM_PROCEDURE = "dim_procedure"
DIM_CARE_TYPE = "dim_care_type"
FACT_VISIT = "fact_visit"
QUARANTINE = "quarantine"
LEDGER = "ledger"
LOAD_REPORT = "load_report"
MEMBER_GAPS = "member_gaps"
MALFORMED = "malformed"
SUMMARY = "summary"
REMOVED = "removed"
COMMITS = "commits"
RUN = "load_run"
SET_ASIDE = "set_aside"
# Largest number of visits of one month written to one file.
VISITS_PER_FILE = 5_000_000


EMPTY_SCHEMAS = {
    DIM_FACILITY: "facility_id long, facility_code string, facility_name string, load_run string",
    DIM_PROCEDURE: "procedure_id long, procedure_code string, procedure_name string, group_code string, "
    "group_name string, subgroup_code string, load_run string",
    DIM_CARE_TYPE: "care_type_id long, care_type_code string, care_type_name string, category string, load_run string",
    LEDGER: "file_name string, committed_at timestamp, run_id string, load_run string",
    QUARANTINE: f"file_name string, line_no long, {' string, '.join(RAW_COLUMNS)} string, reason string, load_run string",
    MEMBER_GAPS: "table_name string, column_name string, missing long, too_long long, load_run string",
    MALFORMED: "file_name string, line_no long, line string, load_run string",
    SUMMARY: "period date, facility_name string, specialty string, category string, file_name string, "
    "visits long, total long, load_run string",
}
# Rows of a file (``table_name`` null) or one member, and the run that wrote them.
REMOVED_SCHEMA = "table_name string, file_name string, row_id long, written_by string, load_run string"
FACT_SCHEMA = (
    "visit_id long, facility_id long, procedure_id long, care_type_id long, complexity string, "
    "org_form_code string, quantity int, file_name string, line_no long, loaded_by string, load_run string, period date"
)
COMMITS_SCHEMA = (
    "load_run string, committed_at timestamp, replaces array<string>, generation long, sequence long, "
    "compacts boolean, last_visit_id long"
)


def new_run_id(label: str) -> str:
    """A label unique to one load run (a retried run gets a new one)."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def read_commits(spark: SparkSession, store: str) -> DataFrame:
    """Every commit of a store, one row each."""
    commits = spark.read.schema(COMMITS_SCHEMA).parquet(os.path.join(store, COMMITS))
    return commits.na.fill(0, ["generation", "sequence"]).na.fill(False, ["compacts"])


def committed_runs(spark: SparkSession, store: str) -> DataFrame:
    """Runs of a store that wrote their commit row and were not replaced since.

    ``holds_facts`` tells whether a run's facts still lie in its own files; those of runs
    before a compaction have moved to the compaction's.
    """
    # One narrow row per run: a single window holds them.
    every = Window.partitionBy(F.lit(0))
    current = read_commits(spark, store).withColumn("newest", F.max("generation").over(every)).filter("generation = newest")
    replaced = current.select(F.explode("replaces").alias(RUN))
    live = current.join(replaced, RUN, "left_anti")
    compacted = F.max(F.when(F.col("compacts"), F.col("sequence"))).over(every)
    return live.select(
        RUN, "committed_at", "compacts", "last_visit_id", (F.col("sequence") >= F.coalesce(compacted, F.lit(0))).alias("holds_facts")
    )


def _without_removed(rows: DataFrame, store: str, table: str, runs: DataFrame) -> DataFrame:
    """``rows`` of a store table without those that a committed correction took out."""
    id_col = STORE_TABLES.get(table) if table != FACT_VISIT else None
    if id_col is None and table not in (FACT_VISIT, QUARANTINE, SUMMARY):
        return rows
    try:
        removed = rows.sparkSession.read.schema(REMOVED_SCHEMA).parquet(os.path.join(store, REMOVED))
    except AnalysisException:
        return rows
    live = removed.join(runs.select(RUN), RUN, "left_semi")
    writer = F.col("written_by").alias("loaded_by" if table == FACT_VISIT else RUN)
    if id_col is None:
        gone = live.filter("table_name is null").select("file_name", writer)
    else:
        gone = live.filter(F.col("table_name") == table).select(F.col("row_id").alias(id_col), writer)
    return rows.join(gone, gone.columns, "left_anti")


def read_store_table(
    spark: SparkSession,
    store: str,
    table: str,
    runs: DataFrame | None = None,
    written_by: Sequence[str] | None = None,
    with_removed: bool = False,
) -> DataFrame:
    """The committed rows of one store table, read with its declared schema (so empty tables read too).

    Tables read with the same ``runs`` (see :func:`committed_runs`) agree with each other
    even if another run commits between the reads. ``written_by`` limits the read to the
    files of these runs. Facts name the run that loaded them in ``loaded_by``. Rows that a
    correction took out are left out, unless ``with_removed``.
    """
    runs = committed_runs(spark, store) if runs is None else runs
    schema = FACT_SCHEMA if table == FACT_VISIT else EMPTY_SCHEMAS[table]
    rows = spark.read.schema(schema).parquet(os.path.join(store, table))
    if written_by is not None:
        rows = rows.filter(F.col(RUN).isin(list(written_by)))
    if table != FACT_VISIT:
        rows = rows.join(runs.select(RUN), RUN, "left_semi")
    else:
        rows = rows.join(runs.filter("holds_facts").select(RUN), RUN, "left_semi").withColumn("loaded_by", F.coalesce("loaded_by", RUN))
        # Facts of a run taken back after a compaction still lie in the compaction's files.
        rows = rows.join(runs.select(F.col(RUN).alias("loaded_by")), "loaded_by", "left_semi")
    return rows if with_removed else _without_removed(rows, store, table, runs)


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """Visits and sum of quantity per month, facility name, specialty and category of a store.

    Every dashboard figure follows from it (see :mod:`carestar.operators.analytics`), and no
    fact is read. Each load writes its own part, so it changes with the load's commit.
    """
    parts = read_store_table(spark, store, SUMMARY)
    return parts.groupBy("period", "facility_name", "specialty", "category").agg(F.sum("visits").alias("visits"), F.sum("total").alias("total"))


def last_visit_id(spark: SparkSession, store: str, runs: DataFrame) -> int:
    """Largest visit id given so far, from the commit rows; from the facts if a row lacks it."""
    known = runs.agg(F.max("last_visit_id"), F.count_if(F.col("last_visit_id").isNull())).first()
    if known[1]:
        return max_id(read_store_table(spark, store, FACT_VISIT, runs), "visit_id")
    return known[0] or 0


def _commit(
    spark: SparkSession,
    store: str,
    run_id: str,
    mode: str,
    last_visit: int,
    replaces: Sequence[str] = (),
    restarts: bool = False,
    compacts: bool = False,
) -> None:
    """Write the run's commit row: the single write that makes the run visible and hides what it replaces."""
    generation, sequence = 0, 0
    if mode == "append":
        last = read_commits(spark, store).agg(F.max("generation"), F.max("sequence")).first()
        generation, sequence = (last[0] or 0) + restarts, (last[1] or 0) + 1
    row = (run_id, datetime.now(timezone.utc), list(replaces), generation, sequence, compacts, last_visit)
    spark.createDataFrame([row], COMMITS_SCHEMA).coalesce(1).write.mode(mode).parquet(os.path.join(store, COMMITS))


class MissingFilesError(FileNotFoundError):
    """Raised before anything is loaded when a listed file has not landed."""


def arrival_lines(extract: DataFrame) -> DataFrame:
    """Data lines, one copy each, ordered by arrival: files by received_at then name."""
    return data_lines(_with_arrival(extract))


def _with_arrival(extract: DataFrame) -> DataFrame:
    return extract.select(*EXTRACT_COLUMNS).withColumn("batch_key", F.col("received_at"))


def classified_arrival_lines(
    extract: DataFrame, facility_dim: DataFrame | None = None, procedure_dim: DataFrame | None = None
) -> DataFrame:
    """Every data line in arrival order, one copy each, with its status and reason.

    The dimensions are those the lines are loaded into; a fresh load has none.
    """
    return _classified(_with_arrival(extract), facility_dim, procedure_dim)


def _classified(landed: DataFrame, facility_dim: DataFrame | None = None, procedure_dim: DataFrame | None = None) -> DataFrame:
    """Landed lines, headers and copies included, as classified data lines; ``batch_key`` orders their files."""
    return classify_lines(data_lines(landed), facility_dim, procedure_dim, landed.filter("line_no > 1"))


@dataclass
class LoadFrames:
    """The DataFrames of one load, before anything is written."""

    lines: DataFrame
    facilities: DataFrame
    procedures: DataFrame
    care_types: DataFrame
    facts: DataFrame
    visits: DataFrame

    def star(self) -> Star:
        return Star(self.facilities, self.procedures, self.care_types, self.facts)


def build_fresh(lines: DataFrame, spark: SparkSession) -> LoadFrames:
    """Fresh star from classified lines: dimensions numbered from 1, visits from 1."""
    loaded = lines.filter(F.col("status") == "loaded")
    facilities = number_members(first_seen(loaded, "facility_code", FACILITY_ATTRIBUTES), "facility_id").select(
        "facility_id", "facility_code", *FACILITY_ATTRIBUTES)
    procedures = number_members(first_seen(loaded, "procedure_code", PROCEDURE_ATTRIBUTES), "procedure_id").select(
        "procedure_id", "procedure_code", *PROCEDURE_ATTRIBUTES)
    numbered = number_visits(loaded)
    facts = build_facts(numbered, facilities, procedures, lineage=True)
    return LoadFrames(
        lines=lines,
        facilities=facilities,
        procedures=procedures,
        care_types=care_type_seed(spark),
        facts=facts,
        visits=loaded_visits(numbered, facilities, procedures),
    )


def for_loading(lines: DataFrame) -> DataFrame:
    """Classified lines trimmed to what a load reads, before they are kept.

    The raw text is only written out for quarantined lines, so other lines
    drop it; parse statuses are already folded into ``status``.
    """
    return lines.withColumn("raw", F.when(F.col("status") == "quarantined", F.col("raw"))).drop(
        "period_status", "quantity_status", "received_at"
    )


def _materialise(frames: LoadFrames) -> LoadFrames:
    """Work the star out once, so that validation and writing share one computation.

    Persisted members lost with an executor are recomputed from the same
    deterministic plan, so a retry yields the same ids.
    """
    level = StorageLevel.MEMORY_AND_DISK
    facilities, procedures = frames.facilities.persist(level), frames.procedures.persist(level)
    # Facts are planned once the sizes of both are known, so that small ones are sent to the facts.
    for members in (facilities, procedures):
        members.count()
    return LoadFrames(
        lines=frames.lines,
        facilities=facilities,
        procedures=procedures,
        care_types=frames.care_types,
        facts=kept_lines(frames.facts),
        visits=frames.visits,
    )


def _release(frames: LoadFrames) -> None:
    for df in (frames.facilities, frames.procedures):
        df.unpersist()


def fresh_load_frames(extract: DataFrame) -> LoadFrames:
    """All frames of a fresh load of the whole extract in arrival order."""
    return build_fresh(classified_arrival_lines(extract), extract.sparkSession)


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Quarantined lines with all raw columns and their reason."""
    return lines.filter(F.col("status") == "quarantined").select(
        "file_name", "line_no", *[F.col(f"raw.{c}").alias(c) for c in RAW_COLUMNS], "reason"
    )


def read_store_visits(spark: SparkSession, store: str) -> DataFrame:
    """The loaded visit view of a written store: facts joined to their dimensions."""
    star = read_store_star(spark, store)
    return (
        star.visits.join(star.facilities.drop(RUN), "facility_id")
        .join(star.procedures.drop(RUN), "procedure_id")
        .join(star.care_types.drop(RUN), "care_type_id")
        .select(
            "visit_id",
            "period",
            "facility_code",
            "facility_name",
            "procedure_code",
            "procedure_name",
            F.col("group_name").alias("specialty"),
            "complexity",
            "org_form_code",
            "care_type_code",
            "category",
            "quantity",
            "file_name",
            "line_no",
        )
        .select(*LOADED_VISIT_COLUMNS)
    )


def _write_batch(
    frames: LoadFrames,
    store: str,
    files: DataFrame,
    run_id: str,
    mode: str,
    new_facilities: DataFrame,
    new_procedures: DataFrame,
    new_care_types: DataFrame | None,
    malformed: DataFrame | None = None,
    restarts: bool = False,
    last_visit: int = 0,
    members: Star | None = None,
) -> None:
    """Write one validated batch under its run label, then commit it with one last write.

    ``last_visit`` is the largest visit id before the batch. ``members`` has the batch's facts
    beside all members they name, where the batch's own are not all.
    """
    spark = frames.lines.sparkSession

    def write(df: DataFrame, table: str, *partitions: str) -> None:
        df.withColumn(RUN, F.lit(run_id)).write.mode(mode).partitionBy(RUN, *partitions).parquet(
            os.path.join(store, table)
        )

    write(new_facilities, DIM_FACILITY)
    write(new_procedures, DIM_PROCEDURE)
    if new_care_types is not None:
        write(new_care_types, DIM_CARE_TYPE)
    # Visits of a month are written together, in files of bounded size.
    part = F.floor(F.col("visit_id") / VISITS_PER_FILE)
    write(frames.facts.repartition("period", part).sortWithinPartitions("period"), FACT_VISIT, "period")
    write(file_totals(members or frames.star(), "file_name"), SUMMARY)
    write(quarantine_rows(frames.lines), QUARANTINE)
    report = reconciliation(frames.lines, files)
    if malformed is not None:
        write(malformed.select("file_name", "line_no", "line"), MALFORMED)
        written = spark.read.schema(EMPTY_SCHEMAS[MALFORMED]).parquet(os.path.join(store, MALFORMED)).filter(F.col(RUN) == run_id)
        counts = written.groupBy("file_name").agg(F.count("*").alias("malformed"))
        report = report.join(counts, "file_name", "left").na.fill(0, ["malformed"]).withColumn("read", F.col("read") + F.col("malformed"))
    write(report, LOAD_REPORT)
    write(member_gaps(Star(new_facilities, new_procedures, frames.care_types, frames.facts)), MEMBER_GAPS)
    committed = datetime.now(timezone.utc)
    write(
        files.select("file_name", F.lit(committed).cast("timestamp").alias("committed_at"), F.lit(run_id).alias("run_id")),
        LEDGER,
    )
    _commit(spark, store, run_id, mode, max(last_visit, max_id(frames.facts, "visit_id")), restarts=restarts)


def _load_fresh(
    spark: SparkSession,
    classified: DataFrame,
    files: DataFrame,
    store: str,
    run_id: str,
    malformed: DataFrame | None = None,
    restarts: bool = False,
) -> None:
    """Build a star from classified lines alone, validate it and write it.

    The store must be new, unless the run ``restarts`` an existing one in place of all its earlier runs.
    """
    mode = "append" if restarts else "errorifexists"
    frames = _materialise(build_fresh(kept_lines(for_loading(classified)), spark))
    try:
        require_valid(frames.star(), repeated=False)
        _write_batch(
            frames, store, files, run_id, mode,
            frames.facilities, frames.procedures, frames.care_types, malformed, restarts,
        )
    finally:
        _release(frames)


def load_star(spark: SparkSession, extract: DataFrame, store: str, run_id: str | None = None) -> DataFrame:
    """Fresh load of the whole extract into ``store``; returns the loaded visit view.

    The store must not exist yet. The star is validated before anything is
    written; a failed gate raises and leaves no table behind.
    """
    _load_fresh(spark, classified_arrival_lines(extract), landed_files(extract), store, run_id or new_run_id("load"))
    return read_store_visits(spark, store)


def load_csv(spark: SparkSession, lines: DataFrame, files: DataFrame, store: str, run_id: str | None = None) -> DataFrame:
    """Fresh load of landed CSV files; returns the loaded visit view.

    ``lines`` come from :mod:`carestar.sources.csv`; malformed ones are written to the
    store's ``malformed`` table and load nothing. ``files`` (``file_name``, ``received_at``)
    lists every landed file, those without data lines too.
    """
    records = lines.filter("not malformed")
    _load_fresh(
        spark, classified_arrival_lines(records), files, store, run_id or new_run_id("csv"), malformed=lines.filter("malformed")
    )
    return read_store_visits(spark, store)


STORE_TABLES = {
    DIM_FACILITY: "facility_id",
    DIM_PROCEDURE: "procedure_id",
    DIM_CARE_TYPE: "care_type_id",
    FACT_VISIT: "visit_id",
    LEDGER: None,
}


def reset_store(spark: SparkSession, extract: DataFrame, store: str, run_id: str | None = None) -> DataFrame:
    """Replace the whole content of a store by a fresh load of ``extract``, in one commit.

    Until the commit, readers see the old content, and so they do for good if the reset
    fails. The replaced files stay in the store's folders, for readers still at work.
    Returns per store table the rows before and after and the largest id (``last_id``).
    """
    runs = committed_runs(spark, store)
    before = {table: read_store_table(spark, store, table, runs).count() for table in STORE_TABLES}
    _load_fresh(
        spark, classified_arrival_lines(extract), landed_files(extract), store, run_id or new_run_id("reset"), restarts=True
    )
    runs = committed_runs(spark, store)
    counted = [
        read_store_table(spark, store, table, runs).agg(
            F.lit(table).alias("table_name"),
            F.lit(before[table]).cast("long").alias("rows_before"),
            F.count(F.lit(1)).alias("rows_after"),
            (F.max(id_col) if id_col else F.lit(None)).cast("long").alias("last_id"),
        )
        for table, id_col in STORE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, counted)


FileList = Sequence[str] | DataFrame


def file_order(spark: SparkSession, file_names: FileList) -> DataFrame:
    """``(file_name, list_index)`` of an ordered file list; a name listed twice keeps its first position.

    The list is either a Python sequence (held by the caller already) or a
    DataFrame with ``file_name`` and ``list_index`` built on the cluster.
    """
    if isinstance(file_names, DataFrame):
        return file_names.groupBy("file_name").agg(F.min("list_index").cast("int").alias("list_index"))
    order: dict[str, int] = {}
    for name in file_names:
        order.setdefault(name, len(order) + 1)
    listed = spark.createDataFrame(list(order.items()), "file_name string, list_index int")
    # Held by the driver already, so its size is known: safe to broadcast.
    return F.broadcast(listed)


def listed_lines(extract: DataFrame, order: DataFrame) -> DataFrame:
    """Classified data lines of the listed files only, ordered by list position."""
    # One row per file.
    chosen = extract.select(*EXTRACT_COLUMNS).join(F.broadcast(order), "file_name")
    return _classified(chosen.withColumnRenamed("list_index", "batch_key"))


def check_listed_files(extract: DataFrame, order: DataFrame, shown: int = 20) -> None:
    """Raise :class:`MissingFilesError` if any listed name has no line in the extract."""
    present = extract.select("file_name").distinct()
    missing = order.select("file_name").join(present, "file_name", "left_anti")
    names = [r.file_name for r in missing.orderBy("file_name").limit(shown).collect()]
    if names:
        raise MissingFilesError(f"listed files not landed (first {shown} shown): {names}")


def listed_file_load(
    spark: SparkSession, extract: DataFrame, file_names: FileList, store: str, run_id: str | None = None
) -> DataFrame:
    """Fresh load of the listed files in list order; loads nothing if one is missing."""
    run_id = run_id or new_run_id("listed")
    order = file_order(spark, file_names)
    check_listed_files(extract, order)
    files = landed_files(extract.join(F.broadcast(order.select("file_name")), "file_name", "left_semi"))
    _load_fresh(spark, listed_lines(extract, order), files, store, run_id)
    return read_store_visits(spark, store)


def read_store_star(spark: SparkSession, store: str) -> Star:
    """The star of a written store, in the stored-table column layout."""
    runs = committed_runs(spark, store)
    tables = (DIM_FACILITY, DIM_PROCEDURE, DIM_CARE_TYPE, FACT_VISIT)
    return Star(*[read_store_table(spark, store, table, runs) for table in tables])


def taken_lines(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """``file_name`` and ``line_no`` of the lines of ``files`` that earlier runs took.

    The ledger tells which runs took lines of these files, and only their files are read.
    """
    runs = committed_runs(spark, store)
    ledger = read_store_table(spark, store, LEDGER, runs).join(files, "file_name", "left_semi")
    # As many labels as runs shared these few files, and the latest compaction's.
    took = [row[0] for row in ledger.select(RUN).distinct().collect()]
    compacted = [row[0] for row in runs.filter("compacts and holds_facts").select(RUN).collect()] if took else []
    parts = [
        read_store_table(spark, store, table, runs, written_by).select("file_name", "line_no")
        for table, written_by in ((FACT_VISIT, took + compacted), (QUARANTINE, took))
    ]
    return parts[0].unionByName(parts[1]).join(files, "file_name", "left_semi")


def unloaded_lines(spark: SparkSession, extract: DataFrame, store: str) -> DataFrame:
    """Lines of files the ledger lacks, and the lines of known files that no earlier run has taken.

    Lines of one landed file can arrive over several runs, so a known file is
    compared line by line with the facts and quarantined lines of the store.
    A line dropped before is dropped again.
    """
    ledger = read_store_table(spark, store, LEDGER).select("file_name").distinct()
    known = extract.filter("line_no > 1").join(ledger, "file_name", "left_semi")
    seen = taken_lines(spark, store, known.select("file_name").distinct())
    return extract.join(ledger, "file_name", "left_anti").unionByName(known.join(seen, ["file_name", "line_no"], "left_anti"))


def incremental_load(
    spark: SparkSession, extract: DataFrame, store: str, run_id: str | None = None, partial_files: bool = False
) -> DataFrame:
    """Load files not yet in the store's ledger, extending its dimensions.

    With ``partial_files`` a file in the ledger may still bring new lines, which
    are loaded too (see :func:`unloaded_lines`); the ledger then lists the file
    once for each run that took some of its lines.

    Stored members keep their rows and ids (a code stored twice uses the
    smaller id); new codes get ids after the largest stored id in order of
    their first loaded line; new facts get visit ids after the largest stored
    one. Missing seed care types are added. The batch is validated before it
    is appended, and the ledger is written last, so a rerun after a stop
    skips only files whose batch was committed. Returns the newly loaded facts
    with their source file and line.
    """
    if partial_files:
        pending = unloaded_lines(spark, extract, store)
    else:
        ledger = read_store_table(spark, store, LEDGER)
        pending = extract.join(ledger.select("file_name").distinct(), "file_name", "left_anti")
    return load_batch(spark, pending, read_store_star(spark, store), store, run_id or new_run_id("incremental"))


def _last_member(spark: SparkSession, store: str, table: str) -> int:
    """Largest member id ever given, so that an id taken out by a correction is not given again."""
    return max_id(read_store_table(spark, store, table, with_removed=True), STORE_TABLES[table])


def load_batch(spark: SparkSession, pending: DataFrame, star: Star, store: str, run_id: str) -> DataFrame:
    """Load all ``pending`` lines on top of the members of ``star``, as :func:`incremental_load` describes."""
    # The batch is written to the shared checkpoint folder before
    # anything is appended: appending to a table this job reads would otherwise
    # make Spark recompute the batch against the grown dimensions.
    lines = kept_lines(for_loading(classified_arrival_lines(pending, star.facilities, star.procedures)))
    loaded = lines.filter(F.col("status") == "loaded")
    fresh_fac = first_seen(loaded.join(star.facilities.select("facility_code"), "facility_code", "left_anti"),
                           "facility_code", FACILITY_ATTRIBUTES)
    fresh_proc = first_seen(loaded.join(star.procedures.select("procedure_code"), "procedure_code", "left_anti"),
                            "procedure_code", PROCEDURE_ATTRIBUTES)
    new_fac = number_members(fresh_fac, "facility_id", start=_last_member(spark, store, DIM_FACILITY)).select(
        "facility_id", "facility_code", *FACILITY_ATTRIBUTES)
    new_proc = number_members(fresh_proc, "procedure_id", start=_last_member(spark, store, DIM_PROCEDURE)).select(
        "procedure_id", "procedure_code", *PROCEDURE_ATTRIBUTES)
    care_all = upsert_care_types(star.care_types)
    new_care = care_all.join(star.care_types.select("care_type_id"), "care_type_id", "left_anti")

    fac_ids = resolve_ids(star.facilities.select("facility_id", "facility_code").unionByName(
        new_fac.select("facility_id", "facility_code")), "facility_code", "facility_id")
    proc_ids = resolve_ids(star.procedures.select("procedure_id", "procedure_code").unionByName(
        new_proc.select("procedure_id", "procedure_code")), "procedure_code", "procedure_id")
    # A handful of codes. Spark cannot tell and would deal all lines into that many parts.
    care_ids = F.broadcast(resolve_ids(care_all, "care_type_code", "care_type_id"))

    last_visit = last_visit_id(spark, store, committed_runs(spark, store))
    numbered = number_visits(loaded, start=last_visit)
    facts = (
        numbered.join(fac_ids, "facility_code")
        .join(proc_ids, "procedure_code")
        .join(care_ids, "care_type_code")
        .select(
            "visit_id", "period", "facility_id", "procedure_id", "care_type_id",
            "complexity", "org_form_code", "quantity", "file_name", "line_no",
        )
    )
    new_fac = new_fac.checkpoint(eager=True)
    new_proc = new_proc.checkpoint(eager=True)
    new_care = new_care.checkpoint(eager=True)
    care_all = care_all.checkpoint(eager=True)
    facts = kept_lines(facts)
    frames = LoadFrames(lines=lines, facilities=new_fac, procedures=new_proc, care_types=new_care,
                        facts=facts, visits=facts)
    # The batch is gated on its own rows; keys may point at stored members.
    batch_star = Star(facilities=new_fac, procedures=new_proc, care_types=new_care, visits=facts)
    references = Star(
        facilities=star.facilities.select("facility_id").unionByName(new_fac.select("facility_id")),
        procedures=star.procedures.select("procedure_id").unionByName(new_proc.select("procedure_id")),
        care_types=care_all,
        visits=facts,
    )
    require_valid(batch_star, references, repeated=False)
    # Every pending landed file is committed, header-only ones included.
    files = landed_files(pending).checkpoint(eager=True)
    columns = ["facility_id", "facility_code", *FACILITY_ATTRIBUTES], ["procedure_id", "procedure_code", *PROCEDURE_ATTRIBUTES]
    members = Star(
        star.facilities.select(*columns[0]).unionByName(new_fac), star.procedures.select(*columns[1]).unionByName(new_proc), care_all, facts
    )
    _write_batch(frames, store, files, run_id, "append", new_fac, new_proc, new_care, last_visit=last_visit, members=members)

    return (
        read_store_table(spark, store, FACT_VISIT)
        .filter(F.col(RUN) == run_id)
        .select("visit_id", "period", "facility_id", "procedure_id", "care_type_id",
                "complexity", "org_form_code", "quantity", "file_name", "line_no")
    )


INITIAL_RUN = "initial"


def create_store(star: Star, ledger: DataFrame, store: str) -> None:
    """Start a store from an existing star and ledger (for example one kept elsewhere)."""
    spark = star.facilities.sparkSession

    def write(df: DataFrame, table: str, *partitions: str) -> None:
        df.withColumn(RUN, F.lit(INITIAL_RUN)).write.mode("errorifexists").partitionBy(RUN, *partitions).parquet(
            os.path.join(store, table)
        )

    write(star.facilities, DIM_FACILITY)
    write(star.procedures, DIM_PROCEDURE)
    write(star.care_types, DIM_CARE_TYPE)
    visits = star.visits
    if "file_name" not in visits.columns:
        visits = visits.withColumn("file_name", F.lit(None).cast("string")).withColumn(
            "line_no", F.lit(None).cast("long")
        )
    write(visits, FACT_VISIT, "period")
    once = Star(star.facilities, star.procedures, star.care_types, distinct_visits(visits))
    write(file_totals(once, "file_name"), SUMMARY)
    write(ledger.select("file_name", "committed_at", "run_id"), LEDGER)
    for table in (QUARANTINE, MEMBER_GAPS, MALFORMED):
        write(spark.createDataFrame([], EMPTY_SCHEMAS[table]).drop(RUN), table)
    _commit(spark, store, INITIAL_RUN, "errorifexists", max_id(visits, "visit_id"))


def repair_store(star: Star, store: str, ledger: DataFrame | None = None) -> DataFrame:
    """Write a repaired copy of ``star`` as a new store and return its facts.

    The rows that the repair removed go to the store's ``set_aside`` table with their
    reasons. The repaired star must pass every rule before it is committed. ``ledger``
    lists the files already loaded; without it, the next load takes every file again.
    """
    spark = star.visits.sparkSession
    repaired, removed = repair_star(star)
    require_valid(repaired, repeated=False, descriptive=True)
    removed.write.mode("errorifexists").parquet(os.path.join(store, SET_ASIDE))
    if ledger is None:
        ledger = spark.createDataFrame([], EMPTY_SCHEMAS[LEDGER])
    create_store(repaired, ledger, store)
    return read_store_table(spark, store, FACT_VISIT).select(*FACT_COLUMNS)


def store_exists(spark: SparkSession, store: str) -> bool:
    """Whether ``store`` already holds a commit table (on any file system Spark can read)."""
    try:
        spark.read.schema(COMMITS_SCHEMA).parquet(os.path.join(store, COMMITS)).schema
    except AnalysisException:
        return False
    return True


def create_empty_store(spark: SparkSession, store: str) -> None:
    """Start an empty store: empty dimensions, fact table and ledger, and an empty commit table."""
    for table, schema in EMPTY_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(RUN).parquet(
            os.path.join(store, table)
        )
    spark.createDataFrame([], FACT_SCHEMA).write.mode("errorifexists").partitionBy(RUN, "period").parquet(
        os.path.join(store, FACT_VISIT)
    )
    spark.createDataFrame([], COMMITS_SCHEMA).write.mode("errorifexists").parquet(os.path.join(store, COMMITS))


def load_runs(spark: SparkSession, store: str) -> DataFrame:
    """One row per committed load run of a store: when it committed and what it published.

    Columns: load_run, committed_at, files (ledger entries), read, loaded,
    quarantined and dropped lines (from the run's load report).
    """
    commits = committed_runs(spark, store).filter("not compacts")
    files = read_store_table(spark, store, LEDGER, commits).groupBy(RUN).agg(F.count(F.lit(1)).alias("files"))
    report_schema = (
        "batch int, file_name string, read long, dropped long, quarantined long, loaded long, "
        "cumulative_loaded long, balanced boolean, load_run string"
    )
    report = (
        spark.read.schema(report_schema)
        .parquet(os.path.join(store, LOAD_REPORT))
        .groupBy(RUN)
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("read", "loaded", "quarantined", "dropped")])
    )
    counts = ["files", "read", "loaded", "quarantined", "dropped"]
    return (
        commits.join(files, RUN, "left")
        .join(report, RUN, "left")
        .na.fill(0, counts)
        .select(RUN, "committed_at", *[F.col(c).cast("long").alias(c) for c in counts])
    )
