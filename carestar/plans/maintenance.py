"""Care of a store over the years: compaction, corrected files, taking back a bad run, rebuilding a lost store.

Each job changes what readers see with one commit row, as the loads do (see
:mod:`carestar.plans.load`). Replaced files stay in the store's folders for readers still at
work; :func:`replaced_folders` lists those that no reader needs any more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.audits import reconciliation
from carestar.operators.dimensions import max_id
from carestar.operators.quality import member_gaps, require_valid
from carestar.operators.star import file_totals
from carestar.plans import load
from carestar.session import kept_lines
from carestar.sources.extract import landed_files
from carestar.sources.tables import Star


def compact_store(spark: SparkSession, store: str, run_id: str | None = None) -> None:
    """Write the facts of all load runs into fewer, larger files, in one commit.

    Ids, values, members, ledger and load reports stay, and every fact still names the run
    that loaded it. A store whose facts already lie in one run's files is left as it is.
    """
    runs = load.committed_runs(spark, store)
    if runs.filter("holds_facts").limit(2).count() < 2:
        return
    run_id = run_id or load.new_run_id("compaction")
    # Facts that a correction took out move too, since the correction may still be taken back.
    facts = load.read_store_table(spark, store, load.FACT_VISIT, runs, with_removed=True).withColumn(load.RUN, F.lit(run_id))
    part = F.floor(F.col("visit_id") / load.VISITS_PER_FILE)
    # Files of one source file's facts lie together, so that its lines are found by their statistics.
    placed = facts.repartition("period", part).sortWithinPartitions("period", "file_name", "line_no")
    placed.write.mode("append").partitionBy(load.RUN, "period").parquet(os.path.join(store, load.FACT_VISIT))
    load._commit(spark, store, run_id, "append", load.last_visit_id(spark, store, runs), compacts=True)


def rollback_run(spark: SparkSession, store: str, run_id: str) -> bool:
    """Take back one load run, so that its files can be loaded again; false if there is no such run.

    Its facts, its ledger entries and its members that no other fact uses go, in one commit.
    Members that later facts use stay with their ids and names. Ids are never given twice.
    Taking a correction back brings the earlier delivery of its files back; if a member would
    then be stored twice, the check before the commit fails and nothing changes.
    """
    runs = load.committed_runs(spark, store)
    if runs.filter((F.col(load.RUN) == run_id) & ~F.col("compacts")).isEmpty():
        return False
    new_run = load.new_run_id("rollback")
    tables = (load.DIM_FACILITY, load.DIM_PROCEDURE, load.DIM_CARE_TYPE)
    rest = runs.filter(F.col(load.RUN) != run_id)
    facts = load.read_store_table(spark, store, load.FACT_VISIT, rest)
    left = []
    for table in tables:
        key = load.STORE_TABLES[table]
        of_run = load.read_store_table(spark, store, table, runs).filter(F.col(load.RUN) == run_id)
        if table != load.DIM_CARE_TYPE:
            of_run = of_run.join(facts.select(key).distinct(), key, "left_semi")
        # Written before the commit, and checkpointed since they come from the same table.
        kept = of_run.withColumn(load.RUN, F.lit(new_run)).checkpoint()
        left.append(load.read_store_table(spark, store, table, rest).unionByName(kept))
        kept.write.mode("append").partitionBy(load.RUN).parquet(os.path.join(store, table))
    require_valid(Star(*left, facts), repeated=False)
    load._commit(spark, store, new_run, "append", load.last_visit_id(spark, store, runs), replaces=[run_id])
    return True


def correct_files(spark: SparkSession, extract: DataFrame, store: str, run_id: str | None = None) -> DataFrame:
    """Replace the facts of files that were delivered again, in one commit; returns their new facts.

    ``extract`` holds the corrected files whole. Their old facts and quarantined lines go, and
    with them the facilities and procedures that no other fact uses. The new lines load as in
    :func:`carestar.plans.load.incremental_load`. Facts of other files are neither changed
    nor rewritten. Raises ``ValueError`` if the old facts do not name their files.
    """
    run_id = run_id or load.new_run_id("correction")
    runs = load.committed_runs(spark, store)
    files = F.broadcast(extract.select("file_name").distinct())
    ledger = load.read_store_table(spark, store, load.LEDGER, runs).join(files, "file_name", "left_semi")
    # One row per corrected file and run.
    delivered = F.broadcast(ledger.select("file_name", F.col(load.RUN).alias("loaded_by")).distinct().checkpoint())
    star = load.read_store_star(spark, store)
    of_runs = star.visits.join(delivered.select("loaded_by"), "loaded_by", "left_semi")
    if not of_runs.filter("file_name is null").isEmpty():
        raise ValueError("facts of the corrected files do not name the file they came from")
    old = star.visits.join(delivered, ["file_name", "loaded_by"], "left_semi")
    others = star.visits.join(delivered, ["file_name", "loaded_by"], "left_anti")
    nothing = F.lit(None)
    removed = delivered.select(nothing.cast("string").alias("table_name"), "file_name", nothing.cast("long").alias("row_id"), F.col("loaded_by").alias("written_by"))
    left = []
    for members, table in ((star.facilities, load.DIM_FACILITY), (star.procedures, load.DIM_PROCEDURE)):
        key = load.STORE_TABLES[table]
        touched = old.select(key).distinct()
        # Ids are made distinct where facts are read, so that no join sees the facts.
        used = others.select(key).distinct()
        unused = members.join(touched.join(used, key, "left_anti"), key, "left_semi").checkpoint()
        left.append(members.join(unused.select(key), key, "left_anti"))
        row = [F.lit(table).alias("table_name"), nothing.cast("string").alias("file_name"), F.col(key).alias("row_id"), F.col(load.RUN).alias("written_by")]
        removed = removed.unionByName(unused.select(*row))
    # Takes effect with the commit row that the load writes last.
    removed.withColumn(load.RUN, F.lit(run_id)).write.mode("append").partitionBy(load.RUN).parquet(os.path.join(store, load.REMOVED))
    return load.load_batch(spark, extract, Star(*left, star.care_types, others), store, run_id)


def first_runs(ledger: DataFrame) -> DataFrame:
    """The run that first committed each file, and when; entries without a time or label count last."""
    entry = F.struct(F.col("committed_at").isNull(), "committed_at", F.col("run_id").isNull(), "run_id")
    return ledger.groupBy("file_name").agg(F.min(entry).alias("first")).select("file_name", "first.committed_at", F.col("first.run_id").alias(load.RUN))


def first_users(facts: DataFrame, key: str) -> DataFrame:
    """The run of the first visit of each member.

    Labels are compared once facts are down to a row per member and run, so that no fact is sorted.
    """
    per_run = facts.groupBy(key, load.RUN).agg(F.min("visit_id").alias("visit_id"))
    return per_run.groupBy(key).agg(F.min_by(load.RUN, "visit_id").alias(load.RUN))


def restore_store(spark: SparkSession, extract: DataFrame, ledger: DataFrame, store: str) -> None:
    """Rebuild a lost store from its ledger and the landed files, with its run history.

    The files of the ledger are loaded at once, as a fresh load would, and each fact, member
    and report is then filed under the run that first committed its file. A file committed
    again later added nothing. Runs and files that brought no lines stay in the ledger.
    """
    # One row per file.
    owners = F.broadcast(first_runs(ledger).drop("committed_at"))
    landed = extract.join(F.broadcast(owners.select("file_name")), "file_name", "left_semi")
    lines = kept_lines(load.for_loading(load.classified_arrival_lines(landed)))
    frames = load._materialise(load.build_fresh(lines, spark))
    restored = load.new_run_id("restored")

    def write(rows: DataFrame, table: str, *partitions: str) -> None:
        rows.write.mode("errorifexists").partitionBy(load.RUN, *partitions).parquet(os.path.join(store, table))

    try:
        require_valid(frames.star(), repeated=False)
        facts = frames.facts.join(owners, "file_name")
        part = F.floor(F.col("visit_id") / load.VISITS_PER_FILE)
        write(facts.repartition(load.RUN, "period", part).sortWithinPartitions(load.RUN, "period"), load.FACT_VISIT, "period")
        for members, table in ((frames.facilities, load.DIM_FACILITY), (frames.procedures, load.DIM_PROCEDURE)):
            key = load.STORE_TABLES[table]
            write(members.join(first_users(facts, key), key), table)
        write(frames.care_types.withColumn(load.RUN, F.lit(restored)), load.DIM_CARE_TYPE)
        named = Star(frames.facilities, frames.procedures, frames.care_types, facts)
        write(file_totals(named, "file_name", load.RUN), load.SUMMARY)
        write(load.quarantine_rows(lines).join(owners, "file_name"), load.QUARANTINE)
        write(reconciliation(lines, landed_files(landed)).join(owners, "file_name"), load.LOAD_REPORT)
        write(member_gaps(frames.star()).withColumn(load.RUN, F.lit(restored)), load.MEMBER_GAPS)
        write(spark.createDataFrame([], load.EMPTY_SCHEMAS[load.MALFORMED]), load.MALFORMED)
        write(ledger.select("file_name", "committed_at", "run_id", F.col("run_id").alias(load.RUN)), load.LEDGER)
        last = F.lit(max_id(facts, "visit_id")).cast("long").alias("last_visit_id")
        runs = ledger.groupBy(F.col("run_id").alias(load.RUN)).agg(F.max("committed_at").alias("committed_at"))
        runs = runs.unionByName(spark.range(1).select(F.lit(restored).alias(load.RUN), F.current_timestamp().alias("committed_at")))
        nothing = [F.array().cast("array<string>").alias("replaces"), F.lit(0).cast("long").alias("generation"), F.lit(0).cast("long").alias("sequence")]
        commits = runs.select(load.RUN, "committed_at", *nothing, F.lit(False).alias("compacts"), last)
        commits.coalesce(1).write.mode("errorifexists").parquet(os.path.join(store, load.COMMITS))
    finally:
        load._release(frames)


def replaced_folders(spark: SparkSession, store: str, older_than: str = "7 days") -> DataFrame:
    """Folders of a store that hold only replaced rows, and since when.

    A folder is listed once the commit that replaced it is older than ``older_than``, so that
    readers which began before it have finished. Removing the folders is left to the
    operator of the storage.
    """
    commits = load.read_commits(spark, store)
    live = load.committed_runs(spark, store)
    latest = F.lit(commits.agg(F.max(F.when(F.col("compacts") | (F.size("replaces") > 0) | (F.col("generation") > 0), F.col("committed_at")))).first()[0])
    gone = commits.join(live.select(load.RUN), load.RUN, "left_anti").select(load.RUN, F.explode(F.array(*map(F.lit, [*load.STORE_TABLES, load.QUARANTINE, load.SUMMARY]))).alias("table_name"))
    moved = live.filter("not holds_facts").select(load.RUN, F.lit(load.FACT_VISIT).alias("table_name"))
    folder = F.concat_ws("/", F.lit(store.rstrip("/")), "table_name", F.concat(F.lit(f"{load.RUN}="), load.RUN))
    listed = gone.unionByName(moved).select("table_name", load.RUN, latest.alias("replaced_at"), folder.alias("folder"))
    return listed.filter(F.col("replaced_at") < F.current_timestamp() - F.expr(f"interval {older_than}"))
