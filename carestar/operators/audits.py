"""Audits of landed extracts and of the load ledger.

They answer the questions a data team asks before and after a load: which
files are new, repeated or missing, what each file holds, what the load
dropped or quarantined, which months were restated by late or correction
files, and which names the load ignores. All are grouped aggregates and
joins over the extract; per-file tables are small (one row per landed file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.parsing import known_care_type
from carestar.operators.ordering import POSITION_FIELDS, positions
from carestar.schemas import RAW_COLUMNS


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: lines read, dropped, quarantined and loaded, and loaded so far.

    ``lines`` are classified data lines; ``files`` has one row per landed file
    (``file_name``, ``received_at``). Files are numbered by arrival.
    """
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("read"),
        _count_if(F.col("status") == "dropped").alias("dropped"),
        _count_if(F.col("status") == "quarantined").alias("quarantined"),
        _count_if(F.col("status") == "loaded").alias("loaded"),
    )
    batches = positions(files.select("file_name", "received_at"), ["received_at", "file_name"], "batch")
    # One row per landed file: a running sum over this small table.
    so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        batches.join(counts, "file_name", "left")
        .na.fill(0, ["read", "dropped", "quarantined", "loaded"])
        .select(
            "batch",
            "file_name",
            F.col("read").cast("long"),
            F.col("dropped").cast("long"),
            F.col("quarantined").cast("long"),
            F.col("loaded").cast("long"),
            F.sum("loaded").over(so_far).cast("long").alias("cumulative_loaded"),
            (F.col("read") == F.col("dropped") + F.col("quarantined") + F.col("loaded")).alias("balanced"),
        )
    )


def dropped_rows(lines: DataFrame) -> DataFrame:
    """Lines left out silently because the facility field has no valid code."""
    return lines.filter(F.col("status") == "dropped").select(
        "file_name",
        "line_no",
        F.col("raw.facility_raw").alias("facility_raw"),
        F.when(F.col("raw.facility_raw").isNull(), F.lit("null")).otherwise(F.lit("format")).alias("reason"),
    )


def _line_fingerprint() -> Column:
    """A struct of the twelve raw columns: equal structs mean equal lines (null equals null)."""
    return F.struct(*[F.col(c) for c in RAW_COLUMNS])


def duplicate_lines(data: DataFrame) -> DataFrame:
    """Groups of identical lines inside one file: first line number and size."""
    return (
        data.groupBy("file_name", _line_fingerprint().alias("line"))
        .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("file_name", "first_line", "occurrences")
    )


def repeated_line_counts(data: DataFrame) -> DataFrame:
    """Per file: lines equal to an earlier line of the same file."""
    return (
        data.groupBy("file_name", _line_fingerprint().alias("line"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("n") - 1).alias("repeated_lines"))
    )


def source_profile(files: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per landed file before loading: copies, lines, null and format counts, repeats and months.

    ``files`` is the per-file table (``file_name``, ``received_at``,
    ``copies``); ``cleaned`` holds the data lines with the raw columns and
    their parsed values.
    """
    raw = F.col("raw")
    per_file = cleaned.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(raw["year_month"].isNull()).alias("null_year_month"),
        _count_if(raw["facility_raw"].isNull()).alias("null_facility"),
        _count_if(raw["quantity_raw"].isNull()).alias("null_quantity"),
        _count_if(raw["care_type_code"].isNull()).alias("null_care_type"),
        _count_if(raw["facility_raw"].isNotNull() & ~F.col("parsed")).alias("facility_misses"),
        _count_if(F.col("period_status") == "invalid").alias("bad_months"),
        _count_if((F.col("quantity_status") != "ok") & raw["quantity_raw"].isNotNull()).alias("bad_quantities"),
        _count_if(F.col("care_type_code").isNotNull() & ~known_care_type(F.col("care_type_code"))).alias(
            "unknown_care_types"
        ),
        F.count_distinct("period").alias("months"),
    )
    repeats = repeated_line_counts(cleaned.select("file_name", *[raw[c].alias(c) for c in RAW_COLUMNS]))
    counts = [
        "lines", "null_year_month", "null_facility", "null_quantity", "null_care_type",
        "facility_misses", "bad_months", "bad_quantities", "unknown_care_types", "repeated_lines",
    ]
    return (
        files.join(per_file, "file_name", "left")
        .join(repeats, "file_name", "left")
        .na.fill(0, [*counts, "months"])
        .select(
            "file_name",
            "received_at",
            F.col("copies").cast("int"),
            *[F.col(c).cast("long").alias(c) for c in counts[:-1]],
            F.col("repeated_lines").cast("long"),
            F.col("months").cast("int"),
        )
    )


def _with_first_arrival(sums: DataFrame) -> DataFrame:
    """Add the earliest arrival of each period to sums that carry ``received_at``."""
    return sums.withColumn("first_arrival", F.min("received_at").over(Window.partitionBy("period")))


def late_rows(loaded: DataFrame) -> DataFrame:
    """Per period and later-arriving file: its loaded lines and quantity, and the delay in days."""
    per_file = loaded.groupBy("period", "file_name", "received_at").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("quantity")
    )
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("first_arrival")) / F.lit(86_400_000_000)
    ).cast("int")
    return (
        _with_first_arrival(per_file)
        .filter(F.col("received_at") > F.col("first_arrival"))
        .select("period", "file_name", "received_at", "lines", "quantity", delay.alias("delay_days"))
    )


def restatements(loaded: DataFrame) -> DataFrame:
    """Per period and category: first-reported total, final total and the change."""
    per_arrival = loaded.groupBy("period", "category", "received_at").agg(F.sum("quantity").alias("quantity"))
    first = F.when(F.col("received_at") == F.col("first_arrival"), F.col("quantity"))
    return (
        _with_first_arrival(per_arrival)
        .groupBy("period", "category")
        .agg(
            F.coalesce(F.sum(first), F.lit(0)).cast("long").alias("first_total"),
            F.sum("quantity").cast("long").alias("final_total"),
        )
        .withColumn("change", F.col("final_total") - F.col("first_total"))
    )


def series_as_of(loaded: DataFrame, cutoff) -> DataFrame:
    """Monthly totals per category from files received at or before ``cutoff``."""
    return (
        loaded.filter(F.col("received_at") <= F.lit(cutoff).cast("timestamp"))
        .groupBy("period", "category")
        .agg(F.sum("quantity").cast("long").alias("total"))
    )


def renames(loaded: DataFrame, key: str, name: str) -> DataFrame:
    """Names carried by a code's lines that differ from its first-seen name.

    The first name is the one on the code's first line in load order. Names compare exactly.
    """
    # Few rows are left per file, code and name before positions are compared.
    per_file = loaded.groupBy(key, F.col(name).alias("other_name"), "batch_key", "file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("period").alias("first_period"), F.min("line_no").alias("line_no")
    )
    names = per_file.groupBy(key, "other_name").agg(
        F.sum("lines").alias("lines"), F.min("first_period").alias("first_period"), F.min(F.struct(*POSITION_FIELDS)).alias("pos")
    )
    first = F.min(F.struct("pos", "other_name")).over(Window.partitionBy(key))
    return (
        names.withColumn("first_name", first["other_name"])
        .filter(~F.col("other_name").eqNullSafe(F.col("first_name")))
        .select(key, "other_name", "first_name", "lines", "first_period")
    )


def shared_names(facilities: DataFrame) -> DataFrame:
    """Facility names held by two or more codes, with the codes sorted."""
    return (
        facilities.groupBy("facility_name")
        .agg(F.count(F.lit(1)).alias("codes"), F.sort_array(F.collect_list("facility_code")).alias("facility_codes"))
        .filter(F.col("codes") > 1)
    )


def ledger_check(ledger: DataFrame, extract: DataFrame) -> DataFrame:
    """Ledger files committed twice or no longer landed."""
    landed = extract.select("file_name").distinct().withColumn("landed", F.lit(True))
    return (
        ledger.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("entries"),
            F.min("committed_at").alias("first_commit"),
            F.max("committed_at").alias("last_commit"),
        )
        .join(landed, "file_name", "left")
        .withColumn("landed", F.coalesce(F.col("landed"), F.lit(False)))
        .filter((F.col("entries") > 1) | ~F.col("landed"))
    )


def pending_files(files: DataFrame, line_counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed files with no ledger entry, ranked by arrival."""
    committed = ledger.select("file_name").distinct()
    pending = files.join(committed, "file_name", "left_anti")
    ranked = positions(pending, ["received_at", "file_name"], "rank")
    return ranked.join(line_counts, "file_name", "left").select(
        "rank",
        "file_name",
        "received_at",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.col("copies").cast("int"),
    )


def redelivered_files(files: DataFrame, line_counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files landed more than once, with their data lines and whether the ledger holds them."""
    committed = ledger.select("file_name").distinct().withColumn("in_ledger", F.lit(True))
    return (
        files.filter(F.col("copies") > 1)
        .join(line_counts, "file_name", "left")
        .join(committed, "file_name", "left")
        .select(
            "file_name",
            "received_at",
            F.col("copies").cast("int"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
            F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger"),
        )
    )


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Per file and reason: quarantined lines and the quantity they carry (unparsed counts as 0)."""
    return (
        lines.filter(F.col("status") == "quarantined")
        .groupBy("file_name", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        )
    )


def reporting_gaps(loaded: DataFrame) -> DataFrame:
    """Months inside each facility's reporting span with no loaded line.

    A facility's span runs from its first to its last month with a loaded
    line. Every month of the span is listed, those with lines are marked,
    and a window over each facility's months (one row per month, so a busy
    facility is no larger than any other) carries the last reported month
    forward. Rows: facility_code, missing_period, last_reported and
    months_since_last.
    """
    present = loaded.select("facility_code", "period").distinct().withColumn("reported", F.col("period"))
    spans = present.groupBy("facility_code").agg(F.min("period").alias("first"), F.max("period").alias("last"))
    months = spans.select(
        "facility_code",
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("period"),
    )
    earlier = Window.partitionBy("facility_code").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    return (
        months.join(present, ["facility_code", "period"], "left")
        .withColumn("last_reported", F.last("reported", ignorenulls=True).over(earlier))
        .filter(F.col("reported").isNull())
        .select(
            "facility_code",
            F.col("period").alias("missing_period"),
            "last_reported",
            F.months_between("period", "last_reported").cast("int").alias("months_since_last"),
        )
    )


def file_history(files: DataFrame, loaded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed file: arrival, first commit, and the lines and quantity it added.

    ``loaded`` holds the lines taken from committed files. A later ledger entry of a file
    is a rerun that added nothing; a file without an entry is pending.
    """
    # Nulls last: an entry without a time or run label counts only if there is no other.
    entry = F.struct(F.col("committed_at").isNull(), "committed_at", F.col("run_id").isNull(), "run_id")
    commits = ledger.groupBy("file_name").agg(F.min(entry).alias("first"))
    added = loaded.groupBy("file_name").agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    return (
        files.join(commits, "file_name", "left")
        .join(added, "file_name", "left")
        .select(
            "file_name",
            "received_at",
            "first.run_id",
            "first.committed_at",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("quantity", F.lit(0)).alias("quantity"),
        )
    )


def store_drift(loaded: DataFrame, summary: DataFrame) -> DataFrame:
    """Months and facilities where a store's visits differ from the lines of its files.

    ``loaded`` holds the lines a load takes from the committed files, ``summary`` the visit
    summary of the store. Each side is summed before they meet, and a null period or code
    is a value of its own.
    """
    keys = ["period", "facility_code"]
    nothing = F.lit(0).cast("long")
    source = loaded.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_visits"), F.sum("quantity").alias("source_quantity"))
    store = summary.groupBy(*keys).agg(F.sum("visits").alias("store_visits"), F.sum("total").alias("store_quantity"))
    sides = source.withColumns({"store_visits": nothing, "store_quantity": nothing}).unionByName(
        store.withColumns({"source_visits": nothing, "source_quantity": nothing})
    )
    figures = ["source_visits", "store_visits", "source_quantity", "store_quantity"]
    return (
        sides.groupBy(*keys)
        .agg(*[F.coalesce(F.sum(c), nothing).alias(c) for c in figures])
        .filter("source_visits <> store_visits or source_quantity <> store_quantity")
    )
