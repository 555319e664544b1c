"""Dense, gap-free numbering of rows in a total order, without a global window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
The two helpers here number rows in parallel instead:

* :func:`sequence_ids` numbers rows ordered by a *line position*
  (batch columns, then a line number). Lines are cut into buckets of at most
  ``bucket_size`` consecutive line numbers of one batch; a small summary of
  rows per bucket gives each bucket its offset, and rows are numbered inside
  their bucket. Every window partition therefore holds at most
  ``bucket_size`` rows, however large one file is, and only the per-bucket
  summary (one row per non-empty bucket) is ordered in a single partition.
* :func:`positions` numbers rows by arbitrary sort columns (names, for
  example) by range partitioning: each range partition is counted, the
  counts give offsets, and rows are numbered within their partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.session import shuffle_width

DEFAULT_BUCKET_SIZE = 1 << 20

# Position of a line in load order: batch (arrival time or list index), file, line.
POSITION_FIELDS = ["batch_key", "file_name", "line_no"]

_BUCKET = "_seq_bucket"
_COUNT = "_seq_count"
_OFFSET = "_seq_offset"
_PART = "_seq_part"


def sequence_ids(
    df: DataFrame,
    batch_cols: Sequence[str],
    line_col: str,
    id_col: str,
    start: int | Column = 0,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Add ``id_col`` = start + 1, 2, ... in order of (batch_cols..., line_col).

    The order columns must identify rows uniquely. ``start`` may be a number or
    a literal column (for example the largest id already stored).
    """
    keyed = df.withColumn(_BUCKET, F.floor(F.col(line_col) / F.lit(bucket_size)).cast("long"))
    return sequence_in_buckets(keyed, batch_cols, _BUCKET, line_col, id_col, start).drop(_BUCKET)


def sequence_in_buckets(
    df: DataFrame,
    batch_cols: Sequence[str],
    bucket_col: str,
    order_col: str,
    id_col: str,
    start: int | Column = 0,
    restart_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows in order of (batch_cols..., bucket_col, order_col), given bounded buckets.

    Each bucket must hold a bounded number of rows (it is numbered in one task);
    one summary row per bucket gives its offset. Numbering starts again for
    every value of ``restart_by`` (a prefix of ``batch_cols``) when given.
    """
    bucket_keys = [*batch_cols, bucket_col]
    counts = df.groupBy(*bucket_keys).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per non-empty bucket: ordering this summary is cheap.
    before = Window.partitionBy(*restart_by).orderBy(*bucket_keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_keys, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(*bucket_keys).orderBy(order_col)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        df.join(offsets, bucket_keys)
        .withColumn(id_col, (start_col + F.col(_OFFSET) + F.row_number().over(within)).cast("long"))
        .drop(_OFFSET)
    )


def positions(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... in ascending order of ``order`` (unique keys).

    Range bounds come from sampling, and the two consumers of the ranged rows
    (per-partition counts and the numbered rows) read different columns, so
    Spark may plan two exchanges that sample separately. The partition of
    every row is therefore fixed once with a reliable checkpoint (written to
    the session's checkpoint folder) that both consumers read.
    """
    order = list(order)
    if num_partitions is None:
        num_partitions = shuffle_width(df.sparkSession)
    ranged = (
        df.repartitionByRange(num_partitions, *order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # At most num_partitions rows: a proven bound, so it is broadcast.
    offsets = sizes.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(_PART).orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col(_OFFSET) + F.row_number().over(within)).cast("int"))
        .drop(_PART, _OFFSET)
    )


def top_n(
    df: DataFrame,
    n: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    The limit runs first (a distributed top-k); only ``n`` rows are ranked.
    """
    order = list(order)
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    n: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows by ``order`` within each group, with their rank.

    Spark plans the ``row_number() <= n`` filter as a partial group limit
    before the shuffle, so a huge group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)
