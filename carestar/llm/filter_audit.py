"""Audit how quality filters interact: what each one removes in every order they could run in.

A document is removed by the first filter of an order that it fails. Documents that fail the
same filters behave alike, so the corpus is first reduced to one count per set of failed
filters. In lexicographic order of all permutations (Lehmer ranks), the orders that begin
with the same filters are neighbours. A failed set is therefore removed at one step in whole
intervals of ranks: its count is added where such an interval begins and subtracted where it
ends, and running sums over the ranks give every order's removals at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
COUNTS = ("n", "good", "toxic")
# Orders grow with the factorial of the filters; 6 filters have 720.
MAX_FILTERS = 6


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that one text decides, by filter letter.

    A: fewer than 200 words; B: under half of the words are distinct; C: over 3 % capital
    letters; D: holds a symbol typical of markup, code or tables.
    """
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def mask_of(failures: Mapping[str, Column]) -> Column:
    """Failed filters as the bits of a number, the first filter lowest."""
    return reduce(Column.__add__, (F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())))


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` (language) and ``mask`` of failed filters.

    The last filter, E, fails every document whose text a smaller doc_id has. Copies of a text
    fail the same other filters, so they are counted together and only the copies of the
    smallest id are taken out again; no group of copies is ever collected.
    """
    text = F.coalesce("text", F.lit(""))
    flags = text_failures(text)
    narrow = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask_of(flags).alias("mask"), F.sha2(text.cast("binary"), 256).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))))
    marked = narrow.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    alike = ["digest", "part", "mask", "good", "toxic"]
    per_id = marked.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    copies = per_id.groupBy(*alike).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("nameless"), first.alias("first"))
    # One row per language and label of a text, however many copies it has.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    kept = F.coalesce("nameless", F.lit(0)) + F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = copies.withColumn("smallest", smallest).withColumn("kept", kept)
    repeated = 1 << len(flags)
    either = F.explode(F.array(F.struct(F.col("mask").alias("mask"), F.col("kept").alias("n")), F.struct((F.col("mask") + repeated).alias("mask"), (F.col("n") - F.col("kept")).alias("n"))))
    rows = split.select("part", "good", "toxic", either.alias("x")).select("part", "good", "toxic", "x.*")
    good, toxic = (F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    return rows.groupBy("part", "mask").agg(F.sum("n").alias("n"), good, toxic)


def removal_intervals(mask: int, filters: int) -> Iterator[tuple[int, int, int, int]]:
    """Mask, step, and first and end rank of the orders in which that step removes the mask's documents."""
    waiting = [(0, tuple(range(filters)))]
    while waiting:
        rank, unused = waiting.pop()
        orders = factorial(len(unused) - 1)
        for i, chosen in enumerate(unused):
            low = rank + i * orders
            if mask >> chosen & 1:
                yield mask, filters - len(unused) + 1, low, low + orders
            elif len(unused) > 1:
                waiting.append((low, unused[:i] + unused[i + 1 :]))


def audit_orders(sets: DataFrame, filters: str) -> DataFrame:
    """What every filter removes at every step of every order.

    ``sets`` has ``part``, ``mask`` (bit i: fails ``filters[i]``), ``n``, ``good`` and
    ``toxic``. Returns one row per part, ``filter_order`` and ``step``, zeros included: the
    documents ``kept`` after the step and ``removed`` by it, those it would also have removed
    but for an earlier step (``redundant``), those that fail its filter only
    (``unique_fails``), good and toxic documents removed (``good_lost``, ``toxic_lost``), and
    the filter's removals summed over all orders (``shapley``). An empty input gives an empty
    result.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited")
    spark, size = sets.sparkSession, len(filters)
    intervals = [row for mask in range(1, 1 << size) for row in removal_intervals(mask, size)]
    # A table of fixed size, whatever the corpus: safe to copy to every task.
    known = F.broadcast(spark.createDataFrame(intervals, "mask int, step int, low int, high int"))
    ends = F.explode(F.array(F.struct(F.col("low").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("high").alias("rank"), F.lit(-1).alias("sign"))))
    changes = sets.join(known, "mask").select("part", "step", *COUNTS, ends.alias("at"))
    changes = changes.select("part", "step", "at.rank", *((F.col(c) * F.col("at.sign")).alias(c) for c in COUNTS))
    parts = sets.groupBy("part").agg(F.sum("n").alias("total"))
    steps = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"))
    nothing = steps.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(size) - 1))).alias("rank"), *(F.lit(0).alias(c) for c in COUNTS))
    by_rank = changes.unionByName(nothing).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in COUNTS))
    ranks = Window.partitionBy("part", "step").orderBy("rank")
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    removed = (
        by_rank.select("part", "step", "rank", *(F.sum(c).over(ranks).alias(c) for c in COUNTS))
        .where(F.col("rank") < factorial(size))
        .withColumn("filter_order", F.get(orders, F.col("rank")))
        .withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1)))
    )
    letters = F.array(*(F.struct(F.lit(f).alias("filter"), F.lit(1 << i).alias("bit")) for i, f in enumerate(filters)))
    fails = sets.select("part", "mask", "n", F.explode(letters).alias("f")).groupBy("part", "f.filter").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("f.bit")) != 0, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("mask") == F.col("f.bit"), F.col("n")).otherwise(0)).alias("unique_fails"),
    )
    so_far = F.sum("n").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    columns = {
        "kept": F.col("total") - so_far,
        "removed": F.col("n"),
        "redundant": F.col("fails") - F.col("n"),
        "unique_fails": F.col("unique_fails"),
        "good_lost": F.col("good"),
        "toxic_lost": F.col("toxic"),
        "shapley": F.sum("n").over(Window.partitionBy("part", "filter")),
    }
    return removed.join(parts, "part").join(fails, ["part", "filter"]).select(
        "part", "filter_order", "step", *(value.cast("long").alias(name) for name, value in columns.items()), "filter"
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Removals of five text filters in all 120 orders, per language (see :func:`audit_orders`).

    Reads ``doc_id``, ``text`` and ``lang`` of ``docs`` and ``doc_id``, ``quality`` and
    ``toxic`` of ``labels``. Documents without a language form the part ``''``; a null text
    counts as empty. A document without an id is never a copy and has none. Copies with the
    same id are all kept if no smaller id has the text. Of several labels for one id, any 1 counts.
    """
    return audit_orders(failed_sets(docs, labels), "ABCDE")
