"""Mix document sources to target weights by temperature, in random blocks.

Each source's share of all words is raised to an exponent between 0 (equal weights) and 1
(natural shares). The exponent is bisected to the smallest one that keeps every source
within a repetition limit and the mixture's entropy at or below a target if one is given.
The weights are then realised as a stream of documents per source: documents lie in random
blocks, the blocks in random order, and each further pass uses a new order, until the
source's budget of words is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.storage import saved

# Documents per block on average: the rows one task orders at once.
BLOCK_DOCUMENTS = 10_000
# Exponents tried in one job; four halvings of the interval at a time.
GRID = 16
GRID_PASSES = 6


def source_words(sized: DataFrame) -> DataFrame:
    """``source``, ``words`` and ``documents`` of every source that has words."""
    return sized.groupBy("source").agg(F.sum("n_words").alias("words"), F.count("*").alias("documents")).where("words > 0")


def choose_exponent(sources: DataFrame, total_words: int, budget: int, max_repeats: float, max_entropy: float | None) -> float:
    """Smallest exponent in 0..1 whose weights meet the limits; 1 if none does.

    Both the largest repetition and the entropy's excess shrink as the exponent grows, so
    the limits hold from some exponent on. Sources are summed on the cluster.
    """
    low, high = 0.0, 1.0
    for _ in range(GRID_PASSES):
        grid = [low + (high - low) * k / GRID for k in range(GRID)]
        tried = sources.select((F.col("words") / total_words).alias("share"), F.explode(F.array(*map(F.lit, grid))).alias("exponent"))
        power = F.pow("share", "exponent")
        sums = tried.groupBy("exponent").agg(
            F.sum(power).alias("norm"), F.sum(power * F.log(power)).alias("logs"), F.max(power / F.col("share")).alias("boost")
        )
        fits = F.col("boost") / F.col("norm") * (budget / total_words) <= max_repeats
        if max_entropy is not None:
            fits &= F.log("norm") - F.col("logs") / F.col("norm") <= max_entropy
        good = sums.where(fits).agg(F.min("exponent")).first()[0]
        if good == low:
            return low
        step = (high - low) / GRID
        high = good if good is not None else high
        low = high - step
    return high


def _key(seed: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    max_repeats: float = 4.0,
    max_entropy: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """Draw documents so that sources reach their temperature weights.

    Reads ``doc_id``, ``text`` and ``source``. ``budget`` is the number of words to draw
    (all words of ``docs`` by default). Returns one row per drawn copy: ``doc_id``,
    ``source``, ``pass`` (0 for the first use of a document), ``n_words``, ``weight`` (of
    the source) and ``position``, from 0 to 1. Reading rows in order of ``position`` keeps
    the weights at every point of the mixture.

    A source's last document may exceed its budget. Null sources form one source of their
    own. Texts that are null or without words are never drawn; repeated rows are drawn as
    separate documents. An empty table gives an empty result. If the limits cannot be met,
    natural shares are used.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("n_words")), "sized-documents")
    sized = sized.where("n_words > 0")
    sources = saved(source_words(sized), "source-words")
    total = sources.agg(F.sum("words")).first()[0] or 1
    budget = total if budget is None else budget
    exponent = choose_exponent(sources, total, budget, max_repeats, max_entropy)

    power = F.pow(F.col("words") / total, F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    quotas = sources.select(
        F.col("source").alias("of_source"),
        "words",
        (power / norm).alias("weight"),
        (power / norm * budget).alias("quota"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"),
    )
    # One source may hold most rows, so rows meet their source's few figures by broadcast or
    # a split join, and are only ever ordered within blocks.
    placed = sized.join(quotas, F.col("source").eqNullSafe(F.col("of_source")))
    placed = placed.withColumn("block", F.pmod(_key(seed, "doc_id"), F.col("blocks")))
    sums = placed.groupBy("of_source", "block").agg(
        F.sum("n_words").alias("block_words"), F.first("words").alias("words"), F.first("quota").alias("quota"), F.first("weight").alias("weight")
    )
    passes = F.greatest(F.ceil(F.col("quota") / F.col("words")), F.lit(1)).cast("int")
    sums = sums.withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
    order = Window.partitionBy("of_source", "pass").orderBy(_key(seed, "pass", "block"), "block")
    before = F.sum("block_words").over(order) - F.col("block_words") + F.col("pass") * F.col("words")
    drawn = sums.withColumn("block_start", before).where("block_start < quota")
    drawn = drawn.select(F.col("of_source").alias("drawn_source"), F.col("block").alias("drawn_block"), "pass", "block_start", "quota", "weight")
    rows = placed.select("doc_id", "source", "n_words", "block").join(
        drawn, F.col("source").eqNullSafe(F.col("drawn_source")) & (F.col("block") == F.col("drawn_block"))
    )
    inside = Window.partitionBy("source", "pass", "block").orderBy(_key(seed, "pass", "doc_id"), "doc_id", "n_words")
    start = F.col("block_start") + F.sum("n_words").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_words")
    return (
        rows.withColumn("start", start)
        .where("start < quota")
        .select("doc_id", "source", "pass", "n_words", "weight", (F.col("start") / F.col("quota")).alias("position"))
    )


def mixed_documents(docs: DataFrame, **limits) -> DataFrame:
    """The drawn copies of :func:`mix_sources` with ``lang`` and ``text``, to be written in order of ``position``.

    Of rows that share a doc_id (or have none) each is returned once a pass.
    """
    plan = mix_sources(docs, **limits).dropDuplicates(["doc_id", "pass"])
    texts = docs.select(F.col("doc_id").alias("text_id"), "lang", "text")
    return plan.join(texts, F.col("doc_id").eqNullSafe(F.col("text_id"))).drop("text_id")
