"""Find benchmark items that reappear in documents, also with other numbers or names.

Texts are reduced to templates: numbers, capitalised names and units of measure become
typed placeholders. An item is found in a document when runs of template words agree and
the placeholders are filled consistently, so that a question reused with new numbers is
caught, and a text that merely has the same shape is not.

Everything here is a DataFrame expression. Whole templates are cut into runs of words by
one regular expression with a lookahead, which costs far less than slicing arrays.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.storage import saved

WINDOW_WORDS = 5
# Words of a window that must be wording rather than placeholders.
LITERAL_WORDS = 3
MIN_SIMILARITY = 0.8
# Item windows copied to every task; a larger benchmark is joined by shuffling.
MAX_BROADCAST_WINDOWS = 1_000_000
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal ms s sec min h hr hrs hour hours day days week weeks month months "
    "year years hz khz mhz ghz v w kw kwh j kj cal kcal pa bar k c f mph kmh kb mb gb tb usd eur gbp dollar dollars euro euros "
    "pound pounds cent cents percent"
)
# ASCII punctuation but for $ and %, and control characters, one by one: a pattern tests ranges more slowly.
MARKS = "".join(rf"\x{ord(c):02X}" for c in [*map(chr, range(32)), *string.punctuation, "\x7F"] if c not in "$%")


def plain_text(text: Column) -> Column:
    """Words between single spaces, without ASCII punctuation other than ``$`` and ``%``.

    Single spaces are left alone, so that the expression replaces little.
    """
    spaced = F.regexp_replace(text, rf"[{MARKS} ]{{2,}}+|[{MARKS}]", " ")
    return F.concat(F.lit(" "), F.trim(spaced), F.lit(" "))


def template(plain: Column) -> Column:
    """``plain`` in lower case with ``#`` for a number, ``@`` for a name and ``~`` for a unit.

    A name is a word with a capital and then only small letters. A unit counts only after
    a number. Every word stays one word.
    """
    typed = F.regexp_replace(plain, r" [$€£]?\p{N}[^ ]*", " #")
    typed = F.regexp_replace(typed, r" \p{Lu}\p{Ll}+(?= )", " @")
    return F.regexp_replace(F.lower(typed), rf" # (?:[%°]|{UNITS.replace(' ', '|')})(?= )", " # ~")


def windows(words: Column, only: str = "") -> Column:
    """Every run of five words, in order; none for a shorter text.

    ``only`` is a lookahead that the runs must also pass.
    """
    word = "[^ ]++"
    return F.regexp_extract_all(words, F.lit(f" {only}(?=({' '.join([word] * WINDOW_WORDS)}))"), F.lit(1))


def window_key(window: Column, wording: Column) -> Column:
    """What two runs must have in common: their template or, if that is mostly placeholders, their wording."""
    placeholders = F.regexp_count(window, F.lit("(?<![^ ])[#@~](?![^ ])"))
    return F.when(placeholders <= WINDOW_WORDS - LITERAL_WORDS, window).otherwise(F.concat(F.lit("="), F.lower(wording)))


def placed_windows(texts: DataFrame, id_col: str) -> DataFrame:
    """Place, ``window`` (key) and ``wording`` (as written) of every run of words of ``plain``."""
    zipped = F.arrays_zip(windows(template(F.col("plain"))).alias("t"), windows(F.col("plain")).alias("p"))
    runs = texts.select(id_col, F.posexplode_outer(zipped))
    return runs.select(id_col, F.col("pos").alias("place"), window_key(F.col("col.t"), F.col("col.p")).alias("window"), F.col("col.p").alias("wording"))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``place``, ``window`` (key) and ``wording`` of every run of every item that has one.

    If an item begins with a unit, a number before it in a document would change its first
    run. That run is left out where there are others.
    """
    plain = benchmark.select("item_id", plain_text(F.col("text")).alias("plain")).where("item_id is not null")
    runs = placed_windows(plain, "item_id").where("window is not null")
    more = F.max("place").over(Window.partitionBy("item_id")) > 0
    unsure = (F.col("place") == 0) & F.lower("wording").rlike(f"^(?:{UNITS.replace(' ', '|')}) ")
    return runs.withColumn("more", more).where(~(unsure & F.col("more"))).drop("more")


def item_sizes(items: DataFrame) -> DataFrame:
    """Distinct windows of each item: ``size``, and ``n_free``, those that allow other values."""
    free = F.when(~F.startswith("window", F.lit("=")), F.col("window"))
    return items.groupBy("item_id").agg(F.count_distinct("window").alias("size"), F.count_distinct(free).alias("n_free"))


def enough(found: Column, found_free: Column) -> Column:
    """Whether the windows found make an item: of all its windows or, if most allow other values, of those."""
    of_free = (found_free >= MIN_SIMILARITY * F.col("n_free")) & (2 * F.col("n_free") >= F.col("size"))
    return (found >= MIN_SIMILARITY * F.col("size")) | of_free


def short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and items of fewer than five words that stand there as a line of their own."""
    words = lambda plain: F.size(F.split(F.trim(plain), " "))
    items = benchmark.select("item_id", F.lower(plain_text(F.col("text"))).alias("line")).where("item_id is not null")
    items = items.where((words(F.col("line")) < WINDOW_WORDS) & (F.trim("line") != "")).distinct()
    longest = items.agg(F.max(F.octet_length("line"))).first()[0]
    if longest is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long")
    # A line with more marks and spaces than this has words too.
    lines = docs.select("doc_id", F.explode(F.split("text", "[\r\n]+")).alias("line")).where(F.octet_length("line") <= 4 * longest + 100)
    return lines.select("doc_id", F.lower(plain_text(F.col("line"))).alias("line")).join(items, "line").select("doc_id", "item_id").distinct()


def consistent_share(found: DataFrame, items: DataFrame) -> DataFrame:
    """Similarity of each pair in ``found`` over the alignments whose placeholders agree.

    An alignment is a document and an item with a fixed distance between their words. It
    counts if at least ``MIN_SIMILARITY`` of the item's values in it are each replaced by one value
    throughout.
    """
    keys = ["doc_id", "item_id", "offset"]
    aligned = found.join(items, ["item_id", "window"]).withColumn("offset", F.col("doc_place") - F.col("place"))
    typed, old, new = F.split("window", " "), F.split("wording", " "), F.split("doc_wording", " ")
    slots = F.filter(F.arrays_zip(typed.alias("t"), old.alias("old"), new.alias("new")), lambda x: x["t"].isin("#", "@", "~"))
    values = aligned.select(*keys, F.explode(slots).alias("slot")).groupBy(*keys, "slot.old").agg(
        F.min("slot.new").alias("low"), F.max("slot.new").alias("high")
    )
    fit = values.groupBy(*keys).agg(
        F.avg((F.col("low") == F.col("high")).cast("double")).alias("fit"),
        F.count_if(F.col("low") != F.col("old")).alias("changed"),
    )
    kept = aligned.join(fit, keys, "left").where(F.coalesce("fit", F.lit(1.0)) >= MIN_SIMILARITY)
    return kept.groupBy("doc_id", "item_id").agg(
        F.count_distinct("window").alias("n_windows"),
        F.count_distinct(F.when(~F.startswith("window", F.lit("=")), F.col("window"))).alias("n_found_free"),
        F.coalesce(F.max("changed"), F.lit(0)).alias("changed_values"),
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.
    Returns ``doc_id``, ``item_id``, ``similarity`` (share of the item's distinct template
    windows found, at least ``MIN_SIMILARITY``), ``n_windows`` and ``changed_values`` (most
    numbers, names or units replaced in one alignment; 0 for a literal copy).

    Runs of mostly placeholders must agree word for word. If they are less than half of an
    item's runs, an item also counts as found by its other runs alone, and the similarity is
    theirs. An item of fewer than five words is found where it is a whole line.

    Rows without an id or text take no part. Rows that share an id count as one document or
    item. Empty tables give an empty result.
    """
    items = saved(item_windows(benchmark), "item-windows")
    sizes = item_sizes(items)
    free = ~F.startswith("window", F.lit("="))
    wanted = items.select("item_id", F.xxhash64("window").alias("hash"), free.alias("free")).distinct()
    if items.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    named = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    plain = named.select("doc_id", plain_text(F.col("text")).alias("plain"))
    # A column of its own, since it is used twice.
    typed = plain.withColumn("typed", template(F.col("plain")))
    # Runs by their wording matter only where placeholders stand close together.
    dense = F.col("typed").rlike(r" [#@~](?: [^ ]++){0,2}? [#@~](?: [^ ]++){0,2}? [#@~] ")
    # A run full of placeholders holds a number or a name, as a unit counts only after a number.
    valued = windows(F.col("plain"), rf"(?=(?:[^ ]++ ){{0,{WINDOW_WORDS - 1}}}?[$€£\p{{N}}\p{{Lu}}])")
    by_wording = F.when(dense, F.transform(valued, lambda w: F.concat(F.lit("="), F.lower(w)))).otherwise(F.array().cast("array<string>"))
    # explode_outer: a plain explode would have its input worked out twice.
    runs = typed.select("doc_id", F.explode_outer(F.concat(windows(F.col("typed")), by_wording)).alias("window"))
    hits = runs.select("doc_id", F.xxhash64("window").alias("hash")).join(wanted, "hash")
    counted = hits.groupBy("doc_id", "item_id").agg(
        F.count_distinct("hash").alias("n"), F.count_distinct(F.when(F.col("free"), F.col("hash"))).alias("n_found_free")
    )
    likely = saved(counted.join(sizes, "item_id").where(enough(F.col("n"), F.col("n_found_free"))), "likely-leaks")

    # Only the few likely documents are worked out again, after the join.
    again = named.join(likely.select("doc_id").distinct(), "doc_id").select("doc_id", plain_text(F.col("text")).alias("plain"))
    placed = placed_windows(again, "doc_id").withColumnsRenamed({"place": "doc_place", "wording": "doc_wording"})
    found = placed.join(likely.select("doc_id", "item_id"), "doc_id")
    of_all, of_free = F.col("n_windows") / F.col("size"), F.col("n_found_free") / F.col("n_free")
    similarity = F.when(of_all >= MIN_SIMILARITY, of_all).otherwise(of_free)
    long = (
        consistent_share(found, items)
        .join(sizes, "item_id")
        .where(enough(F.col("n_windows"), F.col("n_found_free")))
        .select("doc_id", "item_id", similarity.alias("similarity"), "n_windows", "changed_values")
    )
    whole = [F.lit(1.0).alias("similarity"), F.lit(1).cast("long").alias("n_windows"), F.lit(0).cast("long").alias("changed_values")]
    return long.unionByName(short_leaks(named, benchmark).select("doc_id", "item_id", *whole))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
