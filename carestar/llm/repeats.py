"""Remove long byte strings that already occur earlier in a corpus, across and within texts.

Suffixes are told apart by bucket-pointer refinement. Every position starts in the bucket of
its first byte; a bucket is refined by the bucket identifier some bytes further on, which
has been refined itself, so that identifiers of 1, 2, 4, ... 64 bytes follow from each other
and two of them give the identifier of a whole string of the sought length.

Sorting every position of a large corpus would move many times its size, so only anchors
are sorted. The anchor of a string is the place inside it whose 32-byte bucket comes first;
equal strings have equal anchors. Neighbouring strings that share an anchor form a run:

1. Each task finds the runs of its texts and merges equal ones (:func:`find_runs`).
2. Runs are sorted by anchor bucket, then by the identifiers at their two ends. A run that
   equals an earlier one is removed whole. Runs that share their anchor and the 32 bytes on
   one side of it may be partly equal (:func:`sort_runs`).
3. Partly equal runs, which lie at the edges of repeated passages, are split into their
   single strings, and these are sorted too (:func:`split_runs`, :func:`sort_strings`).

Rows between these steps carry packed number arrays for many runs each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import saved

GRAM = 32
# Bytes looked at together; longer texts are cut into overlapping pieces.
PIECE = 1 << 18
PLACE_BITS = np.uint64((1 << 20) - 1)
# Runs around one anchor that a task passes on before it treats them as partly equal.
CROWD = 64
# Bytes of text behind one group of packed rows.
BYTES_PER_GROUP = 16_000_000
# What a span of a text is: a run to sort, removed bytes, a partly equal run, or a run that
# stands for a crowd around its anchor.
RUN, REMOVED, PARTLY, CROWDED = 0, 1, 2, 3
SPANS = "part long, kind binary, doc_id binary, version binary, start binary, size binary"
RUNS = f"{SPANS}, anchor binary, content binary, left binary, right binary"
TYPES = {
    "kind": np.uint8, "doc_id": np.int64, "version": np.int64, "start": np.int32, "size": np.int32,
    "anchor": np.uint64, "content": np.uint64, "left": np.uint16, "right": np.uint16,
}


def mixed(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifier of a longer string from the identifiers of its parts."""
    out = first * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += later
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


BYTE_BUCKETS = mixed(np.arange(1, 257, dtype=np.uint64), np.arange(1, 257, dtype=np.uint64))


def string_buckets(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifiers of the strings of 32, 64 and ``length`` bytes at every place."""
    ids, size, grams, pairs = BYTE_BUCKETS[data], 1, None, None
    while size * 2 <= length:
        ids = mixed(ids[:-size], ids[size:])
        size *= 2
        if size == GRAM:
            grams = ids
        elif size == 2 * GRAM:
            pairs = ids
    return grams, pairs, mixed(ids[: len(data) - length + 1], ids[length - size :])


def first_anchor(grams: np.ndarray, length: int) -> np.ndarray:
    """Place of the anchor of every ``length``-byte string: its leftmost smallest 32-byte bucket."""
    low = (grams & ~PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return (np.minimum(low[: len(low) - rest], low[rest:]) & PLACE_BITS).astype(np.int64)


def pack(table: dict[str, np.ndarray], part: np.ndarray) -> pd.DataFrame:
    """One row of packed arrays for each value of ``part``."""
    order = np.argsort(part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    cuts = np.append(first, len(part))
    rows = {"part": parts.astype(np.int64)}
    for name, values in table.items():
        values = values[order].astype(TYPES[name])
        rows[name] = [values[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    return pd.DataFrame(rows)


def unpack(rows: pd.DataFrame, names: list[str]) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(b"".join(rows[name]), dtype=TYPES[name]) for name in names}


def take(table: dict[str, np.ndarray], at: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values[at] for name, values in table.items()}


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table's rows differ from the row before; true for the first row."""
    out = np.zeros(len(columns[0]), dtype=bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


def repeated(table: dict[str, np.ndarray], *keys: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The table sorted by ``keys`` and position, and whether an equal row stands earlier.

    Rows at the very same position, from a repeated table row, are not earlier.
    """
    place = ("doc_id", "version", "start")
    table = take(table, np.lexsort([table[name] for name in (*keys, *place)[::-1]]))
    heads = np.maximum.accumulate(np.where(changes(*(table[k] for k in keys)), np.arange(len(table["start"])), 0))
    later = np.zeros(len(heads), dtype=bool)
    for name in place:
        later |= table[name] != table[name][heads]
    return table, later


def merge_spans(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Spans of one kind, with touching or overlapping ones of a text joined."""
    table = take(table, np.lexsort((table["start"], table["version"], table["doc_id"])))
    if not len(table["start"]):
        return table
    text = np.cumsum(changes(table["doc_id"], table["version"]))
    # Spans of one kind have bounded sizes, so the furthest end so far restarts with each text.
    lift = text * (int(table["start"].max()) + int(table["size"].max()) + 1)
    ends = np.maximum.accumulate(table["start"] + table["size"] + lift)
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (table["start"] + lift)[1:] > ends[:-1]
    out = take(table, fresh)
    last = np.append(np.flatnonzero(fresh)[1:], len(text)) - 1
    out["size"] = ends[last] - lift[last] - out["start"]
    return out


def text_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of strings, anchor bucket, content and sides of a text's runs.

    Two runs that share a string of ``length`` bytes agree on at least 32 bytes to the left
    or to the right of their anchor. The sides are short digests of these bytes.
    """
    for at in range(0, len(text) - length + 1, PIECE):
        data = np.frombuffer(text[at : at + PIECE + length - 1], dtype=np.uint8)
        grams, pairs, strings = string_buckets(data, length)
        anchors = first_anchor(grams, length)
        first = np.flatnonzero(changes(anchors))
        last = np.append(first[1:], len(anchors)) - 1
        content = mixed(mixed(strings[first], strings[last]), (last - first).astype(np.uint64))
        place = anchors[first]
        left = np.where(place >= GRAM, pairs[np.maximum(place - GRAM, 0)], 0)
        right = np.where(place < len(pairs), pairs[np.minimum(place, len(pairs) - 1)], 0)
        sides = (left.astype(np.uint64) & np.uint64(0xFFFF), right.astype(np.uint64) & np.uint64(0xFFFF))
        yield first + at, last - first + 1, grams[place], content, *sides


def find_runs(docs: pd.DataFrame, length: int, groups: int) -> pd.DataFrame:
    """Packed runs of many texts, without those that repeat an earlier one of these texts."""
    found = {name: [np.empty(0, dtype=TYPES[name])] for name in TYPES if name != "kind"}
    for doc_id, version, text in zip(docs["doc_id"], docs["version"], docs["text"], strict=True):
        for start, *others in text_runs(text, length):
            columns = (np.full(len(start), doc_id), np.full(len(start), version), start, *others)
            for name, values in zip(found, columns, strict=True):
                found[name].append(values)
    runs, later = repeated({name: np.concatenate(x) for name, x in found.items()}, "anchor", "content")
    removed = take(runs, later)
    removed["size"] = removed["size"] + length - 1
    removed = merge_spans(removed)
    runs = take(runs, ~later)
    # A passage common to very many texts has another run at its edge in each of them. Two
    # of these are enough to show other tasks that the anchor is shared.
    heads = np.flatnonzero(changes(runs["anchor"]))
    many = np.diff(np.append(heads, len(runs["anchor"])))
    rank = np.arange(len(runs["anchor"])) - np.repeat(heads, many)
    crowded = np.repeat(many > CROWD, many)
    sent = {name: np.concatenate([runs[name], removed[name]]) for name in runs}
    kind = np.where(crowded, np.where(rank < 2, CROWDED, PARTLY), RUN)
    sent["kind"] = np.append(kind, np.full(len(removed["start"]), REMOVED))
    # In order of position, neighbouring rows look alike and compress well.
    sent = take(sent, np.lexsort((sent["start"], sent["version"], sent["doc_id"])))
    by_anchor = sent["anchor"] % np.uint64(groups)
    by_text = mixed(sent["doc_id"].astype(np.uint64), sent["start"].astype(np.uint64)) % np.uint64(groups)
    return pack(sent, np.where(np.isin(sent["kind"], (RUN, CROWDED)), by_anchor, by_text))


def sort_runs(rows: pd.DataFrame, length: int, parts: int) -> pd.DataFrame:
    """Removed spans and partly equal runs among all runs of some anchors, packed by text."""
    table = unpack(rows, list(TYPES))
    sortable = np.isin(table["kind"], (RUN, CROWDED))
    known = take(table, ~sortable)
    runs, later = repeated(take(table, sortable), "anchor", "content")
    different = changes(runs["anchor"], runs["content"])
    shared = np.isin(runs["anchor"], runs["anchor"][runs["kind"] == CROWDED])
    for side in ("left", "right"):
        beside = mixed(runs["anchor"], runs[side].astype(np.uint64))
        values, many = np.unique(beside[different], return_counts=True)
        shared |= np.isin(beside, values[many > 1])
    runs["kind"] = np.where(later, REMOVED, PARTLY).astype(np.uint8)
    runs["size"] = runs["size"] + np.where(later, length - 1, 0)
    runs = take(runs, later | shared)
    out = {name: np.concatenate([known[name], runs[name]]) for name in ("kind", "doc_id", "version", "start", "size")}
    return pack(out, out["doc_id"] % parts)


def split_runs(texts: pd.DataFrame, rows: pd.DataFrame, length: int, groups: int) -> pd.DataFrame:
    """Single strings of the partly equal runs, packed by identifier, merged within these texts."""
    spans = unpack(rows, ["kind", "doc_id", "version", "start", "size"])
    spans = take(spans, spans["kind"] == PARTLY)
    spans = take(spans, np.lexsort((spans["start"], spans["version"], spans["doc_id"])))
    of_text = {(d, v): t for d, v, t in zip(texts["doc_id"], texts["version"], texts["text"], strict=True)}
    heads = np.flatnonzero(changes(spans["doc_id"], spans["version"]))
    found = {name: [np.empty(0, dtype=TYPES[name])] for name in ("doc_id", "version", "start", "content")}
    for a, b in zip(heads, np.append(heads, len(spans["start"]))[1:], strict=True):
        doc_id, version = int(spans["doc_id"][a]), int(spans["version"][a])
        text = of_text[doc_id, version]
        # Runs of a text that lie close together are read as one stretch.
        start, size = spans["start"][a:b], spans["size"][a:b].astype(np.int64)
        stretch = np.cumsum(np.append(True, start[1:] > (start + size)[:-1] + length)) - 1
        first = np.flatnonzero(changes(stretch))
        for i, j in zip(first, np.append(first[1:], len(start)), strict=True):
            low, high = int(start[i]), int(start[j - 1] + size[j - 1])
            for at in range(low, high, PIECE):
                until = min(high, at + PIECE)
                _, _, strings = string_buckets(np.frombuffer(text[at : until + length - 1], dtype=np.uint8), length)
                inside = np.zeros(until - at + 1, dtype=np.int64)
                np.add.at(inside, np.clip(start[i:j] - at, 0, until - at), 1)
                np.add.at(inside, np.clip(start[i:j] + size[i:j] - at, 0, until - at), -1)
                chosen = np.flatnonzero(np.cumsum(inside)[:-1])
                columns = (np.full(len(chosen), doc_id), np.full(len(chosen), version), chosen + at, strings[chosen])
                for name, values in zip(found, columns, strict=True):
                    found[name].append(values)
    return merge_strings({name: np.concatenate(x) for name, x in found.items()}, length, groups)


def merge_strings(strings: dict[str, np.ndarray], length: int, groups: int) -> pd.DataFrame:
    """Packed first strings of each identifier, and merged spans of the repeated ones."""
    strings, later = repeated(strings, "content")
    strings["size"] = np.full(len(later), length, dtype=np.int32)
    removed, kept = merge_spans(take(strings, later)), take(strings, ~later)
    out = {name: np.concatenate([kept[name], removed[name]]) for name in strings}
    out["kind"] = np.repeat([RUN, REMOVED], [len(kept["start"]), len(removed["start"])])
    out = take(out, np.lexsort((out["start"], out["version"], out["doc_id"])))
    return pack(out, out["content"] % np.uint64(groups))


def sort_strings(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Removed spans among all strings of some identifiers, packed by text."""
    table = unpack(rows, ["kind", "doc_id", "version", "start", "size", "content"])
    known = take(table, table["kind"] == REMOVED)
    strings, later = repeated(take(table, table["kind"] == RUN), "content")
    strings = take(strings, later)
    out = merge_spans({name: np.concatenate([known[name], strings[name]]) for name in ("kind", "doc_id", "version", "start", "size")})
    out["kind"] = np.full(len(out["start"]), REMOVED)
    return pack(out, out["doc_id"] % parts)


def cut_texts(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Each text without its removed spans."""
    spans = unpack(rows, ["kind", "doc_id", "version", "start", "size"])
    spans = merge_spans(take(spans, spans["kind"] == REMOVED))
    heads = np.flatnonzero(changes(spans["doc_id"], spans["version"]))
    tails = np.append(heads, len(spans["start"]))[1:]
    of_text = {(int(spans["doc_id"][a]), int(spans["version"][a])): (a, b) for a, b in zip(heads, tails, strict=True)}
    out = []
    for doc_id, version, named, text in zip(texts["doc_id"], texts["version"], texts["named"], texts["text"], strict=True):
        a, b = of_text.get((doc_id, version), (0, 0)) if named else (0, 0)
        starts, sizes = spans["start"][a:b].tolist(), spans["size"][a:b].tolist()
        pieces, at = [], 0
        for start, size in zip(starts, sizes, strict=True):
            pieces.append(text[at:start])
            at = start + size
        kept = b"".join([*pieces, text[at:]])
        out.append((doc_id if named else None, len(text), len(text) - len(kept), b - a, kept))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame, length: int = 100, digest: bool = False) -> DataFrame:
    """Texts without any byte of a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the same one.
    Strings are judged on the input, never across documents. ``length`` is at least 96.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the remaining
    bytes; with ``digest`` their SHA-256 (``kept_sha256``) stands in their place.

    A null text counts as empty. Rows without a doc_id are returned whole and remove
    nothing elsewhere. Equal rows are one document and keep the same bytes; different texts
    under one doc_id are documents in a fixed order. An empty table gives an empty result.

    Strings are compared by 64-bit identifiers, runs by two of them.
    """
    if length < 3 * GRAM:
        raise ValueError(f"length must be at least {3 * GRAM}")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = parts = int(total // BYTES_PER_GROUP) + 1
    named = F.col("doc_id").isNotNull()
    number = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    # Ids that stand for several texts; nearly always none.
    hashed = docs.where(named).select(number.alias("doc_id"), F.xxhash64("text").alias("hash")).groupBy("doc_id")
    several = saved(hashed.agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high"), "ids-of-several-texts")
    version = F.when(F.col("low").isNotNull(), F.xxhash64("text")).otherwise(F.lit(0))
    plain = docs.select(number.alias("doc_id"), named.alias("named"), text.alias("text")).join(several, "doc_id", "left")
    plain = plain.select("doc_id", version.alias("version"), "named", "text")
    by_part = plain.withColumn("part", F.pmod("doc_id", F.lit(parts)))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield find_runs(batch, length, groups)

    long_enough = plain.where(F.col("named") & (F.octet_length("text") >= length)).select("doc_id", "version", "text")
    found = long_enough.mapInPandas(runs, RUNS)
    spans = found.groupBy("part").applyInPandas(lambda rows: sort_runs(rows, length, parts), SPANS)
    strings = (
        by_part.groupBy("part")
        .cogroup(spans.groupBy("part"))
        .applyInPandas(lambda texts, rows: split_runs(texts, rows, length, groups), f"{SPANS}, content binary")
    )
    edges = strings.groupBy("part").applyInPandas(lambda rows: sort_strings(rows, parts), SPANS)

    def finish(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = cut_texts(texts, rows)
        if digest:
            out["kept"] = [hashlib.sha256(kept).hexdigest() for kept in out["kept"]]
        return out.rename(columns={"kept": "kept_sha256"}) if digest else out

    last = "kept_sha256 string" if digest else "kept binary"
    return (
        by_part.groupBy("part")
        .cogroup(spans.unionByName(edges).groupBy("part"))
        .applyInPandas(finish, f"doc_id long, n_bytes long, n_removed long, n_spans long, {last}")
    )
