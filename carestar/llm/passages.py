"""Remove runs of words that already occur in an earlier document.

Looking up every run of ``length`` words would move a hash for each word of the corpus. Two
steps with fewer rows find the same runs:

1. Short runs, the anchors, are hashed only where a word's number modulo 7 is in the
   difference cover {0, 1, 3}. Every remainder modulo 7 is the difference of two numbers of
   the cover. Wherever an equal run of ``length`` words starts in two documents, some offset
   of less than 7 words therefore leads to the cover in both, and they share that anchor
   (:func:`find_anchors`, :func:`shared_anchors`).
2. Shared anchors are extended: only the full runs around them are hashed, and a run goes if
   a document with a smaller id has it (:func:`find_runs`, :func:`repeated_runs`).

Each task first settles what repeats among its own texts and passes on one row of it, so a
passage that very many documents share never gathers in one task. Rows between the steps
carry packed number arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.repeats import changes, merge_spans, mixed, take

PERIOD = 7
COVER = (0, 1, 3)
# Bytes of text whose words are hashed together, and bytes behind one group of packed rows.
BLOCK_BYTES = 4_000_000
BYTES_PER_GROUP = 12_000_000
# What a span of a text is: something to look up, the same with a partner already found in
# its task, or settled: a place to extend, or words to remove.
OPEN, SHARED, SETTLED = 0, 1, 2
PLACE = ["kind", "doc_id", "version", "start", "size"]
SPANS = "part long, kind binary, doc_id binary, version binary, start binary, size binary"

Table = dict[str, np.ndarray]
# Anchors only choose places to look at, so that 32 bits within a group are enough for them.
TYPES = {
    "kind": np.uint8, "doc_id": np.int64, "version": np.int32, "start": np.int32, "size": np.int32,
    "anchor": np.uint32, "content": np.uint64, "check": np.uint32,
}


def run_ids(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Identifier of the ``length`` words from every word on."""
    count = max(len(words) - length + 1, 0)
    out = np.full(count, seed, dtype=np.uint64)
    for k in range(length):
        out = mixed(out, words[k : k + count])
    return out


def word_blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of many texts, in blocks: identifier, text, number in its text, and words left in it."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            words = [t.split() for t in texts[first : i + 1]]
            counts = np.array([len(w) for w in words])
            total = int(counts.sum())
            place = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
            ids = hash_array(np.array([w for of_text in words for w in of_text], dtype=object)) if total else np.empty(0, np.uint64)
            yield ids, np.repeat(np.arange(first, i + 1), counts), place, np.repeat(counts, counts) - place
            first, size = i + 1, 0


def by_content(table: Table, *keys: str) -> tuple[Table, np.ndarray, np.ndarray]:
    """The table sorted by ``keys`` and then by document; the first and last row of each row's group."""
    table = take(table, np.lexsort([table[name] for name in ("start", "version", "doc_id", *keys)]))
    heads = np.flatnonzero(changes(*(table[name] for name in keys)))
    many = np.diff(np.append(heads, len(table["start"])))
    return table, np.repeat(heads, many), np.repeat(heads + many - 1, many)


def joined(*tables: Table) -> Table:
    return {name: np.concatenate([t[name] for t in tables]) for name in tables[0]}


def packed(table: Table, part: np.ndarray) -> pd.DataFrame:
    """One row of packed arrays per ``part``, in which neighbouring places look alike and compress well."""
    order = np.lexsort((table["start"], table["version"], table["doc_id"], part))
    parts, first = np.unique(part[order], return_index=True)
    rows = {"part": parts.astype(np.int64)}
    for name, values in table.items():
        rows[name] = [piece.tobytes() for piece in np.split(values[order].astype(TYPES[name]), first[1:])][: len(parts)]
    return pd.DataFrame(rows)


def unpacked(rows: pd.DataFrame, *names: str) -> Table:
    return {name: np.frombuffer(b"".join(rows[name]), dtype=TYPES[name]) for name in (*PLACE, *names)}


def settled(table: Table) -> Table:
    """Merged spans that only travel back to their texts."""
    table = merge_spans(table)
    return table | {"kind": np.full(len(table["start"]), SETTLED)}


def mix_of_place(table: Table, groups: int) -> np.ndarray:
    """A group for rows that need none in particular."""
    return mixed(table["version"].astype(np.uint64), table["start"].astype(np.uint64)) % np.uint64(groups)


def around(table: Table) -> Table:
    """Where the runs begin that hold the anchors at ``start``."""
    low = np.maximum(table["start"] - PERIOD + 1, 0)
    return table | {"size": table["start"] - low + 1, "start": low}


def find_anchors(docs: pd.DataFrame, length: int, groups: int) -> Iterator[pd.DataFrame]:
    """Packed anchors of many texts; those that several of these texts share are settled but for one."""
    size = length - PERIOD + 1
    covered = np.isin(np.arange(PERIOD), COVER)
    doc_id, version = docs["doc_id"].to_numpy(), docs["version"].to_numpy()
    for words, text, place, left in word_blocks(docs["text"].tolist()):
        ids = run_ids(words, size, 1)
        at = np.flatnonzero(covered[place[: len(ids)] % PERIOD] & (left[: len(ids)] >= size))
        if not len(at):
            continue
        table = {"doc_id": doc_id[text[at]], "version": version[text[at]], "start": place[at], "content": ids[at]}
        table, head, tail = by_content(table, "content")
        several = table["doc_id"][head] != table["doc_id"][tail]
        sent = ~several | (np.arange(len(head)) == head)
        known = settled(around(take(table, several)))
        table = take(table | {"kind": np.where(several, SHARED, OPEN), "size": np.ones(len(head), dtype=np.int64)}, sent)
        out = joined(table, known)
        content = out.pop("content")
        part = np.where(out["kind"] == SETTLED, mix_of_place(out, groups), content % np.uint64(groups))
        yield packed(out | {"anchor": content >> np.uint64(32)}, part)


def shared_anchors(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Places to extend: around every anchor that two documents have, packed by text."""
    table = unpacked(rows, "anchor")
    known = take(table, table["kind"] == SETTLED)
    table, head, tail = by_content(take(table, table["kind"] != SETTLED), "anchor")
    proven = np.zeros(len(head), dtype=bool)
    proven[head[table["kind"] == SHARED]] = True
    found = take(table, proven[head] | (table["doc_id"][head] != table["doc_id"][tail]))
    out = settled(joined(known, around(found)))
    return packed({name: out[name] for name in PLACE}, out["version"] % parts)


def span_places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Every number inside the spans."""
    size = size.astype(np.int64)
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def spans_of_texts(rows: pd.DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Merged start and size of the spans of each text."""
    spans = merge_spans(unpacked(rows))
    heads = np.flatnonzero(changes(spans["doc_id"], spans["version"]))
    tails = np.append(heads, len(spans["start"]))[1:]
    return {
        (int(spans["doc_id"][a]), int(spans["version"][a])): (spans["start"][a:b], spans["size"][a:b])
        for a, b in zip(heads, tails, strict=True)
    }


def find_runs(docs: pd.DataFrame, rows: pd.DataFrame, length: int, groups: int) -> pd.DataFrame:
    """Packed full runs at the places to extend; those that a smaller document of these texts has are settled."""
    spans = spans_of_texts(rows)
    keys = list(zip(docs["doc_id"], docs["version"], strict=True))
    chosen = [i for i, key in enumerate(keys) if key in spans]
    found = []
    for words, text, place, left in word_blocks([docs["text"].iat[i] for i in chosen]):
        content, check = run_ids(words, length, 1), run_ids(words, length, 2)
        offsets = np.flatnonzero(place == 0)
        wanted = [offset + span_places(*spans[keys[chosen[t]]]) for t, offset in zip(text[offsets], offsets, strict=True)]
        at = np.concatenate([np.empty(0, np.int64), *wanted])
        at = at[at < len(content)]
        at = at[left[at] >= length]
        owner = np.array(chosen, dtype=np.int64)[text[at]]
        found.append({
            "doc_id": docs["doc_id"].to_numpy()[owner], "version": docs["version"].to_numpy()[owner],
            "start": place[at], "content": content[at], "check": (check[at] >> np.uint64(32)),
        })
    if not found:
        return pd.DataFrame({name.split()[0]: [] for name in f"{SPANS}, content binary, check binary".split(", ")})
    table = joined(*found)
    out = settle_runs(table | {"size": np.full(len(table["start"]), length)})
    return packed(out, np.where(out["kind"] == SETTLED, mix_of_place(out, groups), out["content"] % np.uint64(groups)))


def settle_runs(table: Table) -> Table:
    """The runs of each run's smallest document, and merged spans of all other runs."""
    table, head, _ = by_content(table, "check", "content")
    later = table["doc_id"] != table["doc_id"][head]
    first = take(table, ~later)
    return joined(first | {"kind": np.full(len(first["start"]), OPEN)}, settled(take(table, later)))


def repeated_runs(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Words to remove, packed by text."""
    table = unpacked(rows, "content", "check")
    found = settle_runs(take(table, table["kind"] == OPEN))
    out = settled(joined(take(found, found["kind"] == SETTLED), take(table, table["kind"] == SETTLED)))
    return packed({name: out[name] for name in PLACE}, out["version"] % parts)


def cut_texts(docs: pd.DataFrame, rows: pd.DataFrame, finish: Callable[[bytes], str | bytes]) -> pd.DataFrame:
    """Each text's words that stay, between single spaces."""
    spans = spans_of_texts(rows)
    out = []
    for doc_id, version, named, text in zip(docs["doc_id"], docs["version"], docs["named"], docs["text"], strict=True):
        words = text.split()
        kept, at = [], 0
        for start, size in zip(*spans.get((doc_id, version), ((), ())), strict=True):
            kept += words[at:start]
            at = start + size
        kept += words[at:]
        out.append((doc_id if named else None, len(words), len(words) - len(kept), finish(b" ".join(kept))))
    return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})


def remove_shared_passages(docs: DataFrame, length: int = 13, digest: bool = False) -> DataFrame:
    """Texts without the words of any run of ``length`` words that a document with a smaller id has too.

    Words stand between ASCII whitespace and are compared as they are. Runs are judged on the
    input, never across documents; a passage repeated inside one document stays.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words between single spaces; with ``digest``
    their SHA-256 (``kept_sha256``) stands in their place. ``length`` is at least 8.

    A null or empty text has no words. Rows without a doc_id are returned whole and remove
    nothing elsewhere. Rows that share a doc_id never remove words from each other. An empty
    table gives an empty result.

    Full runs are compared by 96 bits.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be at least {PERIOD + 1}")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = parts = int(total // BYTES_PER_GROUP) + 1
    # The version tells texts of one id apart; made of id and text, it spreads copies over all parts.
    version = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 31) - 1))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    plain = docs.select(number.alias("doc_id"), version.alias("version"), F.col("doc_id").isNotNull().alias("named"), text.alias("text"))
    by_part = plain.withColumn("part", F.col("version") % parts)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from find_anchors(batch, length, groups)

    def runs(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return find_runs(texts[texts["named"]], rows, length, groups)

    def finish(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if digest:
            return cut_texts(texts, rows, lambda kept: hashlib.sha256(kept).hexdigest()).rename(columns={"kept": "kept_sha256"})
        return cut_texts(texts, rows, bytes.decode)

    long_enough = plain.where(F.col("named") & (F.octet_length("text") >= 2 * length - 1)).select("doc_id", "version", "text")
    found = long_enough.mapInPandas(anchors, f"{SPANS}, anchor binary")
    places = found.groupBy("part").applyInPandas(lambda rows: shared_anchors(rows, parts), SPANS)
    texts = by_part.groupBy("part")
    extended = texts.cogroup(places.groupBy("part")).applyInPandas(runs, f"{SPANS}, content binary, check binary")
    removed = extended.groupBy("part").applyInPandas(lambda rows: repeated_runs(rows, parts), SPANS)
    last = "kept_sha256 string" if digest else "kept string"
    return texts.cogroup(removed.groupBy("part")).applyInPandas(finish, f"doc_id long, n_words long, n_removed long, {last}")
