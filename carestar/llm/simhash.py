"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word shingles.
Two fingerprints link when at most ``max_bits`` bits differ, and linked texts form
groups.

Searching one BK-tree over every fingerprint would visit most of it, since 64-bit
fingerprints mostly lie about 32 bits apart. Fingerprints are therefore first dealt to
shards: the 64 bits are cut into ``max_bits + 2`` blocks, and a fingerprint goes to one
shard for every pair of its blocks. Two fingerprints that differ in ``max_bits`` bits
agree on at least two whole blocks, so every link lies inside some shard. A BK-tree is
built for each shard, and each of the shard's fingerprints searches it, following only
edges within the radius. The trees of many shards are built and searched together, level
by level, with vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.components import connected_components
from carestar.llm.storage import saved

LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SHINGLE_SEED = 42
# Fingerprints per search task, counted once for each shard they are dealt to.
ROWS_PER_BUCKET = 400_000
# Pairs of a fingerprint and a tree node compared at once, which bounds a task's memory.
SEARCH_BLOCK = 50_000
# Fingerprints of one shard that one task searches for; a fuller shard goes to several tasks.
SHARD_QUERIES = 5_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 for a text without words."""
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 65536):
        part = [digest(joined[i:j], SHINGLE_SEED) for i, j in zip(starts[at : at + 65536], ends[at : at + 65536], strict=True)]
        hashes = np.array(part, dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(shingle_words: int) -> Column:
    """The fingerprint of the column ``text`` as a signed long."""

    def compute(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text], dtype=np.uint64).view(np.int64))

    return F.pandas_udf(compute, "long")("text")


def _shard_keys(max_bits: int) -> list:
    """One number per pair of bit blocks, built from the pair's place and the blocks' bits."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    keys = []
    for place, ((a, a_mask), (b, b_mask)) in enumerate(combinations(blocks, 2)):
        first = F.shiftrightunsigned("bits", a).bitwiseAND(F.lit(a_mask))
        second = F.shiftrightunsigned("bits", b).bitwiseAND(F.lit(b_mask))
        keys.append(F.xxhash64(F.lit(place), first, second))
    return keys


def build_trees(shard: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of many shards: each node's parent (-1 at a root), distance to it, and root.

    Nodes are positions in ``bits``. In every group the first fingerprint becomes the
    node, and the others go to its children by their distance from it.
    """
    parent = np.full(len(bits), -1)
    edge = np.zeros(len(bits), dtype=np.int64)
    root = np.zeros(len(bits), dtype=np.int64)
    _, first, group = np.unique(shard, return_index=True, return_inverse=True)
    root[:] = first[group]
    left, heads = np.arange(len(bits)), first[group]
    while True:
        inner = heads != left
        left, heads = left[inner], heads[inner]
        if not len(left):
            return parent, edge, root
        parent[left] = heads
        edge[left] = np.bitwise_count(bits[left] ^ bits[heads])
        _, first, group = np.unique(heads * 65 + edge[left], return_index=True, return_inverse=True)
        heads = left[first][group]


def search_trees(
    bits: np.ndarray, parent: np.ndarray, edge: np.ndarray, root: np.ndarray, max_bits: int, asks: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of nodes of one tree whose fingerprints differ in 1 to ``max_bits`` bits.

    Only pairs whose later node is in ``asks`` are looked for, if it is given. Pairs still to
    compare wait on a stack. Each leads to at most ``2 * max_bits + 1`` others, one level
    deeper, so that the stack holds some blocks per level of the tree.
    """
    # Children in order of (parent, distance): the edges within a radius are one slice.
    order = np.argsort(parent * 65 + edge, kind="stable")
    order = order[parent[order] >= 0]
    keys = parent[order] * 65 + edge[order]
    query = np.arange(len(bits)) if asks is None else asks
    waiting = [(query, root[query])]
    while waiting:
        query, node = waiting.pop()
        if len(query) > SEARCH_BLOCK:
            waiting.append((query[SEARCH_BLOCK:], node[SEARCH_BLOCK:]))
            query, node = query[:SEARCH_BLOCK], node[:SEARCH_BLOCK]
        distance = np.bitwise_count(bits[query] ^ bits[node]).astype(np.int64)
        hit = (distance <= max_bits) & (query > node)
        if hit.any():
            yield query[hit], node[hit]
        low = np.searchsorted(keys, node * 65 + np.maximum(distance - max_bits, 0))
        high = np.searchsorted(keys, node * 65 + np.minimum(distance + max_bits, 64), side="right")
        many = high - low
        query = np.repeat(query, many)
        if len(query):
            waiting.append((query, order[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(query))]))


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked nodes; ``group`` names each node's group by its smallest node."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        if np.array_equal(low, high):
            return group
        np.minimum.at(group, high, low)
        while not np.array_equal(group, group[group]):
            group = group[group]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``node``, ``other``) that connect distinct fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct values in the long column ``bits``. A shard returns one link
    from each of its linked fingerprints to its group's first, never all pairs of a group.
    """
    dealt = prints.select("bits", F.explode(F.array(*_shard_keys(max_bits))).alias("shard"))
    sizes = dealt.groupBy("shard").count().where(F.col("count") > SHARD_QUERIES)
    full = saved(sizes.select("shard", "count", F.ceil(F.col("count") / SHARD_QUERIES).alias("parts")), "full-shards")
    parts, copies = full.agg(F.coalesce(F.sum("parts"), F.lit(0)), F.coalesce(F.sum(F.col("count") * (F.col("parts") - 1)), F.lit(0))).first()
    rows = prints.count() * (max_bits + 2) * (max_bits + 1) // 2 + copies
    buckets = max(1, -(-rows // ROWS_PER_BUCKET) + parts)
    if parts:
        # Every part of a full shard has its whole tree and searches for its own fingerprints.
        shares = dealt.join(full, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        shares = shares.select("bits", "shard", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        dealt = shares.select("bits", "shard", "part", (F.pmod(F.xxhash64("bits"), "parts") == F.col("part")).alias("asks"))
    else:
        dealt = dealt.select("bits", "shard", F.lit(0).alias("part"), F.lit(True).alias("asks"))
    dealt = dealt.withColumn("bucket", F.pmod(F.pmod("shard", F.lit(buckets)) + F.col("part"), F.lit(buckets)))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shard", "bits"])
        shard, signed, asks = rows["shard"].to_numpy(), rows["bits"].to_numpy(), rows["asks"].to_numpy()
        shared = np.zeros(len(shard), dtype=bool)
        shared[1:] = shard[1:] == shard[:-1]
        shared[:-1] |= shared[1:]
        shard, signed, asks = shard[shared], signed[shared], asks[shared]
        bits = signed.view(np.uint64)
        group = np.arange(len(bits))
        for a, b in search_trees(bits, *build_trees(shard, bits), max_bits, np.flatnonzero(asks)):
            group = join_groups(group, a, b)
        links = pd.DataFrame({"node": signed, "other": signed[group]})
        return links[links["node"] != links["other"]].drop_duplicates()

    return dealt.groupBy("bucket").applyInPandas(link, "node long, other long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are chained by small bit distances.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest doc_id reachable over links of at most ``max_bits`` differing bits.

    Null and empty texts have fingerprint zero, which links like any other. Texts with
    fewer words than a shingle are hashed whole. Repeated rows stay repeated. A row
    without doc_id gets its group's smallest doc_id, or null if the group has none. An
    empty table gives an empty result.

    Equal fingerprints are merged before the search, so a large group of copies is one
    tree node; links and groups stay distributed tables throughout.
    """
    marked = saved(docs.select(F.col("doc_id").cast("long"), fingerprints(shingle_words).alias("bits")), "fingerprints")
    groups = first_of_groups(marked, "doc_id", max_bits).select("bits", F.col("first").alias("component_id"))
    return marked.join(groups, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def first_of_groups(marked: DataFrame, key: str, max_bits: int) -> DataFrame:
    """``bits``, ``root`` (one of its group's fingerprints) and ``first``, the group's smallest ``key``, per fingerprint."""
    prints = saved(marked.groupBy("bits").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints.select("bits"), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    return rooted.select("bits", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` reduced to one document of each near-duplicate group.

    That is the one with the smallest doc_id, or one without doc_id if the group has no
    other. Of different texts with that doc_id, the one with the smallest checksum stays.
    Ids decide nothing else: unlike texts stay, also if they share a doc_id or have none.
    """
    checksum = F.md5(F.col("text").cast("binary"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", checksum.alias("checksum"))
    marked = saved(docs.select(row.alias("row"), fingerprints(shingle_words).alias("bits")), "row-fingerprints")
    kept = first_of_groups(marked, "row", max_bits).select(F.col("first.doc_id").alias("kept_id"), F.col("first.checksum").alias("kept_checksum"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & checksum.eqNullSafe(F.col("kept_checksum"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
