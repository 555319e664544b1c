"""Nearest vectors by inner product, found with a forest of hash prefixes.

Each tree of the forest gives every vector a long string of bits, one for the side of each
random plane it lies on, and keeps the strings in a sorted array. A query descends to its
longest matching prefixes, a slice of each array. All trees then ascend together, one bit at
a time, so that the slices grow until enough different candidates are gathered, whose inner
products are worked out exactly.

Planes measure angles. Every vector therefore gets one more component that lifts it to a
common length, which turns the largest inner product into the smallest angle.

Vectors are dealt to shards of bounded size with a forest each, and queries visit the shards
in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 96
PREFIX_BITS = 32
SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
# Different vectors to gather before scoring: a share of a shard, but at least so many for each
# neighbour asked for, since neighbours are less close in a small shard. Shards with fewer are
# scored whole. On random unit vectors of 64 components this finds over nine in ten neighbours.
CANDIDATE_SHARE = 0.5
CANDIDATES_PER_NEIGHBOUR = 100


class PrefixForest:
    """Sorted hash strings of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        scale = np.abs(vectors).max(initial=0.0) or 1.0
        self.vectors = vectors / scale
        lengths = (self.vectors**2).sum(axis=1)
        lifted = np.column_stack((self.vectors, np.sqrt(np.maximum(lengths.max(initial=0.0) - lengths, 0.0))))
        self.planes = np.random.default_rng(seed).standard_normal((lifted.shape[1], TREES * PREFIX_BITS))
        keys = self._keys(lifted)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=1)
        # One row of each group of equal vectors.
        self.different = np.zeros(len(vectors), dtype=bool)
        self.different[np.unique(vectors, axis=0, return_index=True)[1]] = True

    def _keys(self, lifted: np.ndarray) -> np.ndarray:
        """Hash strings as numbers, tree by vector."""
        bits = (lifted @ self.planes > 0).reshape(len(lifted), TREES, PREFIX_BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].T.astype(np.int64)

    def candidates(self, queries: np.ndarray, own: list[np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's place and the positions of its candidates, without its ``own`` positions."""
        different = int(self.different.sum())
        wanted = max(CANDIDATES_PER_NEIGHBOUR * k, int(different * CANDIDATE_SHARE))
        scale = np.abs(queries).max(axis=1, keepdims=True)
        keys = self._keys(np.column_stack((queries / scale, np.zeros(len(queries)))))
        climbing = np.arange(len(queries))
        for missing in range(PREFIX_BITS if wanted >= different else 0, PREFIX_BITS + 1):
            prefix = keys[:, climbing] >> missing
            low = np.stack([np.searchsorted(of_tree, p << missing) for of_tree, p in zip(self.keys, prefix, strict=True)])
            high = np.stack([np.searchsorted(of_tree, (p + 1) << missing) for of_tree, p in zip(self.keys, prefix, strict=True)])
            done = np.zeros(len(climbing), dtype=bool)
            # Slices of different trees overlap, so that only a long enough sum can suffice.
            for at in np.flatnonzero(((high - low).sum(axis=0) >= wanted) | (missing == PREFIX_BITS)):
                inside = np.zeros(len(self.vectors), dtype=bool)
                for tree in range(TREES):
                    inside[self.order[tree, low[tree, at] : high[tree, at]]] = True
                inside[own[climbing[at]]] = False
                if missing == PREFIX_BITS or np.count_nonzero(inside & self.different) >= wanted:
                    done[at] = True
                    yield climbing[at], np.flatnonzero(inside)
            climbing = climbing[~done]
            if not len(climbing):
                break


def search_shard(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one shard for every query."""
    columns = ["query_id", "vec_id", "score"]
    if index.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids = index["vec_id"].to_numpy()
    vectors = np.stack(index["vector"].to_numpy()).astype(np.float64)
    wanted_vectors = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    forest = PrefixForest(vectors)
    found = []
    asked = queries["vec_id"].to_numpy()
    for at, near in forest.candidates(wanted_vectors, [np.flatnonzero(ids == i) for i in asked], k):
        query_id, query = asked[at], wanted_vectors[at]
        # Summed row by row, so that equal vectors score exactly the same.
        scores = np.einsum("ij,j->i", vectors[near], query)
        if len(near) > k:
            good = scores >= np.partition(scores, len(near) - k)[len(near) - k]
            near, scores = near[good], scores[good]
        best = np.lexsort((ids[near], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": scores[best]}))
    return pd.concat(found)[columns]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Reads ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score`` (inner product in double precision), best first, equal scores by smaller
    vec_id. The result is approximate; scores are exact.

    Vectors that are null, zero, or hold a null or non-finite component take no part, and
    neither do rows without vec_id. Only vectors of the same length are compared. Rows that
    repeat a vec_id and vector count once. An empty table gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (
        vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.exists("vector", lambda x: x != 0))
        .dropDuplicates(["vec_id", "vector"])
    )
    counts = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-counts[0] // SHARD_ROWS) or 1, -(-counts[1] // QUERY_ROWS) or 1
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = usable.select("vec_id", "vector", F.size("vector").alias("width"), spread(shards, 1).alias("shard"), every(blocks).alias("block"))
    queries = usable.where("asks").select(
        "vec_id", "vector", F.size("vector").alias("width"), every(shards).alias("shard"), spread(blocks, 2).alias("block")
    )
    keys = ["width", "shard", "block"]
    found = (
        index.groupBy(*keys)
        .cogroup(queries.groupBy(*keys))
        .applyInPandas(lambda rows, asked: search_shard(rows, asked, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
