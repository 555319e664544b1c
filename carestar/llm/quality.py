"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text is put into one of a few bins, and a lookup table gives the bin's
contribution to the score; a few pairs of features have a table with two indexes. The
tables are learned by cyclic boosting: feature after feature, a shallow tree over the bins
is fitted to what is still unexplained, and a small part of it is added to the table.
Scoring a batch adds up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_words", "word_length", "upper", "digits", "punctuation", "symbols", "bars", "lines", "distinct_words", "repeated_words", "other_letters",
)
BINS = 32
PAIRS = 6
ROUNDS = 60
LEARNING_RATE = 0.2
SMOOTHING = 5.0


def _bytes_of(letters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(letters.encode(), dtype=np.uint8))


UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _bytes_of("0123456789")
PUNCTUATION = _bytes_of(".,;:!?'\"()-")
SYMBOLS = _bytes_of("#$%&*+/<=>@\\^_`{}~[]")


def text_features(text: str | None) -> tuple[float, ...]:
    """The features of one whole text, in the order of ``FEATURES``; zeros for one without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    size, many = len(data), len(words)
    again = sum(map(bytes.__eq__, words, words[1:]))
    return (
        float(np.log1p(many)),
        (size - many) / many,
        counts[UPPER].sum() / size,
        counts[DIGITS].sum() / size,
        counts[PUNCTUATION].sum() / size,
        counts[SYMBOLS].sum() / size,
        counts[ord("|")] / many,
        counts[ord("\n")] / many,
        len(set(words)) / many,
        again / many,
        counts[128:].sum() / size,
    )


@dataclass
class AdditiveModel:
    """Bin edges per feature, and tables for single features and for pairs."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray  # feature x bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair x bin x bin

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Bin of every feature (rows) for every text (columns)."""
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T, strict=True)])

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for every row of features."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for table, b in zip(self.tables, bins, strict=True):
            total += table[b]
        for table, (i, j) in zip(self.pair_tables, self.pairs, strict=True):
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _worth(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return error**2 / (weight + SMOOTHING)


def tree_over_bins(error: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step per bin of the tree that splits the ordered bins where it explains most."""
    out = np.full(len(error), error.sum() / (weight.sum() + SMOOTHING))
    if depth and len(error) > 1:
        e, w = error.cumsum()[:-1], weight.cumsum()[:-1]
        cut = int(np.argmax(_worth(e, w) + _worth(error.sum() - e, weight.sum() - w))) + 1
        out[:cut] = tree_over_bins(error[:cut], weight[:cut], depth - 1)
        out[cut:] = tree_over_bins(error[cut:], weight[cut:], depth - 1)
    return out


def tree_over_pair(error: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Step per cell of the best tree with one cut along each feature, and what it explains."""
    e, w = error.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corners = []
    for x in (e, w):
        low, left, top, every = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1], x[-1, -1]
        corners.append((low, left - low, top - low, every - left - top + low))
    gain = sum(_worth(a, b) for a, b in zip(*corners, strict=True))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [float(a[i, j] / (b[i, j] + SMOOTHING)) for a, b in zip(*corners, strict=True)]
    out = np.empty_like(error)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return out, float(gain[i, j])


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels; without rows every score is one half."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.empty(0) for v in values.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((len(edges), BINS)), [], np.zeros((0, BINS, BINS)))
    if not len(values):
        return model
    bins = model.bins(values)
    total = np.full(len(values), model.base)

    def unexplained(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for k, b in enumerate(bins):
            step = LEARNING_RATE * tree_over_bins(*unexplained(b, BINS))
            model.tables[k] += step
            total += step[b]
    square = (BINS, BINS)
    cells = {(i, j): bins[i] * BINS + bins[j] for i, j in combinations(range(len(bins)), 2)}
    gain = {pair: tree_over_pair(*(x.reshape(square) for x in unexplained(c, BINS**2)))[1] for pair, c in cells.items()}
    model.pairs = sorted(gain, key=lambda pair: (-gain[pair], pair))[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), *square))
    for _ in range(ROUNDS):
        for k, pair in enumerate(model.pairs):
            step = LEARNING_RATE * tree_over_pair(*(x.reshape(square) for x in unexplained(cells[pair], BINS**2)))[0]
            model.pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return model


def _feature_rows(text: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in text], dtype=np.float64).reshape(-1, len(FEATURES))


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000) -> DataFrame:
    """Chance that each document is of good quality, learned from ``labels``.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``quality`` (0 or
    1). The model is fitted on the driver to the features of about ``max_training_rows``
    labelled texts, chosen by a hash of their ids. Returns one row per input row: ``doc_id``
    and ``score`` from 0 to 1. Only ``text`` is an input of a score.

    Null and empty texts are scored like any other, with all features zero. Labels that are
    null are ignored; of several labels for one document the largest counts. Without usable
    labels every score is one half. An empty table gives an empty result.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chance = min(1.0, max_training_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(chance * (1 << 30)))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "features": list(_feature_rows(batch["text"]))})

    # The drawn labels are bounded by max_training_rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text")
    rows = sample.mapInPandas(describe, "quality double, features array<double>").toPandas()
    rows = rows.assign(key=rows["features"].map(tuple)).sort_values(["key", "quality"])
    model = fit(np.array(rows["features"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES)), rows["quality"].to_numpy(dtype=np.float64))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.scores(_feature_rows(batch["text"]))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double")
