"""Language identification with a linear-chain conditional random field over words.

Each word gets a score per language from its affixes, its letter n-grams and a lexicon of
frequent words, and learned transition scores link neighbouring words of a line, so that
text that switches between languages is labelled word by word. Forward-backward gives
each word's probability per language; a document's language is the one with the largest
expected number of words.

Training texts carry one language each. Sequences for training are therefore spliced from
pieces of texts in different languages, which teaches the transitions how seldom a
switch is.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters, and the few characters that patterns count as parts of words too, such as fractions and Roman numerals.
LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
FEATURE_SLOTS = 1 << 16
LEXICON_WORDS = 2000
# Texts whose words are scored together, in characters: bounds a task's memory.
BLOCK_CHARS = 4_000_000
# What the model learns from a long text.
STRETCHES, STRETCH_CHARS = 20, 1000


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, hashed feature weights, lexicon and transition scores."""

    languages: tuple[str, ...]
    weights: np.ndarray  # language x feature slot
    lexicon: dict[str, int]  # frequent word -> feature slot
    transitions: np.ndarray  # language before x language after


def words_of(text: str) -> list[str]:
    """The runs of letters in ``text``, in lower case."""
    words = LETTERS.findall(text.lower())
    if "".join(words).isalpha():
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words, end to end, and each word's first place among them.

    A word has its letter bigrams and trigrams (with its bounds as letters, so the first
    and last ones are affixes), its longer prefix and suffix, and its lexicon entry.
    """
    text = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths + 2) - lengths - 2
    size = lengths + 1  # bigrams of a word with its two bounds
    pair = text[:-1] * np.uint64(0x9E3779B97F4A7C15) + text[1:]
    triple = np.append(pair[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + text[2:], np.uint64(0))
    four = np.append(triple[:-2] * np.uint64(0x165667B19E3779F9) + text[3:], np.zeros(2, np.uint64)) + np.uint64(1)
    per_word = 2 * size + 2  # bigrams, trigrams (one fewer), prefix, suffix, lexicon
    first = np.cumsum(per_word) - per_word
    out = np.empty(int(per_word.sum()), dtype=np.uint64)
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    at = np.repeat(starts, size) + step
    out[np.repeat(first, size) + step] = pair[at]
    inner = step < np.repeat(size - 1, size)
    out[(np.repeat(first + size, size) + step)[inner]] = triple[at[inner]]
    out[first + 2 * size - 1] = four[starts]
    out[first + 2 * size] = four[np.maximum(starts + lengths - 2, 0)] + np.uint64(7)
    slots = ((out * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64)
    slots[first + 2 * size + 1] = [lexicon.get(w, FEATURE_SLOTS) for w in words]
    return slots, first


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Score of every language (rows) for every word (columns); equal words are scored once."""
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    slots, first = word_features(list(distinct), model.lexicon)
    return np.stack([np.add.reduceat(of_language[slots], first)[codes] for of_language in model.weights])


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, moves: np.ndarray | None = None
) -> np.ndarray:
    """Probability of each label (rows) for each word (columns).

    ``scores`` holds the words of all chains end to end. All chains advance together,
    longest first, so that at each step the chains still running are a prefix. Expected
    numbers of transitions are added to ``moves`` if it is given.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left").tolist()
    emit = np.exp(scores - scores.max(axis=0))
    move = np.exp(transitions - transitions.max()).astype(emit.dtype)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    state = None
    for step, many in enumerate(running):
        at = starts[:many] + step
        state = emit[:, at] if state is None else (move.T @ state[:, :many]) * emit[:, at]
        state /= state.sum(axis=0)
        ahead[:, at] = state
    state = np.ones((len(emit), 0), dtype=emit.dtype)
    for step in range(len(running) - 1, 0, -1):
        at = starts[: running[step]] + step
        later = emit[:, at]
        later[:, : state.shape[1]] *= state
        state = move @ later
        if moves is not None:
            before = ahead[:, at - 1]
            moves += (before / (before * state).sum(axis=0)) @ later.T * move
        state /= state.sum(axis=0)
        behind[:, at - 1] = state
    ahead *= behind
    return ahead / ahead.sum(axis=0)


def train(
    texts: list[str], labels: list[str], words_per_text: int = 200, piece_words: int = 12, rounds: int = 30, seed: int = 7
) -> LanguageModel:
    """Fit the field to labelled texts by gradient ascent with per-weight step sizes.

    ``words_per_text`` bounds what one text adds to the model: pieces at even distances. With no usable text the
    model knows no language.
    """
    rng = np.random.default_rng(seed)
    pieces: list[tuple[int, list[str]]] = []
    languages = tuple(sorted(set(labels)))
    for text, label in zip(texts, labels, strict=True):
        words = words_of(text)
        starts = np.arange(0, len(words), piece_words)
        wanted = -(-words_per_text // piece_words)
        if len(starts) > wanted:
            starts = starts[np.linspace(0, len(starts) - 1, wanted).astype(int)]
        pieces += [(languages.index(label), words[i : i + piece_words]) for i in starts.tolist()]
    if not pieces:
        return LanguageModel((), np.zeros((0, FEATURE_SLOTS + 1)), {}, np.zeros((0, 0)))
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    # Each language weighs the same, however many texts it has.
    share = np.bincount([k for k, _ in pieces], minlength=len(languages))
    words = [w for _, piece in pieces for w in piece]
    truth = np.repeat([k for k, _ in pieces], [len(piece) for _, piece in pieces])
    weight = (share.max() / share)[truth]
    common = pd.Series(words).value_counts().head(LEXICON_WORDS).index
    lexicon = {w: FEATURE_SLOTS + 1 + i for i, w in enumerate(common)}
    # Four pieces in a row form one chain.
    lengths = np.add.reduceat([len(piece) for _, piece in pieces], np.arange(0, len(pieces), 4))
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    slots, first = word_features(list(distinct), lexicon)
    word_of_slot = np.repeat(np.arange(len(distinct)), np.diff(np.append(first, len(slots))))
    weights = np.zeros((len(languages), FEATURE_SLOTS + 1 + len(common)))
    transitions = np.zeros((len(languages),) * 2)
    seen_w, seen_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    target = np.eye(len(languages))[:, truth]
    inside = np.ones(len(words), dtype=bool)
    inside[np.cumsum(lengths) - lengths] = False
    inside = np.flatnonzero(inside)
    counted = np.zeros_like(transitions)
    np.add.at(counted, (truth[inside - 1], truth[inside]), 1)
    for _ in range(rounds):
        scores = np.stack([np.add.reduceat(w[slots], first)[codes] for w in weights])
        expected = np.zeros_like(transitions)
        error = (target - forward_backward(scores, lengths, transitions, expected)) * weight
        by_word = [np.bincount(codes, e, len(distinct)) for e in error]
        step = np.stack([np.bincount(slots, e[word_of_slot], weights.shape[1]) for e in by_word]) / len(words) - 1e-6 * weights
        seen_w += step**2
        weights += 0.3 * step / np.sqrt(seen_w)
        step = (counted - expected) / len(words) - 1e-4 * transitions
        seen_t += step**2
        transitions += 0.3 * step / np.sqrt(seen_t)
        weights[:, FEATURE_SLOTS] = 0  # words outside the lexicon
    return LanguageModel(languages, weights.astype(np.float32), lexicon, transitions)


def label_texts(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Expected share of words per language for every text; zeros for a text without words.

    Every line is one chain. Whole texts are labelled, in blocks of bounded size.
    """
    shares = np.zeros((len(texts), len(model.languages)))
    lines: list[list[str]] = []
    owners: list[int] = []
    held = 0

    def finish() -> None:
        nonlocal held
        if lines and model.languages:
            lengths = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
            posterior = forward_backward(word_scores([w for x in lines for w in x], model), lengths, model.transitions)
            owner = np.repeat(owners, lengths)
            for k, of_language in enumerate(posterior):
                shares[:, k] += np.bincount(owner, of_language, len(texts))
        lines.clear()
        owners.clear()
        held = 0

    for i, text in enumerate(texts):
        for line in (text or "").splitlines():
            words = words_of(line)
            if words:
                lines.append(words)
                owners.append(i)
                held += len(line)
            if held >= BLOCK_CHARS:
                finish()
    finish()
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)


def training_sample(labelled: DataFrame, per_language: int) -> pd.DataFrame:
    """About ``per_language`` texts of each language, chosen by a hash of the document id.

    The share to draw follows from each language's number of texts, so that only the drawn
    texts leave their tasks. Of a text longer than ``STRETCHES * STRETCH_CHARS``, as many
    stretches at even distances are enough to learn from.
    """
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    counts = usable.groupBy("lang").count().collect()
    if not counts:
        return pd.DataFrame({"lang": [], "text": []})
    chance = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    apart = (F.length("text") - STRETCH_CHARS) / (STRETCHES - 1)
    stretches = F.transform(
        F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.substr("text", (i * apart).cast("int") + 1, F.lit(STRETCH_CHARS))
    )
    part = F.when(F.length("text") > STRETCHES * STRETCH_CHARS, F.array_join(stretches, "\n")).otherwise(F.col("text"))
    drawn = usable.where(draw < chance[F.col("lang")]).select("lang", part.alias("text"))
    return drawn.toPandas().sort_values(["lang", "text"])


def learned_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """A model of the languages in ``labelled``, which needs ``doc_id``, ``text`` and ``lang``.

    It is fitted on the driver to a bounded sample, about ``per_language`` texts of each
    language, and takes a fixed few megabytes.
    """
    sample = training_sample(labelled, per_language)
    return train(sample["text"].tolist(), sample["lang"].tolist())


def language_labeller(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A function that turns a text column into ``lang_pred`` and ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def label(text: pd.Series) -> pd.DataFrame:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        shares = np.column_stack((label_texts(text.tolist(), known), np.zeros(len(text))))
        best = np.where(shares.any(axis=1), shares.argmax(axis=1), len(names) - 1)
        return pd.DataFrame({"lang_pred": names[best], "score": shares[np.arange(len(text)), best]})

    return label


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 400) -> DataFrame:
    """Language of every document, learned from the texts of ``labelled``.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the expected
    share of the text's words in that language. Only ``text`` is an input of a prediction.

    A null text, a text without letters, or any text when nothing could be learned, gets
    ``und`` with score 0. Ties go to the first language in name order. An empty table gives
    an empty result.
    """
    label = language_labeller(docs.sparkSession, learned_languages(labelled, per_language))
    return docs.select("doc_id", label("text").alias("found")).select("doc_id", "found.*")


def in_known_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 400) -> DataFrame:
    """``docs`` without the documents whose language cannot be determined.

    If ``labelled`` teaches no language, only null texts and texts without letters are left out.
    """
    model = learned_languages(labelled, per_language)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    label = language_labeller(docs.sparkSession, model)
    return docs.where(label("text")["lang_pred"] != UNDETERMINED)
