"""Removal of repeated strings against a brute-force version."""

import random

import numpy as np
import pytest

from carestar.llm import repeats
from carestar.llm.repeats import remove_repeats

from .helpers import ODD_TEXTS, documents


def slow_removal(rows, length):
    """What is left of each text, taking every string of ``length`` bytes in order."""
    seen, left = {}, {}
    for doc_id, text in sorted({(d, (t or "").encode()) for d, t in rows if d is not None}):
        gone = np.zeros(len(text), dtype=bool)
        for at in range(len(text) - length + 1):
            if seen.setdefault(text[at : at + length], (doc_id, at)) != (doc_id, at):
                gone[at : at + length] = True
        left[doc_id] = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
    return sorted((str(d), left[d] if d is not None else (t or "").encode()) for d, t in rows)


def generated(seed, count):
    rng = random.Random(seed)
    syllables = ["".join(rng.choices("abcdeé ", k=rng.randint(1, 4))) for _ in range(12)]
    passages = ["".join(rng.choices(syllables, k=rng.randint(30, 120))) for _ in range(4)]
    rows = []
    for i in range(count):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            edit = rng.randrange(len(passage))
            parts.append(rng.choice([passage, passage[:edit] + "#" + passage[edit:], rng.choice(syllables) * 60, str(rng.random())]))
        rows.append((i * 2 + 10, "".join(parts)))
    return rows


@pytest.mark.parametrize(("crowd", "piece"), [(64, 1 << 18), (1, 150)])
def test_matches_brute_force(spark, monkeypatch, crowd, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "BYTES_PER_GROUP", 20_000)
    rows = generated(crowd, 60) + ODD_TEXTS
    got = sorted((str(r.doc_id), bytes(r.kept)) for r in remove_repeats(documents(spark, rows)).collect())
    assert got == slow_removal(rows, 100)


def test_empty_table_and_short_length(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), length=20)
