"""Removal of passages that earlier documents have, against a brute-force version."""

import random
from hashlib import sha256

import pytest

from carestar.llm import passages
from carestar.llm.passages import remove_shared_passages

from .helpers import ODD_TEXTS, documents


def slow_removal(rows, length):
    """Number of words and kept words of each row, looking up every run of words."""
    split = [(d, (t or "").encode().split()) for d, t in rows]
    first = {}
    for doc_id, words in split:
        if doc_id is not None:
            for at in range(len(words) - length + 1):
                run = tuple(words[at : at + length])
                first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = set()
        if doc_id is not None:
            for at in range(len(words) - length + 1):
                if first[tuple(words[at : at + length])] < doc_id:
                    gone.update(range(at, at + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((str(doc_id), len(words), len(gone), kept))
    return sorted(out)


def generated(seed, count):
    """Made-up texts that share passages of all lengths, some with a changed word."""
    rng = random.Random(seed)
    words = ["a", "b", "ça", "dé", "e,", "F", " g"]
    shared = [[rng.choice(words) + str(rng.randrange(9)) for _ in range(rng.randint(10, 60))] for _ in range(6)]
    rows = []
    for i in range(count):
        parts = []
        for _ in range(rng.randint(0, 5)):
            passage = list(rng.choice(shared))
            start = rng.randrange(len(passage))
            passage = passage[start : start + rng.randint(5, 40)]
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            parts += passage + [str(rng.random()) for _ in range(rng.randint(0, 3))]
        rows.append((rng.randrange(3 * count) * 2 + 10, rng.choice([" ", "\n", " \t "]).join(parts)))
    return rows


@pytest.mark.parametrize(("length", "block", "group"), [(13, 4_000_000, 10_000_000), (13, 500, 4_000), (8, 2_000, 9_000)])
def test_matches_brute_force(spark, monkeypatch, length, block, group):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(passages, "BYTES_PER_GROUP", group)
    rows = generated(length + block, 150) + ODD_TEXTS + [(8, "word " * 30), (9, "x " * 12), (None, "word " * 40)]
    docs = documents(spark, rows)
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in remove_shared_passages(docs, length).collect())
    assert got == slow_removal(rows, length)
    digests = sorted((str(r.doc_id), r.kept_sha256) for r in remove_shared_passages(docs, length, digest=True).collect())
    assert digests == sorted((d, sha256(kept.encode()).hexdigest()) for d, _, _, kept in got)


def test_empty_table_and_short_length(spark):
    assert remove_shared_passages(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_shared_passages(documents(spark, []), length=7)
