"""SimHash near-duplicate groups against a brute-force version."""

import random
import re

import numpy as np
import pytest
import xxhash

from carestar.llm import simhash
from carestar.llm.simhash import build_trees, fingerprint, near_duplicate_groups, one_per_group, search_trees

SCHEMA = "doc_id long, text string, bits string, root long"


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows, radius=4):
    prints = [slow_fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for g, r in zip(group, rows, strict=True):
        if r[0] is not None:
            ids[g] = min(ids.get(g, r[0]), r[0])
    return sorted((str(r[0]), f"{p:016x}", str(ids.get(g))) for r, p, g in zip(rows, prints, group, strict=True))


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 900]))
        for copy in range(rng.choice([1, 1, 2, 5])):
            rows.append((len(rows) * 3 + 7, " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = f"edit{i}{copy}"
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (5, "one"), (None, "one"), (None, "alone here")]
    rows += [(10_000, "long " * 30_000 + "end")]
    got = near_duplicate_groups(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == slow_groups(rows)


def test_empty_table(spark):
    result = near_duplicate_groups(spark.createDataFrame([], SCHEMA))
    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    assert result.count() == 0


def test_one_row_stays_of_each_group(spark):
    rows = [(None, "alone without an id"), (None, "two of these"), (None, "Two of these"), (1, "one text"), (1, "quite another text"), (1, "one text")]
    rows += [(None, "with and without id"), (7, "with and without id"), (8, "with and without id"), (None, None), (None, "")]
    kept = one_per_group(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    found = sorted((str(r.doc_id), (r.text or "").lower()) for r in kept)
    assert found == sorted([("None", "alone without an id"), ("None", "two of these"), ("1", "one text"), ("1", "quite another text"), ("7", "with and without id"), ("None", "")])


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_tree_search_finds_every_pair(radius):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    bits = np.unique(np.concatenate([centres ^ np.uint64(1 << int(b)) for b in rng.integers(0, 40, 30)]))
    rng.shuffle(bits)
    shard = rng.integers(0, 3, len(bits))
    found = {(int(a), int(b)) for x, y in search_trees(bits, *build_trees(shard, bits), radius) for a, b in zip(x, y, strict=True)}
    close = np.bitwise_count(bits[:, None] ^ bits[None]) <= radius
    expected = {(int(a), int(b)) for a, b in np.argwhere(close & (shard[:, None] == shard[None])) if a > b}
    assert found == expected


def close_fingerprints(count):
    """Different fingerprints that all lie close to one."""
    rng = np.random.default_rng(3)
    bits = np.full(count, 0x123456789ABCDEF, dtype=np.uint64)
    for _ in range(4):
        bits ^= np.uint64(1) << rng.integers(0, 30, count).astype(np.uint64)
    return np.unique(bits)


def test_tree_search_holds_bounded_blocks(monkeypatch):
    monkeypatch.setattr(simhash, "SEARCH_BLOCK", 50)
    bits = close_fingerprints(300)
    found = [len(a) for a, _ in search_trees(bits, *build_trees(np.zeros(len(bits), dtype=int), bits), 4)]
    close = np.bitwise_count(bits[:, None] ^ bits[None]) <= 4
    assert max(found) <= 50 and sum(found) == (close.sum() - len(bits)) // 2


def test_full_shards_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_QUERIES", 60)
    bits = close_fingerprints(400)
    prints = spark.createDataFrame([(int(b),) for b in bits], "bits long")
    group = np.arange(len(bits))
    links = simhash.fingerprint_links(prints, 2).collect()
    place = {int(b): i for i, b in enumerate(bits)}
    for link in links:
        group = simhash.join_groups(group, np.array([place[link.node]]), np.array([place[link.other]]))
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None]) <= 2)
    assert np.array_equal(group, simhash.join_groups(np.arange(len(bits)), a, b))


def test_short_text_is_hashed_whole():
    assert fingerprint("Two Words", 4) == xxhash.xxh64_intdigest(b"two words", 42)
