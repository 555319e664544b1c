"""The filter audit against running every filter in every order."""

import random
import re
from itertools import permutations

import pytest

from carestar.llm.filter_audit import audit_filters, audit_orders

from .helpers import ODD_TEXTS, documents


def failed(rows):
    """Letters of the filters that each row fails."""
    smallest = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text) is not None,
            doc_id is not None and smallest[text] < doc_id,
        )
        out.append({f for f, fails in zip("ABCDE", checks, strict=True) if fails})
    return out


def slow_audit(rows, quality, toxic):
    fails = failed(rows)
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        docs = [(f, d in quality, d in toxic) for (d, _, lang), f in zip(rows, fails, strict=True) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                every, alone = sum(letter in d[0] for d in docs), sum(d[0] == {letter} for d in docs)
                lost = sum(d[1] for d in gone), sum(d[2] for d in gone)
                out[part, order, step] = [len(left), len(gone), every - len(gone), alone, *lost]
        for letter in "ABCDE":
            mine = [key for key in out if key[0] == part and key[1][key[2] - 1] == letter]
            total = sum(out[key][1] for key in mine)
            for key in mine:
                out[key].append(total)
    return out


def generated(seed, count):
    """Made-up texts that fail the filters in many combinations."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = [str(rng.randrange(rng.choice([20, 5000]))) + rng.choice(["", "", "é"]) for _ in range(rng.choice([3, 199, 200, 300]))]
        if rng.random() < 0.3:
            words = [w + "AB" for w in words]
        if rng.random() < 0.3:
            words[-1] += rng.choice("#$%&*|")
        rows.append((10 + i, rng.choice([" ", "\n "]).join(words), rng.choice(["en", "de", None, ""])))
    copies = [(10 + count + i, rng.choice(rows)[1], rng.choice(["en", "de"])) for i in range(count // 3)]
    return rows + copies


def test_matches_every_order(spark):
    rows = generated(5, 120) + [(d, t, None) for d, t in ODD_TEXTS] + [(4, "12 34 !!", "en"), (None, "", "de")]
    quality, toxic = {d for d, _, _ in rows if d and d % 3}, {d for d, _, _ in rows if d and d % 5 == 0}
    labels = [(d, int(d in quality), int(d in toxic)) for d, _, _ in rows if d] + [(None, 1, 1), (11, None, None), (12, 0, 0)]
    found = audit_filters(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found.collect()}
    assert got == slow_audit(rows, quality, toxic)


def test_empty_table_and_number_of_filters(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents(spark, []), labels).count() == 0
    sets = spark.createDataFrame([("x", 1, 5, 0, 0), ("x", 3, 2, 1, 0)], "part string, mask int, n long, good long, toxic long")
    found = {(r.filter_order, r.step): (r.kept, r.removed) for r in audit_orders(sets, "AB").collect()}
    assert found == {("AB", 1): (0, 7), ("AB", 2): (0, 0), ("BA", 1): (5, 2), ("BA", 2): (0, 5)}
    with pytest.raises(ValueError):
        audit_orders(sets, "ABCDEFG")
