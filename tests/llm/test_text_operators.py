"""Language, quality, licence, credential, leak and mixing operators on small made-up texts."""

import itertools
import random
import re
import timeit
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from carestar.llm.decontamination import find_leaks, without_leaks
from carestar.llm.language import forward_backward, identify_languages, in_known_languages, label_texts, train, words_of
from carestar.llm.licenses import find_licenses, license_summary
from carestar.llm.mixing import mix_sources, mixed_documents
from carestar.llm.quality import score_quality
from carestar.llm.secrets import credential_digest, find_credentials, find_spans, without_credentials

from .helpers import ODD_TEXTS, documents

ENGLISH = "the cat and this dog were walking with their friends through that old house when it was raining".split()
GERMAN = "der hund und die katze gingen mit ihren freunden durch das alte haus als es nicht mehr regnete".split()


def sentences(words, count, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(5, 30))) + "." for _ in range(count)]


def test_languages_of_unseen_and_switching_text(spark):
    known = [(i, t, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for i, t in enumerate(sentences(words, 40, 1))]
    fresh = [(100 + i, t, None) for i, t in enumerate(sentences(ENGLISH, 10, 2) + sentences(GERMAN, 10, 3))]
    docs = documents(spark, fresh + ODD_TEXTS)
    found = {r.doc_id: r for r in identify_languages(docs, documents(spark, known)).collect()}
    assert [found[100 + i].lang_pred for i in range(20)] == ["en"] * 10 + ["de"] * 10
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1, 2, 3, 4))
    nothing = identify_languages(docs, documents(spark, [])).collect()
    assert {r.lang_pred for r in nothing} == {"und"} and len(nothing) == len(fresh) + len(ODD_TEXTS)
    model = train([t for _, t, _ in known], [lang for _, _, lang in known])
    (shares,) = label_texts([" ".join(ENGLISH[:10] + GERMAN[:10])], model)
    assert abs(shares[0] - 0.5) < 0.15


def test_words_are_runs_of_letters_and_quickly_found():
    assert words_of("Über_DAS 12½ Haus²tür Ⅷ, это текст!") == ["über", "das", "haus", "tür", "это", "текст"]
    assert words_of("½ ² 7") == words_of("") == []
    text = " ".join(sentences(GERMAN, 2000, 4))
    split, found = (min(timeit.repeat(f, number=1, repeat=5)) for f in (lambda: re.findall(r"\w+", text), lambda: words_of(text)))
    assert found < 5 * split


def test_texts_stay_if_no_language_is_known(spark):
    docs = documents(spark, [(10, "Ein Satz"), (11, "это текст"), *ODD_TEXTS])
    kept = [r.doc_id for r in in_known_languages(docs, docs).collect()]
    assert sorted(kept, key=str) == sorted([10, 11, None, 5, 5, 6, 7], key=str)


def test_quality_of_unseen_text(spark):
    good = sentences(ENGLISH, 120, 4)
    bad = [" | ".join(t.upper().split()) + " $$$" for t in sentences(ENGLISH, 120, 5)]
    rows = [(10 + i, t) for i, t in enumerate(x for pair in zip(good, bad, strict=True) for x in pair)]
    labels = spark.createDataFrame([(d, 1 - d % 2) for d, _ in rows[:160]] + [(None, 1), (11, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(documents(spark, rows + ODD_TEXTS), labels).collect()}
    assert all((scores[d] >= 0.5) == (d % 2 == 0) for d, _ in rows[160:])
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in score_quality(documents(spark, rows), labels.limit(0)).collect()} == {0.5}


def test_license_templates(spark):
    rows = [
        (10, "Copyright (C) 2020 by Some Body. All rights reserved!"),
        (11, "under the MIT license; under the terms of the MIT License; under terms of the MIT license"),
        (12, "GNU General Public License, either version 3. CC-BY 4.0. general public, license"),
    ]
    found = {r.doc_id: r for r in find_licenses(documents(spark, rows + ODD_TEXTS)).collect()}
    places = {d: [(m.label, m.start, m.end) for m in found[d].matches] for d in found}
    assert places[10] == [("copyright", 0, 9), ("reserved", 6, 9)]
    assert places[11] == [("mit", 0, 4), ("mit", 4, 11)]
    assert {label for label, _, _ in places[12]} == {"gpl", "gpl-3.0", "cc-by", "cc-by-4.0"}
    assert sum(label == "gpl" for label, _, _ in places[12]) == 2
    assert found[1].n_words == 0 and found[7].n_words == 20_000


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'


def test_whole_notices_and_their_variants(spark):
    published = "as published by the Free Software Foundation; either version"
    cases = {
        f"{MIT}\n{AS_IS}": "mit",
        f"{MIT}\nThe Software shall be used for Good, not Evil.\n\n{AS_IS}": "json",
        f"{MIT.replace('free of charge', 'for a fee')}{AS_IS}": "",
        "This is not under the MIT License": "",
        "Released under the MIT License.": "mit",
        "Copyright (c) 1994, 1995 The Regents of the University of California. All rights reserved.": "copyright,reserved",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        f"under the terms of the GNU Lesser General Public License {published} 2.1 of the License": "gpl,lgpl-2.1",
        "To the extent possible under law, Some Body has waived all copyright and related or neighboring rights to This Work.": "cc0-1.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        f"the above copyright notice and this permission notice appear in all copies. {AS_IS}": "isc",
    }
    found = {r.doc_id: r.labels for r in license_summary(documents(spark, list(enumerate(cases)))).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_license_summary_matches_plain_version(spark):
    rng = random.Random(10)
    pieces = ["CC", "by", "BY", "general", "General Public", "public", "license", "License", "all rights", "rights", "reserved", "all", "é", "x1"]
    rows = [(10 + i, "".join(rng.choice(pieces) + rng.choice([" ", "-", ". ", "\n"]) for _ in range(rng.randint(0, 30)))) for i in range(200)]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

    def summary(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))

    found = license_summary(documents(spark, rows + ODD_TEXTS)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == sorted(
        (str(d), *summary(t)) for d, t in rows + ODD_TEXTS
    )
    assert all(set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} and 0 <= r.score <= 1 for r in found)
    assert license_summary(documents(spark, [])).count() == 0


def test_numerals_are_no_letters(spark):
    known = documents(spark, [(i, t, lang) for i, (t, lang) in enumerate([(" ".join(ENGLISH), "en"), (" ".join(GERMAN), "de")])])
    found = identify_languages(documents(spark, [(1, "½ ² ①"), (2, "Ⅷ"), (3, "12 ½ the cat")]), known).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "en"}


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(3)
    lengths, transitions = np.array([3, 1, 5]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(3, lengths.sum()))
    expected, start = np.zeros_like(scores), 0
    for length in lengths:
        for path in itertools.product(range(3), repeat=int(length)):
            weight = sum(scores[k, start + i] for i, k in enumerate(path)) + sum(transitions[a, b] for a, b in itertools.pairwise(path))
            for i, k in enumerate(path):
                expected[k, start + i] += np.exp(weight)
        start += length
    assert np.allclose(forward_backward(scores, lengths, transitions), expected / expected.sum(axis=0))


def test_credentials_are_linked_by_scope(spark):
    # Every credential here is made up for the test.
    key = "aB3" * 12
    far = " filler" * 60
    assert find_spans(f"see https://db.example.com and {key}") == [("endpoint", 4, 26), ("key", 31, 67)]
    assert find_spans(f"see https://db.example.com {far} {key}") == []
    assert find_spans("username = somebody, https://example.com") == []
    assert find_spans("user=bob password: hunter22") == [("account", 0, 8), ("assign", 9, 27)]
    assert find_spans("token=token:abcdefgh") == []
    rows = [(10, "é Password='Secret12' x"), (11, "AKIA" + "Z" * 16 + " " + "0f" * 12)]
    docs = documents(spark, rows + ODD_TEXTS)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_credentials(docs).collect()}
    assert found[10] == [("assign", 2, 20)] and found[11] == [("access", 0, 20), ("hex", 21, 45)] and found[1] == []
    clean = {r.doc_id: r.text for r in without_credentials(docs).collect()}
    assert clean[10] == "é [removed]' x" and clean[11] == "[removed] [removed]" and clean[1] is None


def test_credentials_are_linked_over_long_addresses_and_blocks():
    # Every credential here is made up for the test.
    key = "aB3" * 12

    def kinds(text):
        return [kind for kind, _, _ in find_spans(text)]

    assert kinds(f"see https://db.example.com/{'path/' * 60} {key}") == ["endpoint", "key"]
    lines = "".join(f"option_{i} = some value\n" for i in range(20))
    assert kinds(f"user = somebody\n{lines}value = {key}\n") == ["account", "key"]
    assert kinds(f"[db]\nuser = somebody\n\n{lines}\nvalue = {key}\n") == ["account", "key"]
    assert kinds(f"[db]\nuser = somebody\n{lines}[other]\nvalue = {key}\n") == []
    assert kinds(f"user = somebody\n{lines}\nvalue = {key}\n") == []
    words = "more words " * 30
    assert kinds(f"call {{ user: somebody, {words} {key} }}") == ["account", "key"]
    assert kinds(f"call {{ user: somebody }} {words} {{ {key} }}") == []


def test_ordinary_addresses_are_no_credentials():
    # Every credential here is made up for the test.
    link = "https://www.example.org/en/Articles-about-Gardening/2019/05/spring.html"
    key = "aB3" * 12
    assert find_spans(link) == []
    assert find_spans(f"{link} and {link.replace('05', '06')}") == []
    assert find_spans(f"account = {key}") == []
    assert find_spans(f"[a]\naccount = {key}\n") == []
    assert [k for k, _, _ in find_spans(f"user = somebody, {link}")] == []
    hook = f"https://hooks.example.com/{key}"
    assert find_spans(hook) == []
    assert [k for k, _, _ in find_spans(f"user = somebody, {hook}")] == ["account", "key"]
    assert [k for k, _, _ in find_spans(f"{link} {key}")] == ["endpoint", "key"]


def test_credential_digest_matches_plain_version(spark):
    # Every credential here is made up for the test.
    rng = random.Random(8)
    pieces = ["password", "Passwd", "secret", "TOKEN", "api_key", "apikey", '"', "'", " ", ": ", "=", ":=", "aB3/x.y", "abcde", "é", "\n"]
    pieces += ["AKIA" + "Q7" * 9, "AKIA" + "Z" * 15, "0f" * 12, "0f" * 11, "0F" * 12, "hunter2hunter2"]
    rows = [(10 + i, "".join(rng.choices(pieces, k=rng.randint(0, 25)))) for i in range(300)] + ODD_TEXTS
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

    def digest(text):
        text = text or ""
        spans = [("assign", m.start(), m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m.group(2)) > 5]
        spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) > 19]
        spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) > 23]
        spans.sort(key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))
        counts = [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        return (*counts, sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest())

    found = credential_digest(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found) == sorted((str(d), *digest(t)) for d, t in rows)
    assert sum(r.n_assign for r in found) > 50 and all(r.n_assign <= r.spans.count("assign") for r in found)
    assert credential_digest(documents(spark, [])).count() == 0


def test_leaks_with_other_numbers_and_names(spark):
    question = "A farmer named Peter has 12 cows and sells 5 of them to Anna for 300 dollars each; how much does Peter earn in total?"
    changed = question.replace("Peter", "Oscar").replace("Anna", "Maria").replace("12", "40").replace("300", "95")
    mixed_up = question.replace("named Peter", "named Oscar").replace("12", "40").replace("does Peter", "does Lena").replace("300", "5")
    rows = [(10, f"Intro text. {question} More."), (11, f"before {changed}"), (12, " ".join(question.split()[:12])), (13, mixed_up)]
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None), (None, question)], "item_id long, text string")
    docs = documents(spark, rows + ODD_TEXTS)
    found = {(r.doc_id, r.item_id): r.changed_values for r in find_leaks(docs, items).collect()}
    assert found.keys() >= {(10, 1), (11, 1)} and not found.keys() & {(12, 1)}
    assert found[10, 1] == 0 and found[11, 1] >= 4
    kept = {r.doc_id for r in without_leaks(docs, items).collect()}
    assert kept >= {None, 1, 2, 12} and not kept & {10, 11}
    assert find_leaks(documents(spark, []), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_of_short_items_and_of_items_full_of_values(spark):
    items = [
        (1, "Add 12 34 56 78 90 and 11 12 13 14."),
        (2, "Name the largest planet."),
        (3, "What is the value of 12 34 56 78 90 11 13 15 17?"),
        (4, "Anna Berta Clara Dora 7 kg"),
        (5, "Paris?"),
    ]
    texts = [
        *((10 + i, text) for i, text in items),
        (20, "What is the value of a good rest?"),
        (21, "Add 12 34 56 78 91 and 11 12 13 15."),
        (22, "Some lines before.\nname the  largest planet\r\nand after"),
        (23, "Please name the largest planet of all, said Paris to Anna Berta Clara."),
        (24, f"Long text around it: {items[2][1]} {'More words. ' * 50}"),
        (25, "What is  ,the value\t of  12 34 56 78 90 - 11 13 15 17"),
    ]
    found = find_leaks(documents(spark, texts + ODD_TEXTS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(11, 1), (12, 2), (13, 3), (14, 4), (15, 5), (22, 2), (24, 3), (25, 3)]


def test_every_verbatim_item_is_found_and_nothing_else(spark):
    rng = random.Random(9)
    words = [*ENGLISH, "Anna", "Peter", "12", "300", "7", "kg", "Berlin", "it's", "x-ray"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 20)))) for i in range(60)]
    fill = lambda: " ".join(str(rng.random()) + "z" for _ in range(rng.randint(0, 9)))
    docs = [(100 + i, "\n".join([fill(), *(t for _, t in rng.sample(items, rng.randint(0, 3))), fill()])) for i in range(150)]

    def plain(text):
        return re.sub(r"[-'.\s]+", " ", text).strip().lower()

    slow = set()
    for doc_id, text in docs:
        lines, whole = {plain(line) for line in text.split("\n")}, f" {plain(text)} "
        slow |= {(doc_id, i) for i, t in items if (plain(t) in lines if len(plain(t).split()) < 5 else f" {plain(t)} " in whole)}
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found.keys() >= slow
    assert all(s < 1 for pair, s in found.items() if pair not in slow) and len(found) <= len(slow) + 5


def test_mixture_meets_budget_and_repeats(spark):
    rng = random.Random(6)
    rows = [(100 + i, "w " * rng.randint(1, 40), None, rng.choice(["big"] * 18 + ["small", None])) for i in range(2000)]
    docs = documents(spark, rows + ODD_TEXTS[:6])
    drawn = mix_sources(docs, max_repeats=3.0).collect()
    total = sum(len(r[1].split()) for r in rows)
    words, weights = Counter(), {}
    for r in drawn:
        words[r.source] += r.n_words
        weights[r.source] = r.weight
    assert sum(weights.values()) == pytest.approx(1)
    assert sum(words.values()) == pytest.approx(total, rel=0.02)
    assert all(words[s] == pytest.approx(weights[s] * total, rel=0.05, abs=60) for s in words)
    repeats = Counter((r.doc_id, r["pass"]) for r in drawn if r.doc_id is not None and r.doc_id >= 100)
    assert max(repeats.values()) == 1 and max(r["pass"] for r in drawn) == 2
    half = Counter()
    for r in drawn:
        half[r.source] += r.n_words * (r.position < 0.5)
    assert all(half[s] == pytest.approx(words[s] / 2, rel=0.1, abs=60) for s in words)
    assert len(mixed_documents(docs, max_repeats=3.0).collect()) == len(drawn)
    assert mix_sources(documents(spark, [])).count() == 0
