"""Find licence wording in texts with templates that have optional and replaceable parts.

A template is plain wording with three kinds of markup: ``[words]`` may be missing, ``a/b``
is either word, and ``<n>`` stands for up to n words of any kind. Each template is compiled to an automaton
over words that accepts a place only if all of the remaining, mandatory wording stands
there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short phrases that are counted on their own.
BASE_TEMPLATES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
MIT_GRANT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
    "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to "
    "the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be included in "
    "all copies or substantial portions of the software"
)
BSD_GRANT = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
    "are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
    "the documentation and or other materials provided with the distribution"
)
PUBLISHED = "[as published by the free software foundation] [either]"
# Wording that grants or names a licence: whole notices where the licence is short, its usual notice where it is long.
TEMPLATES = (
    ("agpl-3.0", f"gnu affero general public license {PUBLISHED} version/v 3"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd-2-clause", f"{BSD_GRANT} this software is provided by"),
    (
        "bsd-3-clause",
        f"{BSD_GRANT} [3] neither the name of <16> nor the names of its/their contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission this software is provided by",
    ),
    ("cc-by-4.0", "cc by 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0"),
    ("cc0-1.0", "cc0 1 0"),
    ("cc0-1.0", "to the extent possible under law <16> waived all copyright and related or neighboring rights to"),
    ("copyright", "copyright [c] <16> all rights reserved"),
    ("gpl-2.0", f"gnu general public license {PUBLISHED} version/v 2"),
    ("gpl-3.0", f"gnu general public license {PUBLISHED} version/v 3"),
    (
        "isc",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies the software is provided as is",
    ),
    ("json", f"{MIT_GRANT} the software shall be used for good not evil"),
    ("lgpl-2.1", f"gnu lesser/library general public license {PUBLISHED} version/v 2 1"),
    ("lgpl-3.0", f"gnu lesser general public license {PUBLISHED} version/v 3"),
    ("mit", "under [the terms of] the mit license"),
    ("mit", f"{MIT_GRANT} the software is provided as is without warranty of any kind"),
    ("mpl-2.0", "subject to the terms of the mozilla public license version/v 2 0"),
    ("mpl-2.0", "under [the terms of] the mozilla public license version/v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
# Lower-cases A-Z and turns every other ASCII byte but digits and small letters into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and b not in range(123, 128) else 32 for b in range(256))
MATCHES = "array<struct<label: string, base: boolean, start: long, end: long>>"


@dataclass
class Automaton:
    """States with word edges, any-word edges and free edges; the last state accepts."""

    label: str
    base: bool
    words: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    any_word: dict[int, int] = field(default_factory=dict)
    free: dict[int, list[int]] = field(default_factory=dict)

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that follow from them without reading a word."""
        todo, seen = list(states), set(states)
        while todo:
            for state in self.free.get(todo.pop(), ()):
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def first_words(self) -> set[bytes]:
        return {word for state in self.reach({0}) for word in self.words[state]}

    def end_of_match(self, text: list[bytes], start: int) -> int | None:
        """End of the longest accepted run of words from ``start``, or None."""
        states, end = self.reach({0}), None
        for at in range(start, len(text) + 1):
            if len(self.words) - 1 in states:
                end = at
            if at == len(text) or not states:
                break
            after = {self.words[s][text[at]] for s in states if text[at] in self.words[s]}
            states = self.reach(after | {self.any_word[s] for s in states if s in self.any_word})
        return end


def compile_template(label: str, template: str, base: bool = False) -> Automaton:
    """Automaton of one template; it must begin with a mandatory word."""
    machine, opened = Automaton(label, base), []

    def grow() -> int:
        machine.words.append({})
        return len(machine.words) - 1

    for part in re.findall(r"<\d+>|\[|\]|[^\s\[\]<>]+", template):
        here = len(machine.words) - 1
        if part == "[":
            opened.append(here)
        elif part == "]":
            machine.free.setdefault(opened.pop(), []).append(here)
        elif part[0] == "<":
            places = [here, *(grow() for _ in range(int(part[1:-1])))]
            for a, b in zip(places, places[1:], strict=False):
                machine.any_word[a] = b
                machine.free.setdefault(a, []).append(places[-1])
        else:
            after = grow()
            machine.words[here].update(dict.fromkeys(part.encode().split(b"/"), after))
    return machine


def find_licenses(docs: DataFrame, templates=TEMPLATES, base_templates=BASE_TEMPLATES) -> DataFrame:
    """Places of licence wording in every document.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``n_words``
    and ``matches``, an array of label, whether the template is a base phrase, and first
    word and end (exclusive) in words from 0. Every place of a template counts, also
    overlapping ones. Null and empty texts have no words. An empty table gives an empty
    result.
    """
    machines = [compile_template(*t, base=True) for t in base_templates] + [compile_template(*t) for t in templates]
    starts: dict[bytes, list[Automaton]] = {}
    for machine in machines:
        for word in machine.first_words():
            starts.setdefault(word, []).append(machine)

    def matches(words: list[bytes]) -> list[dict]:
        found = []
        if not starts.keys().isdisjoint(words):
            for at, word in enumerate(words):
                for machine in starts.get(word, ()):
                    # "Not under the ..." names a licence that does not apply.
                    denied = not machine.base and at > 0 and words[at - 1] == b"not"
                    end = None if denied else machine.end_of_match(words, at)
                    if end is not None:
                        found.append({"label": machine.label, "base": machine.base, "start": at, "end": end})
        return found

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode().translate(WORD_BYTES).split()
                rows.append((len(words), matches(words)))
            found = pd.DataFrame(rows, columns=["n_words", "matches"])
            yield found.assign(doc_id=batch["doc_id"].astype("Int64"))[["doc_id", "n_words", "matches"]]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, f"doc_id long, n_words long, matches {MATCHES}")


def distinct_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")


def license_summary(docs: DataFrame) -> DataFrame:
    """Counts, places and labels of licence wording per document; ``score`` is the share of words from the first to the last of the longest match."""
    found = find_licenses(docs)
    base = F.filter("matches", lambda m: m["base"])
    longest = F.array_max(F.transform("matches", lambda m: m["end"] - m["start"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        distinct_labels(base).alias("base_labels"),
        distinct_labels(F.col("matches")).alias("labels"),
        F.coalesce(longest / F.col("n_words"), F.lit(0.0)).alias("score"),
    )
