"""Judge URLs by wildcard rules, all simulated at once with bit masks.

Every rule is a pattern in which ``*`` stands for any run of bytes. The letters of all
patterns are laid side by side in the bits of a few 64-bit words. Reading one byte of a URL
moves every pattern one step on with a shift and a mask (Shift-And), and the URLs of a
batch advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands between host and path; no UTF-8 text contains it.
BREAK = b"\xff"
ALLOW, BLOCK = "allow", "block"
# Site rules: verdict, host with its subdomains, and start of the path.
SITE_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# Blocked wherever no site rule fits; matched against ``.host``, BREAK and path.
BLOCKED_PATTERNS = (
    b"*.ads.*", b"*.adserver.*", b"*.doubleclick.*", b"*casino*", b"*cheap-pills*", b"*.porn*", b"*.spam-*", b"*.xxx\xff*",
    b"*\xff*/login*", b"*\xff*/wp-admin*", b"*\xff*.apk", b"*\xff*.exe", b"*\xff*.zip",
)


@dataclass(frozen=True)
class PatternSet:
    """Masks of all patterns: per byte, for loops at wildcards, for starts and for ends."""

    by_byte: np.ndarray  # byte x word
    loops: np.ndarray
    starts: np.ndarray
    ends: list[tuple[int, int]]  # word and bit of each pattern's last state


def compile_patterns(patterns: list[bytes]) -> PatternSet:
    """Pack patterns into masks; each takes one bit per letter and one for its start."""
    bits = sum(len(p.replace(b"*", b"")) + 1 for p in patterns)
    by_byte = np.zeros((256, bits // 64 + 1), dtype=np.uint64)
    loops, starts = np.zeros((2, by_byte.shape[1]), dtype=np.uint64)
    ends, at = [], -1
    for pattern in patterns:
        at += 1
        starts[at // 64] |= np.uint64(1 << at % 64)
        for letter in pattern:
            if letter == ord("*"):
                loops[at // 64] |= np.uint64(1 << at % 64)
            else:
                at += 1
                by_byte[letter, at // 64] |= np.uint64(1 << at % 64)
        ends.append((at // 64, at % 64))
    return PatternSet(by_byte, loops, starts, ends)


def match_patterns(texts: list[bytes], patterns: PatternSet) -> np.ndarray:
    """Which pattern (column) matches which whole text (row)."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    order = np.argsort(-lengths, kind="stable")
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    begin = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left").tolist()
    state = np.tile(patterns.starts, (len(texts), 1))
    for step, many in enumerate(running):
        now = state[:many]
        moved = now << np.uint64(1)
        moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
        state[:many] = (moved & patterns.by_byte[data[begin[:many] + step]]) | (now & patterns.loops)
    out = np.empty((len(texts), len(patterns.ends)), dtype=bool)
    for k, (word, bit) in enumerate(patterns.ends):
        out[order, k] = state[:, word] >> np.uint64(bit) & np.uint64(1)
    return out


def judge_urls(pages: DataFrame, site_rules=SITE_RULES, blocked_patterns=BLOCKED_PATTERNS) -> DataFrame:
    """Verdict on every page's URL.

    Reads ``page_id`` and ``url``. Returns one row per input row: ``page_id``, ``host``
    (A-Z in lower case), ``path`` (without query and fragment), ``rule`` (host and path of
    the longest site rule that fits, or null) and ``verdict``. A site rule fits its host
    and all subdomains if the path starts with the rule's. Without one, a URL is blocked if
    a blocked pattern matches, else allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. An empty
    table gives an empty result.
    """
    sites = sorted(site_rules, key=lambda r: (-len(r[1] + r[2]), r))
    globs = [b"*." + host.encode() + BREAK + path.encode() + b"*" for _, host, path in sites]
    patterns = compile_patterns([*globs, *blocked_patterns])
    names = np.array([*(host + path for _, host, path in sites), None], dtype=object)
    verdicts = np.array([v for v, _, _ in sites] + [None], dtype=object)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [b"." + h.encode() + BREAK + p.encode() for h, p in zip(batch["host"], batch["path"], strict=True)]
            fits = match_patterns(texts, patterns)
            site = np.where(fits[:, : len(sites)].any(axis=1), fits[:, : len(sites)].argmax(axis=1), len(sites))
            other = np.where(fits[:, len(sites) :].any(axis=1), BLOCK, ALLOW)
            verdict = np.where(site < len(sites), verdicts[site], other)
            yield batch.assign(page_id=batch["page_id"].astype("Int64"), rule=names[site], verdict=verdict)

    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    path = F.regexp_extract(F.expr("substring(rest, length(host) + 1)"), r"^[^?#]*", 0)
    parts = pages.select(F.col("page_id").cast("long"), rest.alias("rest")).withColumn("host", F.regexp_extract("rest", r"^[^/?#]*", 0))
    parts = parts.select("page_id", F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), path.alias("path"))
    return parts.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")
