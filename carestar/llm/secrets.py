"""Find credentials in texts, linking parts that only mean something together.

Strong patterns (assigned secrets, access keys, long hexadecimal strings) are reported
wherever they stand. Weak parts - account names, mixed-case strings that could be keys, and
service addresses - are reported only when a complementary part stands close by or in the same
block of settings: a name or an address needs a secret, and a possible key needs a name or an
address.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in reporting order; the first three are reported unconditionally.
STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "account", "key", "endpoint")
SPAN_TYPE = "array<struct<kind: string, start: long, end: long>>"
# Characters between the end of one part and the start of the next.
SCOPE_CHARS = 200
REPLACEMENT = "[removed]"

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.IGNORECASE | re.ASCII)
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}")
ENDPOINT = re.compile(r"""\b(?:(?:https?|ftp|s3|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[\w.:@-]{4,}""", re.ASCII)


# Paths are full of words and numbers. Inside an address, only an unbroken string can be a key.
ADDRESS_KEY = re.compile(r"(?=[a-z0-9_]*[A-Z])(?=[A-Z0-9_]*[a-z])(?=[A-Za-z_]*[0-9])[A-Za-z0-9_]{32,}")
# What follows the host in an address.
ADDRESS_REST = re.compile(r"""[^\s"'<>]*""")
SECTION_LINE = re.compile(r"[ \t]*\[[^\[\]]+\]\s*")
SETTING_LINE = re.compile(
    r"""[ \t]*(?:(?:-|export|set)[ \t]+)?["']?[\w.-]+["']?[ \t]*[:=].*\s*|[ \t]*(?:\#|;|//).*\s*|[ \t]*[\[\](){},;]+\s*"""
)


def setting_blocks(text: str, places: list[int]) -> dict[int, set[tuple[str, int]]]:
    """The blocks of settings around each place.

    A block is a section under a ``[name]`` line, a run of lines with settings that no empty
    line interrupts, or what stands directly between a pair of braces.
    """
    around = {place: set() for place in places}
    ordered = sorted(around)
    block, in_section, at, i = 0, False, 0, 0
    for line in text.splitlines(keepends=True):
        at += len(line)
        inside = True
        if SECTION_LINE.fullmatch(line):
            block, in_section = block + 1, True
        elif not line.strip():
            block += not in_section
        elif not SETTING_LINE.fullmatch(line):
            block, in_section, inside = block + 1, False, False
        while i < len(ordered) and ordered[i] < at:
            if inside:
                around[ordered[i]].add(("lines", block))
            i += 1
    opened, i = [], 0
    for brace in re.finditer("[{}]", text):
        while i < len(ordered) and ordered[i] < brace.start():
            if opened:
                opened[-1][1].append(ordered[i])
            i += 1
        if brace[0] == "{":
            opened.append((brace.start(), []))
        elif opened:
            start, held = opened.pop()
            for place in held:
                around[place].add(("braces", start))
    return around


def linked(text: str, parts: list[tuple[int, int]], partners: list[tuple[int, int]]) -> set[int]:
    """Starts of the ``parts`` that have a partner close by or in the same block of settings.

    A partner never overlaps the part: a string is no complement of itself.
    """
    if not parts or not partners:
        return set()
    starts, ends = sorted(a for a, _ in partners), sorted(b for _, b in partners)
    found, alone = set(), []
    for start, end in parts:
        after, before = bisect_left(starts, end), bisect_right(ends, start)
        if after < len(starts) and starts[after] - end <= SCOPE_CHARS or before and start - ends[before - 1] <= SCOPE_CHARS:
            found.add(start)
        else:
            alone.append((start, end))
    if alone:
        around = setting_blocks(text, [start for start, _ in alone] + starts)
        # Where the first partner of a block ends and where its last one starts.
        reach: dict[tuple[str, int], tuple[int, int]] = {}
        for start, end in partners:
            for block in around[start]:
                first_end, last_start = reach.get(block, (end, start))
                reach[block] = min(first_end, end), max(last_start, start)
        for start, end in alone:
            spans = [reach[block] for block in around[start] if block in reach]
            if any(first_end <= start or last_start >= end for first_end, last_start in spans):
                found.add(start)
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of every reported span, by start and then kind."""
    if not text:
        return []
    lowered = text.lower()
    found = {kind: [] for kind in KINDS}
    if any(word in lowered for word in ASSIGN_WORDS):
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found["access"] = [m.span() for m in ACCESS.finditer(text)]
    found["hex"] = [m.span() for m in HEX.finditer(text)]
    found["key"] = [m.span() for m in KEY.finditer(text)]
    if "=" in text or ":" in text:
        found["account"] = [m.span() for m in ACCOUNT.finditer(text)]
        found["endpoint"] = [m.span() for m in ENDPOINT.finditer(text)]
    addresses = [(a, ADDRESS_REST.match(text, b).end()) for a, b in found["endpoint"]]
    keys, address_keys = found["key"], []
    if keys and addresses:
        starts, ends = [a for a, _ in addresses], [0, *accumulate((b for _, b in addresses), max)]
        keys = [(a, b) for a, b in keys if a >= ends[bisect_right(starts, a)]]
        address_keys = [m.span() for low, high in addresses for m in ADDRESS_KEY.finditer(text, low, high)]
    found["key"] = sorted({*keys, *address_keys})
    names = found["access"] + found["account"]
    secrets = found["assign"] + found["hex"] + keys
    # An address is no partner of a key inside another address: texts often hold several links.
    for kind, parts, partners in (
        ("account", found["account"], secrets + address_keys),
        ("endpoint", addresses, secrets),
        ("key", keys, names + addresses),
        ("key", address_keys, names),
    ):
        kept = linked(text, parts, partners)
        dropped = {start for start, _ in parts} - kept
        found[kind] = [span for span in found[kind] if span[0] not in dropped]
    return sorted(((k, a, b) for k, spans in found.items() for a, b in spans), key=lambda s: (s[1], KINDS.index(s[0])))


def spans_of(text: pd.Series) -> pd.Series:
    """Reported spans of each text."""
    return text.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)])


def redacted(text: pd.Series) -> pd.Series:
    """Each text with every reported span replaced; overlapping spans are replaced as one."""

    def clean(t: str | None) -> str | None:
        pieces, at = [], 0
        for _, start, end in find_spans(t):
            if start >= at:
                pieces += [t[at:start], REPLACEMENT]
            at = max(at, end)
        return "".join([*pieces, t[at:]]) if pieces else t

    return text.map(clean, na_action="ignore")


def find_credentials(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive) of every document.

    One row per input row; a null or empty text has no spans. Other columns are ignored.
    Each text is scanned whole, inside the task that reads it.
    """
    return docs.select("doc_id", F.pandas_udf(spans_of, SPAN_TYPE)("text").alias("spans"))


def without_credentials(docs: DataFrame) -> DataFrame:
    """``docs`` with every found credential replaced in ``text``; null texts stay null."""
    return docs.withColumn("text", F.pandas_udf(redacted, "string")("text"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_digest(docs: DataFrame) -> DataFrame:
    """Counts of strong spans, a digest of them, and all spans as text, for every document."""
    found = find_credentials(docs)
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG_KINDS))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in STRONG_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(strong).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
