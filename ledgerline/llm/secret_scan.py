"""Secrets in texts: a keyword automaton, patterns anchored at its hits, and checksums.

One Aho-Corasick pass finds every keyword that a kind of secret starts with; the kind's pattern is tried only there.
Tokens that carry a checksum of their own are reported only when it holds, which rules out look-alikes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ["assign", "access", "hex"]
#: Keywords, in lower case, that the patterns of a kind start with.
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "checked": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
# Of a run of hexadecimal digits, the whole is one match, so its least length can stand in the pattern.
HEX = re.compile(r"[0-9a-f]{16,}")
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(body: str) -> bool:
    """Whether the last six of a token's 36 characters are the CRC-32 of the others, in base 62."""
    value = 0
    for x in body[30:]:
        value = value * 62 + BASE_62.index(x)
    return value == zlib.crc32(body[:30].encode())


def accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    return len(match[0]) >= 18 if kind == "access" else checksum_holds(match[1])


def keyword_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, by start and then by kind; offsets count code points.

    Of each kind, matches are leftmost and don't overlap, those that turn out too short included.
    """
    lower = text.encode().lower().decode()  # A-Z only, so offsets stay
    hits = sorted((end + 1 - length, kind) for end, (kind, length) in keywords.iter(lower))
    spans, done = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)], dict.fromkeys(PATTERNS, 0)
    for start, kind in hits:
        if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if accepted(kind, match):
                spans.append((start, match.end(), kind))
    order = [*BASE_KINDS, "checked"]
    return sorted(spans, key=lambda x: (x[0], order.index(x[2])))


def joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keywords = keyword_automaton()
    for batch in batches:
        counts, digests, listed = {k: [] for k in [*BASE_KINDS, "checked"]}, [], []
        for text in batch["text"].to_pylist():
            spans = find_spans(text or "", keywords)
            for kind, column in counts.items():
                column.append(sum(x[2] == kind for x in spans))
            digests.append(hashlib.sha256(joined([x for x in spans if x[2] in BASE_KINDS]).encode()).hexdigest())
            listed.append(joined(spans))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *[pa.array(x, pa.int64()) for x in counts.values()], pa.array(digests, pa.string()),
             pa.array(listed, pa.string())],
            ["doc_id", *[f"n_{k}" for k in counts], "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the secrets in its text: counts per kind and all spans.

    Kinds: assign, a value of 12 or more characters given to a password, secret, token or API key; access, an access
    key id; hex, 16 or more lower-case hexadecimal digits; checked, a token whose own checksum holds. spans lists
    kind:start:end by start, with offsets in code points and the end exclusive; base_sha256 is the SHA-256 of that
    list without the checked kind. Null and empty texts have no spans. Only doc_id and text are read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_checked long, base_sha256 string, "
              "spans string")
