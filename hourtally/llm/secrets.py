"""Finds credentials in texts by their form and by how badly a tokenizer compresses them.

Assignments to secret-like names, access key ids and long hexadecimal strings are
found by pattern. Beyond those, a long string that a byte-pair vocabulary cuts
into unusually short tokens is random text and probably a key; known digests and
UUIDs are left out of that test, and identifiers are judged by their words alone.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from hourtally.llm.tables import row_type

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Digests (MD5 to SHA-512) and UUIDs, which are random but not secret.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
# Identifiers: words in one case or capitalised, joined by punctuation, with digits only at a part's end; and plain numbers.
_PART = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|)[0-9]*")
_PUNCTUATION = re.compile(r"[+/_=-]+")
_CAMEL = re.compile(r"[a-z]*(?:[A-Z][a-z]{2,})+[0-9]*")
# Numbers, punctuation and abbreviations take a token for a character or two in any identifier, so only longer words tell.
_WORD = re.compile(r"[A-Za-z]{4,}")


def read_vocabulary(path: str) -> bytes:
    """The rank file at ``path``; a vocabulary is a fixed file of about a megabyte."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the three patterns."""
    out = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        out += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return out + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _is_identifier(word: str) -> bool:
    return all(map(_PART.fullmatch, _PUNCTUATION.split(word))) or bool(_CAMEL.fullmatch(word))


def _tokens(text: str, encoder: tiktoken.Encoding, piece: int = 1000) -> int:
    """Tokens of a text; long ones are cut, as merging takes more than proportional time in an unbroken string."""
    return sum(len(encoder.encode_ordinary(text[at:at + piece])) for at in range(0, len(text), piece))


def random_spans(text: str, found: list[tuple[int, int, int]], encoder: tiktoken.Encoding, chars_per_token: float) -> list:
    """Long strings outside ``found`` that need a token for every few characters."""
    out = []
    known, reach = sorted((start, end) for start, _, end in found), 0
    at = 0
    for m in _LONG.finditer(text):
        word = m[0]
        while at < len(known) and known[at][0] < m.end():  # spans that begin before this string ends
            reach, at = max(reach, known[at][1]), at + 1
        if reach > m.start() or _KNOWN.fullmatch(word):
            continue
        parts = _WORD.findall(word) if _is_identifier(word) else [word]
        if sum(map(len, parts)) < chars_per_token * sum(_tokens(part, encoder) for part in parts):
            out.append((m.start(), 3, m.end()))
    return out


def find_secrets(text: Column, ranks: bytes, chars_per_token: float = 2.0) -> Column:
    """A struct of ``counts`` per kind, ``base`` and ``spans``.

    A span reads kind:start:end in code points, end exclusive. ``base`` has those
    of the three patterns and ``spans`` all, both by start, then kind, joined by
    commas. A null text is an empty one; no spans give empty strings.
    """
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    def run(texts: pa.Array) -> pa.Array:
        encoder = encoding(shared.value)
        counts, base, spans = [], [], []
        say = lambda found: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))
        for text in texts:
            text = text.as_py() or ""
            found = pattern_spans(text)
            everything = found + random_spans(text, found, encoder, chars_per_token)
            counts.append([sum(kind == k for _, kind, _ in everything) for k in range(len(KINDS))])
            base.append(say(found))
            spans.append(say(everything))
        return pa.StructArray.from_arrays([pa.array(counts, pa.list_(pa.int64())), pa.array(base, pa.string()),
                                           pa.array(spans, pa.string())], names=["counts", "base", "spans"])

    return F.arrow_udf(run, row_type(counts=ArrayType(LongType()), base=StringType(), spans=StringType()))(text)


def scan_secrets(docs: DataFrame, ranks: bytes, chars_per_token: float = 2.0) -> DataFrame:
    """(doc_id, found) for every row; see :func:`find_secrets`."""
    return docs.select("doc_id", find_secrets(F.col("text"), ranks, chars_per_token).alias("found"))
