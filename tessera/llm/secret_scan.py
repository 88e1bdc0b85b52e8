"""Secrets: strict patterns, and assignments found by lexing source and configuration text.

Keys and tokens in a known format always count. Beyond them, texts are read as pairs of a name and a
literal (``name = "..."``, ``"name": "..."``, ``NAME=...``, ``name => ...``). A name assigned from
another name gets its literal, so a constant counts under every name it reaches. A literal is a
secret when the most telling of its names and its own shape score high enough.

Each text is judged alone and whole, in one pass without a shuffle."""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers
from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex")
_KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# How strongly a part of a name suggests that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "bearer": 0.8, "auth": 0.6, "private": 0.5,
    "access": 0.4, "signing": 0.4, "encryption": 0.4, "api": 0.4, "key": 0.4, "salt": 0.4,
    "public": -0.6, "count": -0.6, "length": -0.6, "url": -0.5, "name": -0.4, "file": -0.4,
    "path": -0.4, "type": -0.4,
}
_SENSITIVE = re.compile("pass|pwd|secret|token|credential|key|bearer|auth", re.IGNORECASE)
_NAME = re.compile(r"""(?<![\w$.-])["']?(?P<name>[A-Za-z_][\w.-]*+)["']?\s*+
                       (?::=|=>|=(?!=)|:(?!//))""", re.VERBOSE)
# A quoted literal, or the place where a bare one begins. On a later line than its name, a word with a
# separator of its own is the next name, not a value.
_VALUE = re.compile(r"""\s*+(?P<quote>["'])(?P<text>[^"'\n]*+)(?P=quote)
                        |(?:[^\S\r\n]*+(?![\r\n])
                           |\s*+(?![A-Za-z_][\w.-]*+(?::(?!\S)|:=|=[^\s=]|[^\S\r\n]++(?::|=(?!=)))))
                         \$?\{?(?=[A-Za-z0-9_])""", re.VERBOSE)
_BARE = re.compile(r"""[^\s,;"'(){}]++""")
_WORD = re.compile(r"[\w.-]++")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_UNFIT = re.compile(r"(?i)\x20|change.?me|example|placeholder|x{4,}|\*{3,}|<[^<>]*+>|none|null|true|false")


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def strict_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, ordered by place and kind. Runs of hexadecimal digits or capital
    letters count from 24 and 20 characters, assigned values from 6."""
    found, low = [], text.lower()
    if any(word in low for word in _KEYWORDS) or "K" in low:
        found += [Span(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text)
                  if len(m[1]) >= 6]
    found += [Span(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    found += [Span(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def name_score(name: str) -> float:
    """Sum of the weights of a name's parts, as in ``dbPassword`` or ``API_KEY``."""
    return sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in _PARTS.findall(name))


def literal_score(literal: str) -> float:
    """1 for values that look random, less for words, 0 for short values. An end of a literal never
    scores higher than the whole."""
    if len(literal) < 8:
        return 0.0
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return 1.0 if kinds >= 2 and re.search("[0-9]", literal) else 0.5


def assigned_secrets(text: str, threshold: float = 0.8) -> list[Span]:
    """Literals whose names, directly or through other names, mark them as secret.

    A value may hold further assignments, as in ``login: pwd=...``. These count too, unless the value
    around them is a secret already. Values with blanks and placeholders are none."""
    if ("=" not in text and ":" not in text) or not _SENSITIVE.search(text):
        return []
    literals: dict[str, tuple[int, int]] = {}
    best: dict[tuple[int, int], float] = {}
    bare_end = 0
    for m in _NAME.finditer(text):
        value = _VALUE.match(text, m.end())
        if not value:
            continue
        place = value.span("text")
        if not value["quote"]:
            start = value.end()
            if start >= bare_end:       # else inside the bare value measured before
                bare_end = _BARE.match(text, start).end()
            place = (start, bare_end)
            if _WORD.match(text, start).end() == bare_end:
                place = literals.get(text[start:bare_end], place)
        literals[m["name"]] = place
        best[place] = max(best.get(place, 0.0), name_score(m["name"]))

    found: list[Span] = []
    covered = last = fit = 0
    shape = 1.0
    # Of values with a common end, what is known of a longer one spares reading the shorter ones.
    for (start, end), score in sorted(best.items()):
        if end != last:
            last, fit, shape = end, start, 1.0
        if start < max(covered, fit) or score * shape < threshold:
            continue
        if unfit := _UNFIT.search(text, start, end):
            fit = unfit.start() + 1
            continue
        shape = literal_score(text[start:end])
        if score * shape >= threshold:
            found.append(Span(start, "literal", end))
            covered = end
    return found


def all_spans(text: str) -> list[Span]:
    """Strict spans, and assigned secrets that overlap none of them, ordered by place and kind."""
    spans = sorted(strict_spans(text))
    starts, reach = [s.start for s in spans], list(accumulate((s.end for s in spans), max))
    # A span overlaps one of those that start before its end if these reach past its start.
    more = [s for s in assigned_secrets(text)
            if not ((i := bisect_left(starts, s.end)) and reach[i - 1] > s.start)]
    return sorted(spans + more, key=lambda s: (s.start, (*KINDS, "literal").index(s.kind)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` for every row: structs of start, end (exclusive, in characters) and kind.

    Null and empty texts have no spans. Repeated rows are searched one by one."""
    prepare_workers(docs.sparkSession)

    def run(batches):
        for pdf in batches:
            spans = [[{"start": s.start, "end": s.end, "kind": s.kind} for s in all_spans(t or "")]
                     for t in pdf["text"]]
            yield pd.DataFrame({"id": pdf["id"], "spans": spans})

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"id {kind}, spans array<struct<start:int,end:int,kind:string>>")
            .withColumnRenamed("id", id_col))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
