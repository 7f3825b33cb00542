"""Finds credentials in whole texts by regular expressions, through an index of trigrams.

Each rule's regular expression gives a Boolean query over trigrams that every match must contain.  A batch of texts is
indexed by the trigrams that the rules ask for; intersecting their postings leaves few texts to search with the regular
expression.  A rule without mandatory trigrams, such as a run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

import re
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.words import text_slices


class Rule(NamedTuple):
    """A kind of secret: matches whose group is shorter than `least` characters are dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Kinds that every report counts.
BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
]
#: A private key up to its END line.  Without one, it goes on over header fields and lines of base64; what may stand between
#: these are line ends, also escaped ones, and the marks of quotes and comments.
_KEY_NAME = r"(?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP = r"""(?:\\[nrt]|[\s"'>#*|,])*+"""
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_NAME}(?:(?:(?!-----BEGIN )[\s\S])*?-----END {_KEY_NAME}"
    rf"|(?:{_KEY_GAP}(?:[A-Za-z]+-[A-Za-z-]+|Version|Comment|Hash|Charset|MessageID):\x20[^\n\\]*+)*+(?:{_KEY_GAP}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"(?:(?:\\[nr]|\r?\n){_KEY_GAP}=?[A-Za-z0-9+/]++={{0,2}}(?=[\\\"']|\s*(?:\n|\Z)))*+)")
#: Published formats of further credentials.
RULES = [
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]

#: Alternatives that a query keeps apart before it settles for a weaker condition.
MOST_STRINGS = 64
Query = list[list[frozenset[bytes]]]


def _strings(op, value) -> set[str] | None:
    """All strings that a part of a regular expression matches, in lower case; None if they are too many."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "AT":
        return {""}
    if name == "IN":
        found: set[str] = set()
        for kind, item in value:
            if str(kind) == "LITERAL":
                found.add(chr(item).lower())
            elif str(kind) == "RANGE" and item[1] - item[0] < 16:
                found |= {chr(c).lower() for c in range(item[0], item[1] + 1)}
            else:
                return None
        return found if len(found) <= 16 else None
    if name == "BRANCH":
        parts = [_product(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if name == "SUBPATTERN":
        return _product(value[3])
    if name == "MAX_REPEAT" and value[1] <= 2:
        part = _product(value[2])
        return None if part is None else set().union(*({a * n for a in part} if n != 2 else {a + b for a in part for b in part} for n in range(value[0], value[1] + 1)))
    return None


def _product(parts) -> set[str] | None:
    out = {""}
    for op, value in parts:
        found = _strings(op, value)
        if found is None or len(out) * len(found) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def _clauses(parts) -> Query:
    query: Query = []
    strings = {""}

    def close() -> None:
        options = {frozenset(s.encode()[i:i + 3] for i in range(len(s.encode()) - 2)) for s in strings}
        if frozenset() not in options:
            query.append([o for o in options if not any(other < o for other in options)])

    for op, value in parts:
        found = _strings(op, value)
        if found is not None and len(strings) * len(found) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in found}
            continue
        close()
        strings = found if found is not None else {""}
        if found is None and str(op) == "SUBPATTERN":
            query += _clauses(value[3])
        elif found is None and str(op) == "MAX_REPEAT" and value[0]:
            query += _clauses(value[2])
    close()
    return query


def trigram_query(pattern: str) -> Query:
    """Clauses that every match fulfils, each by holding all trigrams (in lower case) of one of its alternatives."""
    return _clauses(regex_parser.parse(pattern, re.ASCII))


class TrigramIndex:
    """Postings of chosen trigrams: which of a batch's texts hold each of them."""

    def __init__(self, trigrams: set[bytes]):
        code = lambda t: t[0] << 16 | t[1] << 8 | t[2]
        self.rank = {t: i for i, t in enumerate(sorted(trigrams, key=code))}
        self.codes = np.array([code(t) for t in self.rank], np.int32)
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[self.codes] = True
        self.lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    def postings(self, texts: list[bytes]) -> np.ndarray:
        found = np.zeros((len(self.rank), len(texts)), bool)
        data = self.lower[np.frombuffer(b"\0\0".join(texts), np.uint8)].astype(np.int32)
        if len(data) > 2:
            codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
            at = np.flatnonzero(self.wanted[codes])
            ends = np.cumsum([len(t) + 2 for t in texts])
            found[np.searchsorted(self.codes, codes[at]), np.searchsorted(ends, at, side="right")] = True
        return found

    def candidates(self, postings: np.ndarray, query: Query) -> np.ndarray:
        out = np.ones(postings.shape[1], bool)
        for clause in query:
            out &= np.any([np.all([postings[self.rank[t]] for t in option], axis=0) for option in clause], axis=0)
        return np.flatnonzero(out)


class SecretFinder:
    """Finds the spans of all rules in batches of texts."""

    def __init__(self, rules: list[Rule]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.index = TrigramIndex({t for _, _, query in self.rules for clause in query for option in clause for t in option})

    def find(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text (start, end, rank of the rule), sorted."""
        out: list[list[tuple[int, int, int]]] = []
        for start, end in text_slices(texts):
            own = texts.slice(start, end - start)
            postings = self.index.postings(own.cast(pa.binary()).fill_null(b"").to_pylist())
            strings = own.fill_null("").to_pylist()
            spans: list[list[tuple[int, int, int]]] = [[] for _ in strings]
            for rank, (rule, regex, query) in enumerate(self.rules):
                for i in self.index.candidates(postings, query):
                    spans[i] += [(m.start(), m.end(), rank) for m in regex.finditer(strings[i]) if len(m[rule.group]) >= rule.least]
            out += [sorted(s, key=lambda x: (x[0], x[2])) for s in spans]
        return out


def secret_spans(text: Column, rules: list[Rule] = RULES) -> Column:
    """The secrets in a text as array<struct<kind, start, end>>, by start (code points, end exclusive), then rule.

    Null and empty texts have none.
    """
    finder: list[SecretFinder] = []

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        if not finder:
            finder.append(SecretFinder(rules))
        found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, b, k in own] for own in finder[0].find(texts)]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return spans(text.cast("string"))


def redacted(text: Column, rules: list[Rule] = RULES) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by its kind in angle brackets; null stays null."""
    finder: list[SecretFinder] = []

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        if not finder:
            finder.append(SecretFinder(rules))
        out = []
        for value, spans in zip(texts.to_pylist(), finder[0].find(texts)):
            parts, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [value[at:start], f"<{rules[kind].kind}>"]
                at = max(at, end)
            out.append("".join([*parts, value[at:]]) if parts else value)
        return pa.array(out, pa.string())

    return redact(text.cast("string"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_document(spark, root: str) -> DataFrame:
    """The secrets in each document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    kinds = [rule.kind for rule in BASE_RULES]
    return docs.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
                       F.sha2(spans_text(of(*kinds)), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))
