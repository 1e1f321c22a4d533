"""Find secrets in source code, configuration and prose.

Three plain patterns catch secrets by their own look. Beyond them, lines with
an assignment and XML elements are read as pairs of a name and a literal, in the
syntaxes of common languages and configuration files; a name that is assigned another
name takes that one's literal; and a literal is a secret if the name it ends
up under says so.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind: string, start: bigint, end: bigint, name: string, score: double>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: The tokens of an assignment, in their order. A name may be a quoted key or an array.
NAME = r"""(?P<name>[A-Za-z_][\w.\-]*)(?:\[\d*\])?["'\]]*"""
#: One type: a path, a quoted path or brackets, with references and lifetimes before and brackets after it.
_ONE_TYPE = r"""(?:[&*]+(?:'\w+[ \t]+)?(?:mut[ \t]+|dyn[ \t]+)?)?(?:[A-Za-z_][\w.:]*+|"[\w.]+"|'[\w.]+'|(?=\[))(?:[<\[](?:[^=\n"(){}:]|::)*[>\]])?\??"""
#: ``: type`` before "=", ``string`` or ``[]byte`` after a name, any type after ``var name``, ``As type``.
TYPE = (
    rf"(?:[?!]?[ \t]*:[ \t]*(?P<type>{_ONE_TYPE}(?:[ \t]*\|[ \t]*{_ONE_TYPE})*)[ \t]*(?==(?![=>]))"
    r"|[ \t]+(?:\*?string|\[\]byte|[Aa]s[ \t]+[A-Za-z_][\w.]*|(?(var)[*\[\]]*[A-Za-z_][\w.]*|(?!)))[ \t]*(?==(?!=)))?"
)
ASSIGNS = r"[ \t]*(?::=|=>|=|:)(?![=:/])[ \t]*"
#: What may stand between the operator and a quote: a bracket, and letters that mark bytes, raw or formatted text.
OPENING = r"""(?:\([ \t]*(?=[\w@$]{0,2}["'`]))?(?:(?:[BbFfRrUu]{1,2}|[@$]{1,2})(?=["']))?"""
#: A quoted literal ends at the first quote that is not escaped, or at the last one if all are; a bare one at a space or
#: bracket. Three quotes or a backtick take everything up to their like, and "|" or ">" the line below, as in YAML.
LITERAL = (
    OPENING
    + r"""(?:\"{3}(?P<long_double>(?:(?!\"{3})[^\n])+)|'{3}(?P<long_single>(?:(?!'{3})[^\n])+)|`(?P<tick>[^`\n]*)`"""
    r"""|"(?P<double>(?:[^"\\\n]++|\\.)*\\?)"|'(?P<single>(?:[^'\\\n]++|\\.)*\\?)'"""
    r"""|[|>][+\-\d]*[ \t]*\r?\n[ \t]+(?P<block>\S+)|(?P<bare>[^\s"'`,;(){}\[\]<>]+))"""
)
BLOCK = re.compile(r"[:=][ \t]*[|>][+\-\d]*[ \t]*\r?$")
PAIR = re.compile(rf"(?<![\w.\-])(?P<var>(?<=\bvar[ \t]))?{NAME}{TYPE}{ASSIGNS}{LITERAL}")
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:\-]*)(?:\s[^<>]*)?>\s*+(?:<!\[CDATA\[(?P<data>[^\]]*)\]\]>\s*|(?P<content>[^<]+))</(?P=name)\s*>")
OPERATOR = re.compile("[=:]")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

#: How strongly a word, or two words side by side, in a name marks its value as secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 0.9, "credential": 0.9, "credentials": 0.9, "token": 0.8,
    "apikey": 0.9, "api key": 0.9, "private key": 1.0, "access key": 0.9, "auth key": 0.9, "signing key": 0.9, "encryption key": 0.9,
}
#: Words after which a sensitive name speaks about a secret rather than holding one.
ABOUT = {"length", "count", "limit", "type", "name", "url", "path", "file", "field", "label", "id", "policy", "hint", "expires", "ttl"}
PLACEHOLDER = re.compile(r"[$%{<]|(?i:example|changeme|change_me|placeholder|redacted|dummy|none|null|true|false|undefined|string|number|boolean|object)$|(.)\1*$")
LEAST_LENGTH, LEAST_SCORE = 6, 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float


def name_score(name: str) -> float:
    """How surely a name says that its value is secret, from 0 to 1."""
    words = [w.lower() for w in NAME_PART.findall(name)]
    if not words or words[-1] in ABOUT:
        return 0.0
    return max(SENSITIVE.get(w, 0.0) for w in [*words, *map(" ".join, zip(words, words[1:]))])


def literal_score(value: str) -> float:
    """How much a literal looks like a secret: long, varied, no placeholder."""
    if len(value) < LEAST_LENGTH or PLACEHOLDER.match(value):
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, 0.4 + bits / 5)


def pairs(text: str) -> list[tuple[str, int, int, bool]]:
    """Names with where their literal lies and whether it is bare, from every line with an assignment and every XML element."""
    found, done = [], 0
    operator = OPERATOR.search(text)
    while operator:
        start = text.rfind("\n", done, operator.start()) + 1 or done
        end = text.find("\n", operator.end())
        done = len(text) if end < 0 else end
        if BLOCK.search(text, start, done):
            end = text.find("\n", done + 1)
            done = len(text) if end < 0 else end
        for pair in PAIR.finditer(text, start, done):
            literal = (*pair.span(pair.lastgroup), pair.lastgroup == "bare")
            found.append((pair["name"], *literal))
            # "note: password = x" looks like a typed declaration, too.
            if pair["type"] and name_score(pair["type"]):
                found.append((pair["type"], *literal))
        operator = OPERATOR.search(text, done)
    if "</" in text:
        for element in ELEMENT.finditer(text):
            start, end = element.span(element.lastgroup)
            found.append((element["name"], start, start + len(text[start:end].rstrip()), False))
    return found


def assigned_secrets(text: str) -> list[Span]:
    """Literals that end up under a sensitive name, directly or through constants defined in the text."""
    lexed = sorted(pairs(text), key=itemgetter(1))
    if not any(name_score(name) for name, *_ in lexed):
        return []
    constants: dict[str, list[tuple[int, int, bool]]] = {}
    for name, *literal in lexed:
        constants.setdefault(name, []).append(tuple(literal))
    found = {}
    for name, start, end, bare in lexed:
        passed = {name}
        while bare and (source := text[start:end]) in constants and source not in passed:
            passed.add(source)
            # The latest value given before this use; a name only set further down has its first value there.
            before = bisect_left(constants[source], (start,))
            start, end, bare = constants[source][max(before - 1, 0)]
        score = name_score(name) * literal_score(text[start:end])
        if score >= LEAST_SCORE and score > found.get((start, end), Span("", 0, 0, None, 0.0)).score:
            found[start, end] = Span("literal", start, end, name, score)
    return list(found.values())


def secrets_in(text: str) -> list[Span]:
    """All secrets of a text by start, then kind; offsets count characters, ends are exclusive."""
    found = [Span("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span(), None, 0.6) for m in HEX.finditer(text)]
    if OPERATOR.search(text):
        found += [Span("assign", *m.span(), m[1], 0.8) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH]
    found += assigned_secrets(text)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(text: str | Column) -> Column:
    """Column of the secrets in a text (null and empty texts have none), one struct per span."""

    @arrow_udf(SPANS)
    def compute(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())])
        return pa.array([[s._asdict() for s in secrets_in(t.as_py() or "")] for t in texts], pa.list_(kind))

    return compute(text)
