"""Secrets in text, found by pattern and by what they are assigned to.

Patterns find known shapes. Beside them a small lexer reads assignments of
source and configuration syntax (``name = "value"``, ``name: value``,
``name => 'a' + 'b'``) into pairs of name and literal, follows constants that
are assigned on by name, and reports literals that reach a sensitive name.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from corpusforge.llm.common import map_rows, texts

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"(?<![:=<>!+*/-]):=|(?<![:=<>!+*/-])=>?(?!=)|(?<!:):(?![:/=])")
_NAME_BACK = re.compile(r"""[ \t]*["'\]]{0,2}([A-Za-z0-9_.-]*[A-Za-z_])""")
_VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;(){}\[\]]+))""")
_PLUS = re.compile(r"[ \t]*\+")
#: How surely a part of a name marks its value as secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0,
             "token": 0.9, "apikey": 1.0, "accesskey": 0.9, "privatekey": 1.0, "credential": 0.8,
             "bearer": 0.8, "auth": 0.6}

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Spans of known shapes, code points, by kind and place."""
    lower = text.lower()
    found = []
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def assignments(text: str) -> list[tuple[str, list[tuple[int, int]]]]:
    """(name, literal spans) per assignment, in text order, constants followed by name."""
    known: dict[str, list[tuple[int, int]]] = {}
    pairs, since = [], 0
    for op in _OPERATOR.finditer(text):
        if op.start() < since:
            continue  # inside the value before
        # A name lies on the operator's line, after the value before it.
        line = max(since, text.rfind("\n", since, op.start()) + 1)
        back = _NAME_BACK.match(text[line:op.start()][::-1])
        if not back:
            continue
        name, at, spans = back[1][::-1], op.end(), []
        while value := _VALUE.match(text, at):
            kind = value.lastindex
            spans += known.get(value[3], [value.span(3)]) if kind == 3 else [value.span(kind)]
            at = value.end()
            if not (plus := _PLUS.match(text, at)):
                break
            at = plus.end()
        if spans:
            known[name] = spans
            pairs.append((name, spans))
            since = at
    return pairs


def suspicion(name: str, literal: str) -> float:
    """0 to 1: how likely a literal is a secret, by its target's name and its own make-up."""
    plain = re.sub(r"[^a-z]", "", name.lower())
    by_name = max((v for part, v in SENSITIVE.items() if part in plain), default=0.0)
    if not by_name or len(literal) < 6 or literal[:1] in "$<%{":
        return 0.0  # too short, or a reference to be filled in
    variety = min(1.0, len(set(literal)) / 6)
    return by_name * variety


def scan(text: str, least: float = 0.5) -> list[Span]:
    """All spans of a text by start, then kind; literals inside other spans are left out."""
    found = base_spans(text)
    if "=" in text or ":" in text:
        extra = {span for name, spans in assignments(text) for span in spans
                 if suspicion(name, text[slice(*span)]) >= least}
        found += [("literal", a, b) for a, b in extra
                  if not any(s <= a and b <= e for _, s, e in found)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts by shape, the checksum of those spans, and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, n_literal, base_sha256, spans.
    Spans read kind:start:end in code points, end exclusive. A null or empty
    text has none. A repeated row is returned each time.
    """
    def rows(batch: pa.RecordBatch) -> dict:
        found = [scan(t.as_py()) for t in batch.column(1)]
        base = [[s for s in f if s[0] != "literal"] for f in found]
        return {"doc_id": batch.column(0), "spans": [join_spans(f) for f in found],
                "base_sha256": [hashlib.sha256(join_spans(b).encode()).hexdigest() for b in base]} \
            | {f"n_{kind}": [sum(s[0] == kind for s in f) for f in found] for kind in KINDS}
    return map_rows(texts(docs), "doc_id long, n_assign long, n_access long, n_hex long, "
                    "n_literal long, base_sha256 string, spans string", rows)
