"""Secrets in text: known formats, and literals that reach a sensitively named variable.

Source and configuration syntax is read as pairs of a name and the literals
assigned to it.  A literal counts by the name it ends up in, also over constants:
in ``k = "..."; client.password = k`` the literal of ``k`` is a password.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.rows import map_texts
from velomart.llm.stored import table

#: Kinds of findings, in the order that ties are listed in.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_TARGET = re.compile(r"""(?<![A-Za-z0-9_$.-])[0-9.-]*+([A-Za-z_$][A-Za-z0-9_$.-]*+)["'`]?+\]?+[ \t]*+([:=]++>?+)""")
_TERM = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`|([^\s"'`,;#(){}\[\]<>+:=]+=*+))""")
_JOIN = re.compile(r"[ \t]*\+[ \t]*\n?")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

#: Words that make a variable's name sensitive, alone or before "key".
SENSITIVE = {"password", "passwd", "passphrase", "pwd", "pass", "secret", "token", "apikey", "credential", "credentials", "auth"}
SENSITIVE_KEYS = {"api", "access", "private", "secret", "signing", "encryption", "master", "auth", "account"}
#: Last words of names that describe a secret rather than hold it.
HARMLESS = {"url", "uri", "path", "file", "name", "type", "length", "count", "id", "ttl", "expiry", "field", "label",
            "limit", "max", "min", "hint", "policy", "endpoint"}
_PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your[_-]|x{4,}|\*{3,}|\$\{|\{\{|%s|^(?:none|null|true|false)$")


def name_score(name: str) -> int:
    """3 for a name that should hold a secret, else 0."""
    parts = [part.lower() for part in _NAME_PARTS.findall(name)]
    if not parts or parts[-1] in HARMLESS:
        return 0
    keys = any(b == "key" and a in SENSITIVE_KEYS for a, b in zip(parts, parts[1:]))
    return 3 if keys or not SENSITIVE.isdisjoint(parts) else 0


def literal_score(value: str) -> int:
    """How much a literal looks like a secret: 0 to 2, or less than 0 for a placeholder."""
    if len(value) < 8 or _PLACEHOLDER.search(value):
        return -3
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return (entropy >= 2.5) + (any(c.isdigit() for c in value) and any(c.isalpha() for c in value))


class Assignments:
    """Names in a text and what is assigned to them.

    ``targets`` has each name with the place where its terms start, in text order.  A term is the start, the end
    and the quoting of a literal or a name; ``a + b + c`` has three of them, each read once.
    """

    def __init__(self, text: str):
        self.text, self.read = text, {}
        self.targets = [(m[1], m.end()) for m in _TARGET.finditer(text) if m[2] in ("=", ":", ":=", "=>")]

    def term(self, at: int) -> tuple[tuple[int, int, bool] | None, int | None]:
        """The term at a place, and the place of the one joined to it."""
        if at not in self.read:
            term = _TERM.match(self.text, at)
            joined = term and _JOIN.match(self.text, term.end())
            self.read[at] = (term and (*term.span(term.lastindex), term.lastindex < 4), joined and joined.end())
        return self.read[at]


def sensitive_literals(text: str) -> set[tuple[int, int]]:
    """Spans of the literals that flow into sensitive names, directly or over constants."""
    pairs = Assignments(text)
    pending = [at for name, at in pairs.targets if name_score(name)]
    if not pending:
        return set()
    constants: dict[str, list[int]] = {}
    for name, at in pairs.targets:
        constants.setdefault(name, []).append(at)
    found, seen = set(), set()
    while pending:
        at = pending.pop()
        while at is not None and at not in seen:
            seen.add(at)
            term, at = pairs.term(at)
            if term:
                start, end, quoted = term
                value = text[start:end]
                if not quoted and value in constants:
                    pending += constants[value]
                    constants[value] = []
                elif 3 + literal_score(value) >= (4 if quoted else 5):
                    found.add((start, end))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end, in characters, of every finding, by start and then by kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = _united((start, end) for _, start, end in found)
    for start, end in sensitive_literals(text):
        before = bisect_left(known, (end,)) - 1  # the last known span that starts before the literal ends
        if before < 0 or known[before][1] <= start:
            found.append(("literal", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _united(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap joined into one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def redacted(text: str | None) -> str | None:
    """The text with each secret replaced by ``[secret]``; overlapping findings are replaced once."""
    spans = _united((start, end) for _, start, end in secret_spans(text)) if text else []
    if not spans:
        return text
    kept = [text[a:b] for a, b in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)])]
    return "[secret]".join(kept)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all other columns and rows stay, NULL texts too."""
    def clean(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([redacted(text) for text in part.column("text").to_pylist()], pa.string())]
    return map_texts(docs, clean, "text string", docs.columns).select(docs.columns)


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame, returned: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The ``returned`` columns with ``secrets``: kind, start and end of each secret in the whole ``text``.

    Positions count characters from 0, ends are exclusive.  A NULL or empty text has an empty
    list.  Repeated rows stay, and an empty table gives an empty result.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text or "")]
                          for text in part.column("text").to_pylist()], kind)]
    return map_texts(docs, scan, f"secrets {SPANS}", returned)


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in ``documents``: counts and a digest of the known formats, and a list of all findings."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "literal")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
