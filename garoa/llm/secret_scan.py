"""Secrets in source code, configuration and prose.

Three fixed patterns find assigned passwords, access keys and long hexadecimal
runs. Beside them, texts are read as source code or configuration: the lexer
takes them apart into pairs of a name and a value, follows constants from name
to name, and scores each literal by the names it ends up in. A literal given to
``x`` is a finding when ``x`` is later handed to ``db_password``.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from garoa.llm import corpus

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Kinds in the order in which findings at one place are listed; `named` are those of the lexer.
KINDS = ("assign", "access", "hex", "named")

_TYPE = r"""(?>&?(?:'\w+[ \t]+)?[A-Za-z_]+\d{0,3}(?:(?:\.|::)[A-Za-z_]+\d{0,3})*(?:[\[<][\w \t.,|&\[\]<>?"']*[\]>])?\??)"""
#: A name and its value, with the type between them skipped. A value that is itself a name starts the next pair.
PAIR = re.compile(
    r"""(?<![\w.$-])(?P<name>[A-Za-z_][\w.-]*)["'\]]{0,2}[ \t]*"""
    rf"""(?P<sign>:[ \t]*{_TYPE}(?:[ \t]*\|[ \t]*{_TYPE})*[ \t]*=(?!=)|:=|=>|=(?!=)|:)[ \t]*"""
    r"""(?:(?P<more>(?:[A-Za-z_][\w.-]*=)*+)(?P<quoted>"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*')"""
    r"""|(?=(?P<next>[A-Za-z_][\w.-]*)["'\]]{0,2}(?:[ \t]*:|[ \t]+=(?!=)))|(?P<bare>\$?\{?[\w./+=-]+\}?))"""
)
#: How much a word of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 1.0, "auth": 0.6, "key": 0.5, "private": 0.4, "api": 0.4,
    "access": 0.3, "signing": 0.4,
}
PLACEHOLDER = re.compile(r"(?i)^(?:changeme|example|none|null|true|false|todo|your.*|(.)\1*)$")
THRESHOLD = 0.6


def name_score(name: str) -> float:
    words = re.findall(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*", name)
    return min(1.0, sum(SENSITIVE.get(w.lower(), 0.0) for w in set(words)))


def literal_score(text: str) -> float:
    """Near 1 for long and varied literals, 0 for short ones and placeholders."""
    if len(text) < 6 or PLACEHOLDER.match(text) or any(c.isspace() for c in text):
        return 0.0
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    return min(1.0, entropy / 2.5)


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a name which says that they are secret."""
    literals: dict[str, list[tuple[int, int]]] = {}
    found = set()
    pairs, names = [*PAIR.finditer(text)], []
    for pair, after in zip(pairs, [*pairs[1:], None]):
        names.append(pair["name"])
        if pair["quoted"]:
            names += pair["more"].split("=")[:-1]
            spans = [(pair.start("quoted") + 1, pair.end("quoted") - 1)]
        else:
            kind = "next" if pair["next"] else "bare"
            start, end = pair.span(kind)
            if pair["sign"] != ":" and after and after.start() == start and after["sign"] == "=":
                continue  # a = b = "...": both names get what comes last
            if (bare := pair[kind].strip("${}")) in literals:
                spans = literals[bare]
            else:
                spans = [(start, end)] if text[start] != "$" else []
        literals |= dict.fromkeys(names, spans)
        weight = max(map(name_score, names))
        if weight:
            found |= {s for s in spans if weight * literal_score(text[slice(*s)]) >= THRESHOLD}
        names = []
    return sorted(found)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Findings as (start, place of the kind in `KINDS`, end), in order."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        found += [(start, 3, end) for start, end in named_literals(text)]
    return sorted(found)


_FOUND = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))


@F.arrow_udf(ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())))
def secret_spans(texts: pa.Array) -> pa.Array:
    """Findings of each text by start, then kind; code points, end exclusive. Null and empty texts have none."""
    return pa.array(
        [
            [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(t.as_py() or "")]
            for t in texts
        ],
        _FOUND,
    )


def _told(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")


def listed_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and places of its secrets."""
    docs = corpus.documents(spark, folder).select("doc_id", secret_spans("text").alias("found"))
    fixed = F.filter("found", lambda s: s.kind != "named")
    return docs.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_told(fixed).cast("binary"), 256).alias("base_sha256"),
        _told(F.col("found")).alias("spans"),
    )
