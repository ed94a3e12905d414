"""Secret scan with linking of multi-part credentials.

Three kinds of span stand on their own: ``assign`` (a password-like name given
a value), ``access`` (cloud access key ids) and ``hex`` (long hexadecimal
runs).  Weaker parts, a random-looking ``key``, a ``user`` and a ``host``, are
common in harmless text.  They are reported only where complementary parts lie
within SCOPE_CHARS of each other: a key beside an identifier or endpoint, an
identifier or endpoint beside a secret.

Defined results: a null text counts as empty and has no spans; repeated rows
are scanned one by one; positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulaspark.llm.words import RESULT, map_texts, report

SCOPE_CHARS = 200
KINDS = ("assign", "access", "hex", "key", "user", "host")
SPANS = "array<struct<kind:string,start:long,end:long>>"

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Long runs that mix capitals, small letters and digits look random.
KEY = re.compile(r"[A-Za-z0-9+/_-]{20,}")
MIXED = (re.compile("[A-Z]"), re.compile("[a-z]"), re.compile("[0-9]"))
USER = re.compile(
    r"""(?i:\b(?:user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([^\s"',;]{3,})""", re.ASCII
)
HOST = re.compile(r"""(?i:\b(?:host(?:name)?|server|endpoint|url))["']?\x20*[:=]\x20*["']?([^\s"',;]{3,})""", re.ASCII)

Span = tuple[int, int]


def _near(span: Span, others: list[Span]) -> bool:
    """Whether one of the sorted, disjoint ``others`` lies within the scope."""
    i = bisect_left(others, span[0] - SCOPE_CHARS, key=lambda x: x[1])
    return i < len(others) and others[i][0] <= span[1] + SCOPE_CHARS


def _apart(spans: list[Span], taken: list[list[Span]]) -> list[Span]:
    """The spans that overlap none of ``taken``."""

    def free(span: Span, others: list[Span]) -> bool:
        i = bisect_left(others, span[0] + 1, key=lambda x: x[1])
        return i == len(others) or others[i][0] >= span[1]

    return [s for s in spans if all(free(s, others) for others in taken)]


def credential_spans(text: str) -> list[tuple[str, int, int]]:
    """All reported spans of one text, by start and then kind."""
    assign = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = [m.span() for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    hexes = [m.span() for m in HEX.finditer(text)]
    keys = [m.span() for m in KEY.finditer(text) if all(kind.search(m[0]) for kind in MIXED)]
    keys = _apart(keys, [assign, access, hexes])
    if not (assign or access or hexes or keys):
        return []
    users = _apart([m.span() for m in USER.finditer(text)], [assign, access, hexes, keys])
    hosts = _apart([m.span() for m in HOST.finditer(text)], [assign, access, hexes, keys, users])
    linked_keys = [s for s in keys if any(_near(s, others) for others in (access, users, hosts))]
    secrets = (assign, hexes, linked_keys)
    linked_users = [s for s in users if any(_near(s, others) for others in secrets)]
    linked_hosts = [s for s in hosts if any(_near(s, others) for others in (*secrets, access))]
    found = zip(KINDS, (assign, access, hexes, linked_keys, linked_users, linked_hosts), strict=True)
    at = sorted((s, order, e) for order, (_, spans) in enumerate(found) for s, e in spans)
    return [(KINDS[order], s, e) for s, order, e in at]


def _redacted(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan(column: pa.Array) -> list:
    spans = [credential_spans(text or "") for text in column.to_pylist()]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in spans], kind)]


def find_credentials(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Per document: ``keep`` and spans, an array of (kind, start, end)."""
    return report(map_texts(documents, text, f"spans {SPANS}", _scan, keep), keep)


def redact_credentials(documents: DataFrame, text: str = "text", mark: str = "[removed]") -> DataFrame:
    """The documents with every reported span replaced by ``mark``; columns
    are unchanged, and null texts stay null."""

    def clean(column: pa.Array) -> list:
        texts = column.to_pylist()
        return [pa.array([t and _redacted(t, credential_spans(t), mark) for t in texts], pa.string())]

    found = map_texts(documents, text, "clean string", clean)
    return found.select(*[F.col(f"{RESULT}clean").alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns])


def credentials_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all spans."""
    found = find_credentials(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    places = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )
