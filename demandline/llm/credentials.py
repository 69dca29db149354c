"""Secrets in texts: single findings, and credentials whose parts stand near each other.

Three kinds are findings in themselves: a value assigned to a name such as
``password`` or ``api_key``, an access key id, and a long hexadecimal string.
Others are weak: a 40-character token or a service endpoint is usually
harmless. Parts of one credential stand in one scope, that is, a stretch of
text without an empty line, however long. A token is reported when its scope
holds an access key id, and an endpoint when it holds an id and a secret.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A lone secret of the usual length, with a digit and both cases within it, and a service address.
SECRET = re.compile(
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
)
ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?|(?<![a-z0-9.-])[a-z0-9][a-z0-9.-]{0,240}\.amazonaws\.com\b")
BREAK = re.compile(r"\n[^\S\n]*\n")

KINDS = ("assign", "access", "hex", "secret", "endpoint")
BASE = KINDS[:3]
MIN_ASSIGNED = 6

Span = tuple[int, int, int]


#: Every name that ASSIGN accepts holds one of these; most texts hold none and skip the slower pattern.
HINTS = ("passw", "secret", "token", "api_key", "apikey")
_HEX_DIGITS = bytes(b"01"[chr(i) in "0123456789abcdef"] for i in range(256))


def find_parts(text: str) -> list[Span]:
    """Findings as (start, kind, end), in code points; the kind is an index into KINDS."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if b"1" * 24 in text.encode().translate(_HEX_DIGITS):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def link_parts(text: str, found: list[Span]) -> list[Span]:
    """The weak parts of credentials: secrets in the scope of an access key id, and endpoints in the scope of both."""
    if not any(kind == 1 for _, kind, _ in found):
        return []
    breaks = [m.start() for m in BREAK.finditer(text)]

    def scopes(parts: list[Span], wanted: int) -> set[int]:
        return {bisect_right(breaks, a) for a, kind, _ in parts if kind == wanted}

    def within(pattern: re.Pattern[str], kind: int, held: set[int]) -> list[Span]:
        return [(m.start(), kind, m.end()) for m in pattern.finditer(text) if bisect_right(breaks, m.start()) in held]

    ids = scopes(found, 1)
    secrets = within(SECRET, 3, ids)
    return sorted(secrets + within(ENDPOINT, 4, scopes(secrets, 3) | ids & scopes(found, 0)))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's findings as (doc_id, spans), spans being (start, end, kind) in order.

    A null text has no findings. Repeated rows are scanned one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x in batch.column(1):
                value = x.as_py() or ""
                found = find_parts(value)
                spans = sorted(found + link_parts(value, found))
                rows.append([{"start": a, "end": b, "kind": KINDS[kind]} for a, kind, b in spans])
            spans = pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))
            yield pa.record_batch([batch.column(0), spans], ["doc_id", "spans"])

    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, spans array<struct<start: bigint, end: bigint, kind: string>>")


def secret_digest(docs: DataFrame) -> DataFrame:
    """Counts of each document's base findings and all spans as ``kind:start:end``."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return scan(docs).select(
        "doc_id", *map(count, BASE), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span but service addresses replaced by ``mark``; other columns stay as they are."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(value: str | None) -> str | None:
            if not value:
                return value
            found = find_parts(value)
            out, at = [], 0
            for a, kind, b in sorted(found + link_parts(value, found)):
                if kind != 4 and b > at:
                    out += [value[at:a], mark] if a >= at else []
                    at = b
            return "".join(out) + value[at:]

        return texts.map(one, na_action="ignore")

    return docs.withColumn(text, clean(F.col(text)))
