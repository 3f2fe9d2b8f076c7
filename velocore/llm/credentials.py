"""Secrets in texts: clear ones, and those that only show by their company.

Assignments of passwords and tokens, access key ids and long hexadecimal strings
are reported wherever they stand.  A credential is often written in parts, though:
an identifier, a secret and the endpoint that takes them.  Each part alone looks
like any other string.  Such weak parts are joined by the intervals around them,
and reported only where they stand together.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocore.llm.common import chunks, whole_text

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Parts that are reported together only.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{12,32}(?![A-Za-z0-9+/_-])")
SECRET = re.compile(
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,88}={0,2}(?![A-Za-z0-9+/=])"
)
ENDPOINT = re.compile(r"(?:https?|wss?|s3|jdbc:[a-z]+|postgres|mysql|amqp|redis|mongodb)://[^\s\"'<>]+")

#: The kinds of spans, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
#: Characters between two parts of one credential.
SCOPE = 200

Span = tuple[int, int]


def _near(span: Span, others: list[Span]) -> bool:
    """Whether one of ``others`` (in order, not overlapping) is within the scope of ``span``."""
    i = bisect_left(others, span)
    return any(o[0] - span[1] <= SCOPE and span[0] - o[1] <= SCOPE for o in others[max(0, i - 1) : i + 1])


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of the secrets in ``text``, in order."""
    clear = {
        "assign": [m.span() for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12],
        "access": [m.span() for m in ACCESS.finditer(text)],
        "hex": [m.span() for m in HEX.finditer(text)],
    }
    taken = _joined(sorted(s for spans in clear.values() for s in spans))

    def weak(pattern: re.Pattern) -> list[Span]:
        return [s for s in (m.span() for m in pattern.finditer(text)) if not _overlaps(s, taken)]

    secrets = weak(SECRET)
    identifiers = weak(IDENTIFIER) if secrets or clear["assign"] else []
    strong_secrets, strong_ids = sorted(secrets + clear["assign"]), sorted(identifiers + clear["access"])
    found = {
        "identifier": [s for s in identifiers if _near(s, strong_secrets)],
        "secret": [s for s in secrets if _near(s, strong_ids)],
    }
    if strong_secrets and strong_ids:
        found["endpoint"] = [s for s in weak(ENDPOINT) if _near(s, strong_secrets) and _near(s, strong_ids)]
    spans = [(kind, *span) for kind, group in (clear | found).items() for span in group]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _joined(spans: list[Span]) -> list[Span]:
    """``spans`` (in order) with overlapping ones made one, so that none is left within another."""
    out: list[Span] = []
    for start, end in spans:
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _overlaps(span: Span, others: list[Span]) -> bool:
    """Whether one of ``others`` (in order, not overlapping) shares a character with ``span``."""
    i = bisect_left(others, (span[1], 0))  # the first that starts behind the span
    return i > 0 and others[i - 1][1] > span[0]


def find_credentials(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end) for every row of ``docs`` (doc_id, text).

    A null text counts as empty, and a text without secrets has no spans.  Rows
    with equal or null doc_ids are judged on their own; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in chunks(batches, "text"):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(text)] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
