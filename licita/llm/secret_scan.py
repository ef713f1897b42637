"""Secrets in texts: certain ones by their form, and weak ones by what stands near them.

Passwords, access keys and long hex strings are reported wherever they occur.  A user
name, a random-looking string or an address of a service means little alone; they are
reported only where complementary parts of one credential stand in the same scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Certain secrets: pattern, group whose length counts, and its least length.
CERTAIN = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# Parts that count only together.
WEAK = {
    "identifier": re.compile(r"""(?ai)(?<![a-z0-9])(?:user(?:_?name|[_\x20]?id)?|login|account(?:_?name)?|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[a-z0-9+/_.@-]{3,}"""),
    "random": re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}={0,2}"),
    "endpoint": re.compile(r"""(?ai)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]{4,}"""),
}
# The part that each kind plays in a credential, and the parts that must stand near a weak one.
PLAYS = {"assign": "secret", "access": "identity", "hex": "secret", "identifier": "identity", "random": "secret",
         "endpoint": "place"}
NEEDS = {"identifier": {"secret"}, "random": {"identity"}, "endpoint": {"identity", "secret"}}
KINDS = [*CERTAIN, *WEAK]
SCOPE = 200

SPANS = "array<struct<start:int,end:int,kind:string>>"


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), kind) for kind, (pattern, group, least) in CERTAIN.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def linked_spans(text: str, certain: list[tuple[int, int, str]], scope: int = SCOPE) -> list[tuple[int, int, str]]:
    """Weak spans whose complementary parts lie within ``scope`` characters.

    The path of an address is part of the address: a random-looking one is no secret, unless it
    stands before the host's '@'.  The starts and ends of each part are sorted once; a weak span
    then counts its partners by binary search, so a text full of candidates costs no more than
    sorting them.
    """
    weak = [(m.start(), m.end(), kind) for kind, pattern in WEAK.items() for m in pattern.finditer(text)]
    addresses = [(s, e) for s, e, kind in weak if kind == "endpoint"]

    def in_address(start: int, end: int) -> bool:
        k = bisect_right(addresses, (start, len(text))) - 1
        return k >= 0 and start < addresses[k][1] and text[end:end + 1] != "@"

    weak = [(s, e, kind) for s, e, kind in weak if kind != "random" or not in_address(s, e)]
    starts, ends = ({part: sorted(span[k] for span in certain + weak if PLAYS[span[2]] == part)
                     for part in ("identity", "secret", "place")} for k in (0, 1))

    def near(part: str, start: int, end: int) -> bool:
        return bisect_right(starts[part], end + scope) > bisect_left(ends[part], start - scope)

    return [(s, e, kind) for s, e, kind in weak if all(near(part, s, e) for part in NEEDS[kind])]


def find_spans(text: str, scope: int = SCOPE) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind) in code points, by start, then kind."""
    certain = certain_spans(text)
    return sorted(certain + linked_spans(text, certain, scope), key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str:
    """The text with each run of overlapping or touching spans replaced by ``mark``."""
    out, at, end = [], 0, -1
    for start, stop, _ in spans:
        if start > end:
            out += [text[at:start], mark]
        end = max(end, stop)
        at = end
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind; code points, end exclusive) of each row of
    ``docs``; null and empty texts have no spans.  Other columns are ignored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), span)) for span in find_spans(text or "")]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and the secrets in ``text`` replaced by a mark.  Texts
    without secrets, null ones included, stay as they are; ``n_chars`` follows the text."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and redact(text, find_spans(text)) for text in batch.column("text").to_pylist()]
            k = batch.schema.get_field_index("text")
            yield batch.set_column(k, batch.schema.field(k), pa.array(texts, batch.schema.field(k).type))

    out = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out
