"""Removal of long passages that occur more than once in a collection.

Sorting every suffix of the collection would find them, but moves many times its size.
Two steps avoid that.  Positions are first sampled by a difference cover: a small set of
remainders such that any two positions have a common distance to sampled ones.  Two equal
passages therefore hold equal windows at sampled positions, and only where such a window
is repeated are suffixes looked at.  Those are dealt out by value and sorted one bucket at
a time, by fingerprints of the whole length that counts, so long ties cost nothing more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.llm.storage import in_parts, stored
from licita.plans.workspace import scratch

# A difference cover modulo PERIOD: each distance occurs between two of its elements.
PERIOD = 133
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])
# Text that one task reads at once, and text whose suffixes share a bucket.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
SLICE = 1 << 19
FACTOR = 0x9E3779B97F4A7C15

TEXTS = pa.schema([("block", pa.int32()), ("ids", pa.list_(pa.int64())), ("text", pa.binary())])
PRINTS = "step int, block int, bucket int, n int, prints binary"


def fingerprints(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """64-bit fingerprints of the windows of ``width`` bytes that begin at the sorted ``starts``."""
    out = np.empty(len(starts), np.uint64)
    powers, inverse = (np.multiply.accumulate(np.full(SLICE + width, f % 2 ** 64, np.uint64))
                       for f in (FACTOR, pow(FACTOR, -1, 2 ** 64)))
    values = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)
    for at in range(0, len(data), SLICE):
        low, high = np.searchsorted(starts, (at, at + SLICE))
        if low < high:
            part, here = data[at:at + SLICE + width], starts[low:high] - at
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[part] * powers[:len(part)])))
            out[low:high] = (sums[here + width] - sums[here]) * inverse[here]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


class Block:
    """The texts of one block, as bytes in a row, and what is known of their repeated parts."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.length = length
        self.ids = rows.column("ids").to_pylist()
        self.texts = [t.as_py() for t in rows.column("text")]
        sizes = np.array([len(t) for t in self.texts])
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.ends = np.cumsum(sizes)
        self.begins = np.repeat(self.ends - sizes, sizes)
        self.copied = np.repeat([len(ids) > 1 for ids in self.ids], sizes)

    def fits(self, width: int) -> np.ndarray:
        """Whether a window of ``width`` bytes at each position ends within its text."""
        out = np.zeros(len(self.data), bool)
        if len(out) >= width:
            out[:len(out) - width + 1] = self.begins[width - 1:] == self.begins[:len(out) - width + 1]
        return out

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and the fingerprints of their windows.  These only narrow the search,
        so 48 bits are enough."""
        width = self.length - PERIOD + 1
        in_cover = np.isin(np.arange(PERIOD), COVER)
        at = np.flatnonzero(self.fits(width) & in_cover[(np.arange(len(self.data)) - self.begins) % PERIOD])
        return at, fingerprints(self.data, at, width) >> np.uint64(16)

    def repeated(self, at: np.ndarray, prints: np.ndarray, known: pa.Table, step: int) -> np.ndarray:
        """The positions whose fingerprint occurs twice in the block, or in another by what ``known`` says."""
        _, inverse, counts = np.unique(prints, return_inverse=True, return_counts=True)
        said = sorted((row["bucket"], row["n"], row["prints"]) for row in known.to_pylist() if row["step"] == step)
        elsewhere = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool) for _, n, bits in said]
        return at[(np.concatenate([*elsewhere, np.zeros(0, bool)]) | (counts > 1))[inverse] | self.copied[at]]

    def suffixes(self, known: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Positions from which a string of full length can be repeated, and its fingerprints."""
        samples = self.repeated(*self.samples(), known, 1)
        steps = np.bincount(np.maximum(samples - PERIOD + 1, 0), minlength=len(self.data) + 1)
        steps -= np.bincount(samples + 1, minlength=len(self.data) + 1)
        at = np.flatnonzero(self.fits(self.length) & (np.cumsum(steps[:-1]) > 0))
        return at, fingerprints(self.data, at, self.length)

    def without(self, at: np.ndarray) -> list[tuple[bytes, int, int, int]]:
        """Each text without the strings that begin at the positions; its bytes, those removed and their runs."""
        steps = np.zeros(len(self.data) + 1, np.int32)
        steps[at] += 1
        steps[at + self.length] -= 1
        gone, out = np.cumsum(steps[:-1]) > 0, []
        for end, text in zip(self.ends, self.texts):
            own = gone[end - len(text):end]
            n = int(np.count_nonzero(own))
            runs = int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])) if n else 0
            out.append((self.data[end - len(text):end][~own].tobytes() if n else text, len(text), n, runs))
        return out


def deal(prints: np.ndarray, step: int, block: int, buckets: int, bits: int) -> pa.Table:
    """The distinct fingerprints, sorted, in a row for each bucket of values.  Their first bytes
    come first, then their second ones, which compresses well."""
    bounds = np.array([(k << bits) // buckets for k in range(1, buckets)], np.uint64)
    prints = np.unique(prints)
    parts = np.split(prints, np.searchsorted(prints, bounds))
    rows = [(step, block, k, len(part), part.view(np.uint8).reshape(-1, 8).T.tobytes()) for k, part in enumerate(parts)]
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                    names=["step", "block", "bucket", "n", "prints"])


def find_shared(rows: pa.Table) -> pa.Table:
    """For each block's fingerprints in one bucket, a bit that says whether another block has it too."""
    parts = [np.frombuffer(p.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for p in rows.column("prints")]
    order = np.argsort(together := np.concatenate(parts))
    same = together[order[1:]] == together[order[:-1]]
    shared = np.zeros(len(together), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    bits = [np.packbits(part).tobytes() for part in np.split(shared, np.cumsum([len(p) for p in parts])[:-1])]
    return rows.set_column(rows.schema.get_field_index("prints"), "prints", pa.array(bits, pa.binary()))


def deal_texts(docs: DataFrame, n_blocks: int) -> DataFrame:
    """The texts in a table bucketed by block.  Equal texts meet in one block; each task joins
    those that it reads first, so many copies arrive as few rows."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            texts: dict[bytes, list] = {}
            size = 0
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    text = (text.as_py() or "").encode()
                    size += len(text) + 8
                    texts.setdefault(text, []).append(doc_id)
                    if size > BUCKET_BYTES:
                        yield from ((xxhash.xxh3_64_intdigest(t) % n_blocks, ids, t) for t, ids in texts.items())
                        texts, size = {}, 0
            yield from ((xxhash.xxh3_64_intdigest(t) % n_blocks, ids, t) for t, ids in texts.items())

        yield from in_parts(rows(), TEXTS, 2)

    table = f"text_blocks_{uuid.uuid4().hex}"
    (docs.select("doc_id", "text").mapInArrow(combine, "block int, ids array<long>, text binary")
     .repartition(n_blocks, "block").write.bucketBy(n_blocks, "block").sortBy("block")
     .option("compression", "zstd").option("path", scratch(docs.sparkSession, "text-blocks")).saveAsTable(table))
    return docs.sparkSession.table(table)


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), without the repeated parts of its text.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes that covers it starts
    at any other place of the collection too, the same text included.  All strings are judged
    on the input.  ``kept`` has the remaining bytes in a row, ``n_bytes``, ``n_removed`` and
    ``n_spans`` the text's bytes, those removed and their runs.  Null counts as empty; other
    columns are ignored; a row that repeats another is a second place like any other.
    """
    if length < PERIOD + 16:
        raise ValueError(f"length must be at least {PERIOD + 16}")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, buckets = (int(total // size) + 1 for size in (BLOCK_BYTES, BUCKET_BYTES))
    blocks = deal_texts(docs, n_blocks).groupBy("block")

    def send_samples(rows: pa.Table) -> pa.Table:
        return deal(Block(rows, length).samples()[1], 1, rows.column("block")[0].as_py(), buckets, 48)

    def send_suffixes(rows: pa.Table, known: pa.Table) -> pa.Table:
        return deal(Block(rows, length).suffixes(known)[1], 2, rows.column("block")[0].as_py(), buckets, 64)

    def remove(rows: pa.Table, known: pa.Table) -> pa.Table:
        block = Block(rows, length)
        found = block.without(block.repeated(*block.suffixes(known), known, 2))
        each = [(doc_id, *result) for ids, result in zip(block.ids, found) for doc_id in ids]
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*each), (pa.int64(), pa.binary(), *[pa.int64()] * 3))],
                        names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    samples = stored(blocks.applyInArrow(send_samples, PRINTS).groupBy("bucket").applyInArrow(find_shared, PRINTS),
                     "shared-samples")
    suffixes = stored(blocks.cogroup(samples.groupBy("block")).applyInArrow(send_suffixes, PRINTS)
                      .groupBy("bucket").applyInArrow(find_shared, PRINTS), "shared-suffixes")
    return blocks.cogroup(samples.union(suffixes).groupBy("block")).applyInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
