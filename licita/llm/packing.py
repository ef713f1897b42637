"""Packing tokenised documents into training sequences with hardly any padding.

Full windows are cut from long documents.  The remainders are dealt to windows by
Karmarkar-Karp differencing: partial partitions with the largest imbalances merge in
opposite order until every window holds nearly the same number of tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from licita.llm.byte_bpe import small_parts, whole_text_encoder
from licita.llm.storage import in_parts

CAPACITY = 1024
# Remainders that are packed together; bounds a task's memory to a few MB.
GROUP = 512
END_OF_TEXT = 0

Piece = tuple[int, int, bytes, int]  # document, start, packed ids, tokens of the document
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def differencing(sizes: list[int], windows: int) -> list[int]:
    """Window of each item such that the windows' sums are nearly equal."""
    def node(sums: np.ndarray, *below) -> tuple:
        order = np.argsort(-sums, kind="stable")
        return (sums[order[-1]] - sums[order[0]], next(ticket), sums[order] - sums[order[-1]], order, below)

    ticket = iter(range(2 * len(sizes) + 1))
    heap = [node(np.array([size] + [0] * (windows - 1)), k) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(heap, node(a[2] + b[2][::-1], a, b))
    # Walk down again: slots says in which window each sum of a partial partition ended up.
    found, todo = [0] * len(sizes), [(heap[0], np.arange(windows))] if heap else []
    while todo:
        (_, _, _, order, below), slots = todo.pop()
        unsorted = np.empty_like(slots)
        unsorted[order] = slots
        if len(below) == 1:
            found[below[0]] = int(unsorted[0])
        else:
            todo += [(below[0], unsorted), (below[1], unsorted[::-1])]
    return found


def cut(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[:4 * tokens], total), (doc_id, start + tokens, ids[4 * tokens:], total)


def fill_windows(pieces: list[Piece], capacity: int = CAPACITY) -> list[list[Piece]]:
    """The pieces in as few windows as can hold their tokens.

    The number of windows rises until their capacity is enough; differencing then makes
    them nearly equal.  What a window holds above its capacity is cut off and goes where
    room is left.
    """
    sizes = [len(p[2]) // 4 for p in pieces]
    windows: list[list[Piece]] = [[] for _ in range(-(-sum(sizes) // capacity))]
    room = [capacity] * len(windows)
    spare: list[Piece] = []

    def put(piece: Piece, k: int) -> None:
        fits, rest = cut(piece, room[k])
        if fits[2]:
            windows[k].append(fits)
            room[k] -= len(fits[2]) // 4
        if rest[2]:
            spare.append(rest)

    for piece, k in zip(pieces, differencing(sizes, len(windows))):
        put(piece, k)
    open_windows = [k for k, left in enumerate(room) if left]
    while spare:
        put(spare.pop(), open_windows[-1])
        if not room[open_windows[-1]]:
            open_windows.pop()
    return windows


def sequences(documents: Iterator[tuple[int, bytes]], capacity: int = CAPACITY, group: int = GROUP) -> Iterator[list[Piece]]:
    """Sequences of pieces; all but the last ones are full."""
    waiting: list[Piece] = []
    for doc_id, ids in documents:
        total = len(ids) // 4
        rest: Piece = (doc_id, 0, ids, total)
        while len(rest[2]) >= 4 * capacity:
            full, rest = cut(rest, capacity)
            yield [full]
        if rest[2]:
            waiting.append(rest)
        if len(waiting) >= group:
            later, over = [], sum(len(p[2]) for p in waiting) // 4 % capacity
            while over:  # tokens beyond the last full window wait for the next group
                piece = waiting.pop()
                size = len(piece[2]) // 4
                first, last = cut(piece, max(0, size - over))
                waiting += [first] if first[2] else []
                later.append(last)
                over -= len(last[2]) // 4
            yield from fill_windows(waiting, capacity)
            waiting = later
    yield from fill_windows(waiting, capacity)


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """Pieces of all documents, dealt to sequences of at most ``capacity`` tokens.

    A document is its text's ids by the tokenizer ``definition`` and the id ``end``; null
    and empty texts are that id alone.  Each row is one piece: ``doc_id``, ``start`` in the
    document, packed ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` there.  Each
    task packs its own rows, without a shuffle, and leaves at most one window unfilled.
    Read ``docs`` from a table, so that a repeated task packs the same rows.  Rows that
    repeat an id are packed one by one; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = whole_text_encoder(definition)
        first_id = TaskContext.get().partitionId() << 36

        def documents() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                doc_ids = iter(batch.column("doc_id").to_pylist())
                for texts in small_parts(batch.column("text")):
                    for ids in encode([text or "" for text in texts.to_pylist()]):
                        yield next(doc_ids), np.array([*ids, end], "<u4").tobytes()

        def rows() -> Iterator[tuple]:
            for k, pieces in enumerate(sequences(documents(), capacity)):
                offset = 0
                for doc_id, start, ids, total in pieces:
                    yield doc_id, start, ids, total, first_id + k, offset
                    offset += len(ids) // 4

        yield from in_parts(rows(), SCHEMA, 2)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
