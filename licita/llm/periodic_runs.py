"""Runs of periodic text: stretches of words that repeat a shorter sequence over and over.

Words are appended to a suffix automaton.  The states that hold the suffixes of the text so far
form a path in its tree of links; link-cut trees keep, for every part of such a path, where its
words last ended.  Appending a word colours the whole path anew, and where a part's last end
lies no further back than the part is long, the two occurrences touch: a square, which is then
extended to the whole run.  The number of parts recoloured grows with n log n, whatever the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from licita.llm.storage import in_parts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A run holds its period at least this many times, and at least this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6

Run = tuple[int, int, int]  # first word, words, period
SCHEMA = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])


class LastEnds:
    """Link-cut trees over the automaton's links, with the last end of each part's words.

    Each part of a path is a splay tree ordered by depth; all its states share one last end,
    kept at the tree's root.  State 0 stands for none, state 1 for the empty word.
    """

    def __init__(self) -> None:
        self.parent, self.shallow, self.deep, self.end = ([0, 0] for _ in range(4))

    def add(self, above: int) -> int:
        """A new state below ``above``, in a part of its own."""
        for column, value in ((self.parent, above), (self.shallow, 0), (self.deep, 0), (self.end, 0)):
            column.append(value)
        return len(self.parent) - 1

    def insert_above(self, state: int) -> int:
        """A new state between ``state`` and the one above it, in the same part."""
        self.to_root(state)
        new = self.add(state)
        self.shallow[new] = upper = self.shallow[state]
        if upper:
            self.parent[upper] = new
        self.shallow[state] = new
        return new

    def to_root(self, x: int) -> None:
        """Make ``x`` the root of its part's tree."""
        parent, left, right = self.parent, self.shallow, self.deep
        while (p := parent[x]) and (left[p] == x or right[p] == x):
            g = parent[p]
            if g and (left[g] == p or right[g] == p):
                self.rotate(p if (left[g] == p) == (left[p] == x) else x)
            self.rotate(x)

    def rotate(self, x: int) -> None:
        """Let ``x`` and the node above it in its tree change places."""
        parent, left, right = self.parent, self.shallow, self.deep
        up = parent[x]
        top = parent[up]
        if left[up] == x:
            left[up] = child = right[x]
            right[x] = up
        else:
            right[up] = child = left[x]
            left[x] = up
        if child:
            parent[child] = up
        parent[up], parent[x] = x, top
        if left[top] == up:
            left[top] = x
        elif right[top] == up:
            right[top] = x
        self.end[x] = self.end[up]

    def recolour(self, state: int, end: int) -> list[tuple[int, int]]:
        """Give the path from ``state`` up a new last end.  Returns the deepest state of each part
        passed and the part's last end until now, from the deepest part up."""
        parent, deep, ends = self.parent, self.deep, self.end
        passed, below, x = [], 0, state
        while x:
            self.to_root(x)
            passed.append((x, ends[x]))
            if deep[x]:
                ends[deep[x]] = ends[x]
            deep[x] = below
            below, x = x, parent[x]
        ends[below] = end
        return passed


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """Last word and period of squares, at least one for each run and period in it."""
    tree = LastEnds()
    length, link, following = [0, 0], [0, 0], [{}, {}]
    last = 1
    for at, word in enumerate(words):
        p = last
        length.append(length[last] + 1)
        following.append({})
        new = len(length) - 1
        while p and word not in following[p]:
            following[p][word] = new
            p = link[p]
        above = following[p][word] if p else 1
        tree.add(0)
        link.append(above)
        if p and length[above] > length[p] + 1:
            copy = tree.insert_above(above)
            length.append(length[p] + 1)
            following.append(following[above].copy())
            link.append(link[above])
            link[above] = link[new] = copy
            whole = above
            while p and following[p].get(word) == whole:
                following[p][word] = copy
                p = link[p]
            above = copy
        tree.parent[new] = above
        last = new
        passed = tree.recolour(new, at)
        for (state, end), (shorter, _) in zip(passed[1:], [*passed[2:], (0, 0)]):
            if length[shorter] < at - end <= length[state]:
                yield at, at - end


def stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Parts of the text outside which no run can lie.

    After its first period, each word of a run has occurred no further back than a third of the
    words that follow this period, so a word that recurs later than that parts the text.
    """
    order = np.argsort(words, kind="stable")
    back = np.full(len(words), len(words) + 1)
    same = words[order[1:]] == words[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    starts, ends = np.array([0]), np.array([len(words)])
    while True:
        limits = np.zeros(len(words) + 1, np.int64)
        np.add.at(limits, starts, (ends - starts) // (LEAST_REPEATS - 1))
        np.add.at(limits, ends, -((ends - starts) // (LEAST_REPEATS - 1)))
        inside = np.concatenate(([False], back <= np.cumsum(limits[:-1]), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        new_starts, new_ends = edges[::2], edges[1::2]
        if len(new_starts) == len(starts) and (new_starts == starts).all() and (new_ends == ends).all():
            break
        starts, ends = new_starts, new_ends
    found: list[tuple[int, int]] = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        start -= (end - start) // (LEAST_REPEATS - 1)
        if found and start < found[-1][1]:
            start, _ = found.pop()
        found.append((max(0, start), end))
    return found


def find_runs(words: list[int]) -> list[Run]:
    """All runs of the words, by start and period."""
    found = []
    for first, end in stretches(np.array(words, np.int64)) if len(words) >= LEAST_WORDS else []:
        known: dict[int, int] = {}  # where the last run of each period ends
        part = words[first:end]
        for at, period in squares(part):
            if at < known.get(period, 0):
                continue
            start, stop = at + 1 - 2 * period, at + 1
            while start and part[start - 1] == part[start - 1 + period]:
                start -= 1
            while stop < len(part) and part[stop] == part[stop - period]:
                stop += 1
            known[period] = stop
            if stop - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.append((first + start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each row's ``text``.

    A run is a longest stretch of words in which words one period apart are equal, for the
    smallest such period, at least four periods and six words long.  ``runs`` lists each run's
    first word (from 0), length and period by start, then period; ``collapsed`` is the text's
    words, joined by spaces, without those that any run holds after its first period.

    Words are separated by ASCII white space.  Null and empty texts have no runs and an empty
    ``collapsed``.  Rows are judged one by one, repeated ones too; other columns are ignored.
    Periodic stretches need about a kilobyte of memory a word, other text almost none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    words = WORD.findall(text.as_py() or "")
                    numbers: dict[str, int] = {}
                    runs = find_runs([numbers.setdefault(word, len(numbers)) for word in words])
                    for start, length, period in runs:
                        words[start + period:start + length] = [None] * (length - period)
                    yield doc_id, [dict(zip(("start", "length", "period"), r)) for r in runs], " ".join(filter(None, words))

        yield from in_parts(rows(), SCHEMA, 2)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document ``n_runs``, the run that repeats its period most often (``start``, ``length``,
    ``period`` and the thousandfold ``exponent_milli``; equal ones by start, then period; null
    without runs), and digests of the list of runs and of the collapsed text."""

    def more_often(found: Column, run: Column) -> Column:
        more = found.isNull() | (run["length"] * found["period"] > found["length"] * run["period"])
        return F.when(more, run).otherwise(found)

    found = collapse_runs(docs)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", F.aggregate("runs", none, more_often)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
