"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

A register holds the smallest of a document's hashed shingles under its own hash
function, taken as an exponential value and truncated to a power of a base: a byte that
merges by maximum and agrees between two documents about as often as their sets overlap.
Bands of registers propose links; the joint likelihood of all registers discards most wrong
ones; the rest are confirmed on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from licita.llm.components import connected_components
from licita.llm.storage import stored

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
BASE = 1.1
LARGEST = 20.0  # exponential value of register 0; a larger minimum is as good as impossible
# Standard errors that an estimate may lie below the threshold before a link is discarded.
SLACK = 5
# Members of a band's bucket that one task compares with as many others.
BLOCK = 1000

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(1, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
INCREMENTS = _random.integers(0, 1 << 63, REGISTERS, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; A-Z count as a-z.  Fewer
    words form one shingle; a text without words has none."""
    words = (text or "").encode().lower().split()
    if 0 < len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - width + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers, one byte each, of a non-empty set."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        values = np.multiply.outer(MULTIPLIERS, shingles[at:at + 512])
        values += INCREMENTS[:, None]
        np.minimum(least, values.min(1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16))
    return np.clip(np.floor(np.log(LARGEST / exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def likely_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the registers (one row per pair) and set sizes fit a similarity near or above ``threshold``.

    The similarity with the highest joint likelihood of the numbers of greater, smaller and
    equal registers is compared with the threshold less SLACK standard errors.
    """
    greater, less = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - greater - less
    share = n_a / (n_a + n_b)
    similarity = np.linspace(0, 1, 101)[None, :]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    more = np.clip(chance(share[:, None] - (1 - share[:, None]) * similarity), 1e-9, 1)
    fewer = np.clip(chance(1 - share[:, None] - share[:, None] * similarity), 1e-9, 1)
    likelihood = (greater[:, None] * np.log(more) + less[:, None] * np.log(fewer)
                  + equal[:, None] * np.log(np.clip(1 - more - fewer, 1e-9, 1)))
    best = similarity[0, likelihood.argmax(1)]
    return best >= threshold - SLACK * np.sqrt(threshold * (1 - threshold) / a.shape[1])


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, set size, a digest of the whole set and the registers of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                pa.array((xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets), pa.binary()),
                pa.array((sketch(s).tobytes() if len(s) else None for s in sets), pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, registers binary")


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and full shingle set of the documents in ``ids`` (``doc_id``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    chosen = docs.select("doc_id", "text").hint("merge").join(ids.distinct(), "doc_id", "left_semi")
    return stored(chosen.mapInArrow(run, "id long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")


def confirm(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets overlap by at least ``percent`` of their union."""
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    shared = F.size(F.array_intersect("x", "y")).cast("long")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) that the likelihood of their registers doesn't rule out."""
    both = pairs
    for side in "ab":
        both = both.join(sketches.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                         F.col("registers").alias(f"r_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                r_a, r_b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                            for c in ("r_a", "r_b"))
                n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                yield batch.select(["a", "b"]).filter(pa.array(likely_similar(r_a, r_b, n_a, n_b, threshold)))

    return both.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(run, "a long, b long")


def joining_links(components: np.ndarray, blocks: np.ndarray, same_block: bool, values: np.ndarray, starts: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links between members of different components, at most one for each two components joined.

    ``values`` has the members' shingles one after the other, ``starts`` where each member's
    begin.  Members of one component are never compared, and links join components at once.
    """
    components, links = components.copy(), []
    _, shingles = np.unique(values, return_inverse=True)
    sizes = np.diff(np.append(starts, len(values)))
    marked = np.zeros(len(values), np.int32)
    for k in range(len(starts) - 1):
        others = components != components[k]
        others[:k + 1] = False
        if not same_block:
            others &= blocks != blocks[k]
        if others.any():
            own = shingles[starts[k]:starts[k] + sizes[k]]
            marked[own] = 1
            shared = np.add.reduceat(marked[shingles], starts)
            marked[own] = 0
            for other in np.flatnonzero(others & (100 * shared >= percent * (sizes + sizes[k] - shared))):
                if components[other] != components[k]:
                    links.append((k, int(other)))
                    components[components == components[other]] = components[k]
    return links


def link_remaining(members: DataFrame, percent: int) -> DataFrame:
    """The links (``a``, ``b``) that still join different components within a bucket.

    ``members`` has ``bucket``, ``doc_id``, ``component`` and ``shingles``.  Large buckets are cut into
    blocks, and each task compares two blocks, so no task holds a whole bucket.
    """
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("size")), "bucket-sizes")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (members.join(sizes, "bucket")
             .withColumn("own", F.pmod(F.xxhash64("doc_id", "bucket"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(rows: pa.Table) -> pa.Table:
        sets = rows.column("shingles").combine_chunks()
        lengths = sets.value_lengths().to_numpy()
        ids, components, own, low, high = (rows.column(c).to_numpy() for c in ("doc_id", "component", "own", "low", "high"))
        links = joining_links(components, own, low[0] == high[0], sets.flatten().to_numpy(), np.cumsum(lengths) - lengths, percent)
        return pa.table([pa.array((ids[pair[k]] for pair in links), pa.int64()) for k in range(2)], names=["a", "b"])

    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the sets of their runs of ``width`` words overlap by at least
    ``percent`` of their union; ``component_id`` is the smallest id that links lead to, and
    that document is ``kept``.  Texts without words stand alone.  Rows that repeat an id must
    repeat its text; rows without an id are never linked.  Other columns are ignored.

    Documents with equal sets are one class from the start.  Within each bucket of equal band
    values all members are first compared with one of them.  That joins nearly all true
    groups, so only members of different components are left to compare with each other.
    """
    threshold = percent / 100
    sketches = stored(sketch_documents(docs, width), "sketches")
    classes = stored(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles", "registers")
                     .agg(F.min("doc_id").alias("doc_id")), "set-classes")
    bands = classes.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "registers").select(
        "doc_id", F.xxhash64("band", F.substring("registers", F.col("band") * ROWS + 1, F.lit(ROWS))).alias("bucket"))
    first = stored(bands.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
                   .where("size > 1"), "bucket-heads")
    members = stored(bands.join(first, "bucket").where("doc_id <> first"), "bucket-members")
    pairs = _likely(members.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), classes, threshold)
    links = stored(confirm(docs, stored(pairs, "likely-pairs"), width, percent), "links")

    joined = stored(connected_components(links), "components")
    component = F.coalesce("component", "doc_id").alias("component")
    open_members = members.where("size > 2").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", component)
    mixed = stored(open_members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                   .where("x <> y").select("bucket"), "mixed-buckets")
    rest = stored(open_members.join(mixed, "bucket"), "open-members")
    sets = shingle_sets(docs, rest.select("doc_id"), width).withColumnRenamed("id", "doc_id")
    more = link_remaining(rest.join(sets, "doc_id"), percent)
    components = stored(connected_components(links.union(stored(more, "more-links"))), "components")

    named = stored(classes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .select("set_key", component), "class-components")
    found = sketches.join(named, "set_key", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all its columns; of each group of near duplicates only the smallest id stays."""
    dropped = group_near_duplicates(docs, width, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
