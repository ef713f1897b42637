"""Hard negatives for contrastive training: rows of another label that lie close to an anchor,
but not as close as its positives.

Candidates are ordered along a Hilbert curve and stored as blocks, each with the least and
greatest value of every dimension.  Interval arithmetic on these bounds says how large and how
small an anchor's score can be within a block, so only blocks that can hold a row of one of its
windows are read for it.  Scores are integers: the order of rows is the same on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from licita.llm.storage import stored

BLOCK_ROWS = 1024
# Rows of candidates that one task scores for a group of anchors, and bounds that it compares.
SHARD_ROWS, SHARD_ZONES = 16_384, 16_384
# The curve runs through this many leading dimensions, each cut in 2 ** CURVE_BITS steps.
CURVE_DIMENSIONS, CURVE_BITS = 8, 6
# Components are held to this range after scaling, so that all sums stay exact.
LARGEST = 1 << 20

ROW = "vec_id long, label long, curve long, vector binary"
BLOCK = "block long, first_label long, last_label long, low binary, high binary, ids binary, labels binary, vectors binary"
PAIR = "slot long, block long"
SCORE = "anchor_id long, other_id long, score long, row long"


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on a Hilbert curve of each row of ``points``, whole numbers below 2 ** ``bits``."""
    axes = [column.astype(np.int64) for column in points.T]
    for bit in (1 << b for b in range(bits - 1, 0, -1)):  # undo the turns of each level
        for k, axis in enumerate(axes):
            high = (axis & bit) > 0
            swap = np.where(high, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] = np.where(high, axes[0] ^ (bit - 1), axes[0] ^ swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):  # Gray code
        axes[k] = axes[k] ^ axes[k - 1]
    turned = np.zeros(len(points), np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turned ^= np.where(axes[-1] & bit, bit - 1, 0) if axes else 0
    found = np.zeros(len(points), np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            found = found << 1 | ((axis ^ turned) >> b & 1)
    return found


def matrix(packed: list[bytes], width: int = 0) -> np.ndarray:
    """Packed 32-bit vectors as rows of at least ``width`` columns; shorter ones end in zeros."""
    width = max([width, *(len(v) // 4 for v in packed)])
    return np.frombuffer(b"".join(v.ljust(4 * width, b"\0") for v in packed), "<i4").reshape(len(packed), width).astype(float)


def scaled_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with whole-number vectors and their place on the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False).astype(int))
            raw = column.flatten().to_numpy(zero_copy_only=False).astype(float)
            whole = np.clip(np.floor(scale * raw), -LARGEST, LARGEST).astype("<i4")
            packed = [part.tobytes() for part in np.split(whole, ends[:-1])] if len(ends) else []
            leading = matrix([v[:4 * CURVE_DIMENSIONS] for v in packed], CURVE_DIMENSIONS) / scale
            steps = (0.5 + np.arctan(8 * leading) / np.pi) * (1 << CURVE_BITS)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(
                hilbert_positions(steps.astype(np.int64), CURVE_BITS)), pa.array(packed, pa.binary())], ["vec_id", "label", "curve", "vector"])

    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                           & F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(run, ROW)


def along_curve(rows: DataFrame) -> DataFrame:
    """The rows in order of label and curve; ids spread equal vectors over the partitions.
    Copies of a row come to the same partition, where one of them stays."""
    order = ["label", "curve", "vec_id"]
    return rows.repartitionByRange(*order).dropDuplicates().sortWithinPartitions(*order)


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Blocks of BLOCK_ROWS successive rows, numbered uniquely over all tasks."""
    number, waiting = TaskContext.get().partitionId() << 32, None
    for batch in batches:
        waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch])] if waiting else [pa.Table.from_batches([batch])])
        while waiting.num_rows >= BLOCK_ROWS:
            yield number, waiting.slice(0, BLOCK_ROWS)
            number, waiting = number + 1, waiting.slice(BLOCK_ROWS)
    if waiting and waiting.num_rows:
        yield number, waiting


def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its bounds and, apart from them, its rows by ascending id."""
    for number, rows in in_blocks(batches):
        rows = rows.sort_by("vec_id")
        ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        vectors = matrix(rows.column("vector").to_pylist())
        values = [number, labels.min(), labels.max(), *(v.astype("<i4").tobytes() for v in (vectors.min(0), vectors.max(0))),
                  ids.tobytes(), labels.tobytes(), vectors.astype("<i4").tobytes()]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in BLOCK.split(", ")])


def number_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, rows in in_blocks(batches):
        yield from rows.append_column("chunk", pa.array(np.full(rows.num_rows, number))).to_batches()


class Anchors:
    """A group of anchors with the lowest and highest scores of their windows, if there are any."""

    def __init__(self, rows: pa.Table, width: int = 0) -> None:
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        self.vectors = matrix(rows.column("vector").to_pylist(), width)
        self.windows = None
        if "lowest" in rows.column_names:
            lowest, highest = (rows.column(c).to_pylist() for c in ("lowest", "highest"))
            most = max(map(len, lowest), default=0)
            self.windows = (np.array([w + [1] * (most - len(w)) for w in lowest]).reshape(len(lowest), most),
                            np.array([w + [0] * (most - len(w)) for w in highest]).reshape(len(lowest), most))

    def need(self, first: np.ndarray, last: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which anchor (row) must read which block (column), given the blocks' bounds."""
        label = self.labels[:, None]
        if self.windows is None:
            return (first <= label) & (label <= last)
        above, below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = above @ high.T + below @ low.T, above @ low.T + below @ high.T
        lowest, highest = self.windows
        open_windows = lowest <= highest
        floor = np.where(open_windows, lowest, 1 << 62).min(1, initial=1 << 62)[:, None]
        ceiling = np.where(open_windows, highest, -1 << 62).max(1, initial=-1 << 62)[:, None]
        return (most >= floor) & (least <= ceiling) & ((first != label) | (last != label))


def needed_blocks(key, anchors: pa.Table, zones: pa.Table) -> pa.Table:
    """Blocks that at least one anchor of the group must read."""
    wanted = []
    if anchors.num_rows and zones.num_rows:
        width = max(len(v) // 4 for c in (anchors["vector"], zones["low"]) for v in c.to_pylist())
        low, high = (matrix(zones[c].to_pylist(), width) for c in ("low", "high"))
        need = Anchors(anchors, width).need(zones["first_label"].to_numpy(), zones["last_label"].to_numpy(), low, high)
        wanted = zones["block"].to_numpy()[need.any(0)].tolist()
    return pa.table({"slot": pa.array([key[0].as_py()] * len(wanted), pa.int64()), "block": pa.array(wanted, pa.int64())})


NONE = -1 << 52  # below every score


def score_blocks(most: int) -> Callable:
    """A function that finds each anchor's ``most`` best rows in some blocks: among those of its
    own label, or, where it has windows, among the others for each window."""

    def run(key, anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if anchors.num_rows and blocks.num_rows:
            width = max(len(v) // 4 for c in (anchors["vector"], blocks["low"]) for v in c.to_pylist())
            for at in range(0, anchors.num_rows, BLOCK_ROWS):
                group = Anchors(anchors.slice(at, BLOCK_ROWS), width)
                windows = list(zip(group.windows[0].T, group.windows[1].T)) if group.windows else [(None, None)]
                kept = [np.stack([np.full((len(group.ids), most), first) for first in (NONE, 0, 0)]) for _ in windows]
                for block in blocks.to_batches(max_chunksize=1):
                    add_block(group, windows, kept, {c: v[0] for c, v in block.to_pydict().items()}, width)
                for scores, ids, rows in kept:
                    at_anchor, k = np.nonzero(scores > NONE)
                    found.append(np.stack((group.ids[at_anchor], ids[at_anchor, k], scores[at_anchor, k], rows[at_anchor, k]), 1))
        unique = np.unique(np.concatenate(found or [np.empty((0, 4), np.int64)]), axis=0)  # a row can lie in several windows
        return pa.table(dict(zip(("anchor_id", "other_id", "score", "row"), map(pa.array, np.ascontiguousarray(unique.T)))))

    return run


def add_block(group: Anchors, windows: list, kept: list[np.ndarray], block: dict, width: int) -> None:
    """Merge a block's rows into the best scores, ids and row numbers found so far."""
    bounds = [np.array([block[c]]) for c in ("first_label", "last_label")] + [matrix([block[c]], width) for c in ("low", "high")]
    use = np.nonzero(group.need(*bounds)[:, 0])[0]
    ids, labels = (np.frombuffer(block[c], "<i8") for c in ("ids", "labels"))
    vectors = np.frombuffer(block["vectors"], "<i4").reshape(len(ids), -1 if block["vectors"] else 0).astype(float)
    scores = (group.vectors[use, :vectors.shape[1]] @ vectors.T).astype(np.int64)
    same = group.labels[use, None] == labels
    for (lowest, highest), best in zip(windows, kept):
        fits = same & (group.ids[use, None] != ids) if lowest is None else (
            ~same & (scores >= lowest[use, None]) & (scores <= highest[use, None]))
        fits &= scores >= best[0, use, -1:]
        some = fits.any(1)
        # A unique key for each row: its score, then its place from the end, as ids ascend.
        keys = np.where(fits[some], scores[some] * BLOCK_ROWS + np.arange(BLOCK_ROWS - 1, BLOCK_ROWS - 1 - len(ids), -1), NONE * BLOCK_ROWS)
        most, to = best.shape[2], use[some]
        if len(ids) > most:
            keys = np.partition(keys, -most, axis=1)[:, -most:]
        place = np.minimum(BLOCK_ROWS - 1 - keys % BLOCK_ROWS, len(ids) - 1)
        merged = np.concatenate((best[:, to], np.stack((keys // BLOCK_ROWS, ids[place], block["block"] * BLOCK_ROWS + place))), axis=2)
        order = np.lexsort((merged[1], -merged[0]), axis=-1)[:, :most]
        best[:, to] = np.take_along_axis(merged, order[None], axis=2)


def closest(anchors: DataFrame, blocks: DataFrame, most: int) -> DataFrame:
    """``anchor_id``, ``other_id`` and ``score`` of candidates that include each anchor's best rows.

    Anchors and blocks meet group by group: a task holds some thousand of each, however many
    there are, and a block goes only to groups with an anchor that needs it.
    """
    n_blocks, n_anchors = blocks.count(), anchors.count()
    slots, parts = (max(1, -(-n // size)) for n, size in ((n_anchors, BLOCK_ROWS), (n_blocks, SHARD_ZONES)))
    shards = max(1, -(-n_blocks * BLOCK_ROWS // SHARD_ROWS))

    def dealt(column: str, groups: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(groups))

    def each(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))

    anchors = anchors.withColumn("slot", dealt("chunk", slots))
    zones = blocks.select("block", "first_label", "last_label", "low", "high", dealt("block", parts).alias("part"), each(slots).alias("slot"))
    pairs = (anchors.withColumn("part", each(parts)).groupBy("slot", "part").cogroup(zones.groupBy("slot", "part"))
             .applyInArrow(needed_blocks, PAIR).withColumn("shard", dealt("block", shards)))
    pairs = stored(pairs, "needed-blocks")
    used = pairs.select(F.col("slot").alias("slot"), F.col("shard").alias("shard")).distinct()
    left = anchors.join(used, "slot").groupBy("slot", "shard")
    right = blocks.join(pairs, "block").groupBy("slot", "shard")
    return left.cogroup(right).applyInArrow(score_blocks(most), SCORE)


def first_ranks(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``; other columns are
    ignored.  A row's score is its inner product with the anchor, each component first
    multiplied by ``scale`` and rounded down; higher scores come first, then smaller ids.
    An anchor's positives are its first rows of its own label.  Negatives are the first rows
    of other labels whose score is ``lowest`` to ``highest`` percent of the positive's, so
    a positive with a negative score has none.

    Rows without an id, a label, a vector or with a missing or infinite component take no part.
    Shorter vectors count as ending in zeros, and scaled components beyond 2 ** 20 as that.  An
    anchor whose id repeats is one anchor, with the first of its rows by label and vector, and
    rows with the anchor's id are none of its positives.  Copies of a candidate count once; rows
    that share only its id count one by one.
    """
    rows = scaled_rows(vectors, scale)
    blocks = stored(along_curve(rows).mapInArrow(write_blocks, BLOCK), "vector-blocks")
    one = scaled_rows(vectors.where(is_anchor), scale).groupBy("vec_id").agg(F.min(F.struct("label", "curve", "vector")).alias("row"))
    anchors = stored(along_curve(one.select("vec_id", "row.*")).mapInArrow(number_anchors, f"{ROW}, chunk long"), "anchors")

    found = stored(first_ranks(closest(anchors, blocks, positives), ["anchor_id"], positives)
                   .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    bound = F.col("positive_score")
    windows = found.select("anchor_id", F.ceil(bound * lowest / F.lit(100).cast("decimal(3,0)")).cast("long").alias("lowest"),
                           F.floor(bound * highest / F.lit(100).cast("decimal(3,0)")).cast("long").alias("highest"))
    listed = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("lowest", "highest")).alias("w")).select("vec_id", "w.lowest", "w.highest")
    others = closest(anchors.join(listed, "vec_id"), blocks, negatives)
    near = others.join(found, "anchor_id").where((F.col("score") * 100 >= bound * lowest) & (F.col("score") * 100 <= bound * highest))
    return first_ranks(near, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
