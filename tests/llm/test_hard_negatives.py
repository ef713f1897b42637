"""Hard negatives equal those of a search through all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from licita.llm import hard_negatives
from licita.llm.hard_negatives import hilbert_positions, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, block string"


def usable(row: tuple) -> bool:
    return None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[1])


def search(rows: list[tuple], anchors: list[int]) -> set[tuple]:
    vectors = {r[0]: ([math.floor(256 * float(np.float32(x))) for x in r[1]], r[2]) for r in rows if usable(r)}
    found = set()
    for anchor in set(anchors) & set(vectors):
        vector, label = vectors[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), k, other) for k, (v, other) in vectors.items() if k != anchor)
        for positive, k, _ in [s for s in scores if s[2] == label][:5]:
            near = [(-s, other) for s, other, kind in scores if kind != label and -30 * positive <= -100 * s <= -90 * positive]
            found |= {(anchor, k, rank, other, -positive, s) for rank, (s, other) in enumerate(near[:10], 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    chosen = random.Random(2)
    centres = [[chosen.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    made = [(k, [x + chosen.gauss(0, 0.5) for x in chosen.choice(centres)], chosen.randrange(4), 0.0, "x") for k in range(700)]
    made += [(k, centres[0], k % 2, None, None) for k in range(700, 900)]  # one very common vector
    return made + [(900, None, 1, 0.0, ""), (901, [1.0, None], 1, 0.0, ""), (902, [1.0, math.nan], 1, 0.0, ""), (903, [], 2, 0.0, ""),
                   (904, [math.inf], 1, 0.0, ""), (905, centres[1], None, 0.0, ""), (906, [2.0], 3, 0.0, ""), (None, centres[1], 1, 0.0, "")]


def test_all_rows_are_searched_in_small_blocks(spark, rows, monkeypatch):
    for name, size in (("BLOCK_ROWS", 64), ("SHARD_ROWS", 200), ("SHARD_ZONES", 5)):
        monkeypatch.setattr(hard_negatives, name, size)
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(table, table["vec_id"] % 6 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == search(rows, list(range(0, 910, 6)))


def test_empty_tables_and_repeated_rows(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty["vec_id"] == 1).count() == 0
    pair = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), *[(2, [1.0, 0.0], 1)] * 9, (3, [0.5, 0.5], 2), (3, [0.5, 0.5], 2), (3, [0.5, 0.5], 3)]
    table = spark.createDataFrame(pair, "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r)[:4] for r in mine_hard_negatives(table, table["vec_id"] == 1).collect())
    assert got == [(1, 2, 1, 3), (1, 2, 2, 3)]


def test_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = grid[np.argsort(hilbert_positions(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()
