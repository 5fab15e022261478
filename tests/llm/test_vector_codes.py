"""Vector codes against plain comparisons of everything; vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cadastra.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, label string, trees string"


def plainly(vectors, parts, entries, rounds):
    points = np.array(vectors).reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = points[:, :entries].copy()
    nearest = lambda: [((points[p][:, None] - books[p]) ** 2).sum(-1) for p in range(parts)]
    for _ in range(rounds):
        for p, away in enumerate(nearest()):
            for k in range(books.shape[1]):
                if (mine := points[p][away.argmin(1) == k]).size:
                    books[p, k] = mine.sum(0) // len(mine)
    away = nearest()
    return books, np.array([a.argmin(1) for a in away]).T, sum(a.min(1) for a in away)


@pytest.mark.parametrize("spread, entries", [(0.02, 9), (1.0, 9), (40.0, 1)])
def test_codes_equal_plain_comparisons(spark, spread, entries):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 12))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=12)).tolist(), "a" if i % 3 else None, "") for i in range(700)]
    rows += [(700 + i, rows[5][1], "copies", "") for i in range(300)]
    rows += [(2000, [1e9] * 12, "far", ""), (2001, [-0.001] * 12, "far", ""), (2002, [-0.001] * 12, "far", "")]
    good = {r[0]: np.clip(np.floor(np.array(r[1], dtype=np.float32).astype(float) * 256), -(1 << 26), 1 << 26).astype(np.int64) for r in rows}
    rows += [(-1, None, "", ""), (-2, [None] * 12, "", ""), (-3, [math.nan] * 12, "", ""), (-4, [math.inf] * 12, "", ""), (5000, [1.0], "", "")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, COLUMNS).repartition(3), parts=4, entries=entries)
    want_books, codes, errors = plainly(list(good.values()), 4, entries, 2)
    assert (books == want_books).all()
    got = {r["vec_id"]: (list(r["code"]), r["error"], r["label"]) for r in coded.collect()}
    labels = {r[0]: r[2] for r in rows}
    assert got == {i: (codes[k].tolist(), errors[k], labels[i]) for k, i in enumerate(good)}


def test_every_subtree_lies_within_its_radius():
    vectors = np.random.default_rng(1).integers(-50, 50, size=(500, 6))
    trees = vector_codes.build_trees(vectors, 2)
    assert sorted(zip(trees.vector.tolist(), map(tuple, trees.points.tolist()))) == sorted(
        (i, tuple(part)) for i, v in enumerate(vectors.tolist()) for part in (v[:3], v[3:])
    )
    for low, high, radius, child, children in zip(trees.low, trees.high, trees.radius, trees.child, trees.children):
        assert np.sqrt(((trees.points[low:high] - trees.points[low]) ** 2).sum(1)).max() == radius
        below = sorted((trees.low[k], trees.high[k]) for k in range(child, child + children))
        assert not below or [low, *(b for _, b in below)] == [*(a for a, _ in below), high]


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, "", "")]):
        coded, books = vector_codes.compress(spark.createDataFrame(rows, COLUMNS))
        assert coded.count() == 0 and books.size == 0
