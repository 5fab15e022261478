"""Compressing embeddings to a few bytes each by product quantisation.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in a codebook of its own.  Codebooks are trained by Lloyd's
rounds: assign every part to its nearest entry, then move each entry to the
mean of its parts.

Vectors don't change between rounds, so each task arranges its own once: for
each part, a cover tree, in which every level halves the radius of its nodes.
A node's points lie next to each other, so running totals give the sum of any
subtree at once.  In a round, a node whose radius is small against the gap
between its nearest and second nearest entry goes to the nearest as a whole,
by the triangle inequality; only the others descend, down to comparisons of
single points.  The result is exactly that of comparing everything.

Components are whole numbers, so sums don't depend on the order of rows.
Between rounds, only the codebooks and their sums pass the driver.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.tables import load
from cadastra.operators.joins import broadcast_if_small
from cadastra.session import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiples of 1 / SCALE, rounded down.
SCALE = 256
#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Vectors arranged together, and points too few to be divided further.
BLOCK_VECTORS = 2048
FEW_POINTS = 8


@dataclass
class CoverTrees:
    """The parts of a block of vectors, a tree for each position.

    ``points[i]`` is a part of vector ``vector[i]``.  Node ``k`` holds the
    points from ``low[k]`` to ``high[k]``; the first is its centre, and none
    is further from it than ``radius[k]``.  Its children are the ``children[k]``
    nodes from ``child[k]`` on.  Node ``p`` is the root for position ``p``.
    """

    points: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f.name: getattr(self, f.name) for f in fields(self)})
        return out.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> CoverTrees:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


def _begins(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def build_trees(vectors: np.ndarray, parts: int) -> CoverTrees:
    """Cover trees over ``vectors`` (whole numbers, one row each)."""
    n, size = len(vectors), vectors.shape[1] // parts
    points = vectors.reshape(n, parts, size).transpose(1, 0, 2).reshape(n * parts, size)
    order = np.arange(n * parts)
    low, high = np.arange(parts) * n, (np.arange(parts) + 1) * n
    levels, made = [], parts
    while len(low):
        # Every node's radius, from distances to its first point.
        node = np.repeat(np.arange(len(low)), high - low)
        place = np.arange(len(node)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[node]
        away = _distances(points[order[place]], points[order[low[node]]])
        radius = np.sqrt(np.maximum.reduceat(away, _begins(node)))
        split = (radius > 0) & (high - low > FEW_POINTS)
        # Balls of half the radius: of the points left in a node, the first
        # is the next centre, and takes those within reach.
        keep = split[node]
        node, place = node[keep], place[keep]
        ball, left, turn = np.zeros(len(node), dtype=np.int64), np.arange(len(node)), 0
        while len(left):
            begins = _begins(node[left])
            centre = np.repeat(left[begins], np.diff(np.append(begins, len(left))))
            near = 4 * _distances(points[order[place[left]]], points[order[place[centre]]]) <= radius[node[left]] ** 2
            near |= left == centre
            ball[left[near]] = turn
            left, turn = left[~near], turn + 1
        moved = np.lexsort((place, ball, node))
        order[place] = order[place[moved]]
        key = node[moved] * (turn + 1) + ball[moved]
        begins = _begins(key) if len(key) else np.zeros(0, dtype=np.int64)
        children = np.bincount(node[begins], minlength=len(low)) if len(begins) else np.zeros(len(low), dtype=np.int64)
        levels.append((low, high, radius, made + np.cumsum(children) - children, children))
        made += len(begins)
        low, high = place[begins], place[begins] + np.diff(np.append(begins, len(key)))
    low, high, radius, child, children = map(np.concatenate, zip(*levels))
    return CoverTrees(points[order], order % n, low, high, radius, child, children)


def assign(trees: CoverTrees, codebooks: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest entry of every point, the first on ties, as runs
    ``(low, high, part, entry)`` of points with equal entries.
    ``codebooks`` has a row of entries for each part."""
    parts = len(codebooks)
    nodes, part, runs = np.arange(parts), np.arange(parts), []
    while len(nodes):
        away = _distances(trees.points[trees.low[nodes], None], codebooks[part])
        entry = away.argmin(axis=1)
        nearest = np.sqrt(away[np.arange(len(nodes)), entry])
        away[np.arange(len(nodes)), entry] = np.iinfo(np.int64).max
        second = np.sqrt(away.min(axis=1))
        # A little more than the inequality asks for, against rounding.
        sure = (trees.radius[nodes] == 0) | (nearest + 2 * trees.radius[nodes] < second * (1 - 1e-9))
        runs.append((trees.low[nodes[sure]], trees.high[nodes[sure]], part[sure], entry[sure]))
        nodes, part = nodes[~sure], part[~sure]
        last = trees.children[nodes] == 0
        runs += _single(trees, codebooks, nodes[last], part[last])
        nodes, part = nodes[~last], part[~last]
        count = trees.children[nodes]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        nodes, part = np.repeat(trees.child[nodes], count) + offset, np.repeat(part, count)
    return tuple(map(np.concatenate, zip(*runs)))


def _single(trees: CoverTrees, codebooks: np.ndarray, nodes: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of one point each, for the points of ``nodes``."""
    for begin in range(0, len(nodes), 1024):  # bounds the table of distances
        some = slice(begin, begin + 1024)
        count = trees.high[nodes[some]] - trees.low[nodes[some]]
        point = np.repeat(trees.low[nodes[some]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        of = np.repeat(part[some], count)
        yield point, point + 1, of, _distances(trees.points[point, None], codebooks[of]).argmin(axis=1)


def whole_components(vectors: pa.Array, size: int) -> np.ndarray:
    """Components as multiples of 1 / SCALE, a row for each vector."""
    flat = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), size)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _arranged(size: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_VECTORS):
                some = batch.slice(begin, BLOCK_VECTORS)
                trees = build_trees(whole_components(some.column("vector"), size), parts)
                lists = [pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some.column(c)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([trees.packed()], pa.binary())], ["vec_id", "label", "trees"])

    return run


def _sums(codebooks: np.ndarray):
    """The count and the sums of the points nearest to each entry: one row
    for each task, part, entry and component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(codebooks.shape[:2], dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for batch in batches:
            for data in batch.column("trees").to_pylist():
                trees = CoverTrees.unpacked(data)
                running = np.concatenate([np.zeros_like(trees.points[:1]), trees.points.cumsum(axis=0)])
                low, high, part, entry = assign(trees, codebooks)
                np.add.at(count, (part, entry), high - low)
                np.add.at(total, (part, entry), running[high] - running[low])
        part, entry, at = (x.ravel() for x in np.indices(codebooks.shape))
        columns = {"part": part, "entry": entry, "at": at, "n": count[part, entry], "total": total.ravel()}
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, data in zip(batch.column("vec_id"), batch.column("label"), batch.column("trees").to_pylist()):
                trees = CoverTrees.unpacked(data)
                low, high, part, entry = assign(trees, codebooks)
                point = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
                part, entry = np.repeat(part, high - low), np.repeat(entry, high - low)
                codes = np.zeros((len(ids), len(codebooks)), dtype=np.uint8)
                codes[trees.vector[point], part] = entry
                error = np.zeros(len(ids), dtype=np.int64)
                np.add.at(error, trees.vector[point], _distances(trees.points[point], codebooks[part, entry]))
                coded = pa.array([row.tobytes() for row in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, coded, pa.array(error)], ["vec_id", "label", "code", "error"])

    return run


def usable(vector: Column) -> Column:
    """Not NULL, and every component a finite number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def compress(
    vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` for every usable vector, and the
    codebooks ``[part, entry, component]``.

    ``code`` has a byte for each part, ``error`` is the squared distance to
    the entries that it names.  Codebooks start from the vectors with the
    smallest ids (NULL last; equal ids by their components) and an entry that
    no part is nearest to stays as it is.  Vectors that are NULL, or hold
    NULL, NaN or infinite components, are left out, as are those that differ
    in length from the one with the smallest id.  Zeros fill up a length that
    ``parts`` doesn't divide.  At most 256 entries fit into a byte.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    kept = vectors.select("vec_id", "label", F.col(vector).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()  # `entries` rows
    length = len(first[0]["vector"]) if first else 0
    size = max(1, -(-length // parts)) * parts
    padding = F.array_repeat(F.lit(0.0), size - length)
    kept = kept.where(F.size("vector") == length).withColumn("vector", F.concat("vector", padding))
    start = [[*r["vector"], *[0.0] * (size - length)] for r in first if len(r["vector"]) == length]
    start = whole_components(pa.array(start, pa.list_(pa.float64())), size)
    codebooks = start.reshape(len(start), parts, size // parts).transpose(1, 0, 2)

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    schema = f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, trees binary"
    trees = stored(kept.mapInArrow(_arranged(size, parts), schema), "cover-trees")
    for _ in range(rounds if first else 0):
        sums = trees.select("trees").mapInArrow(_sums(codebooks), "part long, entry long, at long, n long, total long")
        codebooks = codebooks.copy()
        for r in sums.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():  # one row a component
            if r["n"]:
                codebooks[r["part"], r["entry"], r["at"]] = r["total"] // r["n"]
    coded = trees.mapInArrow(_codes(codebooks), f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")
    return coded, codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen bytes for each embedding, with the error that they bring, for
    the vector and for all vectors of its label."""
    coded, codebooks = compress(load(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(stored(errors, "label-errors")), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
