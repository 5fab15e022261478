"""A manifest of a corpus: one hash that stands for every document, and for
each document a short proof that it belongs to that hash.

Every document is a leaf of the hash tree of its language, and the roots of
the languages are the leaves of one more tree.  A node is the SHA-256 of up to
eight children.  The trees are worked off by time-forward processing: nodes
have labels, children before parents, and a priority queue ordered by label
delivers each child's digest to its parent.  A second sweep in reversed order
hands every node the end of its proof, from the root down to the leaves.

Spark's sorted shuffle is the outer part of the queue: it brings together
``8 ** LEVELS`` neighbouring nodes, whose queue fits easily into memory.  Their
top nodes go on to the next round, so a corpus of ten billion documents takes
four rounds up and four down.  Texts are hashed where they are read; only
digests move.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.joins import broadcast_if_small
from cadastra.session import stored

ARITY = 8
#: Levels of a tree that one task works off at a time.
LEVELS = 3
BLOCK = ARITY**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, place long, total long, digest string"
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values: ``-`` for NULL, else the number of
    UTF-8 bytes, a colon and the value."""
    parts = []
    for c in columns:
        value = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def in_order(nodes: DataFrame, *order: Column) -> DataFrame:
    """A stored copy of ``nodes`` with ``place``, a gapless number from 0 in
    each ``tree``, and ``total``, the tree's number of nodes.

    Rows are dealt out by range and sorted there, so a row's place is the
    number of rows in earlier ranges plus its place in its own.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("at", F.monotonically_increasing_id()), "manifest-nodes")
    part = F.shiftright("at", 33)
    ranges = dealt.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    ranges = ranges.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")
    )
    placed = dealt.withColumn("part", part).join(broadcast_if_small(stored(ranges, "manifest-ranges")), ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _height(total: int) -> int:
    """Levels to work off before one node remains, ``LEVELS`` at most."""
    height = 0
    while total > 1 and height < LEVELS:
        total, height = -(-total // ARITY), height + 1
    return height


def deliver_digests(leaves: Iterable[tuple[int, str]], height: int) -> tuple[dict[tuple[int, int], list[str]], str]:
    """The upward sweep over neighbouring nodes ``(place, digest)``: the
    children's digests of every parent, by label ``(level, place)`` in
    ascending order, and the digest of the top node."""
    runs: dict[tuple[int, int], list[str]] = {}
    queue = [((1, place // ARITY), place, digest) for place, digest in leaves]
    top = queue[0][2]
    heapq.heapify(queue)
    while height and queue:
        label = queue[0][0]
        run = runs[label] = []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        top = sha256("".join(run).encode()).hexdigest()
        level, place = label
        if level < height:
            heapq.heappush(queue, ((level + 1, place // ARITY), place, top))
    return runs, top


def deliver_proofs(runs: dict[tuple[int, int], list[str]], end: list[dict]) -> dict[int, list[dict]]:
    """The reversed sweep: the proof of every leaf by its place, given the
    ``end`` of the top node's proof."""
    ends = {label: end for label in list(runs)[-1:]}
    proofs = {}
    for label in reversed(runs):
        level, place = label
        run, known = runs[label], ends.pop(label)
        for k in range(len(run)):
            step = {"before": "".join(run[:k]), "after": "".join(run[k + 1 :])}
            child = place * ARITY + k
            if level > 1:
                ends[level - 1, child] = [step, *known]
            else:
                proofs[child] = [step, *known]
    return proofs


def _up(key: tuple, nodes: pa.Table) -> pa.Table:
    tree, block, total = (k.as_py() for k in key)
    places = zip(nodes.column("place").to_pylist(), nodes.column("digest").to_pylist())
    _, top = deliver_digests(places, _height(total))
    return pa.table({"tree": pa.array([tree], pa.string()), "place": [block], "total": [-(-total // BLOCK)], "digest": [top]})


def _down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """``nodes`` with their proofs and roots; ``above`` is their top node."""
    places, total = nodes.column("place").to_pylist(), nodes.column("total")[0].as_py()
    runs, _ = deliver_digests(zip(places, nodes.column("digest").to_pylist()), _height(total))
    end = above.column("proof")[0].as_py()
    proofs = deliver_proofs(runs, end) if runs else {places[0]: end}
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    nodes = nodes.append_column("proof", pa.array([proofs[p] for p in places], pa.list_(step)))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above.column(name)[0].as_py()] * len(places), pa.string()))
    return nodes


def _prove(nodes: DataFrame, largest: int, whole: bool) -> DataFrame:
    """``nodes`` with ``proof``, ``subroot`` and ``root``.  ``largest`` is the
    size of the largest tree; ``whole`` says that there is only one."""
    if largest > 1:
        block = F.floor(F.col("place") / BLOCK)
        tops = stored(nodes.select("tree", "place", "total", "digest").groupBy("tree", block, "total").applyInArrow(_up, NODES), "manifest-tops")
        above = _prove(tops, -(-largest // BLOCK), whole).select("tree", "place", "proof", "subroot", "root")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        both = nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "place"))
        return both.applyInArrow(_down, f"{fields}, proof {PROOF}, subroot string, root string")
    if whole:
        return nodes.select("*", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    # One node of each tree is left: it is a leaf of the tree of roots.
    roots = in_order(nodes.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), F.col("of"))
    proved = _prove(roots, roots.count(), True)
    above = stored(proved.select(F.col("of").alias("tree"), "proof", F.col("digest").alias("subroot"), "root"), "manifest-roots")
    return nodes.join(broadcast_if_small(above), "tree")


def build_manifest(documents: DataFrame, leaf: Column | None = None, keep: dict[str, Column] | None = None) -> DataFrame:
    """One row for each document: the columns ``keep`` (name and expression;
    default: ``doc_id``), ``leaf``, ``proof``, ``subroot`` and ``root``.

    Leaves are the digests of ``leaf`` (default: of :data:`COLUMNS`).  They
    ascend by doc_id within each ``lang``, equal ids by digest; NULLs come
    first, and NULL is a language like any other.  Identical rows are leaves
    of their own.  A proof holds, from the leaf upwards, the digests before
    and after the node among its parent's children, joined.  An empty table
    has an empty manifest.
    """
    keep = {"doc_id": F.col("doc_id")} if keep is None else keep
    leaf = row_digest(*map(F.col, COLUMNS)) if leaf is None else leaf
    # The letter keeps NULL apart from, and before, every name of a language.
    tree = F.coalesce(F.concat(F.lit("b"), F.col("lang")), F.lit("a"))
    # Stored before they are sorted, because Spark reads what it deals out by
    # range twice, and texts should be read and hashed once.
    leaves = stored(
        documents.select(tree.alias("tree"), F.col("doc_id").alias("order"), leaf.alias("digest"), F.struct(*[c.alias(k) for k, c in keep.items()]).alias("kept")),
        "manifest-leaves",
    )
    nodes = in_order(leaves, F.col("order"), F.col("digest"))
    largest = nodes.agg(F.max("total")).head()[0] or 1
    proved = _prove(nodes.drop("order"), largest, False)
    return proved.select("kept.*", F.col("digest").alias("leaf"), "proof", "subroot", "root")


def audit(documents: DataFrame, received: str) -> DataFrame:
    """Does each document, as it was received, belong to the manifest of the
    originals?  ``received`` names the column with the texts to check."""
    columns = [F.col(received if c == "text" else c) for c in COLUMNS]
    manifest = build_manifest(documents, keep={"doc_id": F.col("doc_id"), "received": row_digest(*columns)})
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
