"""Circles in a directed graph: groups of nodes that all reach one another.

Chains and circles may be hundreds of links long, so links aren't followed
one by one.  A node with a single way out adds nothing to the question who
reaches whom: it is taken out, and the links into it lead on to where it led.
No two neighbours leave in one round, and the next round looks at single ways
in, so the graph shrinks by a share in each round and the number of rounds
grows with the logarithm of its size.  Then the nodes come back in reversed
order: one belongs to the group that it leads to if a member of that group
leads to it.

Nodes without a way in or a way out are on no circle and go at once.  What
remains when every node has several ways in and out is searched from both
sides, link by link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.session import discard, stored


def _ends(links: DataFrame) -> DataFrame:
    """``(node, ways, to)`` for every node that links lead to and from."""
    outward = links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("ways"), F.min("b").alias("to"))
    return outward.join(links.select(F.col("b").alias("node")).distinct(), "node", "left_semi")


def _leaving(nodes: DataFrame, turn: int) -> DataFrame:
    """``(node, to)``: nodes with one way out, no two of them neighbours.  Of
    neighbours, that with the least random number goes; there always is one."""
    single = nodes.where("ways = 1").select("node", "to", F.struct(F.xxhash64("node", F.lit(turn)), "node").alias("draw"))
    after = single.select(F.col("node").alias("to"), F.col("draw").alias("draw_after"))
    before = single.groupBy(F.col("to").alias("node")).agg(F.min("draw").alias("draw_before"))
    least = F.coalesce(F.col("draw") < F.col("draw_after"), F.lit(True)) & F.coalesce(F.col("draw") < F.col("draw_before"), F.lit(True))
    return single.join(after, "to", "left").join(before, "node", "left").where(least).select("node", "to")


def circle_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, label)`` for every node on a circle of two nodes or more, label
    being the least node of its group.  Links of a node to itself, repeated
    links and NULL ends change nothing; nodes on no circle are left out."""
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    links, taken, turn, idle = stored(links, "circle-links"), [], 0, 0
    while idle < 2 and not links.isEmpty():
        nodes = stored(_ends(links), "circle-nodes")
        gone = stored(_leaving(nodes, turn), "circle-leaving")
        inner = links.join(nodes.select(F.col("node").alias("a")), "a", "left_semi").join(nodes.select(F.col("node").alias("b")), "b", "left_semi")
        onward = inner.join(gone.withColumnRenamed("node", "b"), "b", "left").select("a", "b", "to")
        onward = stored(onward.join(gone.select(F.col("node").alias("a")), "a", "left_anti"), "circle-onward")
        taken.append(onward.where(F.col("to").isNotNull()).select(F.col("b").alias("node"), F.col("a").alias("other"), "to"))
        shorter = onward.select("a", F.coalesce("to", "b").alias("b")).where("a <> b").distinct()
        # The next round goes against the links.
        shorter = stored(shorter.select(F.col("b").alias("a"), F.col("a").alias("b")), "circle-links")
        idle = idle + 1 if gone.isEmpty() and shorter.count() == links.count() else 0
        for done in (nodes, gone, links):
            discard(done)
        links, turn = shorter, turn + 1
    labels = _searched(links)
    for back in reversed(taken):
        other, to = (labels.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label")) for c in ("other", "to"))
        known = back.join(other, "other", "left").join(to, "to", "left")
        label = F.coalesce("to_label", "to")
        found = known.where(F.coalesce("other_label", "other") == label).groupBy("node").agg(F.min(label).alias("label"))
        labels = stored(labels.unionByName(found), "circle-labels")
    # A node that others joined, but that had no label yet, stands for itself.
    labels = labels.unionByName(labels.select(F.col("label").alias("node"), "label")).distinct()
    least = labels.groupBy("label").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return labels.join(least, "label").select("node", F.col("least").alias("label"))


def _searched(links: DataFrame) -> DataFrame:
    """``(node, label)`` for the nodes of ``links`` on circles.

    Every node learns the least node that reaches it.  Those that reach this
    node in turn are its group; they leave, and the rest is searched again.
    """
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
        least = stored(ends.withColumn("least", F.col("node")), "circle-least")
        while True:
            heard = links.join(least.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("least").alias("heard"))
            told = least.join(heard, "node", "left").select("node", F.least("least", "heard").alias("least"), (F.col("heard") < F.col("least")).alias("new"))
            told = stored(told, "circle-least")
            least = told.drop("new")
            if told.where("new").isEmpty():
                break
        group = fresh = stored(least.where("node = least"), "circle-group")
        while not fresh.isEmpty():
            back = links.join(fresh.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "least").distinct()
            fresh = stored(back.join(least, ["node", "least"], "left_semi").join(group, "node", "left_anti"), "circle-fresh")
            group = stored(group.unionByName(fresh), "circle-group")
        labels = labels.unionByName(group.select("node", F.col("least").alias("label")))
        links = links.join(group.select(F.col("node").alias("a")), "a", "left_anti").join(group.select(F.col("node").alias("b")), "b", "left_anti")
        links = stored(links, "circle-links")
    return stored(labels, "circle-labels")
