"""Circles against a plain search; all links are made up."""

from __future__ import annotations

import random

import pytest

from cadastra.operators.circles import circle_groups


def plain_groups(links):
    out = {}
    for a, b in links:
        if a is not None and b is not None:
            out.setdefault(a, set()).add(b)

    def reached(start):
        seen, todo = set(), [start]
        while todo:
            for n in out.get(todo.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return seen

    reach = {n: reached(n) for n in out}
    groups = {n: {m for m in reach[n] if n in reach.get(m, ())} | {n} for n in reach}
    return {n: min(g) for n, g in groups.items() if len(g) > 1}


def ring(name, n):
    ids = [f"{name}{i:03}" for i in range(n)]
    return list(zip(ids, ids[1:] + ids[:1]))


def long_ways():
    links = ring("a", 300) + ring("b", 2) + ring("c", 5) + [("a010", "a200"), ("a250", "x"), ("x", "y"), ("s", "s"), (None, "a001"), ("b000", None)]
    links += [(f"t{i:03}", f"t{i + 1:03}") for i in range(200)] + [("t200", "a000"), ("c000", "b000"), ("t100", "c001")]
    return links + links[:50]


def dense(seed, nodes, n):
    rng = random.Random(seed)
    return [(f"{k}{rng.randrange(nodes)}", f"{k}{rng.randrange(nodes)}") for k in "pq" for _ in range(n)] + [("p0", "q0")]


@pytest.mark.parametrize("links", [long_ways(), dense(1, 12, 60), dense(2, 40, 60), [], [("a", "b")]])
def test_groups_equal_a_plain_search(spark, links):
    got = circle_groups(spark.createDataFrame(links, "own string, owner string"), "own", "owner").collect()
    assert sorted(map(tuple, got)) == sorted(plain_groups(links).items())
