"""Ownership groups and controllers against plain-Python graph walks."""

from __future__ import annotations

from cadastra.operators import ownership
from cadastra.plans import graph_jobs

SCHEMA = "cnpj_basico string, cnpj_basico_socio string, linhas long"


def union_find_groups(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return {x: min(group) for group in members.values() for x in group}


def walk_controllers(edges):
    owners = {}
    for a, b, n in edges:
        if a != b:
            owners.setdefault(a, []).append((-n, b))
    main = {a: min(c)[1] for a, c in owners.items()}
    nodes = {a for a, _, _ in edges} | {b for _, b, _ in edges}
    out = {}
    for x in nodes:
        seen, path, cur = {}, [], x
        while cur in main and cur not in seen:
            seen[cur] = len(path)
            path.append(cur)
            cur = main[cur]
        if cur in seen:
            cycle = path[seen[cur]:]
            out[x] = (min(cycle), None, True)
        else:
            out[x] = (cur, len(path), False)
    return out


def _edges():
    # Made-up ids: a chain, a two-cycle with a tail, a three-cycle, a self-link
    # and a company with two owners (the one on more rows wins).
    return [
        ("A1", "A2", 1), ("A2", "A3", 1), ("A3", "A4", 2), ("A0", "A4", 1),
        ("B1", "B2", 1), ("B2", "B1", 1), ("B0", "B1", 3),
        ("C1", "C2", 1), ("C2", "C3", 1), ("C3", "C1", 1),
        ("D1", "D1", 5),
        ("E1", "E2", 1), ("E1", "E3", 4),
    ]


def test_groups_on_made_up_graph(spark):
    edges = _edges()
    got = {r[0]: r[1] for r in ownership.ownership_groups(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert got == union_find_groups(edges)


def test_controllers_on_made_up_graph(spark):
    edges = _edges()
    got = {r[0]: (r[1], r[2], r[3]) for r in ownership.ultimate_controllers(spark.createDataFrame(edges, SCHEMA)).collect()}
    assert got == walk_controllers(edges)
    assert got["A1"] == ("A4", 3, False) and got["E1"] == ("E3", 1, False)


def test_groups_and_controllers_on_registry(spark, sf001):
    edges_df = graph_jobs.ownership_edges(spark, sf001)
    edges = [tuple(r) for r in edges_df.collect()]
    assert edges, "the registry has company partners"
    groups = {r[0]: r[1] for r in graph_jobs.ownership_groups(spark, sf001).collect()}
    assert groups == union_find_groups(edges)
    controllers = {r[0]: (r[1], r[2], r[3]) for r in graph_jobs.ultimate_controlling_company(spark, sf001).collect()}
    assert controllers == walk_controllers(edges)
