"""Company ownership graph: links, groups and ultimate controllers.

A company partner's 14-digit tax id starts with its own 8-digit base id, so a
partner row links an owned company to an owning one.  Groups are connected
components, computed by label propagation with pointer jumping; controllers
are found by pointer doubling along each company's main owner.  Both are
iterative Spark jobs that checkpoint every round (cutting the lineage into
the shared checkpoint folder, so a lost executor recomputes one round, not
the whole chain), and both emit at most one row per link per round: no
pairs within a group are ever materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.registry import COMPANY_TAX_ID
from cadastra.session import checkpoint_root, discard, stored


def ownership_edges(socios: DataFrame, empresas: DataFrame) -> DataFrame:
    """(owned company, owning company) links where the partner's tax id
    points to a registered company, with the partner rows giving each link."""
    links = (
        socios.where(F.col("_c0").isNotNull() & F.col("_c3").rlike(COMPANY_TAX_ID))
        .groupBy(F.col("_c0").alias("cnpj_basico"), F.substring("_c3", 1, 8).alias("cnpj_basico_socio"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    registered = empresas.where(F.col("_c0").isNotNull()).select(F.col("_c0").alias("cnpj_basico_socio")).distinct()
    return links.join(registered, "cnpj_basico_socio", "left_semi").select("cnpj_basico", "cnpj_basico_socio", "linhas")


def _pointer_jump(parents: DataFrame) -> DataFrame:
    """Every node points to its parent's parent (pointers only go down in
    id, so this keeps a forest and halves path lengths).

    Only parents that have a parent of their own matter, so the members of a
    large, settled group, which all point at its root, find no partner."""
    moving = parents.where(F.col("parent") != F.col("node")).select(F.col("node").alias("_p"), F.col("parent").alias("_pp"))
    return parents.join(moving, parents["parent"] == moving["_p"], "left").select(
        "node", F.coalesce("_pp", "parent").alias("parent"), "old"
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, label)`` for every node of an undirected graph, label being
    the least node of its component.

    Hook-and-shortcut rounds in the manner of Shiloach and Vishkin: every
    node keeps a parent pointer to a smaller or equal id; each link hooks the
    larger of its two ends' parents onto the smaller, then two pointer jumps
    flatten the trees.  Whole trees merge per round, so the number of rounds
    grows with the logarithm of the component size, not its diameter.  Rounds repeat
    until no pointer changes, however many it takes; exact for any
    graph, cycles and self-links included.
    """
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v"))
    pairs = stored(
        links.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "component-links"
    )
    nodes = links.select(F.col("u").alias("node")).unionByName(links.select(F.col("v").alias("node"))).distinct()
    smallest = pairs.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("m"))
    parents = stored(nodes.join(smallest, "node", "left").select("node", F.coalesce("m", "node").alias("parent")), "component-parents")
    while True:
        pu = parents.select(F.col("node").alias("u"), F.col("parent").alias("pu"))
        pv = parents.select(F.col("node").alias("v"), F.col("parent").alias("pv"))
        hooks = (
            pairs.join(pu, "u").join(pv, "v")
            .where(F.col("pu") != F.col("pv"))
            .groupBy(F.greatest("pu", "pv").alias("node"))
            .agg(F.min(F.least("pu", "pv")).alias("cand"))
        )
        hooked = parents.join(hooks, "node", "left").select(
            "node", F.least("parent", F.coalesce("cand", "parent")).alias("parent"), F.col("parent").alias("old")
        )
        flattened = stored(
            _pointer_jump(_pointer_jump(hooked)).select("node", "parent", (F.col("parent") != F.col("old")).alias("changed")), "component-parents"
        )
        discard(parents)
        parents = flattened
        if flattened.where(F.col("changed")).isEmpty():
            discard(pairs)
            return parents.select("node", F.col("parent").alias("label"))


def ownership_groups(edges: DataFrame) -> DataFrame:
    """Every company in a link, with the least id of its ownership group."""
    cc = connected_components(edges, "cnpj_basico", "cnpj_basico_socio")
    return cc.select(F.col("node").alias("cnpj_basico"), F.col("label").alias("grupo"))


def main_owner(edges: DataFrame) -> DataFrame:
    """Each owned company's main owner: the owner on the most partner rows,
    the least id on ties; a company listed as its own partner is skipped."""
    return (
        edges.where(F.col("cnpj_basico") != F.col("cnpj_basico_socio"))
        .groupBy("cnpj_basico")
        .agg(
            F.min_by(
                F.col("cnpj_basico_socio"), F.struct(-F.col("linhas"), F.col("cnpj_basico_socio"))
            ).alias("owner")
        )
    )


def ultimate_controllers(edges: DataFrame) -> DataFrame:
    """Follow main owners upward to the company at the top of each chain.

    Output per company in a link: ``controladora`` (the top company; itself
    when nobody owns it), ``niveis`` (links climbed; NULL inside or above an
    ownership cycle) and ``em_ciclo`` (the chain runs into a cycle, whose
    least id is then reported as controller).

    Pointer doubling: after round k every company points 2^k links up (or to
    its top) and knows the least id on that stretch; ceil(log2 n) + 1 rounds
    reach every top, and a chain still moving by then has entered a cycle.
    Without cycles the rounds stop as soon as nothing moves, after about
    log2 of the longest chain.
    """
    checkpoint_root(edges.sparkSession)
    owner = main_owner(edges)
    nodes = (
        edges.select(F.col("cnpj_basico").alias("node"))
        .unionByName(edges.select(F.col("cnpj_basico_socio").alias("node")))
        .distinct()
    )
    state = (
        nodes.join(owner.withColumnRenamed("cnpj_basico", "node"), "node", "left")
        .select(
            "node",
            F.coalesce("owner", "node").alias("up"),
            F.least("node", F.coalesce("owner", "node")).alias("low"),
            F.when(F.col("owner").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("steps"),
            F.col("owner").isNotNull().alias("owned"),
        )
        .checkpoint(eager=True)
    )
    n = state.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        nxt = state.select(
            F.col("node").alias("up"), F.col("up").alias("up2"), F.col("low").alias("low2"), F.col("steps").alias("steps2")
        )
        moved = (
            state.join(nxt, "up", "left")
            .select(
                "node",
                F.col("up2").alias("up"),
                F.least("low", "low2").alias("low"),
                (F.col("steps") + F.col("steps2")).alias("steps"),
                "owned",
                ((F.col("up2") != F.col("up")) | (F.col("low2") < F.col("low")) | (F.col("steps2") > 0)).alias("changed"),
            )
            .checkpoint(eager=True)
        )
        state = moved.drop("changed")
        # Every chain has reached its top and no cycle is being walked.
        if moved.where(F.col("changed")).isEmpty():
            break
    top = state.select(F.col("node").alias("up"), F.col("owned").alias("up_owned"), F.col("low").alias("cycle_low"))
    resolved = state.join(top, "up", "left")
    cyclic = F.col("up_owned")
    return resolved.select(
        F.col("node").alias("cnpj_basico"),
        F.when(cyclic, F.col("cycle_low")).otherwise(F.col("up")).alias("controladora"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("steps")).cast("long").alias("niveis"),
        cyclic.alias("em_ciclo"),
    )
