"""The hash-tree manifest against a plain version; all texts are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadastra.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, place long, `a.b` map<string,int>"


def digest_of(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest_of("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest_of("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_roots_and_proofs_equal_a_plain_version(spark):
    rows = [(i, "s", "en", i, f"Text {i} é", 7, {"k": 1}) for i in range(1100)]
    rows += [(5, "s", "fr", None, None, 7, None), (None, None, "fr", 1, "", 7, None), (5, "s", "fr", None, None, 7, None)]
    rows += [(9, "s", None, 1, "alone", 7, None), (3, "s", "b", 1, "x" * 100_000, 7, None)]
    rows += [(2000 + i, "s", "es", 1, "y", 7, None) for i in range(9)]
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf_of(r)))
    subroots = {lang: root_of([leaf for *_, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    root = root_of([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, x or ""))])

    documents = spark.createDataFrame(rows, COLUMNS).repartition(5)
    changed = F.when(F.col("doc_id") == 7, "text 7 é").otherwise(F.col("text"))
    got = manifest.audit(documents.withColumn("received", changed), "received").collect()
    assert sorted(r["leaf"] for r in got) == sorted(map(leaf_of, rows))
    assert {r["root"] for r in got} == {root}
    assert {r["subroot"] for r in got} == set(subroots.values())
    assert [r["doc_id"] for r in got if not r["verified"]] == [7]
    assert all(r["verified"] == (r["folded_root"] == root) for r in got)


def test_a_proof_lists_siblings_from_the_leaf_up(spark):
    rows = [(i, "s", "en", 1, str(i), 0, None) for i in range(10)] + [(1, "s", "fr", 1, "x", 0, None)]
    leaves = [leaf_of(r) for r in rows]
    subroots = [root_of(leaves[:10]), leaves[10]]
    proofs = {r["leaf"]: [tuple(s) for s in r["proof"]] for r in manifest.build_manifest(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert proofs[leaves[8]] == [("", leaves[9]), (digest_of("".join(leaves[:8])), ""), ("", subroots[1])]
    assert proofs[leaves[10]] == [(subroots[0], "")]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None, None)]])
def test_least_tables(spark, rows):
    got = manifest.audit(spark.createDataFrame(rows, COLUMNS).withColumn("received", F.col("text")), "received").collect()
    assert [(r["leaf"], r["root"], r["verified"]) for r in got] == [(leaf_of(r), leaf_of(r), True) for r in rows]
