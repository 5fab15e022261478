"""Fuzzy partner-name clusters against an all-pairs check on small input."""

from __future__ import annotations

import os
import random
import unicodedata
from collections import Counter

from cadastra.operators.name_matching import name_clusters
from cadastra.operators.partners import merged_partners
from cadastra.session import checkpoint_root


def _key(name: str) -> str:
    try:
        fixed = name.encode("latin-1").decode("utf-8") if any(ord(c) > 127 for c in name) else name
    except (UnicodeEncodeError, UnicodeDecodeError):
        fixed = name
    nfd = unicodedata.normalize("NFD", fixed)
    plain = "".join(c for c in nfd if not unicodedata.combining(c)).upper()
    plain = "".join(c if unicodedata.category(c)[0] in "LN" or c == " " else " " for c in plain)
    return " ".join(plain.split())


def _linked(a: str, b: str) -> bool:
    """Edit distance of one or less, by the full table of distances."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1] <= 1


def brute_force(rows):
    nodes = sorted({(t or "", _key(n)) for t, n in rows if n is not None})
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, x in enumerate(nodes):
        for y in nodes[i + 1:]:
            if x[0] == y[0] and _linked(x[1], y[1]):
                rx, ry = find(x), find(y)
                if rx != ry:
                    parent[max(rx, ry)] = min(rx, ry)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), set()).add(x)
    return sorted(sorted(g) for g in groups.values())


def test_clusters_match_all_pairs(spark):
    # Made-up partner names with accent, case, spacing, typo and encoding variants.
    rows = [
        ("***111111**", "JOSÉ DA SILVA"),
        ("***111111**", "jose da  silva"),
        ("***111111**", "JOSE DA SILVVA"),
        ("***111111**", "JOSÃ\u0089 DA SILVA"),
        ("***111111**", "MARIA SOUZA"),
        ("***222222**", "JOSE DA SILVA"),
        ("00000009000100", "HOLDING ALFA S.A."),
        ("00000009000100", "HOLDING ALFA SA"),
        (None, "FOREIGN CORP"),
        (None, "FOREIGN CORP."),
        (None, "ANA"),
        (None, "ANNA"),
        (None, "株式会社山田"),
        (None, "ООО РОМАШКА"),
        (None, "ООО РОМАШКИ"),
        ("***444444**", "ABCDEFGH"),
        ("***444444**", "BCDEFGHI"),
        ("***333333**", None),
    ]
    df = spark.createDataFrame(rows, "_c3 string, _c2 string")
    out = name_clusters(df).collect()
    got = {}
    for r in out:
        got.setdefault(r["grupo"], set()).add((r["cnpj_ou_cpf_do_socio"] or "", r["nome_normalizado"]))
    assert sorted(sorted(g) for g in got.values()) == brute_force(rows)
    by_name = {(r["cnpj_ou_cpf_do_socio"], r["nome_do_socio_ou_razao_social"]): r["grupo"] for r in out}
    assert by_name[("***111111**", "JOSÉ DA SILVA")] == by_name[("***111111**", "JOSÃ\u0089 DA SILVA")]
    assert by_name[("***111111**", "JOSÉ DA SILVA")] == by_name[("***111111**", "JOSE DA SILVVA")]
    assert by_name[("***111111**", "JOSÉ DA SILVA")] != by_name[("***222222**", "JOSE DA SILVA")]
    assert by_name[(None, "ANA")] == by_name[(None, "ANNA")]


def test_merged_partners_match_plain_grouping(spark):
    # Made-up partners, sent repeatedly and with several spellings.
    rng = random.Random(4)
    names = ["ANA LIMA", "Ana Lima", "ANNA LIMA", "BRUNO REIS", "BRUNO  REIS", "CARLA", "", None]
    draw = lambda n, sent: [(rng.choice(["1", "2", None]), rng.choice(names), rng.choice(["x", "", None]), f"{sent}{i}") for i in range(n)]
    old, new = draw(60, "old"), draw(25, "new") + [("3", "DORA", "x", "new99")] * 3
    columns = "cnpj_basico string, nome_do_socio_ou_razao_social string, cnpj_ou_cpf_do_socio string, pais string"
    got = merged_partners(spark.createDataFrame(old, columns), spark.createDataFrame(new, columns)).collect()

    rows = {}
    group_of = {k: g[0] for g in brute_force([(f"{c}|{t}", n) for c, n, t, _ in old + new]) for k in g}
    for c, n, t, country in old + new:
        rows.setdefault((c, t, n if n is None else group_of[(f"{c}|{t}", _key(n))]), []).append((n, country))
    want = {}
    for (c, t, _), members in rows.items():
        spellings = Counter(n for n, _ in members)
        name = min(spellings, key=lambda n: (-spellings[n], n or ""))
        delivered = {country for _, country in members if country.startswith("new")}
        want[c, t, name] = (len(spellings.keys() - {None}), len(members), len(delivered) > 0 and all(x.startswith("new") for _, x in members), delivered or {x for _, x in members})
    assert len(got) == len(want) and sum(r["linhas"] for r in got) == len(old + new)
    for r in got:
        spelled, lines, fresh, countries = want[r["cnpj_basico"], r["cnpj_ou_cpf_do_socio"], r["nome_do_socio_ou_razao_social"]]
        assert (r["grafias"], r["linhas"], r["novo"]) == (spelled, lines, fresh) and r["pais"] in countries


def test_clusters_match_all_pairs_at_every_length(spark):
    # Made-up names of few letters, so that many differ in one place.
    rng = random.Random(7)
    rows = [("1", "".join(rng.choice("ABC") for _ in range(n))) for n in range(1, 18)]
    for tax, name in list(rows):
        at = rng.randrange(len(name) + 1)
        rows += [(tax, name[:at] + "X" + name[at:]), (rng.choice("12"), name[:at] + name[at + 1 :] or "Z"), (tax, "Y" + name[1:]), (tax, name[:-1] + "W")]
    got = {}
    for r in name_clusters(spark.createDataFrame(rows, "_c3 string, _c2 string")).collect():
        got.setdefault(r["grupo"], set()).add((r["cnpj_ou_cpf_do_socio"], r["nome_normalizado"]))
    assert sorted(sorted(g) for g in got.values()) == brute_force(rows)


def _unlike_names(n: int) -> list[str]:
    """Made-up names that begin and end differently."""
    rng = random.Random(3)
    return ["".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(30)) for _ in range(n)]


def _stored_bytes(spark) -> int:
    root = checkpoint_root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files if f.startswith("part-"))


def test_names_unlike_all_others_take_no_disk(spark):
    names = _unlike_names(3000)
    before = _stored_bytes(spark)
    out = name_clusters(spark.createDataFrame([("1", x) for x in names], "_c3 string, _c2 string"))
    assert out.select("grupo").distinct().count() == len(names)
    assert _stored_bytes(spark) - before < sum(map(len, names))


def test_partners_with_one_spelling_take_no_disk(spark):
    names = _unlike_names(3000)
    columns = "cnpj_basico string, nome_do_socio_ou_razao_social string, cnpj_ou_cpf_do_socio string, pais string"
    rows = spark.createDataFrame([("1", x, "2", None) for x in names], columns)
    before = _stored_bytes(spark)
    assert merged_partners(rows, rows).where("grafias = 1 AND linhas = 2 AND NOT novo").count() == len(names)
    assert _stored_bytes(spark) - before < sum(map(len, names))


def test_varied_clusters_are_those_with_several_spellings(spark):
    # Made-up names: spelled differently, one edit apart, repeated, without a letter, and without a tax id.
    rows = [("1", "JOSÉ DIAS"), ("1", "JOSE DIAS"), ("2", "ANA MARIA LIMA"), ("2", "ANA MARIA LIMB"), ("3", "RUI"), ("3", "RUI"), ("4", "--"), ("4", "-")]
    rows += [(None, "IVO REIS"), ("", "ivo reis"), ("5", None), ("6", "JOSE DIAS")]
    partners = spark.createDataFrame(rows, "_c3 string, _c2 string")
    clusters = [tuple(r) for r in name_clusters(partners).collect()]
    spellings: dict = {}
    for r in clusters:
        spellings.setdefault(r[3], set()).add(r[1])
    want = [r for r in clusters if len(spellings[r[3]]) > 1]
    assert len(want) == 6
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in name_clusters(partners, varied=True).collect())
