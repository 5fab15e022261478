"""Versions, delivery changes, rules for deliveries and look-ups of heavy
keys, on made-up rows whose results are worked out by hand."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import functions as F

from cadastra.operators.gate import delivery_rules
from cadastra.operators.joins import look_up
from cadastra.operators.versions import delivery_changes, version_history
from cadastra.plans import storage_jobs
from cadastra.plans.storage_jobs import admit_delivery
from cadastra.sources.catalog import register_files

NAN = math.nan


def test_versions_end_when_data_changes_and_begin_again_when_it_returns(spark):
    rows = [
        ("a", 1, "f1", "x", 1.0), ("a", 2, "f1", "x", 1.0), ("a", 3, "f1", "y", None), ("a", 4, "f1", "x", 1.0),
        ("a", 4, "f0", "lost", 9.0),  # the same time, an earlier file
        ("b", 1, "f1", None, NAN), ("b", 5, "f1", None, NAN), ("b", 6, "f1", None, None),
        (None, 1, "f1", "no key", 1.0),
    ]
    df = spark.createDataFrame(rows + rows[:3], "k string, t int, file string, s string, d double")
    got = sorted(tuple(r) for r in version_history(df, "k", "t", ["file"], ["s", "d"]).fillna(-1.0, ["d"]).collect())
    assert [(r[:5]) for r in got] == [("a", 1, 1, 3, "x"), ("a", 2, 3, 4, "y"), ("a", 3, 4, None, "x"), ("b", 1, 1, 6, None), ("b", 2, 6, None, None)]


def test_changes_compare_sets_of_values(spark):
    schema = "k string, s string, d double"
    base = spark.createDataFrame([("same", "x", NAN), ("same", None, 0.0), ("other", "x", 1.0), ("gone", "x", 1.0), (None, "x", 1.0)], schema)
    batch = spark.createDataFrame(
        [("same", None, NAN), ("same", "x", -0.0), ("other", "x", None), ("other", "X", 1.0), ("new", "x", 1.0), (None, "y", 2.0)] * 2, schema
    )
    got = {r[0]: (r[1], r[2]) for r in delivery_changes(base, batch, "k", ["s", "d"]).collect()}
    assert got == {"same": ("igual", []), "other": ("alterada", ["s", "d"]), "new": ("nova", [])}


def test_a_delivery_is_admitted_whole_or_held_apart(spark, scratch_dir):
    schema = "a string, c string"
    base = spark.createDataFrame([("1", "x"), ("2", "y"), (None, None), ("", "y")], schema)
    good = spark.createDataFrame([("9", "x"), ("8", None), ("7", "y"), (None, "y")], schema).withColumn("more", F.lit("z"))
    bad = spark.createDataFrame([("9", "x"), (None, "z"), (None, "z"), ("", None)], schema)
    name, root = f"t{uuid.uuid4().hex}", scratch_dir
    base.write.parquet(f"{root}/base")
    register_files(spark, "zone_test", name, f"{root}/base")
    results = {}
    for batch, expected in ((good, True), (bad, False)):
        rules = delivery_rules(base, batch, ["a", "c"], ["c"])
        results[expected] = {(r[0], r[1]): tuple(r[2:]) for r in rules.collect()}
        assert admit_delivery(spark, "zone_test", name, batch, rules, root) is expected
    assert results[True][("a", "completude")] == (0.7, 0.75, True, 1) and results[True][("c", "dominio")] == (1.0, 1.0, True, 0)
    assert results[False] == {("a", "completude"): (0.7, 0.5, False, 2), ("c", "completude"): (0.7, 0.75, True, 1), ("c", "dominio"): (1.0, 0.5, False, 2)}
    table = spark.table(f"zone_test.{name}")
    assert table.count() == 8 and table.where("more = 'z'").count() == 4
    assert spark.read.parquet(f"{root}/held/{name}").count() == 4 and spark.read.parquet(f"{root}/rules/{name}").count() == 6


def test_heavy_and_missing_keys_are_dealt_out(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, "hot").when(F.col("id") < 2000, None).otherwise(F.col("id").cast("string")).alias("k"), "id")
    entries = spark.createDataFrame([("hot", 1), ("2500", 2)], "k string, v int")
    joined = look_up(rows, entries, "k")
    assert joined.columns == ["k", "id", "v"]
    assert {tuple(r) for r in joined.groupBy("v").count().collect()} == {(1, 1000), (2, 1), (None, 1999)}
    rows_of_a_task = joined.withColumn("task", F.spark_partition_id()).where("k = 'hot'").groupBy("task").count()
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert rows_of_a_task.agg(F.max("count")).head()[0] < 500
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_partners_keep_their_rows_and_get_one_whole_company(spark, odd):
    published = storage_jobs.publish_company_partner_table(spark, odd)
    partners, companies = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("socios", "empresas"))
    assert published.count() == partners.count()
    company = ["razao_social_nome_empresarial", "natureza_juridica", "qualificacao_do_responsavel", "capital_social_da_empresa", "porte_da_empresa", "ente_federativo_responsavel"]
    seen = published.where("registrada").select("cnpj_basico", *company).distinct()
    known = storage_jobs.clean_raw_companies(companies).select("cnpj_basico", *company)
    assert seen.count() == seen.select("cnpj_basico").distinct().count()
    assert seen.exceptAll(known.distinct()).isEmpty()
    ids = companies.select(F.col("_c0").alias("cnpj_basico")).distinct()
    assert published.where("registrada").count() == published.join(ids, "cnpj_basico", "left_semi").count()
