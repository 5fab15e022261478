"""Side effects of the write, publish, history and merge jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cadastra.functions import LOAD_DATE_KEYS
from cadastra.operators.clean import clean_raw_companies, with_load_date
from cadastra.plans import storage_jobs
from cadastra.plans.merge import evolve_table, upsert_by_key
from cadastra.sources.catalog import publish, register_files
from conftest import spark_rows


def _raw(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_date_partitioned_layout_and_text_keys(spark, sf001):
    out = storage_jobs.write_date_partitioned(spark, sf001)
    assert out.count() == _raw(spark, sf001, "socios").count()
    keys = out.select(*LOAD_DATE_KEYS).distinct().collect()
    assert [tuple(r) for r in keys] == [("2026", "03", "07")]
    assert dict(out.dtypes)["month"] == "string"


def test_large_tables_are_compacted_by_several_tasks(spark, sf001, monkeypatch):
    rows = spark.read.parquet(f"{sf001}/socios.parquet").count()
    monkeypatch.setattr(storage_jobs, "ROWS_PER_FILE", -(-rows // 3))
    assert len(storage_jobs.compact_output_files(spark, sf001).inputFiles()) == 3
    assert len(storage_jobs.compact_output_files(spark, sf001, num_files=1).inputFiles()) == 1


def test_publish_appends_dates_and_replaces_on_rerun(spark, odd, scratch_dir):
    raw = clean_raw_companies(_raw(spark, odd, "empresas"))
    n = raw.count()
    ns = "registro_processed_publish_test"
    path = f"{scratch_dir}/empresas"
    publish(with_load_date(raw, "2026-03-07 10:00:00"), ns, "empresas", path, LOAD_DATE_KEYS)
    publish(with_load_date(raw, "2026-03-08 10:00:00"), ns, "empresas", path, LOAD_DATE_KEYS)
    table = spark.table(f"{ns}.empresas")
    assert table.count() == 2 * n
    publish(with_load_date(raw, "2026-03-08 11:00:00"), ns, "empresas", path, LOAD_DATE_KEYS, mode="replace_partitions")
    per_day = {r["day"]: r["count"] for r in spark.table(f"{ns}.empresas").groupBy("day").count().collect()}
    assert per_day == {"07": n, "08": n}
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {ns}.empresas").collect()}
    assert parts == {"year=2026/month=03/day=07", "year=2026/month=03/day=08"}


def test_rerun_same_load_date_keeps_one_copy(spark, odd):
    out = storage_jobs.rerun_same_load_date(spark, odd)
    raw = clean_raw_companies(_raw(spark, odd, "empresas"))
    assert spark_rows(out.drop(*LOAD_DATE_KEYS)) == spark_rows(raw)


def test_end_to_end_and_resume_store_54_records_once(spark, odd):
    full = storage_jobs.registry_end_to_end(spark, odd)
    resumed = storage_jobs.resume_interrupted_run(spark, odd)
    assert full.count() == 54
    key = ["zone", "table_name", "entity", "instance", "name"]
    assert resumed.groupBy(*key).count().where(F.col("count") > 1).count() == 0
    assert spark_rows(full.drop("run_ts")) == spark_rows(resumed.drop("run_ts"))


def test_evolve_adds_column_and_reports_change(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/raw/empresas"
    _raw(spark, sf001, "empresas").write.parquet(path)
    register_files(spark, "registro_raw_evolve_test", "empresas", path)
    batch = _raw(spark, sf001, "empresas_lote")
    table, change = evolve_table(spark, "registro_raw_evolve_test", "empresas", batch)
    assert change.added == ["_c7"] and change.removed == []
    assert table.count() == _raw(spark, sf001, "empresas").count() + batch.count()
    assert table.where(F.col("_c7").isNotNull()).count() == batch.where(F.col("_c7").isNotNull()).count()
    with pytest.raises(TypeError):
        evolve_table(spark, "registro_raw_evolve_test", "empresas", batch.withColumn("_c7", F.lit(1)))


def test_upsert_prefers_batch_whole_rows_and_is_idempotent(spark):
    schema = "cnpj_basico string, nome string, capital double"
    # Made-up company rows: a repeated key, a NULL key and a key only in the batch.
    base = spark.createDataFrame(
        [("1", "A", 1.0), ("1", "A2", 2.0), ("2", "B", None), (None, "X", 0.0)], schema
    )
    batch = spark.createDataFrame([("2", "B-new", 5.0), ("3", "C", 3.0), ("3", "C2", 4.0)], schema)
    merged = upsert_by_key(base, batch, "cnpj_basico")
    rows = {r["cnpj_basico"]: (r["nome"], r["capital"]) for r in merged.collect()}
    assert set(rows) == {"1", "2", "3"}
    assert rows["1"] in {("A", 1.0), ("A2", 2.0)}
    assert rows["2"] == ("B-new", 5.0)
    assert rows["3"] in {("C", 3.0), ("C2", 4.0)}
    again = upsert_by_key(merged, batch, "cnpj_basico")
    assert spark_rows(again) == spark_rows(merged)


def test_upsert_job_one_row_per_id(spark, odd):
    out = storage_jobs.upsert_company_batch(spark, odd)
    ids = _raw(spark, odd, "empresas").select("_c0").union(_raw(spark, odd, "empresas_lote").select("_c0"))
    assert out.count() == ids.where(F.col("_c0").isNotNull()).distinct().count()
    assert out.groupBy("cnpj_basico").count().where(F.col("count") > 1).count() == 0
    assert "situacao_cadastral" in out.columns


def test_tag_metric_set_tags(spark, odd):
    out = storage_jobs.tag_metric_set(spark, odd)
    tags = [r[0] for r in out.select("tags").collect()]
    assert len(tags) == 11
    assert all(t == tags[0] for t in tags)
    assert tags[0] == {"database": "registro_raw", "table": "empresas", "metrics_repository": "metricas-qualidade/"}
    assert out.select("run_ts").distinct().count() == 1


def test_zone_profiles_tag_the_registry_databases(spark, odd):
    raw = storage_jobs.profile_raw_zone(spark, odd)
    assert raw.count() == 26
    assert {r["tags"]["database"] for r in raw.select("tags").collect()} == {"registro_raw"}
    assert {r["tags"]["metrics_repository"] for r in raw.select("tags").collect()} == {"metricas-qualidade/"}
    processed = storage_jobs.profile_processed_zone(spark, odd)
    assert processed.count() == 28
    assert {r["tags"]["database"] for r in processed.select("tags").collect()} == {"registro_processed"}
    assert {r["tags"]["table"] for r in processed.select("tags").collect()} == {"empresas", "socios"}


# Made-up raw company lines: accents, a quoted separator, a doubled quote,
# empty fields and a repeated key.
EDGE_LINES = [
    '00000001;AÇÃO LTDA;2062;49;1000,50;01;',
    '00000002;"BETA; FILHOS";2046;10;9,00;03;',
    '00000003;"GAMA ""G""";1244;05;000000000,00;05;UNIAO',
    '00000003;GAMA;1244;05;1.234,56;00;',
    ';ZETA;;;;;',
]


def test_evolve_fills_a_vanished_column(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/raw/lote"
    _raw(spark, sf001, "empresas_lote").write.parquet(path)
    register_files(spark, "registro_raw_evolve_test2", "empresas", path)
    narrower = _raw(spark, sf001, "empresas").drop("_c6")
    table, change = evolve_table(spark, "registro_raw_evolve_test2", "empresas", narrower)
    assert change.added == [] and change.removed == ["_c6", "_c7"]
    assert table.columns == [f"_c{i}" for i in range(8)]
    n_lote = _raw(spark, sf001, "empresas_lote").count()
    assert table.count() == n_lote + narrower.count()
    assert table.where(F.col("_c6").isNotNull()).count() == _raw(spark, sf001, "empresas_lote").where(
        F.col("_c6").isNotNull()
    ).count()
