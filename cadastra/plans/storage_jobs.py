"""Jobs that write, publish and register tables, over a folder of raw tables.

Each call works in a fresh folder under the session's checkpoint root and in
namespaces suffixed with that run's tag, so calls in one session never see
each other's tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions import LOAD_DATE_KEYS
from cadastra.operators.clean import clean_raw_companies, clean_raw_partners, rename_positional, with_load_date
from cadastra.operators.gate import delivery_rules
from cadastra.operators.joins import broadcast_if_small, look_up
from cadastra.operators.metrics import Compliance, profile
from cadastra.operators.partners import merged_partners
from cadastra.operators.reports import column_contents
from cadastra.operators.suites import raw_companies_suite, raw_partners_suite
from cadastra.operators.versions import delivery_changes
from cadastra.plans import jobs
from cadastra.plans.merge import change_report, evolve_table, replace_version, upsert_by_key, upsert_into_table
from cadastra.plans.quality_jobs import (
    PROFILE_CLEAN_COMPANIES_SQL,
    PROFILE_CLEAN_PARTNERS_SQL,
    PROFILE_RAW_COMPANIES_SQL,
    PROFILE_RAW_PARTNERS_SQL,
)
from cadastra.plans.sql_rules import CLEAN_COMPANIES_SQL_BODY, CLEAN_PARTNERS_SQL_BODY
from cadastra.plans.tables import load
from cadastra.registry import COMPANIES, COMPANY_BATCH, COMPANY_COLUMNS, PARTNERS, default_payload, namespace
from cadastra.session import new_work_dir, stored
from cadastra.sources.catalog import publish, read_table, register_files, session_conf
from cadastra.sources.discovery import crawl, fields_of
from cadastra.sources.files import read_partitioned, write_partitioned
from cadastra.sources.history_store import read_metrics, save_metrics, tag_metrics

LOAD_RUN_TS = "2026-03-07 02:10:00"
NEXT_RUN_TS = "2026-03-08 02:10:00"
STORE_RUN_TS = "2026-03-07 02:10:00.123456"
RUN_ID = "r1"
#: About so many rows go to one file when small files are compacted.
ROWS_PER_FILE = 500_000


class Workspace:
    """A run's folder and namespaces.  Metrics are still tagged with the
    registry's database names; only the catalog namespaces carry the run's
    tag."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.root = new_work_dir(spark, purpose)
        tag = self.root.rsplit("-", 1)[-1]
        self.payload = default_payload()
        self.payload["RAW_NAMESPACE"] = f"{self.payload['RAW_DB']}_{tag}"
        self.payload["PROCESSED_NAMESPACE"] = f"{self.payload['PROCESSED_DB']}_{tag}"

    @property
    def raw_db(self) -> str:
        return namespace(self.payload, "raw")

    @property
    def processed_db(self) -> str:
        return namespace(self.payload, "processed")


def _raw_paths(data_dir: str) -> dict[str, str]:
    return {t: os.path.join(data_dir, f"{t}.parquet") for t in (COMPANIES, PARTNERS)}


def _register_raw(spark: SparkSession, ws: Workspace, data_dir: str) -> None:
    for table, path in _raw_paths(data_dir).items():
        register_files(spark, ws.raw_db, table, path)


def _with_text_keys(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(k, T.StringType()) for k in LOAD_DATE_KEYS])


def read_table_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw partner table registered in a raw namespace, read whole."""
    ws = Workspace(spark, "read")
    register_files(spark, ws.raw_db, PARTNERS, _raw_paths(data_dir)[PARTNERS])
    return read_table(spark, ws.raw_db, PARTNERS)


def write_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned partners written as year/month/day Parquet folders and read
    back with the partition keys as text."""
    ws = Workspace(spark, "write")
    cleaned = clean_raw_partners(load(spark, data_dir, "socios"))
    write_partitioned(with_load_date(cleaned, LOAD_RUN_TS), f"{ws.root}/socios", LOAD_DATE_KEYS)
    return read_partitioned(spark, f"{ws.root}/socios", _with_text_keys(cleaned.schema))


def compact_output_files(spark: SparkSession, data_dir: str, num_files: int | None = None) -> DataFrame:
    """Cleaned partners written with at most ``num_files`` files per load
    date, read back.  Unset, it follows from the table's size, so that large
    tables are written by several tasks."""
    ws = Workspace(spark, "compact")
    cleaned = clean_raw_partners(load(spark, data_dir, "socios"))
    num_files = num_files or max(1, -(-cleaned.count() // ROWS_PER_FILE))
    write_partitioned(with_load_date(cleaned, LOAD_RUN_TS), f"{ws.root}/socios", LOAD_DATE_KEYS, num_files=num_files)
    return read_partitioned(spark, f"{ws.root}/socios", _with_text_keys(cleaned.schema))


def publish_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned companies published as a partitioned catalog table."""
    ws = Workspace(spark, "publish")
    cleaned = with_load_date(clean_raw_companies(load(spark, data_dir, "empresas")), LOAD_RUN_TS)
    return publish(cleaned, ws.processed_db, COMPANIES, f"{ws.root}/processed/{COMPANIES}", LOAD_DATE_KEYS)


def publish_clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company publish job: raw namespace in, published table out."""
    ws = Workspace(spark, "publish")
    _register_raw(spark, ws, data_dir)
    return jobs.publish_clean_table(spark, ws.payload, COMPANIES, f"{ws.root}/processed", LOAD_RUN_TS)


def publish_clean_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner publish job: raw namespace in, published table out."""
    ws = Workspace(spark, "publish")
    _register_raw(spark, ws, data_dir)
    return jobs.publish_clean_table(spark, ws.payload, PARTNERS, f"{ws.root}/processed", LOAD_RUN_TS)


def rerun_same_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company publish run twice for one load date; the date holds one copy."""
    ws = Workspace(spark, "rerun")
    _register_raw(spark, ws, data_dir)
    for _ in range(2):
        out = jobs.publish_clean_table(
            spark, ws.payload, COMPANIES, f"{ws.root}/processed", LOAD_RUN_TS, mode="replace_partitions"
        )
    return out


def raw_zone_columns(spark: SparkSession, prefix: str) -> DataFrame:
    """The columns of all raw tables found under ``prefix``, once they are
    registered, with what they hold."""
    ws = Workspace(spark, "crawl")
    tables = [change.table for change in crawl(spark, ws.raw_db, prefix)]
    contents = [column_contents(read_table(spark, ws.raw_db, t)).select(F.lit(t).alias("tabela"), "*") for t in tables]
    empty = spark.createDataFrame([], "tabela string, coluna string, posicao int, linhas long, preenchidas long, distintos long")
    return reduce(DataFrame.unionByName, contents, empty)


def publish_successive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two company deliveries published on successive load dates; the second
    has one more column, and no catalog entry to go by."""
    first, second = Workspace(spark, "deliveries"), Workspace(spark, "deliveries")
    for ws, table, day in ((first, COMPANIES, LOAD_RUN_TS), (second, COMPANY_BATCH, NEXT_RUN_TS)):
        cleaned = with_load_date(clean_raw_companies(load(spark, data_dir, table)), day)
        published = publish(cleaned, ws.processed_db, COMPANIES, f"{first.root}/processed/{COMPANIES}", LOAD_DATE_KEYS)
    return published


def tag_metric_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw company metrics keyed by run and tagged with database, table and repository."""
    metrics = profile(load(spark, data_dir, "empresas"), raw_companies_suite())
    tags = {"database": "registro_raw", "table": COMPANIES, "metrics_repository": "metricas-qualidade/"}
    return tag_metrics(metrics, RUN_ID, LOAD_RUN_TS, tags)


def store_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metrics of both tables stored in a dated history and read back."""
    ws = Workspace(spark, "history")
    payload = ws.payload
    for table, suite in [(COMPANIES, raw_companies_suite()), (PARTNERS, raw_partners_suite())]:
        tags = {"database": payload["RAW_DB"], "table": table, "metrics_repository": payload["METRICS_REPOSITORY"]}
        tagged = tag_metrics(profile(load(spark, data_dir, table), suite), RUN_ID, STORE_RUN_TS, tags)
        save_metrics(tagged, f"{ws.root}/history", "raw", table)
    return read_metrics(spark, f"{ws.root}/history").select(
        "zone", "table_name", "entity", "instance", "name", "value", "status", "reason",
        "run_id", "run_ts", "year", "month", "day",
    )


def profile_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables profiled, tagged and stored in the metric history."""
    ws = Workspace(spark, "profile")
    _register_raw(spark, ws, data_dir)
    return jobs.profile_zone(spark, ws.payload, "raw", f"{ws.root}/history", RUN_ID, LOAD_RUN_TS)


#: Rules that a data team added for raw companies.  Their casts are strict.
COMPANY_RULES = {
    "capital_positivo": "CAST(_c4 AS DOUBLE) >= 0",
    "porte_conhecido": "CAST(_c5 AS INT) IN (0, 1, 3, 5)",
    "natureza_completa": "LENGTH(_c2) = 4",
    "situacao_ativa": "_c7 = '02'",
}


def profile_user_rules(spark: SparkSession, data_dir: str, rules: dict[str, str] = COMPANY_RULES) -> DataFrame:
    """Raw companies profiled with the usual suite and further rules, stored
    in the metric history; a rule that breaks fails alone."""
    ws = Workspace(spark, "rules")
    suite = [*raw_companies_suite(), *(Compliance(name, condition) for name, condition in rules.items())]
    with session_conf(spark, "spark.sql.ansi.enabled", "true"):
        metrics = profile(load(spark, data_dir, COMPANIES), suite)
    tags = {"database": ws.payload["RAW_DB"], "table": COMPANIES, "metrics_repository": ws.payload["METRICS_REPOSITORY"]}
    save_metrics(tag_metrics(metrics, RUN_ID, LOAD_RUN_TS, tags), f"{ws.root}/history", "raw", COMPANIES)
    return read_metrics(spark, f"{ws.root}/history").select(*metrics.columns)


def profile_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published tables profiled, tagged and stored in the metric history."""
    ws = Workspace(spark, "profile")
    _register_raw(spark, ws, data_dir)
    jobs.transform_publish(spark, ws.payload, f"{ws.root}/processed", LOAD_RUN_TS)
    return jobs.profile_zone(spark, ws.payload, "processed", f"{ws.root}/history", RUN_ID, LOAD_RUN_TS)


def registry_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run; returns every metric record it stored."""
    ws = Workspace(spark, "run")
    return jobs.run_registry(
        spark, ws.payload, _raw_paths(data_dir), f"{ws.root}/processed", f"{ws.root}/history", RUN_ID, LOAD_RUN_TS
    )


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after the company publish, then run again with the same id."""
    ws = Workspace(spark, "resume")
    args = (spark, ws.payload, _raw_paths(data_dir), f"{ws.root}/processed", f"{ws.root}/history", RUN_ID, LOAD_RUN_TS)
    try:
        jobs.run_registry(*args, stop_after=f"publish:{COMPANIES}")
    except jobs.RunStopped:
        pass
    return jobs.run_registry(*args)


def evolve_company_batch_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw company table widened by a later delivery with one more column."""
    ws = Workspace(spark, "evolve")
    path = f"{ws.root}/raw/{COMPANIES}"
    load(spark, data_dir, "empresas").write.parquet(path)
    register_files(spark, ws.raw_db, COMPANIES, path)
    table, change = evolve_table(spark, ws.raw_db, COMPANIES, load(spark, data_dir, "empresas_lote"))
    change_report(spark, COMPANIES, change).write.mode("append").parquet(f"{ws.root}/schema_changes")
    return table


def admit_delivery(spark: SparkSession, namespace: str, table: str, batch: DataFrame, rules: DataFrame, root: str) -> bool:
    """Append a delivery to a raw table if it kept every rule, else hold it
    apart, whole, under ``<root>/held``; the rules' results are stored under
    ``<root>/rules`` either way.  Says whether it was admitted."""
    rules.withColumn("verificado_em", F.current_timestamp()).write.mode("append").parquet(f"{root}/rules/{table}")
    admitted = rules.where(~F.col("aprovada")).isEmpty()
    if admitted:
        evolve_table(spark, namespace, table, batch)
    else:
        batch.write.mode("append").parquet(f"{root}/held/{table}")
    return admitted


def gate_company_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules learned from the raw companies, and how the next delivery keeps
    them; it joins the raw table only if it keeps all."""
    ws = Workspace(spark, "gate")
    base, batch = load(spark, data_dir, COMPANIES), load(spark, data_dir, COMPANY_BATCH)
    base.write.parquet(f"{ws.root}/raw/{COMPANIES}")
    register_files(spark, ws.raw_db, COMPANIES, f"{ws.root}/raw/{COMPANIES}")
    rules = stored(delivery_rules(base, batch, [f"_c{i}" for i in range(7)], ["_c2", "_c3", "_c5"]), "delivery-rules")
    admit_delivery(spark, ws.raw_db, COMPANIES, batch, rules, ws.root)
    return rules


GATE_COMPANY_DELIVERY_SQL = " UNION ALL ".join(
    [f"""SELECT '_c{i}' AS coluna, 'completude' AS regra, b.s - 0.05 AS limite, l.s AS observado, l.s >= b.s - 0.05 AS aprovada, l.n AS reprovadas
     FROM (SELECT count(_c{i}) / count(*) AS s FROM empresas) b, (SELECT count(_c{i}) / count(*) AS s, count(*) - count(_c{i}) AS n FROM empresas_lote) l"""
     for i in range(7)]
    + [f"""SELECT '_c{i}', 'dominio', 1.0, 1 - n / total, n = 0, n FROM (SELECT count(*) AS total, count(*) FILTER (
     WHERE _c{i} IS NOT NULL AND _c{i} NOT IN (SELECT _c{i} FROM empresas WHERE _c{i} IS NOT NULL)) AS n FROM empresas_lote)""" for i in (2, 3, 5)]
)


def company_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which companies of a later delivery are new, and what changed in the others?"""
    base, batch = (clean_raw_companies(load(spark, data_dir, t)) for t in (COMPANIES, COMPANY_BATCH))
    return delivery_changes(base, batch, COMPANY_COLUMNS[0], COMPANY_COLUMNS[1:])


_CHANGED_SQL = {
    c: f"(cnpj_basico, coalesce(CAST({c} AS VARCHAR), '-'), {c} IS NULL) NOT IN (SELECT (cnpj_basico, coalesce(CAST({c} AS VARCHAR), '-'), {c} IS NULL) FROM b)"
    for c in COMPANY_COLUMNS[1:]
}
COMPANY_DELIVERY_CHANGES_SQL = (
    "WITH b AS (SELECT * FROM (" + CLEAN_COMPANIES_SQL_BODY + ") WHERE cnpj_basico IS NOT NULL), l AS (SELECT * FROM ("
    + CLEAN_COMPANIES_SQL_BODY.replace(" FROM empresas", " FROM empresas_lote") + ") WHERE cnpj_basico IS NOT NULL), "
    "c AS (SELECT cnpj_basico, cnpj_basico IN (SELECT cnpj_basico FROM b) AS known, list_filter(["
    + ", ".join(f"CASE WHEN bool_or({changed}) THEN '{c}' END" for c, changed in _CHANGED_SQL.items())
    + "], lambda x: x IS NOT NULL) AS cols FROM l GROUP BY 1) "
    "SELECT cnpj_basico, CASE WHEN NOT known THEN 'nova' WHEN len(cols) > 0 THEN 'alterada' ELSE 'igual' END AS situacao, "
    "CASE WHEN known THEN cols ELSE [] END AS colunas_alteradas FROM c"
)


def publish_company_partner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned partner row with the data of its company, published."""
    ws = Workspace(spark, "partners")
    key, *others = COMPANY_COLUMNS
    companies = clean_raw_companies(load(spark, data_dir, COMPANIES)).where(F.col(key).isNotNull())
    # The greatest whole row of each company, so that reruns agree.
    one = companies.groupBy(key).agg(F.max(F.struct(*others)).alias("empresa"))
    joined = look_up(clean_raw_partners(load(spark, data_dir, PARTNERS)), one, key)
    whole = joined.select("*", "empresa.*", F.col("empresa").isNotNull().alias("registrada")).drop("empresa")
    return publish(with_load_date(whole, LOAD_RUN_TS), ws.processed_db, "socios_empresas", f"{ws.root}/processed/socios_empresas", LOAD_DATE_KEYS)


def code_descriptions(lines: DataFrame, folder: str) -> DataFrame:
    """``(codigo, descricao)`` from the raw lines of a code table: the first
    description of each code, by file and line."""
    fields = lines.where(F.col("caminho").startswith(f"raw-data/{folder}/")).select("caminho", "linha_num", fields_of(F.col("linha")).alias("f"))
    named = fields.select(F.get("f", F.lit(0)).alias("codigo"), F.get("f", F.lit(1)).alias("descricao"), "caminho", "linha_num").dropna(subset=["codigo", "descricao"])
    return named.groupBy("codigo").agg(F.min_by("descricao", F.struct("caminho", "linha_num")).alias("descricao"))


#: Coded columns of companies, with the folder of their code table and the
#: column that describes them.
DESCRIBED = {
    "natureza_juridica": ("naturezas", "descricao_natureza_juridica"),
    "qualificacao_do_responsavel": ("qualificacoes", "descricao_qualificacao"),
}


def publish_described_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies published with the descriptions of their codes.  Codes in use
    that no table describes are stored with their number of rows."""
    ws = Workspace(spark, "described")
    companies, lines = clean_raw_companies(load(spark, data_dir, COMPANIES)), load(spark, data_dir, "arquivos_brutos")
    for column, (folder, name) in DESCRIBED.items():
        codes = code_descriptions(lines, folder).toDF(column, name)
        used = companies.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("linhas"))
        used.join(codes, column, "left_anti").write.parquet(f"{ws.root}/undescribed/{column}")
        companies = companies.join(broadcast_if_small(codes), column, "left")
    ordered = companies.select(*COMPANY_COLUMNS, *[name for _, name in DESCRIBED.values()])
    return publish(with_load_date(ordered, LOAD_RUN_TS), ws.processed_db, "empresas_descritas", f"{ws.root}/processed/empresas_descritas", LOAD_DATE_KEYS)


def _described_sql(folder: str) -> str:
    return f"""(SELECT codigo, descricao FROM (SELECT caminho, linha_num, regexp_extract_all(';' || rtrim(linha, chr(13)), ';((?:[^;"]|"[^"]*")*)', 1) AS f FROM arquivos_brutos
      WHERE caminho LIKE 'raw-data/{folder}/%'), LATERAL (SELECT list_transform(f, lambda x: nullif(CASE WHEN x LIKE '"%"' AND length(x) > 1 THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS g),
      LATERAL (SELECT g[1] AS codigo, g[2] AS descricao) WHERE codigo IS NOT NULL AND descricao IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY caminho, linha_num) = 1)"""


PUBLISH_DESCRIBED_COMPANIES_SQL = (
    "SELECT c.*, n.descricao AS descricao_natureza_juridica, q.descricao AS descricao_qualificacao, '2026' AS year, '03' AS month, '07' AS day FROM ("
    + CLEAN_COMPANIES_SQL_BODY + ") c LEFT JOIN " + _described_sql("naturezas") + " n ON natureza_juridica = n.codigo LEFT JOIN "
    + _described_sql("qualificacoes") + " q ON qualificacao_do_responsavel = q.codigo"
)


def clean_company_batch(lote: DataFrame) -> DataFrame:
    """A later company delivery cleaned like the base; ``_c7`` becomes the
    registration status, kept as text."""
    named = rename_positional(lote, COMPANY_COLUMNS + ["situacao_cadastral"])
    return clean_raw_companies(named, COMPANY_COLUMNS)


def upsert_company_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned company table with a later delivery merged in by company id."""
    ws = Workspace(spark, "upsert")
    base_path = f"{ws.root}/processed/{COMPANIES}/v-initial"
    clean_raw_companies(load(spark, data_dir, "empresas")).write.parquet(base_path)
    register_files(spark, ws.processed_db, COMPANIES, base_path)
    batch = clean_company_batch(load(spark, data_dir, "empresas_lote"))
    return upsert_into_table(spark, ws.processed_db, COMPANIES, batch, "cnpj_basico", f"{ws.root}/processed")


def merge_partner_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored partner table after a later delivery: one row for each
    partner of a company, however often sent and however spelled."""
    ws = Workspace(spark, "partner-merge")
    path = f"{ws.root}/processed/{PARTNERS}"
    clean_raw_partners(load(spark, data_dir, "socios")).write.parquet(f"{path}/v-initial")
    register_files(spark, ws.processed_db, PARTNERS, f"{path}/v-initial")
    table = f"{ws.processed_db}.{PARTNERS}"
    delivery = clean_raw_partners(load(spark, data_dir, "socios_lote"))
    replace_version(spark, table, merged_partners(spark.table(table), delivery), f"{path}/v-merged")
    return spark.table(table)


def merged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge alone, without storing it (for inspection and tests)."""
    base = clean_raw_companies(load(spark, data_dir, "empresas")).withColumn(
        "situacao_cadastral", F.lit(None).cast("string")
    )
    return upsert_by_key(base, clean_company_batch(load(spark, data_dir, "empresas_lote")), "cnpj_basico")



# The SQL that states what each job leaves readable (used by the tests).
_LOAD_DATE_SQL = "'2026' AS year, '03' AS month, '07' AS day"
READ_TABLE_WHOLE_SQL = "SELECT * FROM socios"
WRITE_DATE_PARTITIONED_SQL = "SELECT *, " + _LOAD_DATE_SQL + " FROM (" + CLEAN_PARTNERS_SQL_BODY + ")"
COMPACT_OUTPUT_FILES_SQL = WRITE_DATE_PARTITIONED_SQL
PUBLISH_CLEAN_PARTNERS_SQL = WRITE_DATE_PARTITIONED_SQL
PUBLISH_TO_CATALOG_SQL = "SELECT *, " + _LOAD_DATE_SQL + " FROM (" + CLEAN_COMPANIES_SQL_BODY + ")"
PUBLISH_CLEAN_COMPANIES_SQL = PUBLISH_TO_CATALOG_SQL
RERUN_SAME_LOAD_DATE_SQL = PUBLISH_TO_CATALOG_SQL
PUBLISH_SUCCESSIVE_DELIVERIES_SQL = (
    "SELECT * EXCLUDE (year, month, day), CAST(NULL AS VARCHAR) AS _c7, year, month, day FROM (" + PUBLISH_CLEAN_COMPANIES_SQL + ") UNION ALL "
    "SELECT *, '2026' AS year, '03' AS month, '08' AS day FROM ("
    + CLEAN_COMPANIES_SQL_BODY.replace(" FROM empresas", ", _c7 FROM empresas_lote") + ")"
)
EVOLVE_COMPANY_BATCH_SCHEMA_SQL = (
    "SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6, CAST(NULL AS VARCHAR) AS _c7 FROM empresas "
    "UNION ALL SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7 FROM empresas_lote"
)


def _stored(sql: str, zone: str, table: str, run_ts: str, dated: bool) -> str:
    date = ", '2026' AS year, '03' AS month, '07' AS day" if dated else ""
    return (
        f"SELECT '{zone}' AS zone, '{table}' AS table_name, entity, instance, name, value, status, reason, "
        f"'{RUN_ID}' AS run_id, TIMESTAMP '{run_ts}' AS run_ts{date} FROM ({sql})"
    )


STORE_METRIC_HISTORY_SQL = (
    _stored(PROFILE_RAW_COMPANIES_SQL, "raw", COMPANIES, STORE_RUN_TS, True)
    + " UNION ALL "
    + _stored(PROFILE_RAW_PARTNERS_SQL, "raw", PARTNERS, STORE_RUN_TS, True)
)
REGISTRY_END_TO_END_SQL = " UNION ALL ".join(
    _stored(sql, zone, table, LOAD_RUN_TS, False)
    for sql, zone, table in [
        (PROFILE_RAW_COMPANIES_SQL, "raw", COMPANIES),
        (PROFILE_RAW_PARTNERS_SQL, "raw", PARTNERS),
        (PROFILE_CLEAN_COMPANIES_SQL, "processed", COMPANIES),
        (PROFILE_CLEAN_PARTNERS_SQL, "processed", PARTNERS),
    ]
)
RESUME_INTERRUPTED_RUN_SQL = REGISTRY_END_TO_END_SQL
