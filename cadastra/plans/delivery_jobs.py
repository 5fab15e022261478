"""Jobs over delivered raw file lines."""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import LOAD_DATE_KEYS, utc_date
from cadastra.operators import deliveries
from cadastra.operators.clean import clean_raw_companies, with_load_date
from cadastra.operators.metrics import RESULT_SCHEMA, profile, profile_by
from cadastra.operators.suites import clean_companies_suite, raw_companies_suite, raw_partners_suite
from cadastra.operators.versions import version_history
from cadastra.plans.merge import upsert_by_key
from cadastra.plans.sql_rules import CLEAN_COMPANIES_SQL_BODY
from cadastra.plans.tables import load
from cadastra.registry import COMPANIES, COMPANY_COLUMNS, PARTNERS
from cadastra.session import new_work_dir, stored
from cadastra.sources import delivered
from cadastra.sources.catalog import attach_published, publish
from cadastra.sources.history_store import read_metrics, save_metrics, tag_metrics

LINES_TABLE = "arquivo_linhas"
BACKFILL_TS = "2026-07-01 00:00:00"


def ingest_lines_into(spark: SparkSession, lines: DataFrame, work: str, raw_namespace: str, **options) -> DataFrame:
    """Load delivered lines into raw folders under ``work``, quarantine the
    rejected ones, remember loaded files, and register the raw tables."""
    manifest = f"{work}/loaded_files"
    accepted = delivered.load_delivered_lines(lines, f"{work}/raw", f"{work}/quarantine", manifest, **options)
    for entity, width in delivered.ENTITY_WIDTHS.items():
        columns = {f"_c{i}": "string" for i in range(width)}
        delivered.register_loaded_table(spark, raw_namespace, entity, f"{work}/raw/{entity}", manifest, columns)
    delivered.register_loaded_table(spark, raw_namespace, "quarentena", f"{work}/quarantine", manifest, delivered.REJECTED_TYPES)
    return accepted


def ingest_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records of each file's first delivery, loaded into raw tables."""
    work = new_work_dir(spark, "ingest")
    return ingest_lines_into(spark, load(spark, data_dir, LINES_TABLE), work, "registro_raw_ingest")


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line of each file's first delivery, with the reason,
    as written to the quarantine table by the ingest job."""
    work = new_work_dir(spark, "ingest")
    ingest_lines_into(spark, load(spark, data_dir, LINES_TABLE), work, "registro_raw_ingest")
    return spark.table("registro_raw_ingest.quarentena")


def monthly_runs(lines: DataFrame) -> list[tuple[str, DataFrame]]:
    """For each UTC month in which lines arrived, oldest first: its name
    (``yyyyMM``) and the lines received up to its end."""
    month = F.date_format(utc_date("recebido_em"), "yyyyMM")
    months = sorted(r[0] for r in lines.select(month).distinct().collect())
    return [(m, lines.where(month <= m)) for m in months]


def resume_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loads, each stopped once between its writes and started again:
    what readers find in the end, with the run that loaded each line."""
    work = new_work_dir(spark, "ingest")
    places = (f"{work}/raw", f"{work}/quarantine", f"{work}/loaded_files")
    for month, lines in monthly_runs(load(spark, data_dir, LINES_TABLE)):
        with contextlib.suppress(delivered.LoadStopped):
            delivered.load_delivered_lines(lines, *places, run=month, stop_after="socios")
        delivered.load_delivered_lines(lines, *places, run=month)
    manifest = delivered.finished_loads(spark, places[2])
    return delivered.read_loaded_records(spark, places[0], delivered.ENTITY_WIDTHS, manifest).select("carga", *delivered.ACCEPTED_COLUMNS)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once and whether the copies are identical."""
    return deliveries.redelivered_files(load(spark, data_dir, LINES_TABLE))


REDELIVERED_FILES_SQL = """
WITH d AS (SELECT arquivo, recebido_em FROM arquivo_linhas GROUP BY 1, 2),
f AS (SELECT arquivo, count(*) AS entregas, min(recebido_em) AS primeira, max(recebido_em) AS ultima
      FROM d GROUP BY 1 HAVING count(*) >= 2),
c AS (SELECT arquivo, linha_num, linha, recebido_em, count(*) AS c FROM arquivo_linhas
      WHERE arquivo IN (SELECT arquivo FROM f) GROUP BY 1, 2, 3, 4),
p AS (SELECT arquivo, linha_num, linha, count(*) AS having_, min(c) AS lo, max(c) AS hi FROM c GROUP BY 1, 2, 3)
SELECT f.arquivo, f.entregas, f.primeira, f.ultima,
       coalesce(bool_and(p.having_ = f.entregas AND p.lo = p.hi), true) AS identicas
FROM f LEFT JOIN p USING (arquivo) GROUP BY f.arquivo, f.entregas, f.primeira, f.ultima
"""


def delivery_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, its reference month, first arrival and lateness."""
    return deliveries.delivery_lateness_report(load(spark, data_dir, LINES_TABLE))


DELIVERY_LATENESS_REPORT_SQL = """
WITH d AS (SELECT arquivo, recebido_em, count(*) AS linhas FROM arquivo_linhas GROUP BY 1, 2),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY arquivo ORDER BY recebido_em) = 1)
SELECT arquivo, split_part(arquivo, '_', 1) AS entidade,
       regexp_extract(arquivo, '^[^_]*_([0-9]{6})', 1) AS mes_referencia, recebido_em, linhas,
       CAST((year(timezone('UTC', recebido_em)) * 12 + month(timezone('UTC', recebido_em)))
            - (CAST(substr(regexp_extract(arquivo, '^[^_]*_([0-9]{6})', 1), 1, 4) AS INTEGER) * 12
               + CAST(substr(regexp_extract(arquivo, '^[^_]*_([0-9]{6})', 1), 5, 2) AS INTEGER)) AS INTEGER)
       AS meses_atraso
FROM f
"""


# Every line of each file's first delivery, parsed: the separator is a ';'
# outside quotes, so a field is a run of non-quote, non-separator characters
# and whole quoted segments.
_PARSED_SQL = r"""
WITH first AS (SELECT arquivo, min(recebido_em) AS recebido_em FROM arquivo_linhas GROUP BY arquivo),
l AS (
  SELECT a.arquivo, a.recebido_em, a.linha_num, a.linha, split_part(a.arquivo, '_', 1) AS entidade,
         regexp_replace(a.linha, '\r$', '') AS body
  FROM arquivo_linhas a JOIN first f ON a.arquivo = f.arquivo AND a.recebido_em = f.recebido_em
),
p AS (
  SELECT *,
         CASE entidade WHEN 'empresas' THEN 7 WHEN 'socios' THEN 11 END AS width,
         (length(body) - length(replace(body, '"', ''))) % 2 = 1 AS open_quote,
         regexp_extract_all(';' || body, ';((?:[^;"]|"[^"]*")*)', 1) AS raw_fields
  FROM l
)
SELECT arquivo, recebido_em, linha_num, linha, entidade,
       list_transform(raw_fields, lambda x: nullif(
           CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS campos,
       CASE WHEN body = '' THEN 'blank'
            WHEN open_quote THEN 'open_quote'
            WHEN width IS NULL THEN 'unknown_entity'
            WHEN len(raw_fields) <> width THEN 'field_count' END AS motivo
FROM p
"""

INGEST_DELIVERED_LINES_SQL = (
    "SELECT arquivo, recebido_em, linha_num, entidade, campos FROM (" + _PARSED_SQL + ") WHERE motivo IS NULL"
)
QUARANTINE_MALFORMED_LINES_SQL = (
    "SELECT arquivo, recebido_em, linha_num, linha, motivo FROM (" + _PARSED_SQL + ") WHERE motivo IS NOT NULL"
)
RESUME_INTERRUPTED_INGEST_SQL = (
    "SELECT strftime(recebido_em AT TIME ZONE 'UTC', '%Y%m') AS carga, * FROM (" + INGEST_DELIVERED_LINES_SQL + ")"
)


def company_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each company's data changed, by the files delivered over time."""
    accepted = delivered.ingest_delivered_lines(load(spark, data_dir, LINES_TABLE)).where(F.col("entidade") == COMPANIES)
    fields = [F.col("campos")[i].alias(f"_c{i}") for i in range(len(COMPANY_COLUMNS))]
    stated = clean_raw_companies(accepted.select("arquivo", "recebido_em", "linha_num", *fields))
    return version_history(stated, COMPANY_COLUMNS[0], "recebido_em", ["arquivo", "linha_num"], COMPANY_COLUMNS[1:])


COMPANY_VERSION_HISTORY_SQL = (
    "WITH s AS (" + CLEAN_COMPANIES_SQL_BODY.replace(" FROM empresas", ", arquivo, recebido_em, linha_num FROM (SELECT *, "
    + ", ".join(f"campos[{i + 1}] AS _c{i}" for i in range(7)) + " FROM (" + INGEST_DELIVERED_LINES_SQL + ") WHERE entidade = 'empresas')") + """),
u AS (SELECT *, row(razao_social_nome_empresarial, natureza_juridica, qualificacao_do_responsavel, capital_social_da_empresa, porte_da_empresa, ente_federativo_responsavel) AS d
      FROM s WHERE cnpj_basico IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY cnpj_basico, recebido_em ORDER BY arquivo DESC, linha_num DESC) = 1),
c AS (SELECT * FROM u WINDOW w AS (PARTITION BY cnpj_basico ORDER BY recebido_em)
      QUALIFY row_number() OVER w = 1 OR d IS DISTINCT FROM lag(d) OVER w)
SELECT cnpj_basico, CAST(row_number() OVER w AS INTEGER) AS versao, recebido_em AS valida_de, lead(recebido_em) OVER w AS valida_ate,
       razao_social_nome_empresarial, natureza_juridica, qualificacao_do_responsavel, capital_social_da_empresa, porte_da_empresa, ente_federativo_responsavel
FROM c WINDOW w AS (PARTITION BY cnpj_basico ORDER BY recebido_em)
""")


def backfill_monthly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw quality suites over every reference month of the delivered
    files, stored as a run for each month; a repeated backfill replaces them."""
    root = new_work_dir(spark, "backfill")
    accepted = delivered.ingest_delivered_lines(load(spark, data_dir, LINES_TABLE))
    month = delivered.reference_month_of(F.col("arquivo"))
    for entity, suite in ((COMPANIES, raw_companies_suite()), (PARTNERS, raw_partners_suite())):
        fields = [F.col("campos")[i].alias(f"_c{i}") for i in range(delivered.ENTITY_WIDTHS[entity])]
        records = accepted.where(F.col("entidade") == entity).select(month.alias("mes_referencia"), *fields)
        metrics = profile_by(records, ["mes_referencia"], suite)
        tagged = tag_metrics(metrics, "", BACKFILL_TS, {"table": entity}).withColumn("run_id", F.concat(F.lit("backfill-"), "mes_referencia"))
        save_metrics(tagged.drop("mes_referencia"), root, "raw", entity)
    return read_metrics(spark, root).select(
        F.col("table_name").alias("entidade"), F.substring_index("run_id", "-", -1).alias("mes_referencia"), *RESULT_SCHEMA.fieldNames()
    )


def monthly_registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month with deliveries: take in the new files, bring the company
    table up to date, publish it whole under the month's last day and profile
    it.  Returns the published table after the last run."""
    work = new_work_dir(spark, "refresh")
    zone = f"registro_processed_{work.rsplit('-', 1)[-1]}"
    for month, lines in monthly_runs(load(spark, data_dir, LINES_TABLE)):
        published = refresh_companies(spark, lines, month, work, zone)
    return published


def refresh_companies(spark: SparkSession, lines: DataFrame, month: str, work: str, zone: str) -> DataFrame:
    """One month's run; running it again changes nothing.

    ``lines`` are those received up to the month's end.  Of several lines for
    a company, that received last counts, then the last file and line.
    """
    delivered.load_delivered_lines(lines, f"{work}/raw", f"{work}/quarantine", f"{work}/loaded_files", run=month)
    loads = delivered.finished_loads(spark, f"{work}/loaded_files").where(F.col("execucao") == month)
    news = delivered.read_loaded_records(spark, f"{work}/raw", {COMPANIES: len(COMPANY_COLUMNS)}, loads)
    key, *others = COMPANY_COLUMNS
    fields = [F.col("campos")[i].alias(f"_c{i}") for i in range(len(COMPANY_COLUMNS))]
    stated = clean_raw_companies(news.select("recebido_em", "arquivo", "linha_num", *fields)).where(F.col(key).isNotNull())
    latest = stated.groupBy(key).agg(F.max_by(F.struct(*others), F.struct("recebido_em", "arquivo", "linha_num")).alias("d")).select(key, "d.*")
    day = (dt.date(int(month[:4]) + int(month[4:]) // 12, int(month[4:]) % 12 + 1, 1) - dt.timedelta(days=1)).isoformat()
    path = f"{work}/processed/{COMPANIES}"
    if attach_published(spark, zone, COMPANIES, path, LOAD_DATE_KEYS):
        table, date = spark.table(f"{zone}.{COMPANIES}"), F.concat_ws("-", *LOAD_DATE_KEYS)
        before = table.where(date < day).agg(F.max(date)).head()[0]
        latest = upsert_by_key(table.where(date == F.lit(before)).select(*COMPANY_COLUMNS), latest, key)
    current = stored(latest, "companies")
    published = publish(with_load_date(current, day), zone, COMPANIES, path, LOAD_DATE_KEYS, mode="replace_partitions")
    metrics = profile(current, clean_companies_suite())
    save_metrics(tag_metrics(metrics, f"refresh-{month}", day, {"table": COMPANIES}), f"{work}/history", "processed", COMPANIES)
    return published


MONTHLY_REGISTRY_REFRESH_SQL = (
    "WITH s AS (" + CLEAN_COMPANIES_SQL_BODY.replace(" FROM empresas", ", arquivo, recebido_em, linha_num FROM (SELECT *, "
    + ", ".join(f"campos[{i + 1}] AS _c{i}" for i in range(7)) + " FROM (" + INGEST_DELIVERED_LINES_SQL + ") WHERE entidade = 'empresas')") + """),
m AS (SELECT DISTINCT last_day(CAST(recebido_em AT TIME ZONE 'UTC' AS DATE)) AS d FROM arquivo_linhas)
SELECT s.* EXCLUDE (arquivo, recebido_em, linha_num), strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day
FROM m JOIN s ON CAST(recebido_em AT TIME ZONE 'UTC' AS DATE) <= d WHERE cnpj_basico IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d, cnpj_basico ORDER BY recebido_em DESC, arquivo DESC, linha_num DESC) = 1
""")
