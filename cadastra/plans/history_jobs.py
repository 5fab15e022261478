"""Jobs over the stored metric history, each with the SQL that states its
result (used by the tests to check the Spark plans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.operators import history
from cadastra.plans.tables import load
from cadastra.registry import COMPANY_COLUMNS, PARTNER_COLUMNS

HISTORY_TABLE = "metricas_historico"
PERIOD_FIRST_DAY = "2026-01-01"
PERIOD_LAST_DAY = "2026-06-30"


def read_metric_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with only the latest write of each (run, metric)."""
    return history.latest_records(load(spark, data_dir, HISTORY_TABLE))


_LATEST_SQL = (
    "SELECT * FROM metricas_historico QUALIFY row_number() OVER "
    "(PARTITION BY run_id, entity, instance, name ORDER BY gravado_em DESC) = 1"
)
READ_METRIC_HISTORY_LATEST_SQL = _LATEST_SQL


def metric_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of each metric with the previous day's value and the change."""
    return history.metric_daily_series(load(spark, data_dir, HISTORY_TABLE))


_DAILY_SQL = (
    "WITH l AS (SELECT *, CAST(timezone('UTC', run_ts) AS DATE) AS dia FROM (" + _LATEST_SQL + ")), "
    "r AS (SELECT zona, tabela, dia, arg_max(run_id, (run_ts, run_id)) AS run_id FROM l GROUP BY 1, 2, 3), "
    "d AS (SELECT l.* FROM l JOIN r USING (zona, tabela, dia, run_id)) "
    "SELECT zona, tabela, entity, instance, name, dia, value AS valor, "
    "lag(value) OVER (PARTITION BY zona, tabela, entity, instance, name ORDER BY dia) AS valor_anterior, "
    "value - lag(value) OVER (PARTITION BY zona, tabela, entity, instance, name ORDER BY dia) AS variacao FROM d"
)
METRIC_DAILY_SERIES_SQL = _DAILY_SQL


def metric_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric days where Size jumped or a Completeness dropped abnormally."""
    return history.metric_change_flags(history.metric_daily_series(load(spark, data_dir, HISTORY_TABLE)))


METRIC_CHANGE_FLAGS_SQL = (
    "SELECT zona, tabela, instance, name, dia, valor, valor_anterior, "
    "CASE WHEN name = 'Size' AND abs(valor - valor_anterior) > 0.2 * valor_anterior THEN 'size_change' "
    "WHEN name = 'Completeness' AND valor_anterior - valor > 0.05 THEN 'completeness_drop' END AS motivo "
    "FROM (" + _DAILY_SQL + ") WHERE valor IS NOT NULL AND valor_anterior IS NOT NULL AND "
    "((name = 'Size' AND abs(valor - valor_anterior) > 0.2 * valor_anterior) OR "
    "(name = 'Completeness' AND valor_anterior - valor > 0.05))"
)


def latest_metrics_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored value of every metric per zone and table."""
    return history.latest_metrics_per_table(load(spark, data_dir, HISTORY_TABLE))


LATEST_METRICS_PER_TABLE_SQL = (
    "SELECT zona, tabela, entity, instance, name, value, status, run_id, run_ts FROM (" + _LATEST_SQL + ") "
    "QUALIFY row_number() OVER (PARTITION BY zona, tabela, entity, instance, name "
    "ORDER BY run_ts DESC, run_id DESC) = 1"
)


def raw_vs_processed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness before and after cleaning per table, day and column."""
    return history.raw_vs_processed_completeness(history.metric_daily_series(load(spark, data_dir, HISTORY_TABLE)))


_NAMES_SQL = " UNION ALL ".join(
    [f"SELECT 'empresas' AS tabela, '_c{i}' AS raw, '{n}' AS coluna" for i, n in enumerate(COMPANY_COLUMNS)]
    + [f"SELECT 'socios', '_c{i}', '{n}'" for i, n in enumerate(PARTNER_COLUMNS)]
)
RAW_VS_PROCESSED_COMPLETENESS_SQL = (
    "WITH d AS (" + _DAILY_SQL + "), n AS (" + _NAMES_SQL + "), "
    "b AS (SELECT d.tabela, d.dia, n.coluna, d.valor AS bruto FROM d JOIN n ON d.tabela = n.tabela "
    "AND d.instance = n.raw WHERE d.zona = 'raw' AND d.name = 'Completeness'), "
    "p AS (SELECT tabela, dia, instance AS coluna, valor AS processado FROM d "
    "WHERE zona = 'processed' AND name = 'Completeness') "
    "SELECT tabela, dia, coluna, bruto, processado, processado - bruto AS diferenca FROM b JOIN p "
    "USING (tabela, dia, coluna) WHERE bruto IS NOT NULL AND processado IS NOT NULL"
)


def failed_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each metric failed, with the reason and first and last day."""
    return history.failed_metrics_report(load(spark, data_dir, HISTORY_TABLE))


FAILED_METRICS_REPORT_SQL = (
    "SELECT zona, tabela, instance, name, reason, count(DISTINCT run_id) AS falhas, "
    "min(CAST(timezone('UTC', run_ts) AS DATE)) AS primeiro_dia, "
    "max(CAST(timezone('UTC', run_ts) AS DATE)) AS ultimo_dia "
    "FROM (" + _LATEST_SQL + ") WHERE status = 'failure' GROUP BY 1, 2, 3, 4, 5"
)


def missing_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the first half of 2026 with no profiling run for a zone and table."""
    return history.missing_run_days(load(spark, data_dir, HISTORY_TABLE), PERIOD_FIRST_DAY, PERIOD_LAST_DAY)


MISSING_RUN_DAYS_SQL = (
    "WITH p AS (SELECT DISTINCT zona, tabela FROM metricas_historico), "
    "c AS (SELECT zona, tabela, CAST(d AS DATE) AS dia FROM p, "
    f"generate_series(DATE '{PERIOD_FIRST_DAY}', DATE '{PERIOD_LAST_DAY}', INTERVAL 1 DAY) t(d)), "
    "s AS (SELECT DISTINCT zona, tabela, CAST(timezone('UTC', run_ts) AS DATE) AS dia FROM metricas_historico) "
    "SELECT zona, tabela, dia FROM c WHERE NOT EXISTS "
    "(SELECT 1 FROM s WHERE s.zona = c.zona AND s.tabela = c.tabela AND s.dia = c.dia)"
)
