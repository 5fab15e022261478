"""Model jobs: size imputation, metric anomalies and partner-name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import history, models
from cadastra.plans import history_jobs
from cadastra.operators.name_matching import name_clusters
from cadastra.plans.tables import clean_companies_of, load


def impute_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted size for companies whose size is not informed."""
    companies = clean_companies_of(spark, data_dir)
    return models.predict_size(models.fit_size_model(companies), companies)


def company_size_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the size model against the majority guess."""
    return models.size_model_accuracy(clean_companies_of(spark, data_dir))


def metric_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric day scored against the metric's recent behaviour."""
    return models.metric_anomalies(history.metric_daily_series(load(spark, data_dir, "metricas_historico")))


METRIC_ANOMALY_MODEL_SQL = (
    "WITH d AS (" + history_jobs.METRIC_DAILY_SERIES_SQL + "), v AS (SELECT * FROM d WHERE valor IS NOT NULL), "
    "s AS (SELECT *, avg(valor) OVER w AS media, stddev_samp(valor) OVER w AS desvio, count(valor) OVER w AS historico "
    "FROM v WINDOW w AS (PARTITION BY zona, tabela, entity, instance, name ORDER BY dia "
    "ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)) "
    "SELECT zona, tabela, entity, instance, name, dia, valor, media, desvio, "
    "CASE WHEN desvio > 0 THEN abs(valor - media) / desvio END AS z, "
    "coalesce(historico >= 7 AND CASE WHEN desvio > 0 THEN abs(valor - media) / desvio > 4.0 "
    "ELSE abs(valor - media) > 1e-9 * greatest(abs(media), 1.0) END, false) AS anomalia FROM s"
)


def partner_name_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner names clustered across spelling, accent and encoding variants."""
    return name_clusters(load(spark, data_dir, "socios"))


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters holding more than one distinct raw spelling."""
    clusters = name_clusters(load(spark, data_dir, "socios"), varied=True)
    return (
        clusters.groupBy("grupo")
        .agg(F.count_distinct("nome_do_socio_ou_razao_social").alias("grafias"), F.sum("linhas").alias("linhas"))
        .where(F.col("grafias") > 1)
    )
