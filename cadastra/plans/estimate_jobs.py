"""Estimate jobs: sketches, a sampled profile and incremental profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import sketches
from cadastra.operators.metric_state import StateSpec, combined_metrics, save_state
from cadastra.operators.suites import raw_partners_suite
from cadastra.plans.tables import clean_companies_of, load
from cadastra.session import new_work_dir

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct company ids and partner tax ids (HyperLogLog++)."""
    companies = sketches.approx_distinct_columns(load(spark, data_dir, "empresas"), ["_c0"])
    partners = sketches.approx_distinct_columns(load(spark, data_dir, "socios"), ["_c0", "_c3"])
    return companies.select(F.lit("empresas").alias("tabela"), "coluna", "estimativa").unionByName(
        partners.select(F.lit("socios").alias("tabela"), "coluna", "estimativa")
    )


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of parsed share capital."""
    return sketches.approx_quantiles(clean_companies_of(spark, data_dir), "capital_social_da_empresa", QUANTILES)


def heavy_hitter_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids holding at least 1% of partner rows."""
    return sketches.heavy_hitters(load(spark, data_dir, "socios"), "_c0", share=0.01).withColumnRenamed("_c0", "cnpj_basico")


def sampled_table_profile(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """The raw partner suite, estimated from a share of the table;
    ``fracao`` records the share."""
    metrics = sketches.sampled_profile(load(spark, data_dir, "socios"), raw_partners_suite(), fraction, seed)
    return metrics.withColumn("fracao", F.lit(fraction))


COMPANY_STATE = StateSpec(
    completeness=tuple(f"_c{i}" for i in range(7)), max_length=("_c1",), uniqueness=("_c0",)
)


def incremental_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the company table plus a delivery, from stored per-batch states."""
    root = new_work_dir(spark, "metric-state")
    save_state(load(spark, data_dir, "empresas"), COMPANY_STATE, root, "empresas")
    save_state(load(spark, data_dir, "empresas_lote").select(*COMPANY_STATE.completeness), COMPANY_STATE, root, "empresas_lote")
    return combined_metrics(spark, COMPANY_STATE, root, ["empresas", "empresas_lote"])


INCREMENTAL_PROFILE_MERGE_SQL = (
    "WITH u AS (SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6 FROM empresas "
    "UNION ALL SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6 FROM empresas_lote) "
    "SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(count(*) AS DOUBLE) AS value FROM u "
    + "".join(
        f"UNION ALL SELECT 'Column', '_c{i}', 'Completeness', count(_c{i}) / count(*) FROM u "
        for i in range(7)
    )
    + "UNION ALL SELECT 'Column', '_c1', 'MaxLength', CAST(max(length(_c1)) AS DOUBLE) FROM u "
    "UNION ALL SELECT 'Column', '_c0', 'Uniqueness', "
    "(SELECT count(*) FILTER (WHERE n = 1) / sum(n) FROM (SELECT count(*) AS n FROM u WHERE _c0 IS NOT NULL GROUP BY _c0))"
)


# Candidates are counted exactly, so the result is exactly the hot ids.
HEAVY_HITTER_COMPANIES_SQL = (
    "SELECT _c0 AS cnpj_basico, count(*) AS linhas_estimadas FROM socios WHERE _c0 IS NOT NULL GROUP BY _c0 "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM socios WHERE _c0 IS NOT NULL)"
)
