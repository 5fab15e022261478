"""Ownership-graph jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import ownership
from cadastra.operators.circles import circle_groups
from cadastra.plans.tables import load


def ownership_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned -> owning company links from company partners' tax ids."""
    return ownership.ownership_edges(load(spark, data_dir, "socios"), load(spark, data_dir, "empresas"))


OWNERSHIP_EDGES_SQL = """
SELECT _c0 AS cnpj_basico, substr(_c3, 1, 8) AS cnpj_basico_socio, count(*) AS linhas
FROM socios
WHERE _c0 IS NOT NULL AND regexp_full_match(_c3, '[0-9]{14}')
  AND substr(_c3, 1, 8) IN (SELECT _c0 FROM empresas WHERE _c0 IS NOT NULL)
GROUP BY 1, 2
"""


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies connected through company partners, grouped until stable."""
    return ownership.ownership_groups(ownership_edges(spark, data_dir))


def ultimate_controlling_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company at the top of each company's chain of main owners."""
    return ownership.ultimate_controllers(ownership_edges(spark, data_dir))


def circular_ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that own each other in a circle, by the partners of both
    deliveries: the group's least id and its number of companies."""
    partners = load(spark, data_dir, "socios").unionByName(load(spark, data_dir, "socios_lote"))
    links = ownership.ownership_edges(partners, load(spark, data_dir, "empresas"))
    found = circle_groups(links, "cnpj_basico", "cnpj_basico_socio")
    sizes = found.groupBy("label").agg(F.count(F.lit(1)).alias("empresas"))
    return found.join(sizes, "label").select(F.col("node").alias("cnpj_basico"), F.col("label").alias("grupo"), "empresas")
