"""Loading the registry's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.operators.clean import clean_raw_companies, clean_raw_partners


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def clean_companies_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_raw_companies(load(spark, data_dir, "empresas"))


def clean_partners_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_raw_partners(load(spark, data_dir, "socios"))
