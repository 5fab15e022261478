"""Quality-metric jobs over a folder of raw tables, with the SQL that states
each result (used by the tests to check the Spark plans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import COMPANY_SIZE_RAW_CODES, in_domain
from cadastra.operators.metrics import (
    Completeness,
    Compliance,
    MaxLength,
    Maximum,
    Size,
    Uniqueness,
    profile,
    success_metrics,
)
from cadastra.operators.reports import completeness_by_column
from cadastra.operators.suites import (
    AGE_BAND_DOMAIN,
    COMPANY_SIZE_DOMAIN,
    PARTNER_TYPE_DOMAIN,
    clean_companies_suite,
    clean_partners_suite,
    domain_rule,
    raw_companies_suite,
    raw_partners_suite,
)
from cadastra.plans.sql_rules import CLEAN_COMPANIES_SQL_BODY, CLEAN_PARTNERS_SQL_BODY
from cadastra.plans.tables import clean_companies_of, clean_partners_of, load
from cadastra.registry import COMPANY_COLUMNS, PARTNER_COLUMNS


# SQL building blocks: one metric row each, over a table or subquery ``t``.
def _row(entity: str, instance: str, name: str, value: str, status: str | None = None, reason: str = "NULL") -> str:
    status = status or f"CASE WHEN ({value}) IS NULL THEN 'failure' ELSE 'success' END"
    reason_sql = reason if reason != "NULL" else f"CASE WHEN ({value}) IS NULL THEN 'empty' END"
    return (
        f"SELECT '{entity}' AS entity, '{instance}' AS instance, '{name}' AS name, "
        f"CAST(({value}) AS DOUBLE) AS value, {status} AS status, {reason_sql} AS reason"
    )


def _size(t: str) -> str:
    return _row("Dataset", "*", "Size", f"SELECT count(*) FROM {t}")


def _completeness(t: str, c: str) -> str:
    return _row("Column", c, "Completeness", f"SELECT count({c}) / nullif(count(*), 0) FROM {t}")


def _max_length(t: str, c: str) -> str:
    return _row("Column", c, "MaxLength", f"SELECT max(length({c})) FROM {t}")


def _maximum(t: str, c: str) -> str:
    return _row("Column", c, "Maximum", f"SELECT max({c}) FROM {t}")


def _compliance(t: str, c: str, values: list[str]) -> str:
    listed = ", ".join("'" + v + "'" for v in values)
    return _row(
        "Column", f"{c} contained in {','.join(values)}", "Compliance",
        f"SELECT count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({listed})) / nullif(count(*), 0) FROM {t}",
    )


def _uniqueness(t: str, cols: list[str]) -> str:
    keys = ", ".join(cols)
    not_all_null = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    value = (
        f"SELECT count(*) FILTER (WHERE n = 1) / nullif(sum(n), 0) FROM "
        f"(SELECT count(*) AS n FROM {t} WHERE {not_all_null} GROUP BY {keys})"
    )
    return _row("Column" if len(cols) == 1 else "Multicolumn", ",".join(cols), "Uniqueness", value)


def _failed(entity: str, instance: str, name: str, reason: str) -> str:
    return _row(entity, instance, name, "NULL", status="'failure'", reason=f"'{reason}'")


def profile_raw_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-metric suite on the raw company table."""
    return profile(load(spark, data_dir, "empresas"), raw_companies_suite())


PROFILE_RAW_COMPANIES_SQL = " UNION ALL ".join(
    [_size("empresas")]
    + [_completeness("empresas", f"_c{i}") for i in range(7)]
    + [_failed("Column", "_c4", "Maximum", "wrong_type"), _failed("Column", "_c4", "Minimum", "wrong_type")]
    + [_uniqueness("empresas", ["_c0"])]
)


def profile_raw_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-metric suite on the raw partner table."""
    return profile(load(spark, data_dir, "socios"), raw_partners_suite())


PROFILE_RAW_PARTNERS_SQL = " UNION ALL ".join(
    [_size("socios")]
    + [_completeness("socios", f"_c{i}") for i in range(11)]
    + [_max_length("socios", "_c3"), _uniqueness("socios", ["_c0"]), _uniqueness("socios", ["_c3"])]
)


def profile_clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-metric suite on the cleaned company table."""
    return profile(clean_companies_of(spark, data_dir), clean_companies_suite())


_CE = "(" + CLEAN_COMPANIES_SQL_BODY + ")"
PROFILE_CLEAN_COMPANIES_SQL = " UNION ALL ".join(
    [_size(_CE)]
    + [_completeness(_CE, c) for c in COMPANY_COLUMNS]
    + [
        _compliance(_CE, "porte_da_empresa", COMPANY_SIZE_DOMAIN),
        _maximum(_CE, "capital_social_da_empresa"),
        _uniqueness(_CE, ["cnpj_basico"]),
    ]
)


def profile_clean_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-metric suite on the cleaned partner table."""
    return profile(clean_partners_of(spark, data_dir), clean_partners_suite())


_CS = "(" + CLEAN_PARTNERS_SQL_BODY + ")"
PROFILE_CLEAN_PARTNERS_SQL = " UNION ALL ".join(
    [_size(_CS)]
    + [_completeness(_CS, c) for c in PARTNER_COLUMNS + ["intervalo_anos_socios"]]
    + [
        _compliance(_CS, "intervalo_anos_socios", AGE_BAND_DOMAIN),
        _compliance(_CS, "identificador_de_socio", PARTNER_TYPE_DOMAIN),
        _max_length(_CS, "cnpj_ou_cpf_do_socio"),
        _uniqueness(_CS, ["cnpj_basico", "cnpj_ou_cpf_do_socio"]),
    ]
)


def success_metrics_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The successful raw-company metrics as the plain four-column table."""
    return success_metrics(profile_raw_companies(spark, data_dir))


SUCCESS_METRICS_ONLY_SQL = (
    "SELECT entity, instance, name, value FROM (" + PROFILE_RAW_COMPANIES_SQL + ") WHERE status = 'success'"
)


def profile_mixed_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """A metric list where some metrics cannot be computed and fail alone."""
    return profile(
        load(spark, data_dir, "empresas"),
        [Size(), Completeness("_c9"), Maximum("_c4"), MaxLength("_c1"), Uniqueness(["_c0"])],
    )


PROFILE_MIXED_FAILURES_SQL = " UNION ALL ".join(
    [
        _size("empresas"),
        _failed("Column", "_c9", "Completeness", "missing_column"),
        _failed("Column", "_c4", "Maximum", "wrong_type"),
        _max_length("empresas", "_c1"),
        _uniqueness("empresas", ["_c0"]),
    ]
)

REGISTRY_TABLES = ["empresas", "socios", "empresas_lote", "arquivo_linhas"]


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table as the metric Size."""
    parts = [
        profile(load(spark, data_dir, t), [Size()]).select(F.lit(t).alias("table_name"), "value")
        for t in REGISTRY_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATASET_SIZE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS DOUBLE) AS value FROM {t}" for t in REGISTRY_TABLES
)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL share of every column of the raw registry tables."""
    parts = [completeness_by_column(load(spark, data_dir, t), t) for t in ["empresas", "socios", "empresas_lote"]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '_c{i}' AS column_name, count(_c{i}) / count(*) AS value FROM {t}"
    for t, n in [("empresas", 7), ("socios", 11), ("empresas_lote", 8)]
    for i in range(n)
)


def partner_id_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest value, in characters, of each raw partner column."""
    metrics = profile(load(spark, data_dir, "socios"), [MaxLength(f"_c{i}") for i in range(11)])
    return metrics.select(F.col("instance").alias("column_name"), F.col("value").alias("max_length"))


PARTNER_ID_MAX_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '_c{i}' AS column_name, CAST(max(length(_c{i})) AS DOUBLE) AS max_length FROM socios"
    for i in range(11)
)

RAW_SIZE_CODE_RULE = "porte_codigo_valido"


def label_domain_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows inside each allowed label list (or NULL)."""
    companies = profile(
        clean_companies_of(spark, data_dir), [domain_rule("porte_da_empresa", COMPANY_SIZE_DOMAIN)]
    )
    partners = profile(
        clean_partners_of(spark, data_dir),
        [domain_rule("intervalo_anos_socios", AGE_BAND_DOMAIN), domain_rule("identificador_de_socio", PARTNER_TYPE_DOMAIN)],
    )
    raw = profile(
        load(spark, data_dir, "empresas"), [Compliance(RAW_SIZE_CODE_RULE, in_domain("_c5", COMPANY_SIZE_RAW_CODES))]
    )

    def pick(df: DataFrame, table: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col("instance").alias("rule"), "value")

    return pick(companies, "empresas").unionByName(pick(partners, "socios")).unionByName(pick(raw, "empresas"))


def _compliance_value(t: str, c: str, values: list[str]) -> str:
    listed = ", ".join("'" + v + "'" for v in values)
    return f"(SELECT count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({listed})) / count(*) FROM {t})"


LABEL_DOMAIN_COMPLIANCE_SQL = " UNION ALL ".join(
    [
        f"SELECT 'empresas' AS table_name, 'porte_da_empresa contained in {','.join(COMPANY_SIZE_DOMAIN)}' AS rule, "
        + _compliance_value(_CE, "porte_da_empresa", COMPANY_SIZE_DOMAIN) + " AS value",
        f"SELECT 'socios', 'intervalo_anos_socios contained in {','.join(AGE_BAND_DOMAIN)}', "
        + _compliance_value(_CS, "intervalo_anos_socios", AGE_BAND_DOMAIN),
        f"SELECT 'socios', 'identificador_de_socio contained in {','.join(PARTNER_TYPE_DOMAIN)}', "
        + _compliance_value(_CS, "identificador_de_socio", PARTNER_TYPE_DOMAIN),
        f"SELECT 'empresas', '{RAW_SIZE_CODE_RULE}', " + _compliance_value("empresas", "_c5", COMPANY_SIZE_RAW_CODES),
    ]
)


def company_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness of the company id in the table, the later delivery and both."""
    e = load(spark, data_dir, "empresas").select("_c0")
    lote = load(spark, data_dir, "empresas_lote").select("_c0")
    parts = [
        profile(df, [Uniqueness(["_c0"])]).select(F.lit(t).alias("table_name"), "value")
        for t, df in [("empresas", e), ("empresas_lote", lote), ("ambos", e.unionByName(lote))]
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _uniq_value(t: str, cols: list[str]) -> str:
    keys = ", ".join(cols)
    not_all_null = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    return (
        f"(SELECT count(*) FILTER (WHERE n = 1) / sum(n) FROM "
        f"(SELECT count(*) AS n FROM {t} WHERE {not_all_null} GROUP BY {keys}))"
    )


COMPANY_KEY_UNIQUENESS_SQL = (
    "SELECT 'empresas' AS table_name, " + _uniq_value("empresas", ["_c0"]) + " AS value "
    "UNION ALL SELECT 'empresas_lote', " + _uniq_value("empresas_lote", ["_c0"]) + " "
    "UNION ALL SELECT 'ambos', "
    + _uniq_value("(SELECT _c0 FROM empresas UNION ALL SELECT _c0 FROM empresas_lote)", ["_c0"])
)


def partner_pair_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness of (company id, partner tax id), and of each alone."""
    metrics = profile(
        load(spark, data_dir, "socios"), [Uniqueness(["_c0", "_c3"]), Uniqueness(["_c0"]), Uniqueness(["_c3"])]
    )
    return metrics.select("instance", "value")


PARTNER_PAIR_UNIQUENESS_SQL = (
    "SELECT '_c0,_c3' AS instance, " + _uniq_value("socios", ["_c0", "_c3"]) + " AS value "
    "UNION ALL SELECT '_c0', " + _uniq_value("socios", ["_c0"]) + " "
    "UNION ALL SELECT '_c3', " + _uniq_value("socios", ["_c3"])
)
