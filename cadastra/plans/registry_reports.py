"""Registry report jobs over a folder of raw tables, each with the SQL that
states its result (used by the tests to check the Spark plan)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.functions import (
    AGE_BAND_DEFAULT,
    AGE_BAND_LABELS,
    COMPANY_SIZE_DEFAULT,
    COMPANY_SIZE_LABELS,
    PARTNER_TYPE_DEFAULT,
    PARTNER_TYPE_LABELS,
    compact_date,
    decimal_comma,
    decode,
)
from cadastra.operators import reports
from cadastra.operators.clean import rename_positional, with_load_date
from cadastra.plans.sql_rules import (
    AGE_BAND,
    CLEAN_COMPANIES_SQL_BODY,
    CLEAN_PARTNERS_SQL_BODY,
    COMPACT_DATE,
    COMPANY_SIZE,
    DECIMAL_COMMA,
    IS_WHOLE_INT,
    PARTNER_TYPE,
    STRIP,
    WHITE_SPACE,
    rule,
)
from cadastra.plans.tables import clean_companies_of, clean_partners_of, load
from cadastra.registry import COMPANY_COLUMNS, PARTNER_COLUMNS

ADD_LOAD_DATE_RUN_TS = "2026-03-07 23:30:00"


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw companies named, capital as a number, size decoded; every row."""
    return clean_companies_of(spark, data_dir)


CLEAN_COMPANIES_SQL = CLEAN_COMPANIES_SQL_BODY


def clean_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw partners named, date parsed, type decoded, age band added; every row."""
    return clean_partners_of(spark, data_dir)


CLEAN_PARTNERS_SQL = CLEAN_PARTNERS_SQL_BODY


def rename_positional_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional company columns with their configured names, values untouched."""
    return rename_positional(load(spark, data_dir, "empresas"), COMPANY_COLUMNS)


RENAME_POSITIONAL_COMPANIES_SQL = "SELECT " + ", ".join(
    f"_c{i} AS {n}" for i, n in enumerate(COMPANY_COLUMNS)
) + " FROM empresas"


def rename_positional_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional partner columns with their configured names, values untouched."""
    return rename_positional(load(spark, data_dir, "socios"), PARTNER_COLUMNS)


RENAME_POSITIONAL_PARTNERS_SQL = "SELECT " + ", ".join(
    f"_c{i} AS {n}" for i, n in enumerate(PARTNER_COLUMNS)
) + " FROM socios"


def rename_positional_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company names applied to a wider delivery; the surplus column keeps its name."""
    return rename_positional(load(spark, data_dir, "empresas_lote"), COMPANY_COLUMNS)


RENAME_POSITIONAL_BATCH_SQL = "SELECT " + ", ".join(
    f"_c{i} AS {n}" for i, n in enumerate(COMPANY_COLUMNS)
) + ", _c7 FROM empresas_lote"


def parse_share_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw capital text with the number it reads as."""
    return reports.decoded_values(load(spark, data_dir, "empresas"), "_c4", "capital_texto", "capital", decimal_comma)


PARSE_SHARE_CAPITAL_SQL = (
    "SELECT _c4 AS capital_texto, " + rule(DECIMAL_COMMA, "_c4") + " AS capital, count(*) AS linhas "
    "FROM empresas GROUP BY _c4"
)


def decode_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw size code with its label."""
    return reports.decoded_values(
        load(spark, data_dir, "empresas"), "_c5", "porte_codigo", "porte_da_empresa",
        lambda c: decode(c, COMPANY_SIZE_LABELS, COMPANY_SIZE_DEFAULT),
    )


DECODE_COMPANY_SIZE_SQL = (
    "SELECT _c5 AS porte_codigo, " + rule(COMPANY_SIZE, "_c5") + " AS porte_da_empresa, count(*) AS linhas "
    "FROM empresas GROUP BY _c5"
)


def parse_join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw join date with the date it names."""
    return reports.decoded_values(
        load(spark, data_dir, "socios"), "_c5", "data_texto", "data_de_entrada_sociedade", compact_date
    )


PARSE_JOIN_DATE_SQL = (
    "SELECT _c5 AS data_texto, " + rule(COMPACT_DATE, "_c5") + " AS data_de_entrada_sociedade, "
    "count(*) AS linhas FROM socios GROUP BY _c5"
)


def decode_partner_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw partner-type code with its label."""
    return reports.decoded_values(
        load(spark, data_dir, "socios"), "_c1", "tipo_codigo", "identificador_de_socio",
        lambda c: decode(c, PARTNER_TYPE_LABELS, PARTNER_TYPE_DEFAULT),
    )


DECODE_PARTNER_TYPE_SQL = (
    "SELECT _c1 AS tipo_codigo, " + rule(PARTNER_TYPE, "_c1") + " AS identificador_de_socio, "
    "count(*) AS linhas FROM socios GROUP BY _c1"
)


def decode_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw age-band code with its label."""
    return reports.decoded_values(
        load(spark, data_dir, "socios"), "_c10", "faixa_etaria", "intervalo_anos_socios",
        lambda c: decode(c, AGE_BAND_LABELS, AGE_BAND_DEFAULT),
    )


DECODE_AGE_BAND_SQL = (
    "SELECT _c10 AS faixa_etaria, " + rule(AGE_BAND, "_c10") + " AS intervalo_anos_socios, "
    "count(*) AS linhas FROM socios GROUP BY _c10"
)


def add_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw companies stamped with the load date of a fixed run clock."""
    return with_load_date(load(spark, data_dir, "empresas"), ADD_LOAD_DATE_RUN_TS)


ADD_LOAD_DATE_SQL = (
    "SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6, '2026' AS year, '03' AS month, '07' AS day FROM empresas"
)


def partners_without_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner company ids with no company row, with their partner rows."""
    return reports.partners_without_company(load(spark, data_dir, "socios"), load(spark, data_dir, "empresas"))


PARTNERS_WITHOUT_COMPANY_SQL = """
SELECT _c0 AS cnpj_basico, count(*) AS linhas FROM socios
WHERE _c0 IS NOT NULL AND _c0 NOT IN (SELECT _c0 FROM empresas WHERE _c0 IS NOT NULL)
GROUP BY _c0
"""


def companies_without_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids that no partner row names, with their company rows."""
    return reports.companies_without_partners(load(spark, data_dir, "empresas"), load(spark, data_dir, "socios"))


COMPANIES_WITHOUT_PARTNERS_SQL = """
SELECT _c0 AS cnpj_basico, count(*) AS linhas FROM empresas
WHERE _c0 IS NOT NULL AND _c0 NOT IN (SELECT _c0 FROM socios WHERE _c0 IS NOT NULL)
GROUP BY _c0
"""


def partners_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner company id: rows, rows per type, distinct tax ids, registered or not."""
    return reports.partners_per_company(clean_partners_of(spark, data_dir), load(spark, data_dir, "empresas"))


PARTNERS_PER_COMPANY_SQL = (
    "WITH s AS (" + CLEAN_PARTNERS_SQL_BODY + ") "
    "SELECT cnpj_basico, count(*) AS linhas, "
    "count(*) FILTER (WHERE identificador_de_socio = 'PJ') AS pj, "
    "count(*) FILTER (WHERE identificador_de_socio = 'PF') AS pf, "
    "count(*) FILTER (WHERE identificador_de_socio = 'ESTRANGEIRO') AS estrangeiro, "
    "count(DISTINCT cnpj_ou_cpf_do_socio) AS ids_distintos, "
    "cnpj_basico IN (SELECT _c0 FROM empresas WHERE _c0 IS NOT NULL) AS registrada "
    "FROM s WHERE cnpj_basico IS NOT NULL GROUP BY cnpj_basico"
)


def duplicate_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids on several raw rows and whether those rows disagree."""
    return reports.duplicate_company_keys(load(spark, data_dir, "empresas"))


DUPLICATE_COMPANY_KEYS_SQL = """
WITH v AS (SELECT _c0, count(*) AS n FROM empresas WHERE _c0 IS NOT NULL
           GROUP BY _c0, _c1, _c2, _c3, _c4, _c5, _c6)
SELECT _c0 AS cnpj_basico, sum(n)::BIGINT AS linhas, count(*) AS versoes, count(*) > 1 AS conflitante
FROM v GROUP BY _c0 HAVING sum(n) >= 2
"""


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table, rows, distinct rows and copies."""
    return reports.exact_duplicate_rows(
        {t: load(spark, data_dir, t) for t in ["empresas", "socios", "empresas_lote"]}
    )


EXACT_DUPLICATE_ROWS_SQL = """
SELECT 'empresas' AS table_name, (SELECT count(*) FROM empresas) AS linhas,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM empresas)) AS distintas,
       (SELECT count(*) FROM empresas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM empresas)) AS copias
UNION ALL
SELECT 'socios', (SELECT count(*) FROM socios), (SELECT count(*) FROM (SELECT DISTINCT * FROM socios)),
       (SELECT count(*) FROM socios) - (SELECT count(*) FROM (SELECT DISTINCT * FROM socios))
UNION ALL
SELECT 'empresas_lote', (SELECT count(*) FROM empresas_lote),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM empresas_lote)),
       (SELECT count(*) FROM empresas_lote) - (SELECT count(*) FROM (SELECT DISTINCT * FROM empresas_lote))
"""


def capital_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital totals and means per decoded size label."""
    return reports.capital_by_company_size(clean_companies_of(spark, data_dir))


CAPITAL_BY_COMPANY_SIZE_SQL = (
    "WITH e AS (" + CLEAN_COMPANIES_SQL_BODY + "), "
    "f AS (SELECT *, capital_social_da_empresa IS NOT NULL AND NOT isnan(capital_social_da_empresa) AS ok FROM e) "
    "SELECT porte_da_empresa, count(*) AS linhas, count(*) FILTER (WHERE ok) AS com_capital, "
    "sum(capital_social_da_empresa) FILTER (WHERE ok) AS capital_total, "
    "sum(capital_social_da_empresa) FILTER (WHERE ok) / nullif(count(*) FILTER (WHERE ok), 0) AS capital_medio "
    "FROM f GROUP BY porte_da_empresa"
)


def partners_by_type_and_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned partner rows per type and age band."""
    return reports.partners_by_type_and_age_band(clean_partners_of(spark, data_dir))


PARTNERS_BY_TYPE_AND_AGE_BAND_SQL = (
    "WITH s AS (" + CLEAN_PARTNERS_SQL_BODY + ") "
    "SELECT identificador_de_socio, intervalo_anos_socios, count(*) AS linhas FROM s GROUP BY 1, 2"
)


def partner_entries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner entries per year joined with a running total."""
    return reports.partner_entries_by_year(clean_partners_of(spark, data_dir))


PARTNER_ENTRIES_BY_YEAR_SQL = (
    "WITH s AS (" + CLEAN_PARTNERS_SQL_BODY + "), "
    "y AS (SELECT CAST(year(data_de_entrada_sociedade) AS INTEGER) AS ano, count(*) AS linhas FROM s GROUP BY 1) "
    "SELECT ano, linhas, CASE WHEN ano IS NOT NULL THEN "
    "CAST(sum(linhas) OVER (PARTITION BY ano IS NULL ORDER BY ano ROWS UNBOUNDED PRECEDING) AS BIGINT) END "
    "AS acumulado FROM y"
)


def unparsable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present raw values the cleaning cannot read, per cleaned column."""
    return reports.unparsable_values_report(load(spark, data_dir, "empresas"), load(spark, data_dir, "socios"))


UNPARSABLE_VALUES_REPORT_SQL = (
    "SELECT 'empresas' AS tabela, '_c4' AS coluna, count(_c4) AS nao_nulos, "
    "count(*) FILTER (WHERE _c4 IS NOT NULL AND " + rule(DECIMAL_COMMA, "_c4") + " IS NULL) AS ilegiveis FROM empresas "
    "UNION ALL SELECT 'empresas', '_c5', count(_c5), "
    "count(*) FILTER (WHERE _c5 IS NOT NULL AND NOT " + rule(IS_WHOLE_INT, "_c5") + ") FROM empresas "
    "UNION ALL SELECT 'socios', '_c1', count(_c1), "
    "count(*) FILTER (WHERE _c1 IS NOT NULL AND NOT " + rule(IS_WHOLE_INT, "_c1") + ") FROM socios "
    "UNION ALL SELECT 'socios', '_c5', count(_c5), "
    "count(*) FILTER (WHERE _c5 IS NOT NULL AND " + rule(COMPACT_DATE, "_c5") + " IS NULL) FROM socios "
    "UNION ALL SELECT 'socios', '_c10', count(_c10), "
    "count(*) FILTER (WHERE _c10 IS NOT NULL AND NOT " + rule(IS_WHOLE_INT, "_c10") + ") FROM socios"
)


def coded_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw value of the coded columns."""
    return reports.coded_value_histogram(load(spark, data_dir, "empresas"), load(spark, data_dir, "socios"))


def _hist_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS tabela, '{column}' AS coluna, {column} AS valor, count(*) AS linhas, "
        f"count(*) / (SELECT count(*) FROM {table}) AS fracao FROM {table} GROUP BY {column}"
    )


CODED_VALUE_HISTOGRAM_SQL = " UNION ALL ".join(
    [_hist_sql("empresas", c) for c in ["_c2", "_c3", "_c5"]]
    + [_hist_sql("socios", c) for c in ["_c1", "_c4", "_c9", "_c10"]]
)


def shared_masked_partner_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked person ids shared by several distinct partner names."""
    return reports.shared_masked_partner_ids(load(spark, data_dir, "socios"))


_TRIMMED_UPPER_NAME = "upper(" + rule(STRIP, "_c2") + ")"
SHARED_MASKED_PARTNER_IDS_SQL = (
    "SELECT _c3 AS cnpj_ou_cpf_do_socio, count(DISTINCT " + _TRIMMED_UPPER_NAME + ") AS nomes_distintos, "
    "count(DISTINCT _c0) AS empresas, count(*) AS linhas "
    "FROM socios WHERE regexp_full_match(_c3, '\\*\\*\\*[0-9]{6}\\*\\*') "
    "GROUP BY _c3 HAVING count(DISTINCT " + _TRIMMED_UPPER_NAME + ") >= 2"
)


def top_partner_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 company partners in the most distinct companies."""
    return reports.top_partner_companies(load(spark, data_dir, "socios"), 100)


TOP_PARTNER_COMPANIES_SQL = """
WITH h AS (SELECT _c3 AS cnpj_ou_cpf_do_socio, count(DISTINCT _c0) AS empresas FROM socios
           WHERE regexp_full_match(_c3, '[0-9]{14}') AND _c0 IS NOT NULL GROUP BY _c3)
SELECT CAST(row_number() OVER (ORDER BY empresas DESC, cnpj_ou_cpf_do_socio ASC) AS INTEGER) AS posicao,
       cnpj_ou_cpf_do_socio, empresas
FROM h ORDER BY empresas DESC, cnpj_ou_cpf_do_socio ASC LIMIT 100
"""


def normalized_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal names shared by several company ids once case, accents and spacing are ignored."""
    return reports.normalized_name_collisions(load(spark, data_dir, "empresas"))


_NORMALIZED_NAME = (
    "regexp_replace(" + rule(STRIP, "upper(strip_accents(_c1))") + ", '" + WHITE_SPACE + "+', ' ', 'g')"
)
NORMALIZED_NAME_COLLISIONS_SQL = (
    "SELECT " + _NORMALIZED_NAME + " AS nome_normalizado, count(DISTINCT _c0) AS empresas, count(*) AS linhas "
    "FROM empresas WHERE _c1 IS NOT NULL GROUP BY 1 HAVING count(DISTINCT _c0) >= 2"
)


def foreign_partners_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign partners per country code."""
    return reports.foreign_partners_by_country(clean_partners_of(spark, data_dir))


FOREIGN_PARTNERS_BY_COUNTRY_SQL = (
    "WITH s AS (" + CLEAN_PARTNERS_SQL_BODY + ") "
    "SELECT pais, count(*) AS linhas, count(DISTINCT cnpj_basico) AS empresas FROM s "
    "WHERE identificador_de_socio = 'ESTRANGEIRO' GROUP BY pais"
)


def legal_form_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and capital per legal-form code."""
    return reports.legal_form_distribution(clean_companies_of(spark, data_dir))


LEGAL_FORM_DISTRIBUTION_SQL = (
    "WITH e AS (" + CLEAN_COMPANIES_SQL_BODY + ") "
    "SELECT natureza_juridica, count(*) AS linhas, count(DISTINCT cnpj_basico) AS empresas, "
    "coalesce(sum(capital_social_da_empresa) FILTER (WHERE capital_social_da_empresa IS NOT NULL "
    "AND NOT isnan(capital_social_da_empresa)), 0.0) AS capital_total FROM e GROUP BY natureza_juridica"
)


def representative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners with a legal representative, per type and age band."""
    return reports.representative_coverage(clean_partners_of(spark, data_dir))


REPRESENTATIVE_COVERAGE_SQL = (
    "WITH s AS (" + CLEAN_PARTNERS_SQL_BODY + ") "
    "SELECT identificador_de_socio, intervalo_anos_socios, count(*) AS linhas, "
    "count(*) FILTER (WHERE representante_legal IS NOT NULL AND representante_legal <> '***000000**') "
    "AS com_representante, "
    "count(*) FILTER (WHERE representante_legal IS NOT NULL AND representante_legal <> '***000000**') "
    "/ count(*) AS fracao FROM s GROUP BY 1, 2"
)


def batch_vs_base_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column completeness of the later delivery against the company table."""
    return reports.batch_vs_base_completeness(load(spark, data_dir, "empresas"), load(spark, data_dir, "empresas_lote"))


BATCH_VS_BASE_COMPLETENESS_SQL = " UNION ALL ".join(
    [
        f"SELECT '_c{i}' AS coluna, (SELECT count(_c{i}) / count(*) FROM empresas) AS base, "
        f"(SELECT count(_c{i}) / count(*) FROM empresas_lote) AS lote, "
        f"(SELECT count(_c{i}) / count(*) FROM empresas_lote) - (SELECT count(_c{i}) / count(*) FROM empresas) "
        f"AS diferenca"
        for i in range(7)
    ]
    + ["SELECT '_c7', CAST(NULL AS DOUBLE), (SELECT count(_c7) / count(*) FROM empresas_lote), CAST(NULL AS DOUBLE)"]
)


def capital_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest parsed share capital."""
    return reports.capital_min_max(clean_companies_of(spark, data_dir))


CAPITAL_MIN_MAX_SQL = (
    "WITH e AS (" + CLEAN_COMPANIES_SQL_BODY + ") "
    "SELECT min(capital_social_da_empresa) FILTER (WHERE NOT isnan(capital_social_da_empresa)) AS minimo, "
    "max(capital_social_da_empresa) AS maximo FROM e"
)
