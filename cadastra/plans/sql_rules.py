"""The cleaning rules written as portable SQL text.

These fragments state, in plain SQL that DuckDB runs, what the Spark column
functions compute; the SQL statements beside each job are built from
them and used to test the Spark plans.  ``{x}`` is the input expression.
"""

# White space in the Unicode sense, no-break spaces included.
WHITE_SPACE = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\p{Z}]"
# Text with surrounding white space removed.
STRIP = "regexp_replace({x}, '^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$', '', 'g')"

# True when the text is a whole integer (leading zeros and spaces allowed).
IS_WHOLE_INT = "coalesce(regexp_full_match(" + STRIP + ", '[+-]?[0-9]+'), false)"

# The whole integer the text holds, else NULL.
WHOLE_INT = "CASE WHEN " + IS_WHOLE_INT + " THEN try_cast(" + STRIP + " AS BIGINT) END"

_COMMA_TO_DOT = STRIP.replace("{x}", "replace({x}, ',', '.')")
# True when decimal-comma text is a plain number once commas become dots.
IS_PLAIN_NUMBER = (
    "coalesce(regexp_full_match(" + _COMMA_TO_DOT
    + ", '(?i)[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)'), false)"
)
# Decimal-comma amount as a double, else NULL.
DECIMAL_COMMA = "CASE WHEN " + IS_PLAIN_NUMBER + " THEN try_cast(" + _COMMA_TO_DOT + " AS DOUBLE) END"

# Eight-digit yyyyMMdd text as a date when it names a real day, else NULL.
COMPACT_DATE = (
    "CASE WHEN coalesce(regexp_full_match({x}, '[0-9]{{8}}'), false) "
    "THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"
)

COMPANY_SIZE = (
    "CASE " + WHOLE_INT + " WHEN 1 THEN 'MICRO EMPRESA' WHEN 3 THEN 'EMPRESA DE PEQUENO PORTE' "
    "WHEN 5 THEN 'DEMAIS' ELSE 'NAO INFORMADO' END"
)
PARTNER_TYPE = "CASE " + WHOLE_INT + " WHEN 1 THEN 'PJ' WHEN 2 THEN 'PF' ELSE 'ESTRANGEIRO' END"
AGE_BAND = (
    "CASE " + WHOLE_INT + " WHEN 0 THEN 'NAO SE APLICA' WHEN 1 THEN '0-12 ANOS' WHEN 2 THEN '13-20 ANOS' "
    "WHEN 3 THEN '21-30 ANOS' WHEN 4 THEN '31-40 ANOS' WHEN 5 THEN '41-50 ANOS' WHEN 6 THEN '51-60 ANOS' "
    "WHEN 7 THEN '61-70 ANOS' WHEN 8 THEN '71-80 ANOS' ELSE '+80 ANOS' END"
)


def rule(template: str, x: str) -> str:
    """Apply a rule template to an input expression."""
    return template.replace("{x}", x).replace("{{", "{").replace("}}", "}")


CLEAN_COMPANIES_SQL_BODY = (
    "SELECT _c0 AS cnpj_basico, _c1 AS razao_social_nome_empresarial, _c2 AS natureza_juridica, "
    "_c3 AS qualificacao_do_responsavel, " + rule(DECIMAL_COMMA, "_c4") + " AS capital_social_da_empresa, "
    + rule(COMPANY_SIZE, "_c5") + " AS porte_da_empresa, _c6 AS ente_federativo_responsavel FROM empresas"
)

CLEAN_PARTNERS_SQL_BODY = (
    "SELECT _c0 AS cnpj_basico, " + rule(PARTNER_TYPE, "_c1") + " AS identificador_de_socio, "
    "_c2 AS nome_do_socio_ou_razao_social, _c3 AS cnpj_ou_cpf_do_socio, _c4 AS qualificacao_do_socio, "
    + rule(COMPACT_DATE, "_c5") + " AS data_de_entrada_sociedade, _c6 AS pais, _c7 AS representante_legal, "
    "_c8 AS nome_do_representante, _c9 AS qualificacao_do_representante_legal, _c10 AS faixa_etaria, "
    + rule(AGE_BAND, "_c10") + " AS intervalo_anos_socios FROM socios"
)
