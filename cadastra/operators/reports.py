"""Registry reports: integrity, duplicates, distributions and code audits.

All reports are declarative DataFrame plans.  Patterns used throughout, for
tables where one company id may hold a third of all partner rows:

* aggregate *before* joining, so joins see one row per id on both sides and
  the hot id costs one row, not millions;
* grouped counts rely on map-side partial aggregation (a hot key collapses
  to one row per task before the shuffle);
* distinct counts per group are planned by Spark as a two-level aggregation
  keyed by (group, value), which spreads a hot group over many tasks;
* top-k uses ``orderBy().limit()`` (per-task top-k, then a k-row merge), not
  a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import (
    compact_date,
    decimal_comma,
    is_whole_int,
    normalize_name,
)
from cadastra.functions.common import strip_space
from cadastra.registry import COMPANY_TAX_ID, MASKED_PERSON_ID, NO_REPRESENTATIVE


def _id_counts(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("linhas"))


def partners_without_company(socios: DataFrame, empresas: DataFrame) -> DataFrame:
    """Company ids named by partner rows with no company row (exact text),
    with the number of partner rows naming each."""
    named = _id_counts(socios, "_c0", "cnpj_basico")
    known = empresas.where(F.col("_c0").isNotNull()).select(F.col("_c0").alias("cnpj_basico")).distinct()
    return named.join(known, "cnpj_basico", "left_anti")


def companies_without_partners(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Registered company ids that no partner row names, with their row counts."""
    companies = _id_counts(empresas, "_c0", "cnpj_basico")
    named = socios.where(F.col("_c0").isNotNull()).select(F.col("_c0").alias("cnpj_basico")).distinct()
    return companies.join(named, "cnpj_basico", "left_anti")


def partners_per_company(clean_socios: DataFrame, empresas: DataFrame) -> DataFrame:
    """Per partner company id: rows, rows per decoded partner type, distinct
    partner tax ids, and whether the company is registered."""
    label = F.col("identificador_de_socio")
    counts = (
        clean_socios.where(F.col("cnpj_basico").isNotNull())
        .groupBy("cnpj_basico")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(label == "PJ").alias("pj"),
            F.count_if(label == "PF").alias("pf"),
            F.count_if(label == "ESTRANGEIRO").alias("estrangeiro"),
            F.count_distinct("cnpj_ou_cpf_do_socio").alias("ids_distintos"),
        )
    )
    registered = (
        empresas.where(F.col("_c0").isNotNull())
        .select(F.col("_c0").alias("cnpj_basico"))
        .distinct()
        .withColumn("registrada", F.lit(True))
    )
    return counts.join(registered, "cnpj_basico", "left").select(
        "cnpj_basico", "linhas", "pj", "pf", "estrangeiro", "ids_distintos",
        F.coalesce("registrada", F.lit(False)).alias("registrada"),
    )


def duplicate_company_keys(empresas: DataFrame) -> DataFrame:
    """Company ids on two or more raw rows: how many rows, how many distinct
    whole rows (NULL equal to NULL) and whether those rows disagree."""
    cols = [f"_c{i}" for i in range(7)]
    versions = empresas.where(F.col("_c0").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(F.col("_c0").alias("cnpj_basico"))
        .agg(F.sum("n").alias("linhas"), F.count(F.lit(1)).alias("versoes"))
        .where(F.col("linhas") >= 2)
        .withColumn("conflitante", F.col("versoes") > 1)
    )


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct rows (every column, NULL equal to NULL)
    and the number of copies."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("linhas"),
                F.count(F.lit(1)).alias("distintas"),
            ).select(F.lit(name).alias("table_name"), "linhas", "distintas", (F.col("linhas") - F.col("distintas")).alias("copias"))
        )
    return _union(parts)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def capital_by_company_size(clean_empresas: DataFrame) -> DataFrame:
    """Rows, rows with a usable capital, and capital total and mean per size label."""
    cap = F.col("capital_social_da_empresa")
    return clean_empresas.groupBy("porte_da_empresa").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(_finite(cap)).alias("com_capital"),
        F.sum(F.when(_finite(cap), cap)).alias("capital_total"),
        F.try_divide(F.sum(F.when(_finite(cap), cap)), F.count_if(_finite(cap))).alias("capital_medio"),
    )


def partners_by_type_and_age_band(clean_socios: DataFrame) -> DataFrame:
    """Cleaned partner rows per (partner type, age-band label)."""
    return clean_socios.groupBy("identificador_de_socio", "intervalo_anos_socios").agg(
        F.count(F.lit(1)).alias("linhas")
    )


def partner_entries_by_year(clean_socios: DataFrame) -> DataFrame:
    """Partner entries per year joined, with the running total over years.

    The running total is a window over the per-year counts, whose size is
    bounded by the number of calendar years, not by the data.
    """
    per_year = clean_socios.groupBy(F.year("data_de_entrada_sociedade").alias("ano")).agg(
        F.count(F.lit(1)).alias("linhas")
    )
    w = Window.partitionBy(F.col("ano").isNull()).orderBy("ano").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn(
        "acumulado", F.when(F.col("ano").isNotNull(), F.sum("linhas").over(w)).cast("long")
    )


def _report_rows(names: list[str], rows: list[list]) -> Column:
    """Rows of literal or computed values as an ``inline`` generator."""
    return F.inline(F.array(*[F.struct(*[v.alias(n) for n, v in zip(names, row)]) for row in rows]))


def unparsable_values_report(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Per cleaned column, present raw values and those the cleaning cannot read."""
    names = ["tabela", "coluna", "nao_nulos", "ilegiveis"]
    e = empresas.agg(
        F.count("_c4").alias("c4_n"),
        F.count_if(F.col("_c4").isNotNull() & decimal_comma("_c4").isNull()).alias("c4_bad"),
        F.count("_c5").alias("c5_n"),
        F.count_if(F.col("_c5").isNotNull() & ~is_whole_int("_c5")).alias("c5_bad"),
    ).select(
        _report_rows(
            names,
            [
                [F.lit("empresas"), F.lit("_c4"), F.col("c4_n"), F.col("c4_bad")],
                [F.lit("empresas"), F.lit("_c5"), F.col("c5_n"), F.col("c5_bad")],
            ],
        )
    )
    s = socios.agg(
        F.count("_c1").alias("c1_n"),
        F.count_if(F.col("_c1").isNotNull() & ~is_whole_int("_c1")).alias("c1_bad"),
        F.count("_c5").alias("c5_n"),
        F.count_if(F.col("_c5").isNotNull() & compact_date("_c5").isNull()).alias("c5_bad"),
        F.count("_c10").alias("c10_n"),
        F.count_if(F.col("_c10").isNotNull() & ~is_whole_int("_c10")).alias("c10_bad"),
    ).select(
        _report_rows(
            names,
            [
                [F.lit("socios"), F.lit("_c1"), F.col("c1_n"), F.col("c1_bad")],
                [F.lit("socios"), F.lit("_c5"), F.col("c5_n"), F.col("c5_bad")],
                [F.lit("socios"), F.lit("_c10"), F.col("c10_n"), F.col("c10_bad")],
            ],
        )
    )
    return e.unionByName(s)


def value_histogram(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Frequency of every exact raw value (NULL included) of several columns,
    in one scan: each row is exploded to (column, value) pairs and counted."""
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("valor")) for c in columns]))
    )
    counts = pairs.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("linhas"))
    # NULL counts as a value, so every column's total is the row count: a
    # scalar subquery, no join and no second pass over the counts.
    rows = df.select(F.count(F.lit(1))).scalar()
    return counts.select(
        F.lit(table).alias("tabela"),
        "coluna",
        "valor",
        "linhas",
        (F.col("linhas") / rows).alias("fracao"),
    )


def coded_value_histogram(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Value frequencies of the coded columns of both raw tables."""
    return value_histogram(empresas, "empresas", ["_c2", "_c3", "_c5"]).unionByName(
        value_histogram(socios, "socios", ["_c1", "_c4", "_c9", "_c10"])
    )


def decoded_values(df: DataFrame, column: str, text_alias: str, parsed_alias: str, rule) -> DataFrame:
    """One row per distinct raw value (NULL included) with its rows and what
    ``rule`` reads from it; the rule runs once per distinct value."""
    return (
        df.groupBy(F.col(column).alias(text_alias))
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select(text_alias, rule(F.col(text_alias)).alias(parsed_alias), "linhas")
    )


def shared_masked_partner_ids(socios: DataFrame) -> DataFrame:
    """Masked person ids used by two or more distinct (trimmed, upper-cased) names."""
    masked = socios.where(F.col("_c3").rlike(MASKED_PERSON_ID))
    return (
        masked.groupBy(F.col("_c3").alias("cnpj_ou_cpf_do_socio"))
        .agg(
            F.count_distinct(F.upper(strip_space(F.col("_c2")))).alias("nomes_distintos"),
            F.count_distinct("_c0").alias("empresas"),
            F.count(F.lit(1)).alias("linhas"),
        )
        .where(F.col("nomes_distintos") >= 2)
    )


def top_partner_companies(socios: DataFrame, k: int = 100) -> DataFrame:
    """The k company partners (14-digit tax ids) in the most distinct companies."""
    holdings = (
        socios.where(F.col("_c3").rlike(COMPANY_TAX_ID) & F.col("_c0").isNotNull())
        .groupBy(F.col("_c3").alias("cnpj_ou_cpf_do_socio"))
        .agg(F.count_distinct("_c0").alias("empresas"))
    )
    top = holdings.orderBy(F.col("empresas").desc(), F.col("cnpj_ou_cpf_do_socio").asc()).limit(k)
    rank = Window.orderBy(F.col("empresas").desc(), F.col("cnpj_ou_cpf_do_socio").asc())
    return top.select(F.row_number().over(rank).alias("posicao"), "cnpj_ou_cpf_do_socio", "empresas")


def normalized_name_collisions(empresas: DataFrame) -> DataFrame:
    """Legal names held by two or more company ids once case, accents and
    spacing are ignored."""
    return (
        empresas.where(F.col("_c1").isNotNull())
        .groupBy(normalize_name("_c1").alias("nome_normalizado"))
        .agg(F.count_distinct("_c0").alias("empresas"), F.count(F.lit(1)).alias("linhas"))
        .where(F.col("empresas") >= 2)
    )


def foreign_partners_by_country(clean_socios: DataFrame) -> DataFrame:
    """Foreign partners (type label ESTRANGEIRO) per country code."""
    return (
        clean_socios.where(F.col("identificador_de_socio") == "ESTRANGEIRO")
        .groupBy("pais")
        .agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct("cnpj_basico").alias("empresas"))
    )


def legal_form_distribution(clean_empresas: DataFrame) -> DataFrame:
    """Rows, distinct companies and capital total per legal-form code."""
    cap = F.col("capital_social_da_empresa")
    return clean_empresas.groupBy("natureza_juridica").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("cnpj_basico").alias("empresas"),
        F.coalesce(F.sum(F.when(_finite(cap), cap)), F.lit(0.0)).alias("capital_total"),
    )


def representative_coverage(clean_socios: DataFrame) -> DataFrame:
    """Per partner type and age band, partners with a legal representative."""
    rep = F.col("representante_legal")
    has_rep = rep.isNotNull() & (rep != NO_REPRESENTATIVE)
    return (
        clean_socios.groupBy("identificador_de_socio", "intervalo_anos_socios")
        .agg(F.count(F.lit(1)).alias("linhas"), F.count_if(has_rep).alias("com_representante"))
        .withColumn("fracao", F.col("com_representante") / F.col("linhas"))
    )


def completeness_by_column(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Non-NULL share of each column, all columns in one scan."""
    columns = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_k{i}") for i, c in enumerate(columns)])
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"),
                        F.lit(c).alias("column_name"),
                        F.try_divide(F.col(f"_k{i}"), F.col("_n")).cast("double").alias("value"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def batch_vs_base_completeness(empresas: DataFrame, lote: DataFrame) -> DataFrame:
    """Column completeness of a later delivery against the base table."""
    base = completeness_by_column(empresas, "base").select(F.col("column_name").alias("coluna"), F.col("value").alias("base"))
    batch = completeness_by_column(lote, "lote").select(F.col("column_name").alias("coluna"), F.col("value").alias("lote"))
    return base.join(batch, "coluna", "full").select(
        "coluna", "base", "lote", (F.col("lote") - F.col("base")).alias("diferenca")
    )


def capital_min_max(clean_empresas: DataFrame) -> DataFrame:
    """Least and greatest parsed capital; NaN ranks above every number, so
    it is the maximum when present, while the minimum skips it."""
    cap = F.col("capital_social_da_empresa")
    return clean_empresas.agg(
        F.min(F.when(~F.isnan(cap), cap)).alias("minimo"),
        F.max(cap).alias("maximo"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_contents(df: DataFrame) -> DataFrame:
    """One row per column: its place, the table's rows, how many of them are
    not NULL, and how many different values they hold.

    Values are counted per column and value first, so a value that fills a
    column costs each task one row.
    """
    # Every column is a text here, so that they fit one column of values.
    names = F.array(*map(F.lit, df.columns))
    values = df.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])).alias("posicao", "valor"))
    counts = values.groupBy("posicao", "valor").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("posicao").agg(
        F.sum("n").alias("linhas"),
        F.coalesce(F.sum(F.when(F.col("valor").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("preenchidas"),
        F.count("valor").alias("distintos"),
    ).select(F.get(names, F.col("posicao")).alias("coluna"), "posicao", "linhas", "preenchidas", "distintos")
