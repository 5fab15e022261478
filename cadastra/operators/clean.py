"""Naming, typing and decoding of the raw registry tables.

Each cleaning step is a single projection (``withColumns``), so a cleaned
table is a narrow transformation of the scan: no shuffle, one codegen stage,
and the row count never changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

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
    load_date_columns,
)
from cadastra.registry import COMPANY_COLUMNS, PARTNER_COLUMNS


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Column ``_c{i}`` takes the i-th name.

    Matching is by the name ``_c{i}``: names without such a column are unused,
    and positional columns beyond the list keep their names and place.
    """
    present = set(df.columns)
    mapping = {f"_c{i}": name for i, name in enumerate(names) if f"_c{i}" in present}
    return df.withColumnsRenamed(mapping) if mapping else df


def clean_companies(df: DataFrame) -> DataFrame:
    """Share capital as a double and the size code as its label; every row kept."""
    return df.withColumns(
        {
            "capital_social_da_empresa": decimal_comma("capital_social_da_empresa"),
            "porte_da_empresa": decode("porte_da_empresa", COMPANY_SIZE_LABELS, COMPANY_SIZE_DEFAULT),
        }
    )


def clean_partners(df: DataFrame) -> DataFrame:
    """Date joined as a date, partner type as its label, and a new age-band
    label beside the untouched age-band code; every row kept."""
    return df.withColumns(
        {
            "data_de_entrada_sociedade": compact_date("data_de_entrada_sociedade"),
            "identificador_de_socio": decode("identificador_de_socio", PARTNER_TYPE_LABELS, PARTNER_TYPE_DEFAULT),
            "intervalo_anos_socios": decode("faixa_etaria", AGE_BAND_LABELS, AGE_BAND_DEFAULT),
        }
    )


def clean_raw_companies(raw: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rename then clean a positional company table."""
    return clean_companies(rename_positional(raw, names or COMPANY_COLUMNS))


def clean_raw_partners(raw: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rename then clean a positional partner table."""
    return clean_partners(rename_positional(raw, names or PARTNER_COLUMNS))


def with_load_date(df: DataFrame, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Add text ``year``, ``month``, ``day`` of the run clock to every row.

    The clock is read once (a literal, or ``current_timestamp`` which Spark
    evaluates once per query); no helper column is added, so an input column
    named ``timestamp`` keeps its values.
    """
    return df.withColumns(load_date_columns(run_ts))
