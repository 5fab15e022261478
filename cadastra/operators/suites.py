"""The registry's quality suites, as plain metric lists.

Raw tables are profiled on their positional text columns; published tables on
their named, cleaned columns.  A table is matched to its suite by name, and a
table without a suite is an error rather than silently getting another one.
"""

from __future__ import annotations

from cadastra.functions import AGE_BAND_DEFAULT, AGE_BAND_LABELS, COMPANY_SIZE_DEFAULT, COMPANY_SIZE_LABELS
from cadastra.functions import PARTNER_TYPE_DEFAULT, PARTNER_TYPE_LABELS, in_domain
from cadastra.operators.metrics import (
    Completeness,
    Compliance,
    MaxLength,
    Maximum,
    Metric,
    Minimum,
    Size,
    Uniqueness,
)
from cadastra.registry import COMPANIES, COMPANY_COLUMNS, PARTNER_COLUMNS, PARTNERS

COMPANY_SIZE_DOMAIN = list(COMPANY_SIZE_LABELS.values()) + [COMPANY_SIZE_DEFAULT]
AGE_BAND_DOMAIN = list(AGE_BAND_LABELS.values()) + [AGE_BAND_DEFAULT]
PARTNER_TYPE_DOMAIN = list(PARTNER_TYPE_LABELS.values()) + [PARTNER_TYPE_DEFAULT]


def domain_rule(column: str, values: list[str]) -> Compliance:
    """Compliance rule "column is NULL or one of values", named as the
    metric history names it: ``<column> contained in v1,v2,...``."""
    return Compliance(f"{column} contained in {','.join(values)}", in_domain(column, values))


def raw_companies_suite() -> list[Metric]:
    """11 metrics on raw companies; Minimum and Maximum of the text capital fail."""
    return [
        Size(),
        *[Completeness(f"_c{i}") for i in range(7)],
        Maximum("_c4"),
        Minimum("_c4"),
        Uniqueness(["_c0"]),
    ]


def raw_partners_suite() -> list[Metric]:
    """15 metrics on raw partners."""
    return [
        Size(),
        *[Completeness(f"_c{i}") for i in range(11)],
        MaxLength("_c3"),
        Uniqueness(["_c0"]),
        Uniqueness(["_c3"]),
    ]


def clean_companies_suite() -> list[Metric]:
    """11 metrics on published companies."""
    return [
        Size(),
        *[Completeness(c) for c in COMPANY_COLUMNS],
        domain_rule("porte_da_empresa", COMPANY_SIZE_DOMAIN),
        Maximum("capital_social_da_empresa"),
        Uniqueness(["cnpj_basico"]),
    ]


def clean_partners_suite() -> list[Metric]:
    """17 metrics on published partners."""
    return [
        Size(),
        *[Completeness(c) for c in PARTNER_COLUMNS + ["intervalo_anos_socios"]],
        domain_rule("intervalo_anos_socios", AGE_BAND_DOMAIN),
        domain_rule("identificador_de_socio", PARTNER_TYPE_DOMAIN),
        MaxLength("cnpj_ou_cpf_do_socio"),
        Uniqueness(["cnpj_basico", "cnpj_ou_cpf_do_socio"]),
    ]


def registry_suites() -> dict[tuple[str, str], list[Metric]]:
    """(zone, table) -> suite, for the two zones of the registry."""
    return {
        ("raw", COMPANIES): raw_companies_suite(),
        ("raw", PARTNERS): raw_partners_suite(),
        ("processed", COMPANIES): clean_companies_suite(),
        ("processed", PARTNERS): clean_partners_suite(),
    }


def suite_for(suites: dict[tuple[str, str], list[Metric]], zone: str, table: str) -> list[Metric]:
    try:
        return suites[(zone, table)]
    except KeyError:
        raise KeyError(f"no quality suite for table {table!r} in zone {zone!r}") from None
