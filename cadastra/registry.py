"""The company-and-partner registry: configured names and job payloads.

Everything here is plain data.  Operators take it as arguments, so another
registry with other names and code tables uses the same code.
"""

from __future__ import annotations

# Names given, by position, to the raw company columns _c0.._c6.
COMPANY_COLUMNS = [
    "cnpj_basico",
    "razao_social_nome_empresarial",
    "natureza_juridica",
    "qualificacao_do_responsavel",
    "capital_social_da_empresa",
    "porte_da_empresa",
    "ente_federativo_responsavel",
]

# Names given, by position, to the raw partner columns _c0.._c10.
PARTNER_COLUMNS = [
    "cnpj_basico",
    "identificador_de_socio",
    "nome_do_socio_ou_razao_social",
    "cnpj_ou_cpf_do_socio",
    "qualificacao_do_socio",
    "data_de_entrada_sociedade",
    "pais",
    "representante_legal",
    "nome_do_representante",
    "qualificacao_do_representante_legal",
    "faixa_etaria",
]

COMPANIES = "empresas"
PARTNERS = "socios"
COMPANY_BATCH = "empresas_lote"

RAW_DATABASE = "registro_raw"
PROCESSED_DATABASE = "registro_processed"
METRICS_REPOSITORY = "metricas-qualidade/"

# Masked person tax id, e.g. ***123456**; the all-zero mask means "none".
MASKED_PERSON_ID = r"^\*\*\*[0-9]{6}\*\*\z"
NO_REPRESENTATIVE = "***000000**"
# A company partner's tax id: 14 digits, the first 8 being its base id.
COMPANY_TAX_ID = r"^[0-9]{14}\z"


def namespace(payload: dict, zone: str) -> str:
    """Catalog namespace of a zone: ``RAW_NAMESPACE`` / ``PROCESSED_NAMESPACE``
    when given, else the zone's database name (which also tags metrics)."""
    key = "RAW" if zone == "raw" else "PROCESSED"
    return payload.get(f"{key}_NAMESPACE") or payload[f"{key}_DB"]


def default_payload() -> dict:
    """Job payload with the registry's configuration, in the shape a scheduler
    would pass as one JSON argument."""
    return {
        "RAW_DB": RAW_DATABASE,
        "PROCESSED_DB": PROCESSED_DATABASE,
        "METRICS_REPOSITORY": METRICS_REPOSITORY,
        "TABLES": [{"tb_name": COMPANIES}, {"tb_name": PARTNERS}],
        "COLUMNS": {"EMPRESAS": list(COMPANY_COLUMNS), "SOCIOS": list(PARTNER_COLUMNS)},
    }
