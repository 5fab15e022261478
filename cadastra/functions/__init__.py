"""Column-level functions: code tables, parsing rules, text and date helpers."""

from cadastra.functions.codes import (
    AGE_BAND_DEFAULT,
    AGE_BAND_LABELS,
    COMPANY_SIZE_DEFAULT,
    COMPANY_SIZE_LABELS,
    COMPANY_SIZE_RAW_CODES,
    PARTNER_TYPE_DEFAULT,
    PARTNER_TYPE_LABELS,
    compact_date,
    decimal_comma,
    decode,
    in_domain,
    is_plain_number,
    is_whole_int,
    whole_int,
)
from cadastra.functions.dates import LOAD_DATE_KEYS, load_date_columns, run_timestamp, utc_date

__all__ = [
    "AGE_BAND_DEFAULT",
    "AGE_BAND_LABELS",
    "COMPANY_SIZE_DEFAULT",
    "COMPANY_SIZE_LABELS",
    "COMPANY_SIZE_RAW_CODES",
    "LOAD_DATE_KEYS",
    "PARTNER_TYPE_DEFAULT",
    "PARTNER_TYPE_LABELS",
    "compact_date",
    "decimal_comma",
    "decode",
    "in_domain",
    "is_plain_number",
    "is_whole_int",
    "load_date_columns",
    "run_timestamp",
    "utc_date",
    "whole_int",
]
