"""Column functions that read the registry's coded and numeric text.

Every function returns a built-in Spark ``Column`` expression, so the work
stays inside whole-stage code generation and never raises on dirty input,
whatever the session's ANSI setting: malformed text becomes NULL (or the
default label) instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.common import as_col, strip_space

# Company size code -> label; anything else, NULL included, is "not informed".
COMPANY_SIZE_LABELS = {1: "MICRO EMPRESA", 3: "EMPRESA DE PEQUENO PORTE", 5: "DEMAIS"}
COMPANY_SIZE_DEFAULT = "NAO INFORMADO"

# Partner type code -> label; anything else, NULL included, reads as foreign.
PARTNER_TYPE_LABELS = {1: "PJ", 2: "PF"}
PARTNER_TYPE_DEFAULT = "ESTRANGEIRO"

# Partner age-band code -> label; anything else, NULL included, is over 80.
AGE_BAND_LABELS = {
    0: "NAO SE APLICA",
    1: "0-12 ANOS",
    2: "13-20 ANOS",
    3: "21-30 ANOS",
    4: "31-40 ANOS",
    5: "41-50 ANOS",
    6: "51-60 ANOS",
    7: "61-70 ANOS",
    8: "71-80 ANOS",
}
AGE_BAND_DEFAULT = "+80 ANOS"

# Raw company-size codes the registry layout allows, as delivered text.
COMPANY_SIZE_RAW_CODES = ["00", "01", "03", "05"]

_WHOLE_INT = r"^[+-]?[0-9]+$"
_PLAIN_NUMBER = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"
_EIGHT_DIGITS = r"^[0-9]{8}$"


def is_whole_int(c: Column | str) -> Column:
    """True when the text, white space around it ignored, is a whole integer."""
    return strip_space(as_col(c)).rlike(_WHOLE_INT)


def whole_int(c: Column | str) -> Column:
    """Read text as a whole integer: leading zeros and surrounding spaces are
    allowed, ``1.0`` or ``x`` are not and give NULL.  Out-of-range integers
    also give NULL, which no code table maps."""
    t = strip_space(as_col(c))
    return F.when(t.rlike(_WHOLE_INT), t.try_cast("long"))


def decode(c: Column | str, mapping: Mapping[int, str], default: str | None) -> Column:
    """Replace an integer code by its label; unknown, unreadable and NULL codes
    take ``default`` (NULL when ``default`` is None)."""
    fallback = F.lit(default).cast("string")
    if not mapping:
        return fallback
    pairs = [(F.lit(int(k)).cast("long"), F.lit(str(v))) for k, v in mapping.items()]
    table = F.create_map(*[x for kv in pairs for x in kv])
    return F.coalesce(F.try_element_at(table, whole_int(c)), fallback)


def is_plain_number(c: Column | str) -> Column:
    """True when decimal-comma text, once its commas become dots, is a plain number."""
    return strip_space(F.translate(as_col(c), ",", ".")).rlike(_PLAIN_NUMBER)


def decimal_comma(c: Column | str) -> Column:
    """Read a decimal-comma amount as a double: every comma becomes a dot and
    the result must be a plain number (``1e3`` and ``NaN`` included), else NULL.
    ``1.234,56`` has two dots after the swap and so gives NULL."""
    t = strip_space(F.translate(as_col(c), ",", "."))
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def compact_date(c: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """Parse an eight-digit ``yyyyMMdd`` text (or number) into a date; anything
    that is not exactly eight digits naming a real calendar day gives NULL."""
    t = as_col(c).cast("string")
    return F.when(t.rlike(_EIGHT_DIGITS), F.try_to_date(t, fmt))


def in_domain(c: Column | str, values: list[str]) -> Column:
    """Rule used by domain compliance metrics: NULL or one of ``values``."""
    col = as_col(c)
    return col.isNull() | col.isin(list(values))
