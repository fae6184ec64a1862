"""Text normalization expressions used by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "no value" in the raw feeds (compared exactly, no trimming).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>"]

# Leading or trailing Unicode white space; (?U) makes \s follow the Unicode White_Space property.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: str | Column) -> Column:
    """True when a non-null value is one of the missing-value tokens."""
    return _col(c).isin(MISSING_TOKENS)


def null_missing_tokens(c: str | Column) -> Column:
    """The value itself, or NULL when it is NULL or a missing-value token."""
    c = _col(c)
    return F.when(is_missing_token(c), F.lit(None).cast("string")).otherwise(c)


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def capitalize_first(c: str | Column) -> Column:
    """Upper-case the first character and lower-case the rest ('home GOODS' -> 'Home goods')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def normalize_category(c: str | Column, default: str = "Unknown") -> Column:
    """Strip white space and capitalize; a missing category becomes ``default``.

    White space alone gives the empty string, not the default.
    """
    return F.coalesce(capitalize_first(strip_unicode(c)), F.lit(default))


def normalize_status(c: str | Column, default: str = "Unknown") -> Column:
    """Source status stripped and capitalized ('COMPLETED ' -> 'Completed'); NULL gives ``default``."""
    return normalize_category(c, default)


def normalize_phone(c: str | Column, prefix: str = "+91-", digits: int = 10) -> Column:
    """Keep only the digits 0-9; exactly ``digits`` of them get ``prefix``, anything else is NULL.

    The length test runs on all digits, so a number written with its country code
    or a trunk zero has too many digits and becomes NULL.
    """
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(d) == digits, F.concat(F.lit(prefix), d))


def parse_integer_text(c: str | Column, dtype: str = "int") -> Column:
    """Integer text, or text whose decimals are all zero ('12.0' is 12); anything else is NULL."""
    c = _col(c)
    ok = c.rlike(r"^[+-]?[0-9]+(\.0*)?$")
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(ok, whole.try_cast(dtype))


def parse_decimal_text(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal text such as '1234.50' or '1234'; unparsable text is NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def email_key(c: str | Column) -> Column:
    """Email compared without surrounding white space and case."""
    return F.lower(strip_unicode(c))


def name_key(c: str | Column) -> Column:
    """Name compared without case, surrounding white space or repeated inner white space."""
    return F.lower(F.regexp_replace(strip_unicode(c), _INNER_SPACE, " "))


def month_name_padded(c: str | Column, width: int = 9) -> Column:
    """Full English month name right-padded with blanks ('May      ', 'September')."""
    return F.rpad(F.date_format(_col(c), "MMMM"), width, " ")
