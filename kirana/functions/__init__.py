"""Column expressions built from Spark's built-in functions only.

Everything here returns a ``Column`` so that it stays inside whole-stage
code generation; no Python UDF is involved.
"""

from kirana.functions.dates import DATE_FORMATS, date_layout, parse_mixed_date
from kirana.functions.text import (
    MISSING_TOKENS,
    capitalize_first,
    email_key,
    is_missing_token,
    month_name_padded,
    name_key,
    normalize_category,
    normalize_phone,
    normalize_status,
    null_missing_tokens,
    parse_decimal_text,
    parse_integer_text,
    strip_unicode,
)

__all__ = [
    "DATE_FORMATS",
    "MISSING_TOKENS",
    "capitalize_first",
    "date_layout",
    "email_key",
    "is_missing_token",
    "month_name_padded",
    "name_key",
    "normalize_category",
    "normalize_phone",
    "normalize_status",
    "null_missing_tokens",
    "parse_decimal_text",
    "parse_integer_text",
    "parse_mixed_date",
    "strip_unicode",
]
