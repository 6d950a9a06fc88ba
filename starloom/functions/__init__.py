"""Column expressions for cleaning and typing raw feed values.

Each helper returns a :class:`pyspark.sql.Column` built from Spark's built-in
functions, so cleaning stays inside whole-stage code generation.
"""

from starloom.functions.parse import (
    coerce_integer,
    truncate_number,
    coerce_numeric,
    date_key,
    datetime_key,
    line_amount,
    parse_decimal_comma,
    parse_timestamp,
    truncate_to_second,
)
from starloom.functions.text import (
    NULL_TOKENS,
    clean_code,
    default_blank_code,
    map_categories,
    normalize_text,
    nullify_tokens,
    repair_characters,
)

__all__ = [
    "NULL_TOKENS",
    "clean_code",
    "coerce_integer",
    "truncate_number",
    "coerce_numeric",
    "date_key",
    "datetime_key",
    "default_blank_code",
    "line_amount",
    "map_categories",
    "normalize_text",
    "nullify_tokens",
    "parse_decimal_comma",
    "parse_timestamp",
    "repair_characters",
    "truncate_to_second",
]
