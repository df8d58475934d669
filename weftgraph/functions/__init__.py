"""Column expressions shared by loaders and operators; all run JVM-side."""

from weftgraph.functions.numeric import order_key, safe_divide
from weftgraph.functions.text import (
    delimited_fields,
    field_or_null,
    int32_from_text,
    is_int32_text,
    key_prefix,
)
from weftgraph.functions.time import four_digit_year, hour_of_view_file

__all__ = [
    "delimited_fields",
    "field_or_null",
    "four_digit_year",
    "hour_of_view_file",
    "int32_from_text",
    "is_int32_text",
    "key_prefix",
    "order_key",
    "safe_divide",
]
