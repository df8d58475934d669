"""Text splitting and validation expressions for delimited lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# An optional sign followed by ASCII digits, anchored at both ends of the text
# (\z rather than $, so that a trailing line break does not pass).
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def delimited_fields(line: Column | str, sep: str) -> Column:
    """Split at every occurrence of ``sep``, keeping empty fields."""
    return F.split(line, re.escape(sep), -1)


def field_or_null(fields: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, or null when it is too short."""
    return F.get(fields, index)


def is_int32_text(text: Column) -> Column:
    """True when ``text`` is a sign plus ASCII digits within the int32 range."""
    digits = text.rlike(_INT_TEXT)
    # Long texts of digits overflow bigint too; try_cast gives null then.
    value = text.try_cast("bigint")
    return (
        F.coalesce(digits, F.lit(False))
        & value.isNotNull()
        & value.between(INT32_MIN, INT32_MAX)
    )


def int32_from_text(text: Column) -> Column:
    """The int value of ``text`` when :func:`is_int32_text`, else null."""
    return F.when(is_int32_text(text), text.try_cast("int"))


def key_prefix(key: Column | str, sep: str = ".") -> Column:
    """Text before the first ``sep``, or the whole key when it has none."""
    return F.substring_index(key, sep, 1)
