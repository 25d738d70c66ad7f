"""Text and JSON predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is exactly space, tab, newline, carriage return, form feed and vertical tab.
_BLANK = r"\A\s*\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_OBJECT_START = r"^\s*\{"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text) -> Column:
    """Null, empty, or only spaces, tabs, newlines, carriage returns, form and vertical feeds."""
    t = _col(text)
    return t.isNull() | t.rlike(_BLANK)


def strip_whitespace(text) -> Column:
    """Remove surrounding white space of every kind (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(_col(text), r"\A\s+|\s+\z", "")


def decimal_value(text) -> Column:
    """The number in a text that is a finite decimal (``12``, ``-3.5``, ``12.50``), else null."""
    s = strip_whitespace(text)
    number = s.try_cast("double")
    return F.when(s.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def is_json_object(text) -> Column:
    """True when the text parses as exactly one JSON object; false for null."""
    t = _col(text)
    # The parser ignores what follows a complete value; inside a list and inside an object it cannot.
    in_list = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
    return F.coalesce(t.rlike(_OBJECT_START) & in_list & in_object, F.lit(False))
