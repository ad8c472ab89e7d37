"""Helpers for building column expressions from user-supplied strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def parse_predicate(predicate: str | None) -> Column:
    """Parse a SQL predicate into a column. A missing or empty predicate is always true.

    Without the parentheses, Spark would accept ``a = 1 AND`` by parsing the trailing keyword as a
    column alias. The newline terminates any trailing SQL comment.
    """
    return expr(f"({predicate}\n)") if predicate else lit(True)


def quoted(name: str) -> str:
    """Quote an identifier with backticks so event names like ``cart.add`` work as column names."""
    return "`" + name.replace("`", "``") + "`"


def is_json(column: str) -> str:
    """Build a SQL predicate that checks whether a string is exactly one well-formed JSON value.

    Spark's JSON functions accept single quotes and ignore trailing content. To reject both, the
    string is wrapped in an array with its checksum and parsed strictly. The checksum must then be
    the second element.
    """
    array_sql = f"""'[' || {column} || ',"' || md5({column}) || '"]'"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    return f"get(from_json({array_sql}, 'array<string>', {strict_options}), 1) = md5({column})"
