"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Also escape the dollar sign, because Spark substitutes ${...} even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def is_in(value: str, literals: Iterable[str]) -> str:
    """Build an IN predicate that compares ``value`` with the given string literals."""
    return f"{value} IN ({', '.join(map(quoted, literals))})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def is_true(condition: str) -> str:
    """Wrap the condition so that null evaluates to false."""
    return f"coalesce({condition}, false)"


def is_not_true(condition: str) -> str:
    """Check whether the condition is false or null."""
    return f"NOT {is_true(condition)}"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label (key) of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def decoded(code: str, labels: Iterable[str], first_code: int = 1) -> str:
    """Map ``code`` to its label, numbering from ``first_code``; unknown codes map to null."""
    return case_when(
        {label: f"{code} = {n}" for n, label in enumerate(labels, first_code)}
    )


def array_of(values: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(values)})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into one row per mapping of column names to expressions."""
    structs = (
        "struct("
        + ", ".join(f"{value} AS `{name}`" for name, value in row.items())
        + ")"
        for row in rows
    )
    return F.expr(f"inline({array_of(structs)})")
