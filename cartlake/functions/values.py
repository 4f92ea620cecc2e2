"""Helpers for column references, SQL quoting and null handling."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(identifier: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return ``text`` as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_to_false(condition: Column) -> Column:
    """Return ``condition`` with null replaced by false."""
    return coalesce(condition, lit(False))


def null_to_zero(amount: ColumnOrName) -> Column:
    """Return ``amount`` with null replaced by 0."""
    return coalesce(amount, lit(0))


def add_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two amounts, treating null as 0."""
    return null_to_zero(left) + null_to_zero(right)


def matching_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of all true conditions, in argument order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
