"""Expressions for cleaning strings and mapping codes to labels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    expr,
    lit,
    lower,
    regexp_extract_all,
    try_element_at,
)

from cartlake.functions.values import ColumnOrName, literal, quoted

# Whitespace characters, by code point. Non-breaking spaces are treated as data and preserved.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)


@dataclass(frozen=True)
class Trim:
    """Trims surrounding whitespace, including the tabs and line breaks that Spark's ``trim`` keeps.

    ``then`` is the name of an optional SQL function to apply to the result.
    """

    then: str = ""

    def sql(self, name: str) -> str:
        """Return the SQL expression that cleans column ``name``."""
        return f"{self.then}(btrim({quoted(name)}, {literal(WHITE_SPACE)}))"

    def __call__(self, name: str) -> Column:
        """Return the cleaned value of column ``name``."""
        return expr(self.sql(name))


trimmed = Trim()
lower_trimmed = Trim("lower")
upper_trimmed = Trim("upper")


def normalized_name(name: ColumnOrName) -> Column:
    """Normalize a header field: lowercase it and join its runs of a-z and 0-9 with ``_``."""
    return array_join(regexp_extract_all(lower(name), lit("[a-z0-9]+"), 0), "_")


def label_of(code: ColumnOrName, labels: Mapping[str, str], default: str) -> Column:
    """Look up a code's label, returning ``default`` if the code is unknown or null."""
    label_map = create_map(*[lit(text) for pair in labels.items() for text in pair])
    return coalesce(try_element_at(label_map, code), lit(default))
