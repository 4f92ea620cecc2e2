"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader applies one header to all the files it reads. Each landed file has its own
header, so these expressions are used instead. Lines end in LF or CRLF. A double-quoted field may
contain commas, line breaks and escaped (doubled) quotes. Backslashes and unclosed quotes are
treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from cartlake.functions.text import normalized_name
from cartlake.functions.values import ColumnOrName, column, literal, quoted

# Field values treated as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_IN_FILE = rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = (
    rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\r?\z)({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"
)
_UNTERMINATED_RECORD = (
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
)
# A record with no commas or quotes inside its fields, as in exports that quote every string.
_PLAIN_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_PLAIN_RECORD = rf"\A{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+\z"


def split_records(content: ColumnOrName) -> Column:
    """Split file content into records, header first, skipping empty lines and a byte-order mark."""
    return regexp_extract_all(content, lit(_RECORD), 1)


def extract_header(content: ColumnOrName) -> Column:
    """Return a file's header record, or an empty string if the file has no records."""
    return regexp_extract(content, _RECORD, 1)


def has_lone_quote(line: ColumnOrName) -> Column:
    """Return whether a line has an unescaped quote. Only such lines change the quoting state."""
    return replace(line, lit('""')).contains('"')


def ends_in_quotes(line: ColumnOrName, starts_in_quotes: bool) -> Column:
    """Return whether a quoted field is still open at the end of a line."""
    line = column(line)
    text = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), text.rlike(_UNTERMINATED_RECORD)).otherwise(
        starts_in_quotes
    )


def _unquote_field(field: Column) -> Column:
    unquoted = regexp_replace(field, f'^"({_QUOTED_CONTENT})"', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    record = column(record)
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return (
        when(~record.contains('"'), split(record, ","))
        .when(record.rlike(_PLAIN_RECORD), split(replace(record, lit('"')), ","))
        .otherwise(transform(raw_fields, _unquote_field))
    )


def parse_header_fields(header: ColumnOrName) -> Column:
    """Return a header's original field names, or an empty array for an empty header."""
    return when(column(header) != "", fields(header)).otherwise(array())


def column_names(header: ColumnOrName) -> Column:
    """Return a header's normalized column names."""
    return transform(parse_header_fields(header), lambda field: normalized_name(field))


def has_empty_or_duplicate_name(names: ColumnOrName) -> Column:
    """Return whether any normalized name is empty or duplicated, making columns ambiguous."""
    return size(array_distinct(array_remove(names, ""))) < size(names)


def null_if_marker(name: str) -> str:
    """Return a SQL expression that replaces ``NULL_MARKERS`` in column ``name`` with null."""
    markers = ", ".join(map(literal, NULL_MARKERS))
    return f"IF({quoted(name)} IN ({markers}), NULL, {quoted(name)})"
