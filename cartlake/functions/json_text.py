"""Strict parsing of JSON arrays.

By default, ``from_json`` treats a single object as a one-element array, accepts single quotes and
ignores trailing content. Such responses indicate a broken service, so these functions reject them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    when,
    zip_with,
)

from cartlake.functions.values import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _is_single_json_array(body: ColumnOrName) -> Column:
    # Wrap the body in an outer array so trailing content cannot be ignored. If that content closes
    # the outer array itself, the appended elements are not counted and the length check fails.
    def get_wrapped_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), body, lit(f"{suffix}]")))

    is_array = json_array_length(body).isNotNull()
    return (
        is_array & (get_wrapped_length(",0") == 2) & (get_wrapped_length(",0,0") == 3)
    )


def _string_struct_ddl(fields: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"`{field}`: string" for field in fields) + ">"


def parse_array_elements(body: ColumnOrName) -> Column:
    """Return each element as a string, or null if ``body`` is not a JSON array."""
    return when(
        _is_single_json_array(body),
        from_json(body, "array<string>", _STRICT_JSON_OPTIONS),
    )


def parse_element_fields(body: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse each array element into a struct of string ``fields``; non-objects become null."""
    # Blank out all strings so that a string containing serialized JSON is not taken for an object.
    masked_elements = from_json(
        regexp_replace(body, _JSON_STRING_PATTERN, '""'),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return zip_with(
        parse_array_elements(body),
        masked_elements,
        lambda element, masked: when(
            masked.startswith("{"),
            from_json(element, _string_struct_ddl(fields), _STRICT_JSON_OPTIONS),
        ),
    )


def parse_object_array(body: ColumnOrName, fields: Sequence[str]) -> Column:
    """Return the ``fields`` of each element, or null if ``body`` is not a JSON array of objects."""
    objects = parse_element_fields(body, fields)
    return when(forall(objects, lambda obj: obj.isNotNull()), objects)
