"""Column expressions shared by the operators that run wholly in the JVM."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    zeroifnull,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once.

    An expression that is used inside a lambda is otherwise computed again for every element, even
    if an earlier ``select`` named it, which makes work on long texts quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each non-negative number of an array combined with all before it, in n log n steps."""

    def doubled(totals: Column, step: Column) -> Column:
        distance = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, at: combine(total, zeroifnull(get(totals, at - distance))),
        )

    def scan(numbers: Column) -> Column:
        steps = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(steps, numbers, doubled)

    return let(values, scan)


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Each row as one struct named ``row``, beside ``columns``, so that no names can clash."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """The columns that ``boxed`` put away, replaced or followed by ``results``."""
    names = rows.schema["row"].dataType.names
    present = {name.lower() for name in names}
    replaced = {name: column.alias(name) for name, column in results.items()}
    return rows.select(
        *(replaced.get(name.lower(), col("row")[name].alias(name)) for name in names),
        *(column for name, column in replaced.items() if name not in present),
    )
