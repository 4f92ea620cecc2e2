"""Safe casts for string columns. Invalid values become null instead of raising an error."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cartlake.functions.values import literal, quoted

# Years range from 1 to 9999, which bounds the size of any table with one row per day.
_DATE_PATTERN = r"^\s*(?!0000)\d{4}-\d\d?-\d"
# Spark's cast also accepts "NaN", "inf", "12d" and hexadecimal, none of which is a valid amount.
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


@dataclass(frozen=True)
class Cast:
    """Casts strings to ``sql_type``. If the regex ``shape`` is set, values must match it.

    If ``by_way_of`` is set, values are first cast to that stricter intermediate type.
    """

    sql_type: str
    shape: str | None = None
    by_way_of: str | None = None

    def sql(self, name: str) -> str:
        """Return the SQL expression that casts column ``name``."""
        cast_sql = (
            f"try_cast({quoted(name)} AS {self.by_way_of})"
            if self.by_way_of
            else quoted(name)
        )
        cast_sql = f"try_cast({cast_sql} AS {self.sql_type})"
        if self.shape is None:
            return cast_sql
        return f"IF({quoted(name)} RLIKE {literal(self.shape)}, {cast_sql}, NULL)"

    def __call__(self, name: str) -> Column:
        """Cast column ``name``, returning null for invalid values."""
        return expr(self.sql(name))

    def fails_on(self, name: str) -> Column:
        """Return whether column ``name`` is non-null but cannot be cast."""
        return expr(f"{quoted(name)} IS NOT NULL AND {self.sql(name)} IS NULL")


# Timestamps are timezone-naive: UTC offsets in the input and the session time zone are ignored.
as_time = Cast("timestamp_ntz", _DATE_PATTERN)
# Cast via timestamp because Spark's date cast ignores any text after the day.
as_date = Cast("date", _DATE_PATTERN, by_way_of="timestamp_ntz")
as_int = Cast("int")
as_amount = Cast("double", _DECIMAL_PATTERN)
