"""Silver tables: one typed, cleaned row per key.

Each table is built in the same three steps: drop rows with null keys, deduplicate by key, then
clean and cast the columns. Deduplication compares the *raw strings*, so item IDs ``1`` and ``01``
are distinct keys, and an unparseable timestamp can outrank a valid one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartlake.functions.casts import Cast, as_amount, as_date, as_int, as_time
from cartlake.functions.text import Trim, lower_trimmed, trimmed, upper_trimmed
from cartlake.operators.dedup import drop_null_keys, keep_greatest, keep_least
from cartlake.operators.shaping import select_columns, with_sql_columns
from cartlake.operators.sieve import Sieve
from cartlake.sources.schemas import (
    FILE_LINEAGE_COLUMNS,
    SERVICE_LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
)


@dataclass(frozen=True)
class SilverTableSpec:
    """Specification for deriving a silver table from its bronze rows.

    Shared by full builds, merges, streams and audits.
    """

    name: str
    keys: tuple[str, ...]
    winner_by: str
    greatest_wins: bool
    casts: Mapping[str, Cast]
    cleaners: Mapping[str, Trim] = field(default_factory=dict)
    nullable_keys: tuple[str, ...] = ()
    lineage: tuple[str, ...] = FILE_LINEAGE_COLUMNS

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The columns that come from the source system."""
        return SOURCE_COLUMNS[self.name]

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the silver table, in order."""
        return (*self.source_columns, *self.lineage)

    @property
    def required_keys(self) -> list[str]:
        """The key columns that must be non-null for a row to be kept."""
        return [key for key in self.keys if key not in self.nullable_keys]

    def schema(self, columns: Sequence[str]) -> str:
        """Return the silver schema of ``columns`` as a DDL string."""
        types = {name: cast.sql_type for name, cast in self.casts.items()}
        return ", ".join(f"{name} {types.get(name, 'string')}" for name in columns)

    def winners(self, raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Deduplicate raw rows by the table's keys and any additional ``per`` columns.

        Ties are broken by the smallest raw values, comparing source columns first.
        """
        extra_columns = [
            name for name in raw.columns if name not in self.source_columns
        ]
        keyed = drop_null_keys(
            select_columns(raw, [*self.source_columns, *extra_columns]),
            self.required_keys,
        )
        deduplicate = keep_greatest if self.greatest_wins else keep_least
        return deduplicate(keyed, [*self.keys, *per], [self.winner_by])

    def value(self, name: str) -> Column:
        """Return raw column ``name`` with its cast or cleaner applied, if it has one."""
        transform = self.casts.get(name) or self.cleaners.get(name) or col
        return transform(name)

    def clean(self, raw: DataFrame) -> DataFrame:
        """Apply the table's casts and cleaners to the columns present in ``raw``."""
        transforms = {**self.casts, **self.cleaners}
        return with_sql_columns(
            raw,
            {
                name: transforms[name].sql(name)
                for name in raw.columns
                if name in transforms
            },
        )

    def build(self, bronze: DataFrame, lineage: bool = True) -> DataFrame:
        """Build the silver table. Disabling ``lineage`` keeps the same rows but shuffles less."""
        output_columns = self.columns if lineage else self.source_columns
        return self.clean(self.winners(select_columns(bronze, output_columns)))

    def build_from_stored(self, bronze: DataFrame) -> DataFrame:
        """Build the table from input that is cheap to rescan, shuffling only duplicate keys."""
        keyed = drop_null_keys(select_columns(bronze, self.columns), self.required_keys)
        duplicate_filter = Sieve.of_repeats(keyed, self.keys)
        return self.clean(
            self.winners(duplicate_filter.caught(keyed)).unionByName(
                duplicate_filter.passed(keyed)
            )
        )


ORDERS = SilverTableSpec(
    name="orders",
    keys=("order_id",),
    winner_by="order_purchase_timestamp",
    greatest_wins=True,
    casts={
        "order_purchase_timestamp": as_time,
        "order_approved_at": as_time,
        "order_delivered_carrier_date": as_time,
        "order_delivered_customer_date": as_time,
        "order_estimated_delivery_date": as_time,
    },
    cleaners={"order_status": lower_trimmed},
)

CUSTOMERS = SilverTableSpec(
    name="customers",
    keys=("customer_id",),
    winner_by="customer_unique_id",
    greatest_wins=False,
    casts={"customer_zip_code_prefix": as_int},
    cleaners={"customer_city": lower_trimmed, "customer_state": upper_trimmed},
)

ORDER_ITEMS = SilverTableSpec(
    name="order_items",
    keys=("order_id", "order_item_id"),
    winner_by="shipping_limit_date",
    greatest_wins=True,
    casts={
        "order_item_id": as_int,
        "shipping_limit_date": as_time,
        "price": as_amount,
        "freight_value": as_amount,
    },
)

HOLIDAYS = SilverTableSpec(
    name="holidays",
    keys=("holiday_date", "holiday_name"),
    nullable_keys=("holiday_name",),
    winner_by="year",
    greatest_wins=False,
    casts={
        "holiday_date": as_date,
        "year": as_int,
        "_ingestion_timestamp_utc": as_time,
    },
    cleaners={"holiday_name": trimmed, "holiday_type": lower_trimmed},
    lineage=SERVICE_LINEAGE_COLUMNS,
)

TABLES = {table.name: table for table in (ORDERS, CUSTOMERS, ORDER_ITEMS, HOLIDAYS)}
