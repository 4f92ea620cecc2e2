"""Helpers for building small test inputs. All generated test data is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.sources.schemas import (
    FILE_LINEAGE_COLUMNS,
    LOAD_TIME_COLUMN,
    SERVICE_LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
    loaded_rows_schema,
    build_string_schema,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = {
    "raw_orders": loaded_rows_schema("orders"),
    "raw_customers": loaded_rows_schema("customers"),
    "raw_order_items": loaded_rows_schema("order_items"),
    "raw_holidays": build_string_schema(
        (*SOURCE_COLUMNS["holidays"], *SERVICE_LINEAGE_COLUMNS)
    ),
    "landing_files": "file_name string, dataset string, arrived_at timestamp_ntz, content string",
    "landing_manifest": "file_name string, dataset string, due_at timestamp_ntz",
    "holiday_responses": "url string, request_year bigint, http_status int, body string",
    "orders": "o_orderkey bigint, o_orderstatus string, o_totalprice double",
}


def at(timestamp):
    """Parse an ISO string as a naive datetime. Return other values unchanged."""
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def _to_arrow_table(rows, schema):
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def bronze(spark, dataset, rows):
    """Create a bronze DataFrame from ``order``, ``customer``, ``item`` or ``holiday`` rows."""
    return create_dataframe(spark, rows, SCHEMAS[f"raw_{dataset}"])


def write_rows(path, rows, schema):
    """Write tuples to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_data_folder(folder, **tables):
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(Path(folder) / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def _with_lineage(values, loaded, file):
    lineage = dict(
        zip((*FILE_LINEAGE_COLUMNS, LOAD_TIME_COLUMN), (file, "bronze", at(loaded)))
    )
    return (*values, *lineage.values())


def order(
    order_id,
    customer_id="c1",
    status="delivered",
    purchased="2018-03-01 10:00:00",
    approved=None,
    shipped=None,
    delivered=None,
    estimated=None,
    loaded="2018-03-02",
    file="orders.csv",
):
    timestamps = (purchased, approved, shipped, delivered, estimated)
    return _with_lineage((order_id, customer_id, status, *timestamps), loaded, file)


def customer(
    customer_id,
    customer_unique_id="u1",
    zip_prefix="01000",
    city="alder",
    state="AA",
    loaded="2018-03-02",
    file="customers.csv",
):
    return _with_lineage(
        (customer_id, customer_unique_id, zip_prefix, city, state), loaded, file
    )


def item(
    order_id,
    item_no="1",
    product_id="p1",
    seller_id="s1",
    ship_by="2018-03-05 00:00:00",
    price="10.00",
    freight="1.00",
    loaded="2018-03-02",
    file="order_items.csv",
):
    return _with_lineage(
        (order_id, item_no, product_id, seller_id, ship_by, price, freight),
        loaded,
        file,
    )


def holiday(date, name="Some Day", holiday_type="national", year="2018"):
    lineage = (
        "holiday_api",
        "https://holidays.invalid",
        "bronze",
        "2019-01-01T00:00:00.5+00:00",
    )
    return (date, name, holiday_type, year, *lineage)


def answer(year, body=None, status=200):
    """Build a holiday API response row. The default body lists New Year's Day."""
    if body is None:
        body = json.dumps(
            [{"date": f"{year}-01-01", "name": "New Year", "type": "national"}]
        )
    return (f"https://holidays.invalid/{year}", year, status, body)


def to_csv_text(records, line_end="\n"):
    """Serialize records to CSV with minimal quoting. None becomes an empty field."""

    def format_field(value):
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    return "".join(
        (",".join(map(format_field, record)) or '""') + line_end for record in records
    )


def write_landing_zone(root, **datasets):
    """Write each dataset's bronze rows to one CSV file and return the folders by dataset."""
    folders = {}
    for dataset, rows in datasets.items():
        columns = SOURCE_COLUMNS[dataset]
        folder = Path(root) / dataset
        folder.mkdir(parents=True, exist_ok=True)
        records = [columns, *[row[: len(columns)] for row in rows]]
        (folder / f"{dataset}.csv").write_text(to_csv_text(records), encoding="utf-8")
        folders[dataset] = str(folder)
    return folders


def get_parquet_mtimes(folder):
    """Return the modification time of each Parquet file under ``folder``, by relative path."""
    root = Path(str(folder).removeprefix("file:"))
    files = root.rglob("*.parquet")
    return {str(file.relative_to(root)): file.stat().st_mtime_ns for file in files}
