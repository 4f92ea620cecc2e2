"""A small synthetic shop dataset covering the edge cases found in real data.

Keys are skewed: about a third of the rows share one account, order, seller, product and unique
customer. Timestamps fall on a coarse grid, so ties and exact boundaries are common, and include DST
transitions. Any value may be null, blank, padded or deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta

from cartlake.sources.schemas import SOURCE_COLUMNS
from tests.rows import (
    answer,
    at,
    to_csv_text,
    customer,
    holiday,
    item,
    order,
    write_data_folder,
)

# The last two sort one way by code point and the other way in UTF-16.
ODD_IDS = ("", " ", "O1", " o1", "é", "～", "\U0001f600")
DAYS = (
    "2016-12-30",
    "2017-01-01",
    "2017-10-08",
    "2017-10-15",
    "2017-10-22",
    "2017-12-31",
    "2018-01-01",
    "2018-01-31",
    "2018-02-17",
    "2018-06-01",
    "2018-06-30",
    "2018-07-01",
    "2018-09-30",
    "2018-10-12",
    "2018-11-04",
)
MINUTES = (0, 10, 20, 30, 60, 61, 600, 1430, 1435)
STATUSES = (
    "delivered",
    " DELIVERED\t",
    "shipped",
    "Canceled",
    "unavailable",
    "lost",
    "",
    None,
)
CITIES = (
    "são tomé",
    "sao tome",
    "são tomé",
    "sao tomes",
    " São Tomé\n",
    "são tomé",
    'alder, "upper"',
    "alde",
    "alder",
    "older",
    "a",
    "",
    None,
    "note " * 400,
)
STATES = ("AA", " aa ", "BB", "çç", "??", "", None)
AMOUNTS = (
    "19.90",
    "19.90",
    "5",
    " 7.25 ",
    "1.2e1",
    "0.00",
    "1990.00",
    "12,50",
    "n/d",
    "",
    None,
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "sem data",
    "0000-00-00 00:00:00",
    "09/03/2017 14:05",
    "2017-02-30",
)


class _RandomDataGenerator(random.Random):
    def key(self, prefix, cardinality):
        """Return a random key: the hot key a third of the time, rarely an edge-case or null key."""
        draw = self.random()
        if draw < 1 / 3:
            return f"{prefix}0"
        return (
            self.choice((*ODD_IDS, None))
            if draw < 0.39
            else f"{prefix}{self.randrange(cardinality)}"
        )

    def moment(self):
        return at(self.choice(DAYS)) + timedelta(minutes=self.choice(MINUTES))

    def after(self, timestamp, *hour_offsets):
        return timestamp + timedelta(hours=self.choice(hour_offsets))

    def spelled(self, timestamp):
        if self.random() < 0.12:
            return self.choice(INVALID_TIMESTAMPS)
        formats = ("{}", "{}", "{}", " {} ", "{}.25", "{}-03:00")
        return self.choice(formats).format(timestamp.isoformat(self.choice(" T")))

    def loaded(self, timestamp):
        return self.after(
            timestamp.replace(minute=0), 0, 1, 24, 25, 720, 721, 745, 4000
        )


def _generate_orders(rng, purchase_times):
    rows = []
    for _ in range(420):
        order_id = rng.key("o", 220)
        purchased = purchase_times.setdefault(order_id, rng.moment())
        if rng.random() < 0.1:
            purchased = rng.moment()
        approved = rng.after(purchased, -1, 0, 2)
        shipped = rng.after(approved, -5, 0, 48)
        delivered = rng.after(shipped, -100, 0, 72, 240, 900)
        estimated = rng.after(purchased.replace(hour=0, minute=0), -24, 120, 696)
        timestamps = list(
            map(rng.spelled, (purchased, approved, shipped, delivered, estimated))
        )
        if rng.random() < 0.4:
            timestamps[3] = None
        status = rng.choice(STATUSES)
        loaded = rng.loaded(purchased)
        source_file = rng.choice(("a.csv", "b.csv"))
        rows.append(
            order(order_id, rng.key("c", 70), status, *timestamps, loaded, source_file)
        )
    return rows


def _generate_customers(rng):
    zip_codes = ("01310", "1310", " 77 ", "+5", "1.0", "99999999999", "abc", None)
    rows = [
        customer(
            rng.key("c", 90),
            rng.key("u", 300),
            rng.choice(zip_codes),
            rng.choice(CITIES),
            rng.choice(STATES),
            rng.loaded(rng.moment()),
        )
        for _ in range(200)
    ]
    chained_customers = [
        customer(f"link{n}", f"chain{n + offset}")
        for n in range(12)
        for offset in (0, 1)
    ]
    return rows + chained_customers


def _items(rng, purchase_times, amounts):
    rows = []
    for _ in range(800):
        order_id = rng.key("o", 240)
        purchased = purchase_times.get(order_id) or rng.moment()
        num_item_ids = 200 if order_id == "o0" else 4
        item_id = rng.choice(
            (str(rng.randrange(num_item_ids)),) * 8 + ("01", " 1 ", "1a", None)
        )
        ship_by = rng.spelled(rng.after(purchased, 0, 48, 168, 216))
        prices = rng.choice(amounts), rng.choice(amounts)
        product_and_seller = rng.key("p", 14), rng.key("s", 6)
        rows.append(
            item(
                order_id,
                item_id,
                *product_and_seller,
                ship_by,
                *prices,
                rng.loaded(purchased),
            )
        )
    return rows


def _generate_resubmissions():
    """Generate one basket resubmitted after exactly 10 minutes (across midnight), then 10m 1s."""
    timestamps = ("2018-02-17 23:55:00", "2018-02-18 00:05:00", "2018-02-18 00:15:01")
    orders = [
        order(f"again{n}", "c7", purchased=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    items = [item(row[0], str(n), f"p{n}") for row in orders for n in (1, 2)]
    return orders, items


def _generate_holidays():
    return [
        holiday("2017-01-01", " New Year ", " National"),
        holiday("2018-01-01", "New Year", None, "2018"),
        holiday("2018-01-01", "New Year", "optional", None),
        holiday("2018-01-01", " New Year"),
        holiday("2017-10-15", None, "None", "x"),
        holiday("2018-06-01", "Founding Day"),
        holiday("2018-06-01", "Água Day"),
        holiday("2018-10-12", ""),
        holiday("2019-12-25"),
        holiday("2018-02-30"),
        holiday("None"),
        holiday(None),
    ]


def _generate_landing_files(rng, dataset, rows):
    columns = SOURCE_COLUMNS[dataset]
    records = [row[: len(columns)] for row in rows]
    split_index = len(records) // 3
    unnormalized_header = [f" {name.upper().replace('_', ' - ')}" for name in columns]
    reordered_records = [("n/a", *record[::-1]) for record in records[-20:]]
    contents = {
        "plain.csv": to_csv_text([columns, *records[:split_index]]),
        "_a b%20+*[1].csv": "﻿\r\n"
        + to_csv_text([unnormalized_header, *records[split_index:-20]], "\r\n\r\n"),
        ".sub/dir.gz": to_csv_text([("Note", *columns[::-1]), *reordered_records]),
        "short.csv": to_csv_text(
            [columns, *[record[:-1] for record in records[:5]]]
        ).rstrip("\n"),
        "narrow.csv": to_csv_text([columns[:1], ("NULL",), (" NULL",), ("back\\",)]),
        "twice.csv": to_csv_text([(*columns, columns[0].upper()), *records[:5]]),
        "nameless.csv": to_csv_text([(*columns, "ç?"), *records[:5]]),
        "header.csv": to_csv_text([columns]),
        "empty.csv": "",
        "blank.csv": "\n\r\n",
    }
    contents["again.csv"] = contents["plain.csv"]
    return [
        (f"{name[:1]}{dataset}{name[1:]}", dataset, rng.moment(), text)
        for name, text in contents.items()
    ]


def _build_holiday_responses():
    def to_json_array(*elements):
        return json.dumps(list(elements), indent=1)

    entry = {
        "date": "2018-06-01",
        "name": " Água Day ",
        "type": "Regional",
        "extra": [1],
    }
    return [
        answer(2016),
        answer(2017, status=399),
        answer(
            2018,
            to_json_array(
                entry, entry, {**entry, "name": None}, {"date": "2018-01-01"}
            ),
        ),
        answer(
            2019,
            to_json_array(
                {**entry, "type": "A"}, {"Date": "2019-01-01"}, {**entry, "date": "x"}
            ),
        ),
        answer(2020, status=400),
        answer(2021, to_json_array(entry, 7, None, "text", [entry])),
        *[
            answer(2022 + n, body)
            for n, body in enumerate(("", "[]", "null", "{}", "[{", "<p>"))
        ],
    ]


def write_edge_case_dataset(data_dir, seed=7):
    """Write the edge-case dataset to ``data_dir`` and return its path."""
    rng = _RandomDataGenerator(seed)
    purchase_times = {}
    resubmitted_orders, resubmitted_items = _generate_resubmissions()
    tables = {
        "orders": _generate_orders(rng, purchase_times) + resubmitted_orders,
        "customers": _generate_customers(rng),
        "order_items": _items(rng, purchase_times, (*AMOUNTS, "-30.00"))
        + resubmitted_items,
    }
    for rows in tables.values():
        rows += rng.sample(rows, 20)
        rng.shuffle(rows)
    # Item landing files have no negative amounts, so a full refresh passes its quality checks.
    landing_tables = {**tables, "order_items": _items(rng, purchase_times, AMOUNTS)}
    files = [
        file
        for dataset, rows in landing_tables.items()
        for file in _generate_landing_files(rng, dataset, rows)
    ]
    files.append(
        ("stray.txt", "notes", datetime(2018, 1, 1), '"Preço (R$)",,"a\n""b"""\n1,2,3')
    )
    manifest = [
        (name, dataset, rng.choice((None, arrived_at, rng.moment())))
        for name, dataset, arrived_at, _ in rng.choices(files, k=40)
    ]
    return write_data_folder(
        data_dir,
        **{f"raw_{dataset}": rows for dataset, rows in tables.items()},
        raw_holidays=_generate_holidays(),
        landing_files=files,
        landing_manifest=[*manifest, ("STRAY.txt", "notes", None)],
        holiday_responses=_build_holiday_responses(),
        orders=[(-1, " O ", 0.5), (2, None, None)],
    )
