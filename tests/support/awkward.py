"""A small edge-case shop dataset with nulls, duplicates, ties, malformed values and key skew.

All data is synthetic, including the corrupted keys and CSV records. Values are sampled from small
pools so that ties and boundary values are common, and one hot key per type gets a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from functools import cache

from feira.sources.schemas import ORDER_TIMESTAMPS, PRODUCT_MEASURES
from tests.support.shops import TABLES, day

_EDGE_CASE_STATUSES = [
    "shipped",
    "canceled",
    "unavailable",
    "Delivered",
    "delivered ",
    "",
    None,
]
_EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    0.005,
    0.125,
    2.5,
    3.5,
    1.005,
    -19.9,
    -0.01,
    -900.0,
    4999.99,
    3e9,
    None,
]
_CATEGORIES = ["toys", "Toys", "toys ", "móveis", "zebra", "", "\U0001f381", "Ａ", None]
_CITIES = ["são paulo", "são paulo", "SAO PAULO", "rio", "rio ", None]
_COMMENTS = [
    None,
    None,
    "",
    "a",
    "b",
    "é",
    'say "hi",\nbye\\',
    "\U0001f600",
    "Ａ",
    "x" * 30_000,
]

# Delays around the one-day threshold that separates on-time from late.
_DELAYS = [
    timedelta(hours=h, microseconds=m)
    for h in (-36, 0, 24, 48, 100)
    for m in (-1, 0, 1)
]

# The first timestamp falls in a daylight saving gap in the São Paulo time zone.
_TIMESTAMP_STRINGS = [
    "2017-10-15 00:30:00",
    "2018-09-01 10:00:00",
    "2018-09-02 10:00:00",
]
_EDGE_CASE_TIMESTAMP_STRINGS = [
    *["", " ", " 2018-09-03 23:59:59 ", "2016-02-29 00:00:00", "2018-02-30 10:00:00"],
    *[
        "0000-00-00 00:00:00",
        "2018-09-01",
        "2018-9-1 10:00:00",
        "01/09/2018 10:00",
        "NaT",
    ],
    *[
        "2018-09-01 24:00:00",
        "2018-09-01 23:59:60",
        "2018-09-01T10:00:00",
        "2018-09-01 10:00:00.5",
    ],
    *["2018-09-01 10:00:00\n", "\t2018-09-01 10:00:00", "2018-09-01 10:00:00Z"],
    *["1582-10-10 12:00:00", "0001-01-01 00:00:00", "9999-12-31 23:59:59"],
]
_EDGE_CASE_NUMBER_STRINGS = [
    *[
        "",
        " 7 ",
        "-3",
        "+3",
        "007",
        "-0",
        "2.5",
        "3.5",
        "-2.5",
        "2.50",
        "2.501",
        "2.7",
        "2.",
        ".5",
    ],
    *["1e3", "1,5", "one", "NaN", "1d", "٣", "32768", "2147483647", "2147483647.5"],
    *["2147483648", "-2147483648.5", "9223372036854775808", "0" * 40 + "1", "9" * 400],
]

# These tables fail the end-to-end pipeline's data quality checks unless the thresholds are relaxed.
PERMISSIVE_THRESHOLDS = {"tolerance": 1.0, "most_incomplete": 1.0}


@cache
def awkward_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, deterministically for a given seed."""
    return _EdgeCaseGenerator(seed).tables()


def make_in_range_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables without landing amounts that overflow reports and gold tables."""
    tables = awkward_tables()
    oversized_numbers = [text for text in _EDGE_CASE_NUMBER_STRINGS if len(text) > 16]

    def is_out_of_range(record: dict) -> bool:
        has_oversized_number = any(
            number in (record["csv_text"] or "") for number in oversized_numbers
        )
        return has_oversized_number and record["dataset"] in ("items", "payments")

    return {
        **tables,
        "landing_records": [
            r for r in tables["landing_records"] if not is_out_of_range(r)
        ],
    }


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        self.order_ids, self.customer_ids = self.keys(420), self.keys(380)
        self.product_ids, self.seller_ids, self.people = (
            self.keys(30),
            self.keys(8),
            self.keys(70),
        )
        orders = [self.order(key) for key in self.order_ids[10:]]
        return {
            "orders_silver": orders,
            "order_customers": [
                self.customer(key) for key in self.with_twins(self.customer_ids)
            ],
            "order_items": self.with_repeats([self.item() for _ in range(1300)]),
            "order_payments": self.with_repeats([self.payment() for _ in range(1300)]),
            "order_reviews": self.with_repeats([self.review() for _ in range(500)]),
            "products_silver": [self.product(key) for key in self.product_ids[3:]],
            "orders_raw": self.with_repeats(
                [self.change(n, orders) for n in range(700)]
            ),
            "landing_records": [self.record(record_id) for record_id in range(1500)],
        }

    def keys(self, count: int) -> list[str]:
        """Generate keys, some of which share a long prefix or differ only in whitespace or case."""
        keys = [f"{self.getrandbits(128):032x}" for _ in range(count)]
        similar_keys = [
            keys[-2][:20] + "ab",
            keys[-2] + " ",
            keys[-3].upper(),
            "ab",
            "",
        ]
        return keys[:-1] + similar_keys + keys[-1:]

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def spoilt(self, key: str) -> str:
        truncated = [key[:18], key[:16].upper(), key[:15]]
        return self.choice([f" {key}", f"{key} ", key.upper(), *truncated])

    def pick(self, keys: list[str], nullable: bool = False) -> str | None:
        key = keys[-1] if self.random() < 1 / 3 else self.choice(keys)
        return self.mostly(key, [self.spoilt(key), *[None] * nullable], 0.08)

    def with_twins(self, keys: list[str]) -> list[str]:
        return list(
            dict.fromkeys(
                keys[20:] + [self.spoilt(key) for key in keys[:40] + keys[-8:]]
            )
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        self.shuffle(rows)
        return rows

    def amount(self, upper_bound: int) -> float | None:
        return self.mostly(self.randrange(100 * upper_bound) / 100, _EDGE_CASE_AMOUNTS)

    def order(self, key: str) -> dict:
        purchased_at = day(
            10 * self.randrange(70), hours=self.choice([0, 0, 0, 0.5, 23.5, 24, -0.5])
        )
        estimated_delivery = purchased_at + timedelta(days=self.choice([0, 5]))
        return {
            "order_id": key,
            "customer_id": self.pick(self.customer_ids, nullable=True),
            "status_pedido": self.mostly("delivered", _EDGE_CASE_STATUSES, 0.25),
            "data_compra": self.mostly(
                purchased_at, [None, datetime(2017, 10, 15, 0, 30)], 0.06
            ),
            "data_aprovacao_pagamento": self.mostly(purchased_at, [None]),
            "data_envio_transportadora": self.mostly(purchased_at, [None]),
            "data_entrega_cliente": self.mostly(
                estimated_delivery + self.choice(_DELAYS), [None]
            ),
            "prazo_estimado_entrega": self.mostly(estimated_delivery, [None]),
        }

    def customer(self, key: str) -> dict:
        unique_id = self.choice(self.choice([self.people, self.people[:14]]))
        return {
            "customer_id": key,
            "customer_unique_id": self.mostly(unique_id, [None], 0.05),
            "customer_zip_code_prefix": self.choice(["01310", "1310", None]),
            "customer_city": self.mostly("rio", _CITIES, 0.3),
            "customer_state": self.mostly("SP", ["sp", "RJ", "", None], 0.3),
        }

    def item(self) -> dict:
        return {
            "order_id": self.pick(self.order_ids),
            "order_item_id": self.mostly(self.randrange(1, 4), [None, 2**53 + 1]),
            "product_id": self.pick(self.product_ids, nullable=True),
            "seller_id": self.pick(self.seller_ids, nullable=True),
            "shipping_limit_date": self.choice([day(1), None]),
            "price": self.amount(200),
            "freight_value": self.amount(20),
        }

    def payment(self) -> dict:
        return {
            "order_id": self.pick(self.order_ids),
            "payment_sequential": self.mostly(
                self.randrange(1, 4), [None, 2**31, -(2**31)]
            ),
            "payment_type": self.choice(
                ["credit_card", "voucher", "VOUCHER", "é", "", None]
            ),
            "payment_installments": self.mostly(
                self.randrange(12), [None, None, 2**63 - 1], 0.1
            ),
            "payment_value": self.amount(300),
        }

    def review(self) -> dict:
        return {
            "review_id": self.choice(["r1", "r2", "R1"]),
            "order_id": self.pick(self.order_ids[-150:]),
            "review_score": self.mostly(self.randrange(1, 6), [0, 10, -32768, None]),
            "review_comment_title": self.choice(_COMMENTS[:-1]),
            "review_comment_message": self.mostly(
                self.choice(_COMMENTS[:-1]), _COMMENTS
            ),
            "updated_at": self.choice([None, day(1), day(2), datetime(1969, 7, 20)]),
        }

    def product(self, key: str) -> dict:
        measures = {
            name: self.mostly(self.randrange(90), [None, 0])
            for name in PRODUCT_MEASURES
        }
        measures["product_weight_g"] = self.choice(
            [500, 2**31, 2**53 + 1, 2**63 - 1, None]
        )
        return {
            "product_id": key,
            "product_category_name": self.choice(_CATEGORIES),
            **measures,
        }

    def change(self, change_id: int, orders: list[dict]) -> dict:
        changed_at = day(600 + self.randrange(4))
        row = {
            "change_id": change_id,
            "changed_at": changed_at,
            "loaded_at": changed_at + self.choice(_DELAYS),
            "order_id": self.mostly(
                self.pick(self.order_ids[:200]), [None, "", "  "], 0.04
            ),
            "customer_id": self.pick(self.customer_ids, nullable=True),
            "status_pedido": self.mostly("delivered", _EDGE_CASE_STATUSES, 0.5),
            **{
                name: self.mostly(self.moment_text(0.08), [None], 0.1)
                for name in ORDER_TIMESTAMPS
            },
        }
        silver_values = {
            name: value and str(value) for name, value in self.choice(orders).items()
        }
        return self.mostly(row, [{**row, **silver_values}])

    def moment_text(self, edge_case_rate: float = 0.15) -> str:
        return self.mostly(
            self.choice(_TIMESTAMP_STRINGS),
            _EDGE_CASE_TIMESTAMP_STRINGS,
            edge_case_rate,
        )

    def stamp_text(self) -> str:
        offset = self.mostly(
            "-03:00", ["+05:30", "-00:30", "+00:00", "", "Z", "-3", "+03:60"], 0.3
        )
        return self.mostly(
            self.choice(_TIMESTAMP_STRINGS) + offset, ["", "2018-02-30 10:00:00-03:00"]
        )

    def number_text(self, default: float) -> str:
        return self.mostly(str(default), _EDGE_CASE_NUMBER_STRINGS)

    def fields(self, dataset: str) -> tuple[str, list[str]]:
        order_id = self.pick(self.order_ids)
        sequence_number = self.number_text(self.randrange(1, 4))
        price = self.randrange(50_000) / 100
        comment = self.choice(_COMMENTS) or ""
        if dataset == "items":
            item_fields = [
                self.pick(self.product_ids),
                self.pick(self.seller_ids),
                self.moment_text(),
            ]
            amounts = [
                self.number_text(price),
                self.number_text(self.randrange(-40, 60)),
            ]
            return "order_items", [order_id, sequence_number, *item_fields, *amounts]
        if dataset == "payments":
            payment_fields = [
                self.choice(["voucher", "VOUCHER", ""]),
                *map(self.number_text, (1, price)),
            ]
            return "order_payments", [order_id, sequence_number, *payment_fields]
        if dataset == "products":
            measures = [self.number_text(12.0) for _ in PRODUCT_MEASURES]
            category = self.choice(_CATEGORIES) or ""
            return "products_silver", [self.pick(self.order_ids), category, *measures]
        if dataset == "reviews":
            timestamps = [
                self.moment_text(),
                self.moment_text(),
                self.stamp_text(),
                self.stamp_text(),
            ]
            review_id = self.choice(["r1", "R1 ", "r2", ""])
            return "order_reviews", [
                review_id,
                order_id,
                self.number_text(4),
                " ok ",
                comment,
                *timestamps,
            ]
        city = self.choice(["São Paulo", 'a "b", c', " rio "])
        address_fields = ["01310", city, self.choice(["SP", "sp"])]
        return "order_customers", [
            self.pick(self.customer_ids),
            self.pick(self.people),
            *address_fields,
        ]

    def record(self, record_id: int) -> dict:
        dataset = self.choice(["items", "payments", "customers", "products", "reviews"])
        table, fields = self.fields(dataset)
        text = ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if set(field) & set('",\n') or self.random() < 0.1
                else field
            )
            for field in fields
        )
        header = ",".join(TABLES[table].columns)
        malformed = [
            None,
            "",
            "  ",
            header,
            header + ",x",
            text[:40],
            text + ",",
            '"' + text,
        ]
        malformed += [
            text + '"',
            text.replace(",", ', "x"', 1),
            text.replace(",", ',"x" ', 1),
        ]
        file_index = self.mostly(0, range(1, 9), 2 / 3)
        return {
            "record_id": record_id,
            "dataset": self.mostly(dataset, ["Items", "a/b=c", ""], 0.03),
            "file_name": f"export-{file_index}.csv",
            "loaded_at": day(600 + file_index // 2, minutes=self.mostly(0, [1])),
            "csv_text": self.mostly(text, malformed),
        }
