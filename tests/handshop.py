"""A hand-sized shop whose answers are known, built as DataFrames.

The names, emails and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from orderlens.schema import Shop, TABLES

T = dt.datetime

ROWS = {
    "customers": [
        (1, "Ayşe", "Yılmaz", "c1@example.com", "İstanbul", T(2023, 12, 1, 9)),
        (2, "Çağrı", "Demir", "c2@example.com", "Çorum", T(2024, 1, 5, 10, 30)),
        (3, "Ayşe", "Yılmaz", "c3@example.com", None, T(2024, 1, 20, 14)),
        (4, "Işık", "Kaya", "c4@example.com", "İzmir", T(2024, 3, 1)),
    ],
    "categories": [(1, "Electronics"), (2, "Books"), (3, "Garden"), (4, "Toys")],
    "sellers": [
        (1, "North Trading", "1 Harbour Road"),
        (2, "South Trading", "2 Market Street"),
        (3, "Idle Trading", None),
    ],
    "products": [
        (1, "Headphones", D("250.00"), 10, 1, 1),
        (2, "Novel", D("40.10"), 3, 2, 2),
        (3, "Novel", D("55.00"), 20, 2, 1),
        (4, "Hose", D("99.90"), 5, 3, 2),
    ],
    "shop_orders": [
        (1, 1, T(2024, 1, 31, 23, 59, 59), D("480.20"), "card"),
        (2, 1, T(2024, 2, 1), D("116.10"), "transfer"),
        (3, 2, T(2024, 2, 29, 12), D("270.00"), "cash"),
        (4, 2, T(2024, 4, 10, 8), D("250.00"), "card"),
        (5, 3, T(2025, 1, 15, 18), D("0.00"), "card"),
    ],
    "order_lines": [
        (1, 1, 1, 2, D("200.00")),
        (2, 1, 2, 2, D("40.10")),
        (3, 2, 2, 1, D("40.10")),
        (4, 2, 2, 2, D("38.00")),
        (5, 3, 3, 5, D("55.00")),
        (6, 4, 1, 1, D("250.00")),
    ],
}


def hand_shop(spark, **overrides) -> Shop:
    rows = dict(ROWS)
    rows.update(overrides)
    return Shop(**{name: spark.createDataFrame(rows[name], TABLES[name]) for name in TABLES})
