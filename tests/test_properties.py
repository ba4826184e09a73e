"""Properties that hold for any shop: totals add up, partitioning does not matter, merges repeat."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import records, reports
from orderlens.schema import PRODUCT_CHANGES
from tests.handshop import ROWS, hand_shop

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

line = st.tuples(
    st.integers(1, 40),                      # line id (repeats allowed: copies are identical)
    st.one_of(st.none(), st.integers(1, 6)),  # order id, some unknown or null
    st.one_of(st.none(), st.integers(1, 5)),  # product id, some unknown or null
    st.one_of(st.none(), st.integers(-2, 250)),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=999, places=2)),
)


def _lines(rows):
    # Copies of a line id must be identical, so the first version of each id is reused.
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    return [first[r[0]] for r in rows]


@SETTINGS
@given(st.lists(line, max_size=30))
def test_category_totals_add_up_and_ignore_partitioning(spark, rows):
    lines = _lines(rows)
    s = hand_shop(spark, order_lines=lines)
    one = sorted(map(tuple, reports.sales_by_category(
        s.order_lines.coalesce(1), s.products, s.categories).collect()))
    many = sorted(map(tuple, reports.sales_by_category(
        s.order_lines.repartition(7), s.products, s.categories).collect()))
    assert one == many
    product_category = {p[0]: p[4] for p in ROWS["products"]}
    distinct = {r[0]: r for r in lines}.values()
    want = sum((r[3] * r[4] for r in distinct
                if r[2] in product_category and r[3] is not None and r[4] is not None), D("0"))
    assert sum(r[3] for r in one) == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.datetimes(dt.datetime(2021, 1, 1), dt.datetime(2024, 12, 31))),
                min_size=1, max_size=25))
def test_monthly_counts_add_up_to_the_orders(spark, times):
    orders = [(i, 1, t, D("1.00"), "card") for i, t in enumerate(times)]
    s = hand_shop(spark, shop_orders=orders)
    assert sum(r.order_count for r in reports.monthly_order_counts(s.shop_orders).collect()) == len(times)


change = st.tuples(
    st.one_of(st.none(), st.integers(1, 8)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.integers(1, 5),
    st.integers(1, 3),
)


@SETTINGS
@given(st.lists(change, max_size=15))
def test_applying_a_change_batch_twice_changes_nothing(spark, rows):
    now = dt.datetime(2025, 1, 2)
    batch = [(pid, f"P{pid}", D("1.00"), stock, category, 1, seq, now)
             for pid, seq, stock, category in rows]
    s = hand_shop(spark)
    changes = spark.createDataFrame(batch, PRODUCT_CHANGES)
    once = records.current_rows(records.upsert_products(s.products, changes, s.categories, s.sellers))
    twice = records.current_rows(records.upsert_products(once, changes, s.categories, s.sellers))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.select("id").distinct().count() == once.count()
