"""Known answers on the hand-sized shop: ties, repeated names, childless parents, month edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from orderlens.operators import integrity, joins, records, reports
from tests.handshop import hand_shop


def test_best_selling_products_breaks_ties_by_id(spark):
    s = hand_shop(spark)
    got = [tuple(r) for r in reports.best_selling_products(s.order_lines, s.products).collect()]
    assert got == [(2, "Novel", 5), (3, "Novel", 5), (1, "Headphones", 3)]


def test_best_selling_products_n1_is_the_single_report(spark):
    s = hand_shop(spark)
    got = reports.best_selling_products(s.order_lines, s.products, n=1).collect()
    assert [r.product_id for r in got] == [2]


def test_top_customers_groups_by_id_not_name(spark):
    s = hand_shop(spark)
    got = [(r.customer_id, r.order_count) for r in
           reports.top_customers_by_orders(s.shop_orders, s.customers).collect()]
    assert got == [(1, 2), (2, 2), (3, 1)]


def test_sales_by_category_lists_unsold_categories(spark):
    s = hand_shop(spark)
    got = {r.category_id: (r.units_sold, r.revenue) for r in
           reports.sales_by_category(s.order_lines, s.products, s.categories).collect()}
    assert got == {1: (3, D("650.00")), 2: (10, D("471.30")), 3: (0, D("0.00")), 4: (0, D("0.00"))}


def test_category_revenue_adds_up_to_line_revenue(spark):
    s = hand_shop(spark)
    total = sum(r.revenue for r in reports.sales_by_category(s.order_lines, s.products, s.categories).collect())
    lines = sum(r.quantity * r.unit_price for r in s.order_lines.collect())
    assert total == lines


def test_monthly_order_counts_keep_month_edges(spark):
    s = hand_shop(spark)
    got = sorted(tuple(r) for r in reports.monthly_order_counts(s.shop_orders).collect())
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 2),
                   (dt.date(2024, 4, 1), 1), (dt.date(2025, 1, 1), 1)]


def test_monthly_counts_do_not_depend_on_session_time_zone(spark):
    s = hand_shop(spark)
    before = sorted(tuple(r) for r in reports.monthly_order_counts(s.shop_orders).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = sorted(tuple(r) for r in reports.monthly_order_counts(s.shop_orders).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_last_microsecond_of_month_stays_in_month(spark):
    edge = dt.datetime(2024, 1, 31, 23, 59, 59, 999999)
    s = hand_shop(spark, shop_orders=[(1, 1, edge, D("1.00"), "card")])
    (row,) = reports.monthly_order_counts(s.shop_orders).collect()
    assert row.order_month == dt.date(2024, 1, 1)


def test_delete_keeps_referenced_orders(spark):
    s = hand_shop(spark)
    ids = spark.createDataFrame([(1,), (5,)], "id bigint")
    got = {r.id: r.status for r in records.delete_rows(s.shop_orders, s.order_lines, ids).collect()}
    assert got == {1: "blocked", 2: "kept", 3: "kept", 4: "kept"}


def test_adjust_stock_flags_oversold_without_clamping(spark):
    s = hand_shop(spark)
    got = {r.id: (r.stock, r.oversold) for r in records.adjust_stock(s.products, s.order_lines).collect()}
    assert got == {1: (7, False), 2: (-2, True), 3: (15, False), 4: (5, False)}


def test_order_totals_report_the_gap(spark):
    s = hand_shop(spark)
    got = {r.order_id: r.difference for r in records.order_totals(s.shop_orders, s.order_lines).collect()}
    assert got == {1: D("0.00"), 2: D("0.00"), 3: D("-5.00"), 4: D("0.00"), 5: D("0.00")}


def test_join_row_counts_keep_childless_parents(spark):
    s = hand_shop(spark)
    counts = (
        joins.customer_orders(s.customers, s.shop_orders).count(),
        joins.order_items(s.shop_orders, s.order_lines, s.products).count(),
        joins.product_catalog(s.products, s.categories, s.sellers).count(),
        joins.category_products(s.categories, s.products).count(),
        joins.seller_products(s.sellers, s.products).count(),
    )
    assert counts == (6, 7, 4, 5, 5)


def test_clean_shop_has_no_key_findings(spark):
    s = hand_shop(spark)
    assert integrity.check_primary_keys(s).count() == 0
    assert integrity.check_foreign_keys(s).count() == 0
    assert integrity.integrity_audit(s).count() == 0


def test_repeated_line_counts_once(spark):
    from tests.handshop import ROWS

    s = hand_shop(spark, order_lines=ROWS["order_lines"] + [ROWS["order_lines"][0]])
    got = {r.product_id: r.units_sold for r in reports.best_selling_products(s.order_lines, s.products).collect()}
    assert got[1] == 3


def test_hot_product_gives_same_answer_over_many_partitions(spark):
    from tests.handshop import ROWS

    # Made-up lines: one product on most of them, to exercise a skewed key.
    hot = [(100 + i, 1 + i % 4, 1, 1, D("1.00")) for i in range(2000)]
    s = hand_shop(spark, order_lines=ROWS["order_lines"] + hot)
    one = sorted(tuple(r) for r in reports.sales_by_category(
        s.order_lines.coalesce(1), s.products, s.categories).collect())
    many = sorted(tuple(r) for r in reports.sales_by_category(
        s.order_lines.repartition(13), s.products, s.categories).collect())
    assert one == many
