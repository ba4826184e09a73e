"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math
from orderlens.plans import shop_queries as q
from tests.oracle import connect


def test_quantiles_within_rank_bound(spark, sf001):
    con = connect(sf001)
    values = con.execute("""
        WITH l AS (SELECT DISTINCT * FROM order_lines),
        po AS (SELECT order_id, SUM(quantity * unit_price) AS r FROM l GROUP BY order_id)
        SELECT CAST(date_trunc('month', o.ordered_at) AS DATE), COALESCE(po.r, 0)
        FROM shop_orders o LEFT JOIN po ON po.order_id = o.id WHERE o.ordered_at IS NOT NULL
    """).fetchall()
    by_month = {}
    for month, value in values:
        by_month.setdefault(month, []).append(value)
    got = q.approx_order_value_quantiles(spark, sf001).collect()
    assert {r.order_month for r in got} == set(by_month)
    for r in got:
        vals = sorted(by_month[r.order_month])
        n = len(vals)
        for fraction, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(fraction * n)
            slack = math.ceil(0.01 * n)
            lo = vals[max(0, exact_rank - 1 - slack)]
            hi = vals[min(n - 1, exact_rank - 1 + slack)]
            assert lo <= est <= hi
