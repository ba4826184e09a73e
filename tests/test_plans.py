"""Plans stay JVM-side, keep top-n as a bounded sort, and push scans down."""

from __future__ import annotations

import os
import re

from orderlens.functions import columns
from orderlens.operators import joins, records
from orderlens.plans import shop_queries as q
from tests.oracle import assert_same, connect


def _plan(df) -> str:
    """The formatted physical plan, after running the query so adaptive choices are final."""
    df.collect()
    return formatted(df)


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_top_n_reports_use_take_ordered(spark, sf001):
    for fn in (q.best_selling_products, q.top_customers_by_orders, q.best_selling_products_by_revenue):
        assert "TakeOrderedAndProject" in fn(spark, sf001)._jdf.queryExecution().sparkPlan().toString()


def test_no_python_udf_or_cartesian_product(spark, sf001):
    for fn in (q.sales_by_category, q.sales_fact, q.customer_order_gaps, q.upsert_order_lines,
               q.integrity_audit, q.bought_together_pairs):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = formatted(q.best_selling_products(spark, sf001))
    assert "ReadSchema: struct<id:bigint,product_id:bigint,quantity:int>" in plan
    assert "ReadSchema: struct<id:bigint,name:string>" in plan


def test_top_per_category_limits_before_the_shuffle(spark, sf001):
    plan = _plan(q.top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_hot_product_join_is_split_when_not_broadcast(spark):
    from orderlens.operators import reports
    from orderlens.schema import ORDER_LINES, PRODUCTS

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up lines: product 17 is on a third of them.
        lines = spark.createDataFrame(spark.range(200000).selectExpr(
            "id", "id % 5000 AS order_id", "CASE WHEN id % 3 = 0 THEN 17 ELSE id % 500 END AS product_id",
            "1 AS quantity", "CAST(1.5 AS DECIMAL(18,2)) AS unit_price").rdd, ORDER_LINES)
        products = spark.createDataFrame(spark.range(500).selectExpr(
            "id", "CAST(id AS STRING) AS name", "CAST(2 AS DECIMAL(18,2)) AS price", "5 AS stock",
            "1L AS category_id", "1L AS seller_id").rdd, PRODUCTS)
        df = reports.discounted_lines(lines, products)
        assert len(df.collect()) == 200000
        plan = formatted(df)
        assert "SortMergeJoin(skew=true)" in plan or "skewed" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _deals_out_lines_first(plan: str) -> bool:
    """Whether lines go to fixed partitions by id before copies are removed, so that no task's memory grows with the table."""
    dealt = plan.find("REPARTITION_BY_NUM")
    return 0 < dealt < plan.index("HashAggregate\nInput")


def test_lines_are_dealt_out_to_more_tasks_when_the_table_is_larger(spark, sf001, monkeypatch):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert columns.spread(lines, "id").rdd.getNumPartitions() == usual
    monkeypatch.setattr(columns, "SPREAD_BYTES", 1000)
    stored = os.path.getsize(f"{sf001}/order_lines.parquet")
    assert columns.spread(lines.where("id > 0"), "id").rdd.getNumPartitions() == -(-stored // 1000) > usual


def test_order_totals_deal_out_lines_before_copies_are_removed(spark, sf001):
    assert _deals_out_lines_first(formatted(q.order_totals(spark, sf001)))


def test_total_mismatches_deal_out_lines_before_copies_are_removed(spark, sf001):
    assert _deals_out_lines_first(formatted(q.order_total_mismatches(spark, sf001)))


def test_lines_of_a_large_table_are_summed_per_order_in_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(columns, "SPREAD_BYTES", 20_000)
    tasks = -(-os.path.getsize(f"{sf001}/order_lines.parquet") // 20_000)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    mismatches = q.order_total_mismatches(spark, sf001)
    assert set(re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\)", formatted(mismatches))) == {str(tasks)}
    assert_same(mismatches, connect(sf001), records.ORDER_TOTAL_MISMATCHES_SQL)


def test_order_value_quantiles_deal_out_lines_before_copies_are_removed(spark, sf001):
    assert _deals_out_lines_first(formatted(q.approx_order_value_quantiles(spark, sf001)))


def test_sales_fact_deals_out_lines_before_copies_are_removed(spark, sf001):
    plan = formatted(q.sales_fact(spark, sf001))
    assert "REPARTITION_BY_NUM" in plan


def test_sales_fact_sorts_no_lines_when_tables_are_large(spark, sf001, monkeypatch):
    monkeypatch.setattr(columns, "SPREAD_BYTES", 10_000)
    fact = q.sales_fact(spark, sf001)
    plan = formatted(fact)
    assert "ShuffledHashJoin LeftOuter BuildRight" in plan and "SortMergeJoin" not in plan
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(order_id#\d+L, (\d+)\)", plan)]
    assert tasks and min(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same(fact, connect(sf001), joins.SALES_FACT_SQL)


def test_distinct_buyers_are_sketched_in_order_of_product(spark, sf001):
    plan = formatted(q.approx_distinct_buyers_per_product(spark, sf001))
    assert "rangepartitioning(product_id" in plan and plan.count("REPARTITION_BY_NUM") == 1


def test_pairs_of_an_order_are_formed_in_fixed_partitions(spark, sf001):
    plan = formatted(q.bought_together_pairs(spark, sf001))
    assert plan.count("REPARTITION_BY_NUM") == 2 and "hashpartitioning(order_id" in plan


def test_priced_lines_are_prepared_once(spark, sf001):
    plan = formatted(q.price_when_ordered(spark, sf001))
    assert "priced-lines" in plan and "order_lines.parquet" not in plan
