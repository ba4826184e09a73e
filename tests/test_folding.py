"""Range-cut tables and folded changes: late rows, withdrawn rows, restarts, untouched files.

Orders and changes are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import records
from orderlens.operators.folding import FoldingTable
from orderlens.operators.records import Parent
from orderlens.plans import upkeep_jobs
from orderlens.schema import ORDER_LINES, ORDERS, read_shop, read_table
from orderlens.session import new_folder
from orderlens.sources.ranges import RangeTable, range_number
from orderlens.streaming import ingest
from tests.handshop import hand_shop
from tests.oracle import rows_of


def _changes(spark, *rows):
    """Rows of (id, customer_id, payment_type, seq) as a cast order feed."""
    return spark.createDataFrame(list(rows), "id long, customer_id long, payment_type string, seq long").select(
        "id", "customer_id", F.lit(None).cast("timestamp_ntz").alias("ordered_at"),
        F.lit(None).cast("decimal(18,2)").alias("total_amount"), "payment_type", "seq",
        F.lit(None).cast("string").alias("reject_column"))


@pytest.fixture()
def folding(spark):
    shop = hand_shop(spark)
    table = FoldingTable(spark, new_folder(spark, "orders"), ORDERS, width=3)
    table.start(shop.shop_orders)
    parents = [Parent("customer_id", shop.customers)]
    return table, lambda *rows: table.fold(_changes(spark, *rows), parents)


def _payment(table):
    return {r.id: (r.payment_type, r.seq) for r in table.current().collect()}


def test_a_late_lower_seq_does_not_replace_a_folded_row(folding):
    table, fold = folding
    fold((1, 1, "wallet", 5), (9, 1, "card", 6))
    fold((1, 1, "transfer", 4))
    assert _payment(table) == {1: ("wallet", 5), 2: ("transfer", None), 3: ("cash", None), 4: ("card", None),
                               5: ("card", None), 9: ("card", 6)}


def test_a_late_copy_brings_back_the_version_before(folding):
    table, fold = folding
    fold((1, 1, "wallet", 5), (1, 1, "transfer", 4), (9, 1, "card", 6))
    fold((1, 1, "cash", 5), (9, 1, "card", 6))
    assert _payment(table)[1] == ("transfer", 4) and 9 not in _payment(table)
    fold((1, 1, "transfer", 4))
    assert _payment(table)[1] == ("card", None)
    reasons = sorted((r.id, r.seq, r.reason) for r in table.quarantine().collect())
    assert reasons == [(1, 4, "duplicate_key")] * 2 + [(1, 5, "duplicate_key")] * 2 + [(9, 6, "duplicate_key")] * 2


def test_waiting_changes_are_accepted_once_their_parent_exists(spark, folding):
    table, fold = folding
    fold((2, 50, "wallet", 1), (None, 1, "card", 2))
    assert _payment(table)[2] == ("transfer", None)
    assert {r.reason for r in table.quarantine().collect()} == {"missing_parent", "null_key"}
    table.judge_waiting([Parent("customer_id", spark.createDataFrame([(50,), (1,)], "id long"))])
    assert _payment(table)[2] == ("wallet", 1)
    assert [r.reason for r in table.quarantine().collect()] == ["null_key"]


def test_a_fold_rewrites_only_the_ranges_it_touches(folding):
    table, fold = folding
    fold((1, 1, "wallet", 5), (8, 1, "card", 1))
    before = table.versions.placement()
    fold((7, 1, "wallet", 2))
    after = table.versions.placement()
    assert set(after) == {0, 1, 2} and {n for n in after if after[n] != before[n]} == {2}


def test_range_numbers_round_down(spark):
    ids = spark.createDataFrame([(-11,), (-10,), (-1,), (0,), (9,), (10,), (2**62 + 1,), (None,)], "id long")
    got = [r.n for r in ids.select(range_number("id", 10).alias("n")).collect()]
    assert got == [-2, -1, -1, 0, 0, 1, (2**62 + 1) // 10, None]


def test_an_interrupted_version_is_not_read(spark):
    table = RangeTable(spark, new_folder(spark, "table"), ORDERS, 3)
    table.replace(hand_shop(spark).shop_orders)
    # A list without Spark's success marker, as a writer that was stopped leaves it.
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.folder}/versions/1.rows.stopped")
    fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(fs_path)
    assert table.read().count() == 5
    table.replace(hand_shop(spark).shop_orders.where("id = 1"), {0}, "next")
    assert sorted(r.id for r in table.read().collect()) == [1, 3, 4, 5]


def test_feed_in_any_order_and_batches_folds_to_one_result(spark, odd):
    shop = read_shop(spark, odd)
    feed = read_table(spark, odd, "order_feed")
    results = []
    for parts in ([F.lit(True)], [F.crc32("id") % 3 == 2, F.coalesce(F.crc32("id") % 3, F.lit(0)) == 0, F.crc32("id") % 3 == 1],
                  [F.col("seq") % 2 == 1, F.col("seq") % 2 == 0]):
        landing, work = new_folder(spark, "landing"), new_folder(spark, "work")
        for part in parts:
            feed.where(part).write.mode("append").parquet(landing)
            folded = ingest.fold_order_feed(spark, landing, shop.shop_orders, shop.customers, work)
        results.append((rows_of(folded), rows_of(ingest.quarantine(spark, work, ORDERS))))
    assert results[0] == results[1] == results[2]
    assert any(row[-1] is not None for row in results[0][0])


def test_merging_lines_again_leaves_the_same_rows(spark, odd):
    shop = read_shop(spark, odd)
    table = RangeTable(spark, new_folder(spark, "lines"), ORDER_LINES, 10_000)
    table.replace(shop.order_lines)
    assert rows_of(table.read()) == rows_of(shop.order_lines)
    feed = shop.order_lines.where("id % 5000 = 7 AND id < 30000").distinct().withColumn("quantity", F.lit(9))
    start = table.placement()
    touched = table.merge(feed)
    once, middle = rows_of(table.read()), table.placement()
    assert touched and {n for n in middle if middle[n] != start[n]} == touched == {0, 1, 2}
    table.merge(feed)
    assert rows_of(table.read()) == once


def test_counts_per_range_add_up(spark, sf001):
    rows = upkeep_jobs.merge_lines_by_range(spark, sf001, new_folder(spark, "ranges"), width=10_000).collect()
    shop, (orders, lines) = read_shop(spark, sf001), (read_table(spark, sf001, t) for t in ("order_feed", "line_feed"))
    ids = records.merged_order_ids(shop.shop_orders, shop.customers, orders)
    want = records.current_rows(records.upsert_order_lines(shop.order_lines, shop.products, ids, lines))
    assert sum(r.row_count for r in rows) == want.count()
    new = want.select("id").distinct().count() - shop.order_lines.select("id").distinct().count()
    assert sum(r.inserted for r in rows) == new > 0
