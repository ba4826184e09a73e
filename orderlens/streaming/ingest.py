"""Keeping the order and line tables current from feeds read as streams.

Each micro-batch is cast and folded into a table that keeps earlier versions
of its rows (see `orderlens.operators.folding`). The result is that of one
merge of the whole feed, however the feed is cut into batches: a copy of an
(id, seq) pair that arrives later rejects the earlier copy too. A fold reads
and rewrites only the id ranges that the batch touches, and a batch replayed
after a failure is recognised by its number and skipped if it was stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.operators import records
from orderlens.operators.folding import FoldingTable
from orderlens.operators.records import Parent
from orderlens.schema import LINE_FEED, ORDER_FEED, ORDER_LINES, ORDERS
from orderlens.sources.loading import cast_order_feed, load_table
from orderlens.streaming.runner import BATCH_BYTES, read_stream, run_to_end


def _table(spark: SparkSession, work: str, columns: T.StructType) -> FoldingTable:
    return FoldingTable(spark, f"{work}/table", columns)


def _ingest(
    cast_stream: DataFrame, work: str, rows: DataFrame, columns: T.StructType, parents: Sequence[Parent]
) -> FoldingTable:
    """Fold every micro-batch that has arrived into the table stored under `work`."""
    table = _table(cast_stream.sparkSession, work, columns)
    table.start(rows)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        mark = f"batch-{batch_id}"
        if not table.versions.has(mark):
            table.fold(batch, parents, mark)

    run_to_end(cast_stream, f"{work}/checkpoint", on_batch)
    return table


def quarantine(spark: SparkSession, work: str, table: T.StructType) -> DataFrame:
    """The feed rows rejected so far, in the columns of `table` plus `seq` and `reason`."""
    return _table(spark, work, table).quarantine()


def fold_order_feed(
    spark: SparkSession, source: str, shop_orders: DataFrame, customers: DataFrame, work: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """The order table after every feed row landed so far, with the seq each order was taken from.

    An order that no accepted change carries keeps its row and has no seq.
    """
    stream = cast_order_feed(read_stream(spark, source, ORDER_FEED, batch_bytes))
    return _ingest(stream, work, shop_orders, ORDERS, [Parent("customer_id", customers)]).current()


def stream_order_feed_ingest(
    spark: SparkSession, source: str, shop_orders: DataFrame, customers: DataFrame, work: str
) -> DataFrame:
    """The order table after every feed row landed so far."""
    return fold_order_feed(spark, source, shop_orders, customers, work).drop("seq")


def _line_parents(merged_orders: DataFrame, products: DataFrame) -> list[Parent]:
    return [Parent("order_id", merged_orders), Parent("product_id", products)]


def stream_line_feed_ingest(
    spark: SparkSession,
    source: str,
    order_lines: DataFrame,
    products: DataFrame,
    merged_orders: DataFrame,
    work: str,
) -> DataFrame:
    """The order line table after every line-feed row landed so far.

    Lines are judged against `merged_orders`, the orders after their own feed.
    A line that was rejected because its order had not arrived is judged again
    once the order exists.
    """
    parents = _line_parents(merged_orders, products)
    table = _ingest(load_table(read_stream(spark, source, LINE_FEED)), work, order_lines, ORDER_LINES, parents)
    table.judge_waiting(parents)
    return table.current().drop("seq")


def stream_feed_order_totals(
    spark: SparkSession,
    order_source: str,
    line_source: str,
    shop_orders: DataFrame,
    customers: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    work: str,
) -> DataFrame:
    """Stored total against the sum of lines for every order the order feed brought.

    Both feeds are ingested, orders first, so lines that arrived before or long
    after their order still count.
    """
    orders = stream_order_feed_ingest(spark, order_source, shop_orders, customers, f"{work}/orders")
    lines = stream_line_feed_ingest(spark, line_source, order_lines, products, orders, f"{work}/lines")
    fed = orders.join(_table(spark, f"{work}/orders", ORDERS).accepted_ids(), "id", "left_semi")
    return records.order_totals(fed, lines).drop("customer_id")
