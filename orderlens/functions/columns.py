"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stored bytes of a table that one task takes when rows are dealt out.
SPREAD_BYTES = 8 << 20


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a wall-clock timestamp, as a date.

    `trunc` works on the date, so no session time zone is involved.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity × unit_price as decimal(29,2); null when either is null."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)


def revenue_sum(amount: Column) -> Column:
    """Sum of line amounts as decimal(38,2), 0 when nothing is summed."""
    return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")


def units_sum(quantity: str = "quantity") -> Column:
    """Sum of non-null quantities as bigint, 0 when nothing is summed."""
    return F.coalesce(F.sum(F.col(quantity).cast("bigint")), F.lit(0).cast("bigint"))


def fold_key(text: str | Column) -> Column:
    """Key of a text value ignoring case and surrounding white space.

    Lower-cases with the simple Unicode mapping (no locale rules).
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    # The JVM's full mapping turns dotted capital I into two code points and
    # sigma into a final form at word ends; the simple mapping does neither.
    return F.lower(F.translate(trimmed, "\u0130\u03a3", "i\u03c3"))


def session_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_lots(rows: DataFrame) -> int:
    """How many tasks the stored tables behind `rows` fill.

    Only files count, whose size Spark knows; the size of other input is a guess.
    """
    stored = 0
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for number in range(leaves.size()):
        leaf = leaves.apply(number)
        if leaf.nodeName() == "LogicalRelation":
            stored += leaf.stats().sizeInBytes()
    return -(-stored // SPREAD_BYTES)


def spread_partitions(rows: DataFrame) -> int:
    """The session's shuffle partitions, or more if the stored tables behind `rows` are large."""
    return max(session_partitions(rows), spread_lots(rows))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by key over many partitions.

    Adaptive execution merges the partitions of its own shuffles until there are
    about as many as cores, and a task then holds a large part of the table in
    memory. It leaves these apart. Their number grows with the stored tables, so
    that a task holds no more of a large table than of a small one.
    """
    return rows.repartition(spread_partitions(rows), *keys)


def spread_in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """As `spread`, but each partition holds a range of the keys, so that neighbours share a task."""
    return rows.repartitionByRange(spread_partitions(rows), *keys)


def spread_if_few(rows: DataFrame, *keys: str) -> DataFrame:
    """As `spread`, if the session has too few shuffle partitions for the stored tables behind `rows`.

    Otherwise the next join or sum deals them out: adaptive execution can merge
    and split the partitions of its shuffle.
    """
    return spread(rows, *keys) if spread_lots(rows) > session_partitions(rows) else rows


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per line id.

    Lines sent twice are identical copies, so keeping any copy is exact. Nearly
    all ids differ, so lines are dealt out before they are compared: a table of
    ids in each reading task would be as large as what it reads, and remove next
    to nothing. Copies of one line meet in one task, which keeps one of them and
    so needs no more memory however many there are.
    """
    return spread(order_lines, "id").dropDuplicates(["id"])


def lines_by_order(order_lines: DataFrame) -> DataFrame:
    """One row per line id that names an order, ready to be summed per order.

    The lines of one order meet in one task, which adds them up as it reads them.
    """
    return spread_if_few(distinct_lines(order_lines).where(F.col("order_id").isNotNull()), "order_id")
