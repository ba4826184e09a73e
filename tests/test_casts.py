"""Strict casts of exported text. The feed values below are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.functions import casts
from orderlens.functions.columns import fold_key
from orderlens.sources.loading import load_table


def _cast(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    value, failed = fn(F.col("t"))
    return [(r.v, r.f) for r in df.select(value.alias("v"), failed.alias("f")).collect()]


def test_integers(spark):
    got = _cast(spark, casts.to_long, ["12", " 600000140", "+7", "-3", "1.5", "2.0", "iki", "", "1e5",
                                       "P-17", None, "99999999999999999999"])
    assert got == [(12, False), (600000140, False), (7, False), (-3, False), (None, True), (None, True),
                   (None, True), (None, True), (None, True), (None, True), (None, False), (None, True)]


def test_int_range(spark):
    assert _cast(spark, casts.to_int, ["2147483647", "2147483648"]) == [(2147483647, False), (None, True)]


def test_money_rounds_half_up_and_refuses_commas(spark):
    got = _cast(spark, casts.to_money, ["12.50", "186.990", "1.005", "12,50", "1.234,50", "5.", ".5", "-0.004"])
    assert got == [(D("12.50"), False), (D("186.99"), False), (D("1.01"), False), (None, True),
                   (None, True), (None, True), (None, True), (D("0.00"), False)]


def test_wallclock_times(spark):
    got = _cast(spark, casts.to_wallclock, [
        "2025-01-03 04:25:27", "2025-01-03T04:25:27.499293", "2025-01-03T03:28:50+03:00",
        "05.01.2025 14:03", "2025-02-30 10:00:00", "2025-01-03", "2025-01-03T04:25:27.1234567", None,
    ])
    assert got == [
        (dt.datetime(2025, 1, 3, 4, 25, 27), False),
        (dt.datetime(2025, 1, 3, 4, 25, 27, 499293), False),
        (dt.datetime(2025, 1, 3, 3, 28, 50), False),
        (None, True), (None, True), (None, True), (None, True), (None, False),
    ]


def test_load_table_marks_first_failing_column(spark):
    feed = spark.createDataFrame(
        [("1", "2", "P-3", "iki", "1,5", 1, dt.datetime(2025, 1, 1)),
         ("4", "5", "6", "2", "3.999", 2, dt.datetime(2025, 1, 1)),
         (None, None, None, None, None, 3, dt.datetime(2025, 1, 1))],
        "id string, order_id string, product_id string, quantity string, unit_price string, "
        "seq bigint, received_at timestamp_ntz",
    )
    got = [(r.status, r.reject_column, r.unit_price) for r in load_table(feed).orderBy("seq").collect()]
    assert got == [("rejected", "product_id", None), ("ok", None, D("4.00")), ("ok", None, None)]


@pytest.mark.parametrize("text,key", [("  Card ", "card"), ("WALLET", "wallet"), ("İSTANBUL", "istanbul"),
                                      ("ΣΑΣ", "σασ")])
def test_fold_key_uses_simple_lower_case(spark, text, key):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fold_key("t")).first()[0] == key
