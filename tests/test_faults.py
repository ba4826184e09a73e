"""Injected key faults are all found."""

from __future__ import annotations

from decimal import Decimal as D

from orderlens.operators import integrity
from tests.handshop import ROWS, hand_shop


def test_repeated_and_null_ids_are_listed(spark):
    s = hand_shop(spark, customers=ROWS["customers"] + [ROWS["customers"][0], (None, "X", "Y", None, None, None)])
    got = sorted((r.table_name, r.id, r.row_count) for r in integrity.check_primary_keys(s).collect()
                 if r.id is not None)
    assert got == [("customers", 1, 2)]
    nulls = [r for r in integrity.check_primary_keys(s).collect() if r.id is None]
    assert [(r.table_name, r.row_count) for r in nulls] == [("customers", 1)]


def test_null_and_orphan_references_are_listed(spark):
    s = hand_shop(
        spark,
        products=ROWS["products"] + [(5, "Lamp", D("9.00"), 1, 42, 77), (6, "Mug", D("3.00"), 1, None, 1)],
        categories=[r for r in ROWS["categories"] if r[0] != 4],
    )
    got = sorted((r.table_name, r.id, r.column_name, r.parent_id) for r in
                 integrity.check_foreign_keys(s).collect())
    assert got == sorted([("products", 5, "category_id", 42), ("products", 5, "seller_id", 77),
                          ("products", 6, "category_id", None)], key=str)
    audit = {(r.table_name, r.check, r.column_name): r.finding_count for r in
             integrity.integrity_audit(s).collect()}
    assert audit == {("products", "orphan_reference", "category_id"): 1,
                     ("products", "orphan_reference", "seller_id"): 1,
                     ("products", "null_reference", "category_id"): 1}


def test_repeated_child_rows_give_one_finding(spark):
    bad = (7, 9, 1, 1, D("1.00"))
    s = hand_shop(spark, order_lines=ROWS["order_lines"] + [bad, bad])
    found = [r for r in integrity.check_foreign_keys(s).collect() if r.id == 7]
    assert len(found) == 1
