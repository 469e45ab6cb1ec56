"""Jobs on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from decimal import Decimal

from cpgspark.plans.ledger import expense_period_close
from cpgspark.plans.profit import brand_pnl_statement
from cpgspark.plans.reports import sellout_conform
from cpgspark.sources.schemas import schema_of


def _table(spark, name, *rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _line(order_no, day, product_id, qty, amount, member_id=None, status="paid", loaded=1, store_id=1):
    return {
        "order_no": order_no, "line_no": 1, "order_ts": datetime(*day), "store_id": store_id, "member_id": member_id, "product_id": product_id, "qty": qty,
        "unit_price": Decimal(amount), "discount_amt": Decimal(0), "line_amount": Decimal(amount), "status": status, "loaded_at": datetime(2024, 12, loaded),
    }


def _products(spark):
    return _table(
        spark, "product_master", {"product_id": 7, "sku": "AB-1", "brand": "Brand", "category": "Tea"},
        {"product_id": 8, "sku": "AB-2", "brand": "Other", "category": "Tea"}, {"product_id": 9, "sku": "ab 2", "brand": "Twin", "category": "Tea"},
    )


def test_store_and_distributor_lines_share_one_schema(spark):
    lines = _table(
        spark, "order_lines", _line("N1", (2024, 3, 1), 7, 2, "10.00"), _line("N1", (2024, 3, 1), 7, 3, "15.00", loaded=2),
        _line("N2", (2024, 3, 2), 7, 1, "5.00", status="cancelled"), _line("N3", (2024, 3, 3), 99, 1, "4.00", store_id=5),
    )
    report = {"distributor_code": "D1", "file_name": "f", "sale_date": "2024年03月05日", "store_text": " st1 ", "qty_text": "1,0", "unit_text": "箱", "amount_text": "¥1,234.50"}
    reports = _table(
        spark, "distributor_reports", report | {"report_line_id": 1, "sku_text": "ａｂ１"}, report | {"report_line_id": 1, "sku_text": "ａｂ１"},
        report | {"report_line_id": 2, "sku_text": "AB-2"}, report | {"report_line_id": 3, "sku_text": "AB-1", "amount_text": "tbd"},
    )
    got = sellout_conform(lines, reports, _table(spark, "stores", {"store_id": 1, "store_code": "ST1"}), _products(spark))
    assert sorted(map(tuple, got.collect())) == [
        ("distributor", "1", date(2024, 3, 5), "ST1", "AB1", 7, "Brand", 120, Decimal("1234.50")),
        ("distributor", "2", date(2024, 3, 5), "ST1", "AB2", None, None, 120, Decimal("1234.50")),  # two products have this SKU
        ("store", "N1#1", date(2024, 3, 1), "ST1", "AB-1", 7, "Brand", 3, Decimal("15.00")),
        ("store", "N3#1", date(2024, 3, 3), None, None, 99, None, 1, Decimal("4.00")),
    ]


def test_years_that_have_gone_leave_the_statement(spark):
    costs, stores = _table(spark, "unit_costs"), _table(spark, "stores", {"store_id": 1, "region": "R", "channel": "C"})
    lines = [_line("N1", (2023, 1, 1), 7, 1, "10.00"), _line("N2", (2024, 6, 1), 7, 1, "20.00")]
    target = tempfile.mkdtemp(prefix="pnl-")
    run = lambda rows: [(r.brand, r.year, r.sales) for r in brand_pnl_statement(
        _table(spark, "order_lines", *rows), costs, _table(spark, "expense_ledger"), stores, _products(spark), f"{target}/pnl").collect()]
    assert sorted(run(lines)) == [("Brand", 2023, 10), ("Brand", 2024, 20)]
    assert run(lines[1:]) == [("Brand", 2024, 20)]
    assert sorted(run(lines)) == [("Brand", 2023, 10), ("Brand", 2024, 20)]


def test_an_entry_booked_again_leaves_its_old_period(spark):
    entry = {"entry_id": 1, "posting_date": date(2024, 1, 10), "cost_center": "K", "account": "A", "amount": Decimal("5.00"), "currency": "CNY"}
    target = tempfile.mkdtemp(prefix="close-")
    run = lambda **changed: [(r.period.month, r.current) for r in expense_period_close(_table(spark, "expense_ledger", entry | changed), target).collect()]
    assert run(period=date(2024, 1, 1)) == [(1, 5)]
    assert run(period=date(2024, 2, 1)) == [(2, 5)]
