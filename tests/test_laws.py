"""Laws the jobs promise: sums that must reconcile, margins that must be met, worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cpgspark.operators.allocate import allocate_to_cents
from cpgspark.plans import  profit, research
from cpgspark.sources.tables import Tables


def test_raking_meets_both_margins(spark, sf_dir):
    t = Tables(spark, sf_dir)
    w = research.survey_raking(t.survey_responses)
    kept = research.kept_responses(t.survey_responses).select(
        "response_id", research.age_cell(F.col("age_text")).alias("cell"),
        research.gender_code(F.col("gender_text")).alias("gender"))
    rows = w.join(kept, "response_id").collect()
    assert rows
    total = sum(r.weight for r in rows)
    assert abs(total / len(rows) - 1) < 1e-9
    present_a = {r.cell for r in rows}
    sa = sum(research.AGE_TARGETS[c] for c in present_a)
    for c in present_a:
        share = sum(r.weight for r in rows if r.cell == c) / total
        assert abs(share - research.AGE_TARGETS[c] / sa) < 1e-6
    present_g = {r.gender for r in rows}
    sg = sum(research.GENDER_TARGETS[g] for g in present_g)
    for g in present_g:
        share = sum(r.weight for r in rows if r.gender == g) / total
        assert abs(share - research.GENDER_TARGETS[g] / sg) < 1e-6


def test_allocation_to_the_cent(spark):
    pools = spark.createDataFrame(
        [("r", dt.date(2024, 1, 1), Decimal("100.00")), ("r", dt.date(2024, 2, 1), Decimal("-10.00")),
         (None, dt.date(2024, 1, 1), Decimal("5.00"))],
        "region string, period date, amount decimal(18,2)")
    drivers = spark.createDataFrame(
        [("r", dt.date(2024, 1, 1), "a", Decimal("1")), ("r", dt.date(2024, 1, 1), "b", Decimal("1")),
         ("r", dt.date(2024, 1, 1), "c", Decimal("1")), ("r", dt.date(2024, 2, 1), "a", Decimal("2")),
         ("r", dt.date(2024, 2, 1), "b", Decimal("1")), ("r", dt.date(2024, 2, 1), "z", Decimal("-5"))],
        "region string, period date, brand string, driver decimal(18,2)")
    got = {(r.region, r.period.month, r.brand): r.allocated
           for r in allocate_to_cents(pools, drivers, ["region", "period"], "brand").collect()}
    assert got[("r", 1, "a")] == Decimal("33.34")
    assert got[("r", 1, "b")] == Decimal("33.33") and got[("r", 1, "c")] == Decimal("33.33")
    assert got[("r", 2, "a")] == Decimal("-6.67") and got[("r", 2, "b")] == Decimal("-3.33")
    assert got[(None, 1, None)] == Decimal("5.00")
    assert ("r", 2, "z") not in got


def test_expense_allocation_sums_to_pools(spark, sf_dir):
    t = Tables(spark, sf_dir)
    alloc = profit.expense_allocation(t.expense_ledger, t.order_lines, t.stores, t.product_master)
    pools = profit.ledger_clean(t.expense_ledger).where(F.col("brand").isNull()).groupBy("region", "period").agg(
        F.sum("amount").alias("pool"))
    sums = alloc.groupBy("region", "period").agg(F.sum("allocated").alias("alloc"))
    bad = pools.join(sums, pools.region.eqNullSafe(sums.region) & (pools.period == sums.period), "full").where(
        ~F.col("pool").eqNullSafe(F.col("alloc")))
    assert bad.count() == 0


def test_profit_bridge_effects_add_up(spark, sf_dir):
    t = Tables(spark, sf_dir)
    for r in profit.profit_bridge(t.order_lines, t.unit_costs, t.product_master).collect():
        effects = r.volume + r.mix + r.price + r.cost + r.new + r.lost
        assert abs((r.profit_2024 - r.profit_2023) - effects) < 1e-6 * max(1.0, abs(r.profit_2024)), r
