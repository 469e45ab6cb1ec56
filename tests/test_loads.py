"""Loads that get their data in several deliveries end up with the same tables as from one."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cpgspark.plans.intake import intake_batch_match, master_upsert
from cpgspark.plans.market import market_panel_load
from cpgspark.plans.profit import brand_pnl, ledger_clean, store_contribution
from cpgspark.plans.standardize import order_lines_load
from cpgspark.reference import reference_sql
from cpgspark.sources.tables import Tables
from cpgspark.streaming.jobs import order_lines_stream_load
from tests.compare import assert_same
from tests.conftest import duck_for


def _file(df, folder, name):
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    return path


def test_restated_cells_alone_keep_the_rest_of_their_month(spark, odd_dir):
    panel = Tables(spark, odd_dir).market_panel
    target = tempfile.mkdtemp(prefix="panel-")
    market_panel_load(panel.where("release_no = 1"), target)
    for _ in range(2):  # the second time changes nothing
        assert_same(market_panel_load(panel.where("release_no > 1"), target), duck_for(odd_dir), reference_sql("market_panel_load"))


def test_late_line_versions_replace_earlier_ones(spark, odd_dir):
    t = Tables(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="lines-")
    late = F.col("loaded_at") >= F.lit("2024-03-01").cast("timestamp_ntz")
    for name, rows in (("a", t.order_lines.where(~late)), ("b", t.order_lines.where(late)), ("c", t.order_lines.where(late).limit(5))):
        loaded = order_lines_load(spark, _file(rows, work, name), t.product_master, t.stores, f"{work}/out")
    assert_same(loaded, duck_for(odd_dir), reference_sql("order_lines_load"))
    keys = [spark.read.parquet(f"{work}/out/{x}").where("order_no is not null").select("order_no", "line_no") for x in ("clean", "quarantine")]
    assert keys[0].intersect(keys[1]).count() == 0
    assert keys[0].count() + keys[1].count() == loaded.count()


def _one_line(spark, odd_dir, **values):
    row = Tables(spark, odd_dir).order_lines.where("unit_price is not null").limit(1)
    cast = {"order_ts": "timestamp_ntz", "loaded_at": "timestamp_ntz"}
    return row.withColumns({k: F.lit(v).cast(cast[k]) if k in cast else F.lit(v) for k, v in values.items()})


def test_streamed_line_that_changes_month_is_held_once(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="moved-")
    versions = (("2024-01-31 10:00:00", "2024-02-01 00:00:00"), ("2024-02-01 10:00:00", "2024-02-02 00:00:00"))
    for k, (ordered, loaded) in enumerate(versions):
        # made-up versions of one line
        _one_line(spark, odd_dir, order_no="MOVED", line_no=1, order_ts=ordered, loaded_at=loaded).write.mode("append").parquet(f"{work}/in")
        held = order_lines_stream_load(spark, f"{work}/in", f"{work}/out", f"{work}/progress").collect()
        assert [str(r.order_ts) for r in held] == [versions[k][0]]


def test_intake_queue_holds_only_open_records(spark, odd_dir):
    t = Tables(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="intake-")
    path = f"{odd_dir}/intake_records.parquet"
    intake_batch_match(spark, path, t.product_master.limit(20), work)
    now = intake_batch_match(spark, path, t.product_master, work)
    for status, name in (("matched", "matched"), ("new", "new_products"), ("ambiguous", "review")):
        held = spark.read.parquet(f"{work}/{name}").where("record_id is not null").select("record_id")
        assert sorted(held.collect()) == sorted(now.where(F.col("match_status") == status).select("record_id").collect())


def test_upsert_fills_gaps_and_keeps_the_masters_spelling(spark, odd_dir):
    t = Tables(spark, odd_dir)
    master = t.product_master
    after = master_upsert(master, t.intake_records, tempfile.mkdtemp(prefix="master-") + "/next")
    both = master.alias("a").join(after.alias("b"), "product_id")
    for c in ("product_name", "brand", "category", "sku"):
        assert both.where(f"a.{c} is not null and not (a.{c} <=> b.{c})").count() == 0
    assert both.where("action = 'updated' and a.brand is not null and a.product_name is not null and a.category is not null").count() == 0
    assert after.where("action = 'inserted'").count() > 0
    assert after.count() == master.count() + after.where("action = 'inserted'").count()


def test_no_expense_is_lost_between_brands(spark, sf_dir):
    t = Tables(spark, sf_dir)
    pnl = brand_pnl(t.order_lines, t.unit_costs, t.expense_ledger, t.stores, t.product_master)
    shared = pnl.agg(F.sum(F.col("shared_expenses") + F.col("unallocated_expenses")).alias("x")).first()["x"]
    pools = ledger_clean(t.expense_ledger).where("brand is null").agg(F.sum("amount").alias("x")).first()["x"]
    assert shared == pools
    net = pnl.agg(F.sum("revenue").alias("x")).first()["x"]
    stores = store_contribution(t.order_lines, t.unit_costs, t.expense_ledger, t.stores)
    assert stores.agg(F.sum("net").alias("x")).first()["x"] == net  # unknown stores included
