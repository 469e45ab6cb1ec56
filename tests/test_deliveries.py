"""Deliveries of sales lines: repeated loads, pruned reads, and totals that equal a full computation."""

from __future__ import annotations

import re
import tempfile
from datetime import date

from pyspark.sql import functions as F

from cpgspark.plans import deliveries
from cpgspark.plans.clean import clean_lines, latest_lines
from cpgspark.plans.deliveries import load_delivery, sales_delivery_log, versions_before
from cpgspark.sources.sinks import read_periods
from cpgspark.sources.tables import Tables


def _state(spark, target):
    tables = {name: spark.read.parquet(f"{target}/{name}") for name in ("log", "monthly_sales")}
    tables["clean"] = read_periods(spark, f"{target}/clean", "order_no").drop("delivery")
    return {name: sorted(map(str, df.select(*sorted(df.columns)).collect())) for name, df in tables.items()}


def test_tables_stay_current_and_a_repeated_delivery_changes_nothing(spark, odd_dir):
    lines, target = Tables(spark, odd_dir).order_lines.where("loaded_at < timestamp_ntz'2023-06-01'"), tempfile.mkdtemp(prefix="deliveries-")
    sales_delivery_log(lines, target)
    first = _state(spark, target)
    month = F.trunc(F.col("order_ts").cast("date"), "month")
    full = clean_lines(lines).groupBy(month.alias("month")).agg(F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(38,2)").alias("net"))
    held = spark.read.parquet(f"{target}/monthly_sales").where("net <> 0")
    assert sorted(held.select("month", "net").collect()) == sorted(full.where("net <> 0").collect())
    clean = read_periods(spark, f"{target}/clean", "order_no").select(*lines.columns)
    assert clean.exceptAll(latest_lines(lines)).count() == 0 and clean.count() == latest_lines(lines).count()
    for delivery in (date(2023, 3, 1), date(2023, 5, 1)):  # one with later ones after it, and a late one
        load_delivery(lines.where(F.trunc(F.col("loaded_at").cast("date"), "month") == F.lit(delivery)), delivery, target)
        assert _state(spark, target) == first


def test_a_small_delivery_reads_only_its_buckets(spark, odd_dir):
    lines, target = Tables(spark, odd_dir).order_lines, tempfile.mkdtemp(prefix="deliveries-")
    load_delivery(lines, date(2024, 1, 1), target)
    before = versions_before(spark, target, date(2024, 2, 1), [3, 7])
    plan = before._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket[^\]]* IN \(3,7\)", plan)
    assert not re.search(r"ReadSchema: [^\n]*product_id", plan)


def test_a_line_that_changes_month_leaves_the_old_one(spark, odd_dir):
    line = Tables(spark, odd_dir).order_lines.where("line_amount > 0 and status = 'paid'").limit(1)
    target = tempfile.mkdtemp(prefix="deliveries-")
    amount = line.first()["line_amount"]
    for loaded, ordered in (("2024-02-03", "2024-01-31"), ("2024-03-05", "2024-02-01")):  # made-up versions of one line
        stamps = {"loaded_at": F.lit(loaded).cast("timestamp_ntz"), "order_ts": F.lit(ordered).cast("timestamp_ntz")}
        load_delivery(line.withColumns(stamps), date.fromisoformat(loaded).replace(day=1), target)
    log = {(r.delivery.month, r.month.month): (r.new_lines, r.corrected_lines, r.net_change) for r in spark.read.parquet(f"{target}/log").collect()}
    assert log == {(2, 1): (1, 0, amount), (3, 1): (0, 0, -amount), (3, 2): (0, 1, amount)}
    assert [r.order_month for r in read_periods(spark, f"{target}/clean", "order_no").collect()] == [date(2024, 2, 1)]


def test_each_load_reads_the_files_of_its_own_delivery(spark, odd_dir, monkeypatch):
    lines, read = Tables(spark, odd_dir).order_lines.where("loaded_at < timestamp_ntz'2023-03-01'"), {}

    def load(rows, delivery, *more):
        read[delivery] = rows.inputFiles()
        load_delivery(rows, delivery, *more)

    monkeypatch.setattr(deliveries, "load_delivery", load)
    sales_delivery_log(lines, tempfile.mkdtemp(prefix="deliveries-"))
    assert len(read) == 2 and all(f"/delivery={d}/" in f for d, files in read.items() for f in files)
