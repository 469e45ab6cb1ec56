"""Profit data: unit cost in force per sales line, margins, expense ledger
cleaning and allocation, cost-history validation, profit bridge, brand P&L
and store contribution.

Lines with no known cost are never treated as free: they are left out of
cost and profit and reported separately as uncosted net.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start, year_of
from cpgspark.operators.allocate import allocate_to_cents
from cpgspark.operators.joins import join_null_safe
from cpgspark.plans.clean import clean_lines, with_product, with_store
from cpgspark.session import checkpointed, job_dir
from cpgspark.sources.sinks import read_periods, write_periods
from cpgspark.sources.tables import Tables

MONEY = "decimal(38,2)"
COST = "decimal(38,4)"


def cost_intervals(costs: DataFrame) -> DataFrame:
    """Cost history as validity intervals per product.

    Rows with a null cost are ignored. Versions starting the same day are
    merged into one interval that is ``ambiguous`` when their costs differ.
    ``valid_to`` is the next version's start (exclusive), null for the last.
    """
    per_day = costs.where(F.col("unit_cost").isNotNull()).groupBy("product_id", "valid_from").agg(
        F.count_distinct("unit_cost").alias("_costs"), F.min("unit_cost").alias("_cost")
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return per_day.select(
        "product_id", "valid_from", nxt.alias("valid_to"),
        F.when(F.col("_costs") == 1, "matched").otherwise("ambiguous").alias("_status"),
        F.when(F.col("_costs") == 1, F.col("_cost")).alias("_unit_cost"),
    )


def with_effective_cost(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Adds ``match_status`` and ``unit_cost`` (the cost in force on the order date).

    An equi-join on product with a date-range condition: each line meets
    only its own product's few versions, and exactly one interval contains
    its date. A product with very many lines is split across tasks by
    adaptive skew handling, with the small version list replicated.
    """
    iv = cost_intervals(costs).withColumnRenamed("product_id", "_pid")
    day = F.col("order_ts").cast("date")
    cond = (
        (F.col("product_id") == F.col("_pid"))
        & (day >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    joined = lines.join(iv, cond, "left")
    return joined.withColumn("match_status", F.coalesce(F.col("_status"), F.lit("unmatched"))).withColumn(
        "unit_cost", F.col("_unit_cost").cast("decimal(18,4)")
    ).drop("_pid", "valid_from", "valid_to", "_status", "_unit_cost")


def effective_cost_lookup(order_lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Unit cost in force on each clean sales line's order date, with match status."""
    return with_effective_cost(clean_lines(order_lines), costs).select(
        "order_no", "line_no", "product_id", "match_status", "unit_cost"
    )


def costed_lines(order_lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Clean lines with an amount, their cost (null unless matched) and ``costed`` flag."""
    lines = clean_lines(order_lines).where(F.col("line_amount").isNotNull())
    lines = with_effective_cost(lines, costs)
    costed = F.col("match_status") == "matched"
    return lines.withColumn("costed", costed).withColumn(
        "cost", F.when(costed, F.col("qty") * F.col("unit_cost"))
    )


def _zero_col(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0))


def _zero_if_null(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0.0))


def _sum_when(cond, value) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))


def product_margin(order_lines: DataFrame, costs: DataFrame, products: DataFrame) -> DataFrame:
    """Net, cost, profit, margin and loss-making lines of costed lines per brand
    and year, and the net of lines without a cost (``uncosted_net``)."""
    lines = with_product(costed_lines(order_lines, costs), products, "brand")
    agg = lines.groupBy("brand", year_of(F.col("order_ts")).alias("year")).agg(
        _sum_when(F.col("costed"), F.col("line_amount")).cast(MONEY).alias("net"),
        _sum_when(F.col("costed"), F.col("cost")).cast(COST).alias("cost"),
        F.count(F.when(F.col("costed") & (F.col("line_amount") < F.col("cost")), 1)).alias("loss_lines"),
        _sum_when(~F.col("costed"), F.col("line_amount")).cast(MONEY).alias("uncosted_net"),
    )
    profit = (F.col("net") - F.col("cost")).cast(COST)
    return agg.select(
        "brand", "year", "net", "cost", profit.alias("profit"),
        F.when(F.col("net") != 0, profit.cast("double") / F.col("net").cast("double")).alias("margin"),
        "loss_lines", "uncosted_net",
    )


DUPLICATE_FIELDS = ("period", "cost_center", "account", "region", "channel", "brand", "amount", "memo")


def ledger_clean(ledger: DataFrame) -> DataFrame:
    """Ledger without reversals and the entries they reverse, and without
    duplicate postings (all booking fields equal, nulls equal: the smallest
    entry id stays)."""
    reversed_ids = ledger.where(F.col("reverses_entry_id").isNotNull()).select(
        F.col("reverses_entry_id").alias("entry_id")
    )
    kept = ledger.where(F.col("reverses_entry_id").isNull()).join(reversed_ids, "entry_id", "left_anti")
    deduped = kept.groupBy(*DUPLICATE_FIELDS).agg(F.min("entry_id").alias("entry_id"))
    return deduped.select("entry_id", "period", "account", "region", "channel", "brand", "amount")


def expense_allocation(
    ledger: DataFrame, order_lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Shared expenses (no brand) per region and month split over brands by
    their net sales there, to the cent (largest remainder)."""
    pools = ledger_clean(ledger).where(F.col("brand").isNull()).groupBy("region", "period").agg(
        F.sum("amount").alias("amount")
    )
    lines = with_product(with_store(clean_lines(order_lines), stores, "region"), products, "brand")
    drivers = lines.where(F.col("brand").isNotNull()).groupBy(
        "region", month_start(F.col("order_ts")).alias("period"), "brand"
    ).agg(F.sum("line_amount").alias("driver"))
    return allocate_to_cents(pools, drivers, ["region", "period"], "brand")


def cost_history_validation(costs: DataFrame, products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Products with cost-history issues, listed sorted:
    ``never_costed``, ``null_cost``, ``same_day_conflict``, ``unknown_product``."""
    per = costs.groupBy("product_id").agg(
        F.max(F.col("unit_cost").isNull().cast("int")).alias("_has_null"),
        F.max(F.col("unit_cost").isNotNull().cast("int")).alias("_has_cost"),
    )
    conflict = costs.where(F.col("unit_cost").isNotNull()).groupBy("product_id", "valid_from").agg(
        F.count_distinct("unit_cost").alias("_n")
    ).where(F.col("_n") > 1).select("product_id").distinct().withColumn("_conflict", F.lit(1))
    known = products.select("product_id").distinct().withColumn("_known", F.lit(1))
    sold = clean_lines(order_lines).select("product_id").distinct().withColumn("_sold", F.lit(1))
    ids = per.select("product_id").unionByName(sold.select("product_id")).distinct()
    df = ids.join(per, "product_id", "left").join(conflict, "product_id", "left").join(
        known, "product_id", "left").join(sold, "product_id", "left")
    issues = F.array_compact(F.array(
        F.when((F.col("_sold") == 1) & F.coalesce(F.col("_has_cost"), F.lit(0)).eqNullSafe(0), "never_costed"),
        F.when(F.col("_has_null") == 1, "null_cost"),
        F.when(F.col("_conflict") == 1, "same_day_conflict"),
        F.when(F.col("_has_null").isNotNull() & F.col("_known").isNull(), "unknown_product"),
    ))
    return df.select("product_id", issues.alias("issues")).where(F.size("issues") > 0)


def profit_bridge(
    order_lines: DataFrame, costs: DataFrame, products: DataFrame, base_year: int = 2023, current_year: int = 2024
) -> DataFrame:
    """Change in profit per category split into volume, mix, price, cost, new
    and lost product effects.

    The effects add up to the change but for the profit of products with a
    quantity of 0 or less in a year: it counts in that year's profit, though
    the product counts as absent.

    With q, p, c the quantity, unit price and unit cost of a product sold in
    both years, m = p - c, Q = sum q and M0 = sum q0 m0 / Q0:
    volume = (Q1 - Q0) M0, mix = sum q1 m0 - Q1 M0, price = sum q1 (p1 - p0),
    cost = -sum q1 (c1 - c0). New is the profit of products sold only in the
    current year, lost minus the profit of those sold only in the base year.
    A product with q <= 0 in a year counts as absent that year.
    """
    lines = with_product(costed_lines(order_lines, costs), products, "category").where(F.col("costed"))
    lines = lines.withColumn("year", year_of(F.col("order_ts"))).where(F.col("year").isin(base_year, current_year))
    prof = lines.groupBy("category").agg(
        F.sum(F.when(F.col("year") == base_year, F.col("line_amount") - F.col("cost"))).cast("double").alias("profit_0"),
        F.sum(F.when(F.col("year") == current_year, F.col("line_amount") - F.col("cost"))).cast("double").alias("profit_1"),
    )
    per = lines.groupBy("category", "product_id", "year").agg(
        F.sum("qty").alias("q"), F.sum("line_amount").alias("net"), F.sum("cost").alias("cost")
    ).where(F.col("q") > 0)

    def side(y: int, s: str) -> DataFrame:
        return per.where(F.col("year") == y).select(
            "category", "product_id",
            F.col("q").cast("double").alias(f"q{s}"),
            (F.col("net").cast("double") / F.col("q")).alias(f"p{s}"),
            (F.col("cost").cast("double") / F.col("q")).alias(f"c{s}"),
            (F.col("net") - F.col("cost")).cast("double").alias(f"pr{s}"),
        )

    both = side(base_year, "0").join(side(current_year, "1"), ["category", "product_id"], "full")
    in0 = F.col("q0").isNotNull()
    in1 = F.col("q1").isNotNull()
    m0 = F.col("p0") - F.col("c0")
    agg = both.groupBy("category").agg(
        F.sum(F.when(in0 & in1, F.col("q0"))).alias("Q0"),
        F.sum(F.when(in0 & in1, F.col("q1"))).alias("Q1"),
        F.sum(F.when(in0 & in1, F.col("q0") * m0)).alias("S0"),
        F.sum(F.when(in0 & in1, F.col("q1") * m0)).alias("S10"),
        F.sum(F.when(in0 & in1, F.col("q1") * (F.col("p1") - F.col("p0")))).alias("price"),
        F.sum(F.when(in0 & in1, -F.col("q1") * (F.col("c1") - F.col("c0")))).alias("cost"),
        F.sum(F.when(~in0 & in1, F.col("pr1"))).alias("new"),
        F.sum(F.when(in0 & ~in1, -F.col("pr0"))).alias("lost"),
    )
    big_m0 = F.when(F.col("Q0") != 0, F.col("S0") / F.col("Q0"))
    z = _zero_if_null
    out = agg.select(
        "category",
        z((F.col("Q1") - F.col("Q0")) * big_m0).alias("volume"),
        z(F.col("S10") - F.col("Q1") * big_m0).alias("mix"),
        z(F.col("price")).alias("price"), z(F.col("cost")).alias("cost"),
        z(F.col("new")).alias("new"), z(F.col("lost")).alias("lost"),
    )
    res = join_null_safe(prof, out, ["category"], "full")
    return res.select(
        "category",
        z(F.col("profit_0")).alias(f"profit_{base_year}"), z(F.col("profit_1")).alias(f"profit_{current_year}"),
        *[z(F.col(c)).alias(c) for c in ("volume", "mix", "price", "cost", "new", "lost")],
    )


def brand_pnl(
    order_lines: DataFrame, costs: DataFrame, ledger: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Yearly profit and loss per brand.

    * ``sales``: net of paid lines; ``returns``: net of returned lines
      (negative); ``revenue`` = sales + returns.
    * ``cogs``: quantity times the cost in force, over costed lines;
      ``uncosted_revenue``: revenue of lines without a cost (not in gross profit).
    * ``gross_profit`` = costed revenue - cogs.
    * ``direct_expenses``: ledger entries booked to the brand;
      ``shared_expenses``: its share of region pools (see ``expense_allocation``).
    * ``unallocated_expenses``: shared expenses of pools without sales to carry
      them, on the year's row without a brand.
    * ``operating_profit`` = gross_profit - direct - shared expenses.
    """
    lines = with_product(costed_lines(order_lines, costs), products, "brand").withColumn(
        "year", year_of(F.col("order_ts"))
    )
    sales = lines.groupBy("brand", "year").agg(
        _sum_when(F.col("status") == "paid", F.col("line_amount")).cast(MONEY).alias("sales"),
        _sum_when(F.col("status") == "returned", F.col("line_amount")).cast(MONEY).alias("returns"),
        _sum_when(F.col("costed"), F.col("line_amount")).alias("_costed_rev"),
        _sum_when(F.col("costed"), F.col("cost")).cast(COST).alias("cogs"),
        _sum_when(~F.col("costed"), F.col("line_amount")).cast(MONEY).alias("uncosted_revenue"),
    )
    direct = ledger_clean(ledger).where(F.col("brand").isNotNull()).groupBy(
        "brand", year_of(F.col("period")).alias("year")
    ).agg(F.sum("amount").alias("direct_expenses"))
    shared = expense_allocation(ledger, order_lines, stores, products).groupBy(
        "brand", year_of(F.col("period")).alias("year")
    ).agg(
        _sum_when(F.col("brand").isNotNull(), F.col("allocated")).alias("shared_expenses"),
        _sum_when(F.col("brand").isNull(), F.col("allocated")).alias("unallocated_expenses"),
    )
    df = join_null_safe(join_null_safe(sales, direct, ["brand", "year"], "full"), shared, ["brand", "year"], "full")
    zero = _zero_col
    gross = (zero("_costed_rev") - zero("cogs")).cast(COST)
    return df.select(
        "brand", "year", zero("sales").cast(MONEY).alias("sales"), zero("returns").cast(MONEY).alias("returns"),
        (zero("sales") + zero("returns")).cast(MONEY).alias("revenue"),
        zero("cogs").cast(COST).alias("cogs"), zero("uncosted_revenue").cast(MONEY).alias("uncosted_revenue"),
        gross.alias("gross_profit"),
        zero("direct_expenses").cast(MONEY).alias("direct_expenses"),
        zero("shared_expenses").cast(MONEY).alias("shared_expenses"),
        zero("unallocated_expenses").cast(MONEY).alias("unallocated_expenses"),
        (gross - zero("direct_expenses") - zero("shared_expenses") - zero("unallocated_expenses")).cast(COST).alias("operating_profit"),
    )


def brand_pnl_statement(
    order_lines: DataFrame, costs: DataFrame, ledger: DataFrame, stores: DataFrame, products: DataFrame, target: str
) -> DataFrame:
    """Write the brand P&L as a reporting table partitioned by year and return it.

    Years that the table has from an earlier run, but the data no longer, are emptied.
    """
    spark = order_lines.sparkSession
    pnl = checkpointed(brand_pnl(order_lines, costs, ledger, stores, products))
    stored = read_periods(spark, target, "sales")
    write_periods(pnl, target, ["year"], None if stored is None else stored.select("year").distinct())
    return read_periods(spark, target, "sales").select(*pnl.columns)


def store_contribution(
    order_lines: DataFrame, costs: DataFrame, ledger: DataFrame, stores: DataFrame
) -> DataFrame:
    """Profit contribution per store and year.

    Gross profit of the store's costed lines, minus the expenses booked to
    its region and channel, split over the region's stores of that channel
    month by month in proportion to their net (to the cent). Expense pools
    with no store to carry them stay on a row with a null store_id.
    """
    lines = with_store(costed_lines(order_lines, costs), stores, "region", "channel")
    monthly = lines.groupBy("store_id", "region", "channel", month_start(F.col("order_ts")).alias("period")).agg(
        F.sum("line_amount").alias("driver"),
        _sum_when(F.col("costed"), F.col("line_amount") - F.col("cost")).alias("gross_profit"),
        _sum_when(~F.col("costed"), F.col("line_amount")).alias("uncosted_net"),
    )
    pools = ledger_clean(ledger).where(F.col("region").isNotNull() & F.col("channel").isNotNull()).groupBy(
        "region", "channel", "period"
    ).agg(F.sum("amount").alias("amount"))
    alloc = allocate_to_cents(pools, monthly, ["region", "channel", "period"], "store_id", out="expenses")
    per = monthly.groupBy("store_id", year_of(F.col("period")).alias("year")).agg(
        F.sum("driver").cast(MONEY).alias("net"),
        F.sum("gross_profit").cast(COST).alias("gross_profit"),
        F.sum("uncosted_net").cast(MONEY).alias("uncosted_net"),
    )
    exp = alloc.groupBy("store_id", year_of(F.col("period")).alias("year")).agg(
        F.sum("expenses").cast(MONEY).alias("expenses")
    )
    df = join_null_safe(per, exp, ["store_id", "year"], "full")
    zero = _zero_col
    return df.select(
        "store_id", "year", zero("net").cast(MONEY).alias("net"), zero("gross_profit").cast(COST).alias("gross_profit"),
        zero("expenses").cast(MONEY).alias("expenses"),
        (zero("gross_profit") - zero("expenses")).cast(COST).alias("contribution"),
        zero("uncosted_net").cast(MONEY).alias("uncosted_net"),
    )


# ---------------------------------------------------------------- entry points

def run_effective_cost_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return effective_cost_lookup(t.order_lines, t.unit_costs)


def run_product_margin(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_margin(t.order_lines, t.unit_costs, t.product_master)


def run_ledger_clean(spark: SparkSession, base: str) -> DataFrame:
    return ledger_clean(Tables(spark, base).expense_ledger)


def run_expense_allocation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return expense_allocation(t.expense_ledger, t.order_lines, t.stores, t.product_master)


def run_cost_history_validation(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cost_history_validation(t.unit_costs, t.product_master, t.order_lines)


def run_profit_bridge(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profit_bridge(t.order_lines, t.unit_costs, t.product_master)


def run_brand_pnl_statement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return brand_pnl_statement(
        t.order_lines, t.unit_costs, t.expense_ledger, t.stores, t.product_master, job_dir(spark, "brand_pnl", base)
    )


def run_store_contribution(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return store_contribution(t.order_lines, t.unit_costs, t.expense_ledger, t.stores)
