"""Sales analysis over clean store sales lines.

Dimensions come from the store table (region, channel) and the product
master (brand, category). A line whose store or product is unknown, or
whose attribute is null, is kept and reported under a null member, so
totals always reconcile with the lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start, year_of
from cpgspark.operators.ranking import ranked_in_groups
from cpgspark.plans.clean import clean_lines, paid_lines, with_product, with_store
from cpgspark.session import checkpointed
from cpgspark.sources.tables import Tables

MONEY = "decimal(38,2)"


def _money_sum(c: str = "line_amount") -> F.Column:
    return F.sum(c).cast(MONEY)


def sales_monthly_summary(order_lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Per region, brand and month: lines, orders, quantity, net and returned net."""
    lines = with_product(with_store(clean_lines(order_lines), stores, "region"), products, "brand")
    return (
        lines.groupBy("region", "brand", month_start(F.col("order_ts")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("order_no").alias("n_orders"),
            F.sum("qty").cast("bigint").alias("qty"),
            _money_sum().alias("net"),
            F.coalesce(F.sum(F.when(F.col("status") == "returned", F.col("line_amount"))), F.lit(0))
            .cast(MONEY).alias("returned_net"),
        )
    )


def sales_subtotals(order_lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Net and quantity by region, channel and category with every rollup subtotal.

    ``level`` counts the grouped columns (3 for detail rows, 0 for the grand
    total), which tells a subtotal apart from a genuinely null member.
    """
    lines = with_product(with_store(clean_lines(order_lines), stores, "region", "channel"), products, "category")
    return (
        lines.rollup("region", "channel", "category")
        .agg(
            (3 - F.grouping("region") - F.grouping("channel") - F.grouping("category")).cast("int").alias("level"),
            _money_sum().alias("net"),
            F.sum("qty").cast("bigint").alias("qty"),
        )
        .select("level", "region", "channel", "category", "net", "qty")
    )


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def sales_growth(order_lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Month-on-month and year-on-year net growth per region and brand.

    The base is the group's net in exactly the calendar month before (or
    twelve months before): a range frame over a month index finds it, so a
    gap is never bridged by an older month. A missing or zero base gives null.
    """
    monthly = sales_monthly_summary(order_lines, stores, products).select("region", "brand", "month", "net")
    w = Window.partitionBy("region", "brand").orderBy(_month_index(F.col("month")))
    prev = F.sum("net").over(w.rangeBetween(-1, -1))
    year_ago = F.sum("net").over(w.rangeBetween(-12, -12))

    def growth(base: F.Column) -> F.Column:
        return F.when(base != 0, (F.col("net") - base).cast("double") / F.abs(base).cast("double"))

    return monthly.select("region", "brand", "month", "net", growth(prev).alias("mom"), growth(year_ago).alias("yoy"))


def sales_running_totals(
    order_lines: DataFrame,
    products: DataFrame,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Monthly net, year-to-date and trailing three-month net per brand.

    Every brand with any line gets every month of the span; months without
    lines count 0. The trailing total is null until three months of the span
    have passed.
    """
    lines = with_product(clean_lines(order_lines), products, "brand")
    monthly = lines.groupBy("brand", month_start(F.col("order_ts")).alias("month")).agg(_money_sum().alias("net"))
    calendar = (
        lines.select("brand").distinct()
        .select("brand", F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    filled = calendar.join(
        monthly.withColumnRenamed("brand", "_b").withColumnRenamed("month", "_m"),
        F.col("brand").eqNullSafe(F.col("_b")) & (F.col("month") == F.col("_m")),
        "left",
    ).select("brand", "month", F.coalesce(F.col("net"), F.lit(0)).cast(MONEY).alias("net"))
    by_brand = Window.partitionBy("brand").orderBy("month")
    ytd = Window.partitionBy("brand", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "brand",
        "month",
        "net",
        F.sum("net").over(ytd).cast(MONEY).alias("ytd"),
        F.when(F.row_number().over(by_brand) >= 3, F.sum("net").over(by_brand.rowsBetween(-2, 0))).cast(MONEY).alias("trailing_3"),
    )


def top_products_by_region(order_lines: DataFrame, stores: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest net in each region (ties by product_id)."""
    lines = with_store(clean_lines(order_lines), stores, "region")
    per = lines.groupBy("region", "product_id").agg(_money_sum().alias("net"))
    w = Window.partitionBy("region").orderBy(F.col("net").desc_nulls_last(), F.col("product_id").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def product_abc_class(order_lines: DataFrame, products: DataFrame, a_cut: float = 0.80, b_cut: float = 0.95) -> DataFrame:
    """Pareto class of each product within its category.

    ``prior_share`` is the net of the better-selling products of the category
    divided by the category's net; A below ``a_cut``, B below ``b_cut``, else C.
    Lines of products missing from the master are left out.
    """
    lines = clean_lines(order_lines).join(products.select("product_id", "category"), "product_id", "inner")
    per = lines.groupBy("category", "product_id").agg(_money_sum().alias("net"))
    order = (F.col("net").desc_nulls_last(), F.col("product_id").asc())
    ranked = ranked_in_groups(per, ["category"], order, "net")
    out = ranked.withColumn("prior_share", F.try_divide(F.col("before").cast("double"), F.col("total").cast("double")))
    return out.withColumn(
        "abc",
        F.when(F.col("prior_share") < a_cut, "A").when(F.col("prior_share") < b_cut, "B").otherwise("C"),
    ).select("category", "product_id", "net", "prior_share", "abc")


CHANNELS = ("Hypermarket", "Supermarket", "Convenience", "Online", "Pharmacy", "Wholesale")


def brand_channel_pivot(order_lines: DataFrame, stores: DataFrame, products: DataFrame, channels=CHANNELS) -> DataFrame:
    """Net per brand as a wide table, one column per store channel (0 when none)."""
    lines = with_product(with_store(clean_lines(order_lines), stores, "channel"), products, "brand")
    wide = lines.groupBy("brand").pivot("channel", list(channels)).agg(F.sum("line_amount"))
    return wide.select(
        "brand", *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c.lower()) for c in channels]
    )


def sales_time_heatmap(order_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders and net by weekday (1 Monday to 7 Sunday) and hour, per channel."""
    lines = with_store(clean_lines(order_lines), stores, "channel")
    return lines.groupBy(
        "channel",
        (F.weekday(F.col("order_ts")) + 1).cast("int").alias("weekday"),
        F.hour(F.col("order_ts")).cast("int").alias("hour"),
    ).agg(F.count_distinct("order_no").alias("orders"), _money_sum().alias("net"))


def store_sales_ranking(order_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores ranked by yearly net within their channel, with their share of it."""
    lines = clean_lines(order_lines).join(stores.select("store_id", "channel"), "store_id", "inner")
    per = lines.groupBy("channel", year_of(F.col("order_ts")).alias("year"), "store_id").agg(_money_sum().alias("net"))
    order = (F.col("net").desc_nulls_last(), F.col("store_id").asc())
    return ranked_in_groups(per, ["channel", "year"], order, "net").select(
        "channel", "year", "store_id", "net", "rank",
        F.when(F.col("total") != 0, F.col("net").cast("double") / F.col("total").cast("double")).alias("share"),
    )


def discount_depth(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of gross sales (qty x list unit price) given away as discounts, per brand and month."""
    lines = with_product(paid_lines(order_lines).filter(F.col("unit_price").isNotNull()), products, "brand")
    agg = lines.groupBy("brand", month_start(F.col("order_ts")).alias("month")).agg(
        F.sum(F.col("qty") * F.col("unit_price")).cast(MONEY).alias("gross"),
        F.sum("discount_amt").cast(MONEY).alias("discount"),
        F.count(F.when(F.col("discount_amt") > 0, 1)).alias("discounted_lines"),
    )
    return agg.select(
        "brand", "month", "gross", "discount",
        F.when(F.col("gross") != 0, F.col("discount").cast("double") / F.col("gross").cast("double")).alias("depth"),
        "discounted_lines",
    )


def late_row_restatement(order_lines: DataFrame) -> DataFrame:
    """Per load day, the order months its late or revised lines changed, and by how much.

    A row is late when it was loaded after the last day of its order month.
    Late rows are selected first, so only they take part in the
    exact-repeat removal shuffle.
    """
    late = order_lines.filter(F.to_date("loaded_at") > F.last_day(F.col("order_ts").cast("date"))).distinct()
    return late.groupBy(
        F.to_date("loaded_at").alias("load_date"), month_start(F.col("order_ts")).alias("month")
    ).agg(F.count(F.lit(1)).alias("n_rows"), _money_sum().alias("net"))


def new_product_launch_tracking(
    order_lines: DataFrame, products: DataFrame, first: date = date(2023, 1, 1), last: date = date(2024, 12, 31),
    window_days: int = 84,
) -> DataFrame:
    """Launch tracking of products launched from ``first`` to ``last``:
    first paid sale on or after launch, days to it, and net sales and
    distinct selling stores in the first ``window_days`` days from launch.

    The launched products are few next to the lines, so the optimizer can
    broadcast them when their measured size allows; lines of older products
    are dropped by the join before the per-product aggregation.
    """
    launched = products.where(F.col("launch_date").between(F.lit(first), F.lit(last))).select("product_id", "launch_date")
    day = F.col("order_ts").cast("date")
    lines = paid_lines(order_lines).select("product_id", "store_id", "line_amount", day.alias("day"))
    sold = lines.join(launched, "product_id").where(F.col("day") >= F.col("launch_date"))
    in_window = F.col("day") <= F.date_add(F.col("launch_date"), window_days - 1)
    agg = sold.groupBy("product_id").agg(
        F.min("day").alias("first_sale"),
        F.sum(F.when(in_window, F.col("line_amount"))).cast(MONEY).alias("net_12w"),
        F.count_distinct(F.when(in_window, F.col("store_id"))).alias("stores"),
    )
    return launched.join(agg, "product_id", "left").select(
        "product_id", "launch_date", "first_sale",
        F.datediff("first_sale", "launch_date").cast("int").alias("days_to_first_sale"),
        "net_12w", F.coalesce(F.col("stores"), F.lit(0)).cast("bigint").alias("stores"),
    )


def basket_pair_counts(order_lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Products bought together: every unordered pair (product_a < product_b)
    found in at least ``min_orders`` baskets, with support and lift.

    A basket is the set of distinct product ids of one order, from paid
    clean lines. ``support`` is the share of baskets holding both products;
    ``lift`` divides it by the product of the two products' basket shares.

    A pair can't be frequent unless both products are, so rarer products are
    dropped before pairs are formed, and pairs are counted before the shuffle.
    """
    items = paid_lines(order_lines).select("order_no", "product_id")
    # an order without products known by id is no basket
    baskets = checkpointed(items.where(F.col("product_id").isNotNull()).distinct())
    n_baskets = baskets.agg(F.count_distinct("order_no").alias("n")).first()["n"]
    singles = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_with")).where(F.col("n_with") >= min_orders)
    common = baskets.join(singles, "product_id")
    a = common.select("order_no", F.col("product_id").alias("product_a"), F.col("n_with").alias("n_a"))
    b = common.select("order_no", F.col("product_id").alias("product_b"), F.col("n_with").alias("n_b"))
    pairs = a.join(b, (a["order_no"] == b["order_no"]) & (F.col("product_a") < F.col("product_b"))).groupBy(
        "product_a", "product_b", "n_a", "n_b"
    ).agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= min_orders)
    n = F.lit(float(n_baskets))
    support = F.col("n_orders").cast("double") / n
    return pairs.select(
        "product_a", "product_b", "n_orders", support.alias("support"),
        (support / (F.col("n_a") / n * (F.col("n_b") / n))).alias("lift"),
    )


# ---------------------------------------------------------------- entry points

def run_sales_monthly_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_monthly_summary(t.order_lines, t.stores, t.product_master)


def run_sales_subtotals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_subtotals(t.order_lines, t.stores, t.product_master)


def run_sales_growth(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_growth(t.order_lines, t.stores, t.product_master)


def run_sales_running_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_running_totals(t.order_lines, t.product_master)


def run_top_products_by_region(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top_products_by_region(t.order_lines, t.stores)


def run_product_abc_class(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return product_abc_class(t.order_lines, t.product_master)


def run_brand_channel_pivot(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return brand_channel_pivot(t.order_lines, t.stores, t.product_master)


def run_sales_time_heatmap(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sales_time_heatmap(t.order_lines, t.stores)


def run_store_sales_ranking(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return store_sales_ranking(t.order_lines, t.stores)


def run_discount_depth(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return discount_depth(t.order_lines, t.product_master)


def run_late_row_restatement(spark: SparkSession, base: str) -> DataFrame:
    return late_row_restatement(Tables(spark, base).order_lines)


def run_new_product_launch_tracking(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return new_product_launch_tracking(t.order_lines, t.product_master)


def run_basket_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return basket_pair_counts(Tables(spark, base).order_lines)
