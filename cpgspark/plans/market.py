"""Market data: the retail-audit panel (shares, concentration, price index,
distribution efficiency) and market views from own sales lines (price
bands, brand penetration, approximate buyer counts and price quantiles).

The panel is restated: a later release of a cell replaces the earlier one.
Brand spellings vary in case and trailing spaces, so a cell's brand key is
the trimmed, upper-cased brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start, year_of
from cpgspark.operators.dedup import latest_per_key
from cpgspark.plans.clean import member_paid_lines, paid_lines, with_product
from cpgspark.session import checkpointed, job_dir
from cpgspark.sources.optional import read_if_exists
from cpgspark.sources.sinks import read_back, write_periods
from cpgspark.sources.tables import Tables

MONEY = "decimal(38,2)"
CELL = ("period", "market", "channel", "category")
PANEL_COLUMNS = ("period", "market", "channel", "category", "brand", "release_no", "value_sales",
                 "volume_units", "weighted_distribution")


def latest_panel(panel: DataFrame) -> DataFrame:
    """One row per cell (period, market, channel, category, brand key): the
    highest release, ties by later release time, then larger row id. The
    brand keeps the winning row's spelling, trimmed."""
    keyed = panel.withColumn("_brand_key", F.upper(F.trim(F.col("brand"))))
    order = (F.col("release_no").desc(), F.col("released_at").desc(), F.col("panel_row_id").desc())
    latest = latest_per_key(keyed, [*CELL, "_brand_key"], order)
    return latest.withColumn("brand", F.trim(F.col("brand"))).drop("_brand_key")


def market_panel_load(panel: DataFrame, target: str) -> DataFrame:
    """Write the latest-release panel partitioned by period and return it.

    A delivery may hold some cells only, as restatements do: it is merged with
    the stored cells of its periods, and those periods alone are rewritten.
    """
    columns = [*PANEL_COLUMNS, "released_at", "panel_row_id"]
    rows = panel.select(*columns)
    stored = read_if_exists(panel.sparkSession, target)
    if stored is not None:
        periods = panel.select("period").distinct()
        rows = rows.unionByName(stored.join(periods, "period", "left_semi").select(*columns))
    write_periods(checkpointed(latest_panel(rows)), target, ["period"])
    return read_back(panel.sparkSession, target, list(PANEL_COLUMNS))


def _panel_brands(panel: DataFrame) -> DataFrame:
    return latest_panel(panel).withColumn("brand", F.upper(F.trim(F.col("brand"))))


def market_share(panel: DataFrame) -> DataFrame:
    """Value and volume share of each brand per category and year, value rank
    and change in value share against the brand's previous year."""
    cells = _panel_brands(panel)
    per = cells.groupBy("category", year_of(F.col("period")).alias("year"), "brand").agg(
        F.sum("value_sales").cast(MONEY).alias("value"), F.sum("volume_units").alias("_volume")
    )
    cat = Window.partitionBy("category", "year")
    share = F.col("value").cast("double") / F.sum("value").over(cat).cast("double")
    vol_share = F.col("_volume").cast("double") / F.sum("_volume").over(cat).cast("double")
    rank = F.row_number().over(cat.orderBy(F.col("value").desc_nulls_last(), F.col("brand").asc()))
    out = per.select(
        "category", "year", "brand", "value",
        F.when(F.sum("value").over(cat) != 0, share).alias("value_share"),
        F.when(F.sum("_volume").over(cat) != 0, vol_share).alias("volume_share"),
        rank.cast("int").alias("value_rank"),
    )
    prev = F.first("value_share").over(Window.partitionBy("category", "brand").orderBy("year").rangeBetween(-1, -1))
    return out.withColumn("share_change", F.col("value_share") - prev)


def market_concentration(panel: DataFrame, top_n: int = 4) -> DataFrame:
    """Brand count, combined share of the top ``top_n`` and Herfindahl index per category and year."""
    shares = market_share(panel)
    return shares.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("n_brands"),
        F.sum(F.when(F.col("value_rank") <= top_n, F.col("value_share"))).alias("top4_share"),
        (F.sum(F.col("value_share") * F.col("value_share")) * 10000).alias("hhi"),
    )


def price_index(panel: DataFrame) -> DataFrame:
    """100 x brand price / category price per market, category and year (price = value / volume)."""
    cells = _panel_brands(panel).where(
        F.col("value_sales").isNotNull() & F.col("volume_units").isNotNull() & (F.col("volume_units") > 0)
    )
    per = cells.groupBy("market", "category", year_of(F.col("period")).alias("year"), "brand").agg(
        F.sum("value_sales").alias("_v"), F.sum("volume_units").alias("_q")
    )
    cat = Window.partitionBy("market", "category", "year")
    price = F.col("_v").cast("double") / F.col("_q").cast("double")
    cat_price = F.sum("_v").over(cat).cast("double") / F.sum("_q").over(cat).cast("double")
    return per.select("market", "category", "year", "brand", price.alias("price"), (100 * price / cat_price).alias("index"))


def share_per_distribution_point(panel: DataFrame) -> DataFrame:
    """Own-brand value share per market, category and month divided by its
    mean weighted distribution (sales efficiency per point of distribution)."""
    cells = _panel_brands(panel)
    per = cells.groupBy("market", "category", "period", "brand").agg(
        F.sum("value_sales").alias("_v"),
        F.avg("weighted_distribution").alias("distribution"),
        F.max(F.col("own_brand").cast("int")).alias("_own"),
    )
    total = F.sum("_v").over(Window.partitionBy("market", "category", "period"))
    share = F.when(total != 0, F.col("_v").cast("double") / total.cast("double"))
    out = per.withColumn("value_share", share).where(F.col("_own") == 1)
    eff = F.when(F.col("distribution") != 0, 100 * F.col("value_share") / F.col("distribution"))
    return out.select("market", "category", "period", "brand", "value_share", "distribution", eff.alias("efficiency"))


# Upper edges of the unit-price bands b1 to b4; b5 is open-ended.
PRICE_EDGES = (10, 30, 60, 120)


def _priced_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    lines = paid_lines(order_lines).where(F.col("line_amount").isNotNull() & (F.col("qty") > 0))
    return with_product(lines, products, "category", "brand")


def price_bands(order_lines: DataFrame, products: DataFrame, edges=PRICE_EDGES) -> DataFrame:
    """Quantity, net and value share per unit-price band, category and year.

    The band test compares ``line_amount`` with ``edge x qty`` in exact
    decimals instead of dividing.
    """
    lines = _priced_lines(order_lines, products)
    band = F.lit(f"b{len(edges) + 1}")
    for i in reversed(range(len(edges))):
        band = F.when(F.col("line_amount") < F.col("qty") * edges[i], F.lit(f"b{i + 1}")).otherwise(band)
    per = lines.groupBy("category", year_of(F.col("order_ts")).alias("year"), band.alias("band")).agg(
        F.sum("qty").cast("bigint").alias("qty"), F.sum("line_amount").cast(MONEY).alias("net")
    )
    total = F.sum("net").over(Window.partitionBy("category", "year"))
    return per.withColumn("value_share", F.when(total != 0, F.col("net").cast("double") / total.cast("double")))


def member_penetration(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of a category's member buyers who bought each brand, and orders per buyer, per year."""
    lines = member_paid_lines(order_lines).join(products.select("product_id", "category", "brand"), "product_id")
    lines = lines.withColumn("year", year_of(F.col("order_ts")))
    per = lines.groupBy("category", "year", "brand").agg(
        F.count_distinct("member_id").alias("buyers"), F.count_distinct("order_no").alias("_orders")
    )
    cat = lines.groupBy("category", "year").agg(F.count_distinct("member_id").alias("_cat_buyers"))
    out = per.join(cat, ["category", "year"])
    return out.select(
        "category", "year", "brand", "buyers",
        (F.col("buyers") / F.col("_cat_buyers")).alias("penetration"),
        (F.col("_orders") / F.col("buyers")).alias("orders_per_buyer"),
    )


def approx_brand_buyers(order_lines: DataFrame, products: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct member buyers per brand and month (HLL sketches).

    Sketches merge across tasks, so the count never needs the distinct ids
    of a group in one place. Small groups stay in the sketch's exact list
    mode; large ones use 2^lg_k registers (relative standard error about
    1.04 / sqrt(2^lg_k), 0.4% at the default).
    """
    lines = with_product(member_paid_lines(order_lines), products, "brand")
    return lines.groupBy("brand", month_start(F.col("order_ts")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_k)).cast("bigint").alias("buyers")
    )


def approx_price_quantiles(order_lines: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of unit price per category and month.

    ``percentile_approx`` keeps a mergeable summary per group whose rank
    error is at most ``1 / accuracy`` of the group's rows.
    """
    lines = _priced_lines(order_lines, products)
    unit = (F.col("line_amount") / F.col("qty")).cast("double")
    agg = lines.groupBy("category", month_start(F.col("order_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(unit, [0.5, 0.9], accuracy).alias("_q")
    )
    return agg.select("category", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# ---------------------------------------------------------------- entry points

def run_market_panel_load(spark: SparkSession, base: str) -> DataFrame:
    return market_panel_load(Tables(spark, base).market_panel, job_dir(spark, "market_panel", base))


def run_market_share(spark: SparkSession, base: str) -> DataFrame:
    return market_share(Tables(spark, base).market_panel)


def run_market_concentration(spark: SparkSession, base: str) -> DataFrame:
    return market_concentration(Tables(spark, base).market_panel)


def run_price_index(spark: SparkSession, base: str) -> DataFrame:
    return price_index(Tables(spark, base).market_panel)


def run_share_per_distribution_point(spark: SparkSession, base: str) -> DataFrame:
    return share_per_distribution_point(Tables(spark, base).market_panel)


def run_price_bands(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_bands(t.order_lines, t.product_master)


def run_member_penetration(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return member_penetration(t.order_lines, t.product_master)


def run_approx_brand_buyers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx_brand_buyers(t.order_lines, t.product_master)


def run_approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx_price_quantiles(t.order_lines, t.product_master)
