"""Goods that are missing where they sell, or sold where they shouldn't be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start
from cpgspark.plans.clean import paid_lines
from cpgspark.plans.reports import validated_reports
from cpgspark.sources.tables import Tables

MONEY = "decimal(38,2)"


def stockout_detection(order_lines: DataFrame, unlikely: float = 0.01) -> DataFrame:
    """Gaps in a product's sales in a store that are too long to be chance, with the units lost.

    A pair of store and product that sells on a share ``s`` of its days has a
    given gap of ``d`` days by chance with ``(1 - s) ** d``. Lines are summed per
    day first, so a pair never has more rows than there are days.
    """
    sold = (
        paid_lines(order_lines).groupBy("store_id", "product_id", F.col("order_ts").cast("date").alias("day"))
        .agg(F.sum("qty").alias("qty")).where("qty > 0")
    )
    pair = Window.partitionBy("store_id", "product_id")
    span = F.date_diff(F.max("day").over(pair), F.min("day").over(pair)) + 1
    gaps = sold.select(
        "store_id", "product_id", "day", F.lead("day").over(pair.orderBy("day")).alias("next"),
        span.alias("span"), F.count(F.lit(1)).over(pair).alias("selling"), F.sum("qty").over(pair).alias("units"),
    ).withColumn("days", F.date_diff("next", "day") - 1).where("days > 0")
    chance = F.round(F.pow(1 - F.col("selling") / F.col("span"), F.col("days")), 6)
    return gaps.withColumn("chance", chance).where(F.col("chance") < unlikely).select(
        "store_id", "product_id", F.date_add("day", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
        "days", "chance", (F.col("days") * F.col("units") / F.col("span")).alias("lost_units"),
    )


def _code(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def distributor_diversion(reports: DataFrame, stores: DataFrame) -> DataFrame:
    """Each distributor's monthly sell-out by whose territory the stores are in.

    ``own``: stores that the distributor serves. ``other``: another one serves
    them. ``direct``: served without a distributor. ``unknown``: no store, or more
    than one, has the reported code.
    """
    served = stores.groupBy(_code(F.col("store_code")).alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.min("distributor_code").alias("served_by")
    ).where("n = 1")
    lines = validated_reports(reports).where("status = 'ok'").withColumn("code", _code(F.col("store_text")))
    territory = (
        F.when(F.col("n").isNull(), "unknown")
        .when(F.col("served_by").isNull(), "direct")
        .when(F.col("served_by") == F.col("distributor_code"), "own")
        .otherwise("other")
    )
    found = lines.join(served, "code", "left").withColumn("territory", territory)
    sums = found.groupBy("distributor_code", month_start(F.col("sale_date_v")).alias("month"), "territory", "served_by").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("pieces").cast("bigint").alias("pieces"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )
    whole = F.sum("amount").over(Window.partitionBy("distributor_code", "month"))
    return sums.withColumn("share", F.when(whole != 0, F.col("amount").cast("double") / whole.cast("double")))


# ---------------------------------------------------------------- entry points

def run_stockout_detection(spark: SparkSession, base: str) -> DataFrame:
    return stockout_detection(Tables(spark, base).order_lines)


def run_distributor_diversion(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return distributor_diversion(t.distributor_reports, t.stores)
