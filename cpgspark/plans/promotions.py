"""What promotions added to sales: units beyond those that would have sold anyway, against the discount given.

What would have sold anyway is never seen, so it is estimated:

* ``festival``: the days of the November shopping festival against the four
  weeks before and after them.
* ``discount``: a brand's other weeks against the rest of the market in the same
  weeks. The more a brand sells in weeks of deep discounts, after the market's
  ups and downs are taken out, the more its discounts add.

Each estimate comes with a test: ``significant`` is true if chance alone would
hardly show such an uplift. All sums are taken over brand and day in one pass;
what follows works on at most one row per brand and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.plans.clean import paid_lines, with_product
from cpgspark.session import checkpointed
from cpgspark.sources.tables import Tables

FIRST_DAY, LAST_DAY = (11, 1), (11, 11)  # month and day of the festival
AROUND = 28  # days on either side that show ordinary sales
ROUNDS = 5  # after which the brands' estimates hardly change
SURE = 3  # standard errors beyond which an uplift isn't put down to chance


def daily_brand_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, net and discount per brand and day of paid lines."""
    lines = with_product(paid_lines(order_lines), products, "brand")
    return lines.groupBy("brand", F.col("order_ts").cast("date").alias("day")).agg(
        F.sum("qty").cast("double").alias("units"), F.coalesce(F.sum("line_amount"), F.lit(0)).cast("double").alias("net"),
        F.sum("discount_amt").cast("double").alias("discount"),
    )


def _festival(day: Column) -> tuple[Column, Column]:
    return F.make_date(F.year(day), *map(F.lit, FIRST_DAY)), F.make_date(F.year(day), *map(F.lit, LAST_DAY))


def _result(promotion: str, uplift: Column, error: Column) -> list[Column]:
    price = F.try_divide(F.col("net"), F.col("units"))
    return [
        F.lit(promotion).alias("promotion"), "brand", "year", F.round("units", 2).alias("units"), F.round(F.col("units") - uplift, 2).alias("expected_units"),
        F.round(uplift, 2).alias("uplift_units"), F.round(uplift * price, 2).alias("uplift_net"), F.round("discount", 2).alias("discount_given"),
        F.round(F.try_divide(uplift * price, F.col("discount")), 4).alias("uplift_per_discount"), F.coalesce(F.abs(uplift) > SURE * error, F.lit(False)).alias("significant"),
    ]


def festival_uplift(daily: DataFrame) -> DataFrame:
    """Festival sales per brand and year beyond as many ordinary days; days without sales count as 0."""
    first, last = _festival(F.col("day"))
    inside = F.col("day").between(first, last)
    near = F.col("day").between(F.date_sub(first, AROUND), F.date_add(last, AROUND)) & ~inside
    days = lambda c: F.datediff(c, F.lit("1970-01-01").cast("date"))
    # the data may begin or end within the days around
    span = daily.agg(F.min("day").alias("from"), F.max("day").alias("to"))
    sums = daily.groupBy("brand", F.year("day").alias("year")).agg(
        *[F.sum(F.when(inside, F.col(c))).alias(c) for c in ("units", "net", "discount")],
        F.sum(F.when(near, F.col("units"))).alias("s1"), F.sum(F.when(near, F.col("units") * F.col("units"))).alias("s2"),
    ).where("units is not null").join(F.broadcast(span))
    start, end = F.make_date("year", *map(F.lit, FIRST_DAY)), F.make_date("year", *map(F.lit, LAST_DAY))
    before = F.greatest(F.lit(0), F.least(F.lit(AROUND), days(start) - days(F.col("from"))))
    after = F.greatest(F.lit(0), F.least(F.lit(AROUND), days(F.col("to")) - days(end)))
    length, n = days(end) - days(start) + 1, before + after
    mean = F.try_divide(F.coalesce("s1", F.lit(0.0)), n)
    spread = F.try_divide(F.coalesce("s2", F.lit(0.0)) - n * mean * mean, n - 1)
    return sums.select(*_result("festival", F.col("units") - length * mean, F.sqrt(F.greatest(spread, F.lit(0.0)) * (length + length * length / n))))


def _with_fit(df: DataFrame, fit: DataFrame) -> DataFrame:
    fit = fit.withColumnRenamed("brand", "_brand")
    return df.join(fit, F.col("brand").eqNullSafe(F.col("_brand"))).drop("_brand")


def _against_market(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds the ``base`` that other brands' ``plain`` units lead one to expect; fits how sales over it follow discounts."""
    own = Window.partitionBy("brand")
    market = df.groupBy("week").agg(F.sum("plain").alias("market"))
    df = df.drop("base").join(market, "week").withColumn("others", F.col("market") - F.col("plain")).drop("market")
    df = df.withColumn("base", F.try_divide(F.sum("plain").over(own) * F.col("others"), F.sum("others").over(own))).drop("others")
    df = df.withColumn("ratio", F.try_divide("units", "base"))
    left = F.regr_syy("ratio", "depth") * (1 - F.regr_r2("ratio", "depth"))
    error = F.sqrt(F.try_divide(left, F.regr_sxx("ratio", "depth") * (F.regr_count("ratio", "depth") - 2)))
    fit = df.groupBy("brand").agg(F.regr_slope("ratio", "depth").alias("slope"), error.alias("error"))
    return df.drop("ratio"), fit


def discount_uplift(daily: DataFrame) -> DataFrame:
    """Units that discounts added per brand and year, from how sales follow the depth of discounts."""
    week = F.date_trunc("week", "day").cast("date")
    first, last = _festival(week)
    ordinary = (F.date_add(week, 6) < first) | (week > last)
    weekly = daily.where(ordinary).groupBy("brand", week.alias("week")).agg(F.year(F.min("day")).alias("year"), *[F.sum(c).alias(c) for c in ("units", "net", "discount")])
    depth = F.coalesce(F.try_divide(F.col("discount"), F.col("net") + F.col("discount")), F.lit(0.0))
    df = weekly.withColumns({"depth": depth, "plain": F.col("units")})
    for _ in range(ROUNDS):
        # discounts of other brands are taken out of the market, as far as they are known by now
        df, fit = _against_market(checkpointed(df))
        slope = F.greatest(F.col("slope") * F.col("depth"), F.lit(-0.5))
        df = _with_fit(df, fit.select("brand", "slope")).withColumn("plain", F.col("units") / (1 + F.coalesce(slope, F.lit(0.0)))).drop("slope")
    promoted = df.groupBy("brand", "year").agg(
        *[F.sum(c).alias(c) for c in ("units", "net", "discount")], F.sum(F.col("depth") * F.col("base")).alias("exposure")
    )
    return _with_fit(promoted, fit).select(*_result("discount", F.col("slope") * F.col("exposure"), F.col("error") * F.col("exposure")))


def promotion_uplift(daily: DataFrame) -> DataFrame:
    """Both kinds of promotion per brand and year."""
    return festival_uplift(daily).unionByName(discount_uplift(daily))


# ---------------------------------------------------------------- entry points

def run_promotion_uplift(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return promotion_uplift(daily_brand_sales(t.order_lines, t.product_master))
