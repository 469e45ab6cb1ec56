"""Splitting amounts across targets to the cent (largest remainder method)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_to_cents(
    pools: DataFrame,
    drivers: DataFrame,
    keys: Sequence[str],
    target: str,
    amount: str = "amount",
    driver: str = "driver",
    out: str = "allocated",
) -> DataFrame:
    """Split each pool's ``amount`` over its targets in proportion to ``driver``.

    Works in whole cents on the absolute amount: every share is floored, and
    the cents left over go one each to the largest remainders (ties by
    target ascending); the sign is restored at the end, so the parts add up
    to the pool exactly. Only positive drivers take part. A pool without any
    positive driver keeps its whole amount on one row with a null target.
    Pool keys match null-safely.
    """
    pos = drivers.where(F.col(driver) > 0).select(*keys, target, F.col(driver).cast("decimal(38,6)").alias("_d"))
    cond = [pools[k].eqNullSafe(pos[k]) for k in keys]
    joined = pools.alias("p").join(pos.alias("d"), cond, "left").select(
        *[F.col(f"p.{k}").alias(k) for k in keys],
        F.col(f"d.{target}").alias(target),
        F.col("d._d").alias("_d"),
        F.col(f"p.{amount}").alias("_amt"),
    )
    by_pool = Window.partitionBy(*keys)
    # Whole cents of the pool and the driver scaled to an integer, so that
    # floor and remainder below are exact integer arithmetic.
    cents = (F.abs(F.col("_amt")) * 100).cast("decimal(38,0)")
    d_int = (F.col("_d") * 1000000).cast("decimal(38,0)")
    with_share = joined.withColumn("_cents", cents).withColumn("_dint", d_int)
    with_share = with_share.withColumn("_prod", (F.col("_cents") * F.col("_dint")).cast("decimal(38,0)"))
    with_share = with_share.withColumn("_total", F.sum("_dint").over(by_pool).cast("decimal(38,0)"))
    with_share = with_share.withColumn("_rem", F.col("_prod") % F.col("_total"))
    with_share = with_share.withColumn(
        "_floor", ((F.col("_prod") - F.col("_rem")) / F.col("_total")).cast("decimal(38,0)")
    )
    left_over = F.col("_cents") - F.sum("_floor").over(by_pool)
    order = Window.partitionBy(*keys).orderBy(F.col("_rem").desc(), F.col(target).asc())
    with_share = with_share.withColumn("_left", left_over).withColumn("_pos", F.row_number().over(order))
    share_cents = F.col("_floor") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0)
    sign = F.when(F.col("_amt") < 0, -1).otherwise(1)
    allocated = F.when(F.col("_d").isNull(), F.col("_amt")).otherwise(sign * share_cents / 100)
    return with_share.select(*keys, target, allocated.cast("decimal(38,2)").alias(out))
