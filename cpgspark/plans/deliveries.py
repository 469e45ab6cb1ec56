"""Sales lines taken in one delivery at a time, with a log of what each delivery changed.

A delivery may hold new lines, corrections of lines from earlier deliveries,
and lines whose correction moves them to another month. Three tables stay
current below one folder, and none is ever computed anew from all lines:

* ``versions`` keeps each delivery's lines beside what it replaced: the month
  and net of the line's version before. Partitioned by delivery and by a hash
  bucket of the line key, so the search for earlier versions reads only key
  columns of buckets that the delivery touches.
* ``clean`` holds the current version of every line by order month. Only the
  months that a delivery touches are read and written.
* ``log`` has what each delivery changed per month. ``monthly_sales`` adds it up.

A delivery is compared with the ones before it alone, and replaces only what an
earlier run of itself has written. So loading it again changes nothing, also
after a run that stopped halfway. A delivery that comes with other rows than at
first needs the later ones to be loaded again too, as they build on it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start
from cpgspark.plans.clean import LINE_KEY, latest_lines
from cpgspark.session import checkpointed, job_dir
from cpgspark.sources.optional import read_if_exists
from cpgspark.sources.sinks import read_periods, write_periods, write_table
from cpgspark.sources.tables import Tables

BUCKETS = 8  # a store of many terabytes takes a thousand or more


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*LINE_KEY), F.lit(buckets)).cast("int")


def _net() -> Column:
    return F.when(F.col("status") != "cancelled", F.coalesce("line_amount", F.lit(0))).otherwise(0).cast("decimal(18,2)")


def versions_before(spark: SparkSession, target: str, delivery: date, buckets: list[int]) -> DataFrame | None:
    """Month and net of each line of the ``buckets`` as the deliveries before ``delivery`` left it."""
    stored = read_if_exists(spark, f"{target}/versions")
    if stored is None:
        return None
    earlier = stored.where((F.col("delivery") < F.lit(delivery)) & F.col("bucket").isin(buckets))
    last = F.max_by(F.struct("order_month", "net"), "delivery").alias("before")
    return earlier.groupBy(*LINE_KEY).agg(last)


def load_delivery(rows: DataFrame, delivery: date, target: str, buckets: int = BUCKETS) -> None:
    """Brings the tables below ``target`` up to date with the ``rows`` of one delivery."""
    spark = rows.sparkSession
    batch = latest_lines(rows).withColumns({"order_month": month_start(F.col("order_ts")), "net": _net(), "bucket": _bucket(buckets)})
    touched = [r["bucket"] for r in rows.select(_bucket(buckets).alias("bucket")).distinct().collect()]
    before = versions_before(spark, target, delivery, touched)
    nothing = F.lit(None).cast("struct<order_month:date,net:decimal(18,2)>")
    batch = batch.withColumn("before", nothing) if before is None else batch.join(before, list(LINE_KEY), "left")
    own = f"{target}/versions/delivery={delivery}"
    batch.write.mode("overwrite").partitionBy("bucket").parquet(own)  # reads other deliveries alone

    versions = spark.read.schema(batch.schema).parquet(own).withColumn("delivery", F.lit(delivery))
    changes = delivery_changes(versions)
    months = changes.collect()  # a row per month that the delivery touches
    log = spark.createDataFrame(months, changes.schema).coalesce(1)
    write_periods(log, f"{target}/log", ["delivery"])
    sums = spark.read.schema(changes.schema).parquet(f"{target}/log").groupBy("month").agg(F.sum("net_change").cast("decimal(38,2)").alias("net"))
    write_table(sums, f"{target}/monthly_sales")

    current, stored = versions.drop("net", "bucket", "before"), read_periods(spark, f"{target}/clean", "order_no")
    if stored is not None:
        kept = stored.where(F.col("order_month").isin([r["month"] for r in months]))
        # a line that a later delivery holds already stays as it is
        later = kept.where(F.col("delivery") > F.lit(delivery)).select(*LINE_KEY)
        current = current.join(later, list(LINE_KEY), "left_anti")
        current = checkpointed(kept.join(current.select(*LINE_KEY), list(LINE_KEY), "left_anti").unionByName(current))
    left = log.where("moved_out > 0").select(F.col("month").alias("order_month")) if any(r["moved_out"] for r in months) else None
    write_periods(current, f"{target}/clean", ["order_month"], left)


def delivery_changes(versions: DataFrame) -> DataFrame:
    """Per month what one delivery added, corrected and changed in net.

    Each line counts in its month after the delivery; its net before leaves the
    month where it was.
    """
    none = F.lit(0).cast("decimal(18,2)")
    after = F.struct(F.col("order_month").alias("month"), F.when(F.col("before").isNull(), 1).otherwise(0).alias("new"),
                     F.when(F.col("before").isNull(), 0).otherwise(1).alias("corrected"), F.lit(0).alias("out"), F.col("net").alias("net"))
    before = F.struct(F.col("before.order_month").alias("month"), F.lit(0).alias("new"), F.lit(0).alias("corrected"),
                      F.when(F.col("before.order_month") != F.col("order_month"), 1).otherwise(0).alias("out"),
                      (none - F.col("before.net")).cast("decimal(18,2)").alias("net"))
    effects = versions.select("delivery", F.explode(F.array(after, before)).alias("e")).where("e.month is not null")
    return effects.groupBy("delivery", F.col("e.month").alias("month")).agg(
        F.sum("e.new").alias("new_lines"), F.sum("e.corrected").alias("corrected_lines"),
        F.sum("e.out").alias("moved_out"), F.sum("e.net").cast("decimal(38,2)").alias("net_change"),
    )


def sales_delivery_log(order_lines: DataFrame, target: str, buckets: int = BUCKETS) -> DataFrame:
    """Loads all deliveries in order, one per month in which lines were loaded, and returns the log.

    The lines are first stored by delivery, so each load reads its own lines only."""
    spark, incoming = order_lines.sparkSession, f"{target}/incoming"
    loaded = month_start(F.col("loaded_at"))
    write_periods(order_lines.withColumn("delivery", loaded), incoming, ["delivery"])
    for delivery in sorted(r["d"] for r in order_lines.select(loaded.alias("d")).distinct().collect()):
        load_delivery(spark.read.schema(order_lines.schema).parquet(f"{incoming}/delivery={delivery}"), delivery, target, buckets)
    return spark.read.parquet(f"{target}/log").select("delivery", "month", "new_lines", "corrected_lines", "net_change")


# ---------------------------------------------------------------- entry points

def run_sales_delivery_log(spark: SparkSession, base: str) -> DataFrame:
    return sales_delivery_log(Tables(spark, base).order_lines, job_dir(spark, "sales_deliveries", base))
