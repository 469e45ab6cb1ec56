"""Streaming jobs: event deduplication, the latest-version sales line table
and live hourly store sales with a lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start
from cpgspark.plans.clean import LINE_KEY, version_order
from cpgspark.session import checkpointed, job_dir
from cpgspark.sources.optional import read_if_exists
from cpgspark.sources.schemas import schema_of
from cpgspark.sources.sinks import read_periods, write_periods
from cpgspark.streaming.merge import merge_distinct, merge_latest

EVENT_COLUMNS = ("event_id", "device_id", "member_id", "session_id", "event_ts", "received_at", "event_type",
                 "product_id", "props")
LINE_COLUMNS = ("order_no", "line_no", "order_ts", "product_id", "qty", "line_amount", "status", "loaded_at")


def _source(spark: SparkSession, table: str, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def event_stream_dedup(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Write every app event once (its earliest delivery) to ``target``,
    partitioned by event date, however often and late it is redelivered."""
    stream = _source(spark, "app_events", source, files_per_batch).withColumn("event_date", F.to_date("event_ts"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_latest(batch, target, ["event_id"], [F.col("received_at").asc()], "event_date")

    _run(stream, apply, checkpoint)
    return read_periods(spark, target, "event_id").select(*EVENT_COLUMNS)


def order_lines_stream_load(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the table of latest sales line versions current from a stream of loads."""
    stream = _source(spark, "order_lines", source, files_per_batch).withColumn(
        "order_month", month_start(F.col("order_ts"))
    )

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_latest(batch, target, list(LINE_KEY), version_order(batch.columns), "order_month")

    _run(stream, apply, checkpoint)
    return read_periods(spark, target, "order_no").select(*LINE_COLUMNS)


def live_store_sales(
    spark: SparkSession, source: str, target: str, checkpoint: str, late_hours: int = 48,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Hourly net sales per store, accepting lines up to ``late_hours`` after the end of their hour.

    Per micro-batch: late lines go to ``target/late_lines``; accepted lines
    are merged into ``target/accepted`` (latest accepted version per line,
    so a late version never replaces an accepted one); then the hourly
    totals of every day touched are recomputed from the accepted lines and
    replaced in ``target/hourly``. Cancelled latest versions count nothing.
    """
    hour = F.date_trunc("hour", F.col("order_ts"))
    stream = _source(spark, "order_lines", source, files_per_batch).withColumn("hour", hour).withColumn(
        "order_date", F.to_date("order_ts")
    )
    deadline = F.col("hour") + F.expr(f"INTERVAL {late_hours + 1} HOURS")
    accepted_path, late_path, hourly_path = f"{target}/accepted", f"{target}/late_lines", f"{target}/hourly"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        late = F.col("loaded_at") > deadline
        merge_distinct(batch.where(late).withColumn("load_date", F.to_date("loaded_at")), late_path, "load_date")
        on_time = batch.where(~late)
        days = on_time.select("order_date")
        stored = read_periods(spark, accepted_path, "order_no")
        if stored is not None:
            # days that held an earlier version of a line in this batch change too
            days = days.union(stored.join(on_time.select(*LINE_KEY), list(LINE_KEY), "left_semi").select("order_date"))
        days = checkpointed(days.distinct())
        merge_latest(on_time, accepted_path, list(LINE_KEY), version_order(on_time.columns), "order_date")
        lines = read_periods(spark, accepted_path, "order_no").join(days, "order_date", "left_semi")
        live = F.col("status") != "cancelled"
        # hours whose lines are all cancelled keep a row with n_lines 0, so the
        # day's partition is always rewritten and never keeps stale totals
        hourly = lines.groupBy("order_date", "store_id", "hour").agg(
            F.count(F.when(live, 1)).alias("n_lines"),
            F.sum(F.when(live, F.col("line_amount"))).cast("decimal(38,2)").alias("net"),
        )
        write_periods(checkpointed(hourly), hourly_path, ["order_date"], days)

    _run(stream, apply, checkpoint)
    out = read_if_exists(spark, hourly_path)
    if out is None:
        return spark.createDataFrame([], "store_id bigint, hour timestamp_ntz, n_lines bigint, net decimal(38,2)")
    return out.where(F.col("n_lines") > 0).select("store_id", "hour", "n_lines", "net")


def table_glob(base: str, table: str) -> str:
    """A stream source matching exactly one stored table file (file sources need a folder or a glob)."""
    return f"{base.rstrip('/')}/{table}.parque[t]"


def stream_dir(spark: SparkSession, job: str, base: str, table: str) -> str:
    """Folder of a stream's tables and progress over one state of its source file.

    A file that was replaced is another source: progress noted for the old one
    would hide the new rows.
    """
    files = spark.read.format("binaryFile").load(table_glob(base, table)).select("path", "modificationTime", "length")
    return job_dir(spark, job, base, str(sorted(tuple(r) for r in files.collect())))


def run_event_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    root = stream_dir(spark, "event_stream_dedup", base, "app_events")
    return event_stream_dedup(spark, table_glob(base, "app_events"), f"{root}/events", f"{root}/_checkpoint")


def run_order_lines_stream_load(spark: SparkSession, base: str) -> DataFrame:
    root = stream_dir(spark, "order_lines_stream", base, "order_lines")
    return order_lines_stream_load(spark, table_glob(base, "order_lines"), f"{root}/lines", f"{root}/_checkpoint")


def run_live_store_sales(spark: SparkSession, base: str) -> DataFrame:
    root = stream_dir(spark, "live_store_sales", base, "order_lines")
    return live_store_sales(spark, table_glob(base, "order_lines"), f"{root}/tables", f"{root}/_checkpoint")
