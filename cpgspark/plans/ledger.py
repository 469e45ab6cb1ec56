"""The expense ledger as it arrives: exports delivered as text files, and what each
accounting period looked like at its close and looks like now.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cpgspark.functions.periods import month_start
from cpgspark.plans.profit import DUPLICATE_FIELDS
from cpgspark.session import checkpointed, fresh_dir
from cpgspark.sources.files import CORRUPT, read_extract
from cpgspark.sources.schemas import schema_of
from cpgspark.sources.sinks import read_periods, upsert_periods, write_periods
from cpgspark.sources.tables import Tables

# Quotes inside a field are doubled, and a quoted field may hold line breaks.
FORMAT_OPTIONS = {"csv": {"multiLine": "true", "escape": '"'}, "json": {"lineSep": "\n"}}


def ledger_files_load(spark: SparkSession, deliveries: Mapping[str, str], target: str) -> DataFrame:
    """Load ledger exports into ``target`` and return every record that it holds.

    ``deliveries`` maps a format (``csv`` with a header, or ``json`` lines) to
    its files. Records that fit the ledger's columns go to ``entries`` by
    period, with empty text as null. The others go to ``quarantine`` with their
    text as delivered. Each file's records replace those of its last load, so
    loading a file again changes nothing.
    """
    schema = schema_of("expense_ledger")

    def records(fmt: str, path: str) -> DataFrame:
        rows = read_extract(spark, path, fmt, schema, FORMAT_OPTIONS[fmt])
        fits = F.col(CORRUPT).isNull()
        value = lambda f: F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, StringType) else F.col(f.name)
        return rows.select(
            *[F.when(fits, value(f)).alias(f.name) for f in schema],
            F.when(fits, "ok").otherwise("malformed").alias("status"),
            F.col(CORRUPT).alias("raw_text"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").cast("date").alias("delivered_on"),
        )

    parts = [records(fmt, path) for fmt, path in deliveries.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = checkpointed(rows)
    tables = (("ok", f"{target}/entries", "period"), ("malformed", f"{target}/quarantine", "delivered_on"))
    for status, path, part in tables:
        upsert_periods(rows.where(F.col("status") == status), path, "source_file", part, delivered=rows)
    held = [_held(spark, path, rows.schema) for _, path, _ in tables]
    return held[0].unionByName(held[1]).drop("source_file", "delivered_on")


def _held(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that may hold no file yet, without the marks of emptied partitions."""
    return spark.read.schema(schema).parquet(path).where("source_file is not null")


def period_closings(ledger: DataFrame, reversals: DataFrame) -> DataFrame:
    """Per period and account: the amount at the period's close and the amount now.

    An entry counts unless it is a reversal, was reversed, or repeats another
    one; at the close, only what was posted by then matters. ``reversals`` holds
    all reversals, which may be booked to other periods than their entries.
    """
    reversed_on = reversals.groupBy(F.col("reverses_entry_id").alias("entry_id")).agg(F.min("posting_date").alias("reversed_on"))
    close = F.last_day("period")
    late = F.col("posting_date") > close
    entry = F.col("reverses_entry_id").isNull()
    # equal bookings share their amount, so one row per booking is enough
    bookings = ledger.join(reversed_on, "entry_id", "left").groupBy(*DUPLICATE_FIELDS).agg(
        F.bool_or(entry & F.col("reversed_on").isNull()).alias("counts"),
        F.bool_or(entry & ~late & (F.col("reversed_on").isNull() | (F.col("reversed_on") > close))).alias("counted"),
        F.count_if(late).alias("late"),
    )
    total = lambda flag: F.coalesce(F.sum(F.when(F.col(flag), F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
    return bookings.groupBy(month_start(F.col("period")).alias("period"), "account").agg(
        total("counted").alias("closed"), total("counts").alias("current"), F.sum("late").alias("late_entries")
    ).select("period", "account", "closed", "current", (F.col("current") - F.col("closed")).cast("decimal(38,2)").alias("restated"), "late_entries")


def expense_period_close(postings: DataFrame, target: str) -> DataFrame:
    """Take in ``postings`` and return the closing table that ``target`` then holds.

    A delivery may hold one month's postings alone. It changes the periods that
    it books to, those whose entries it reverses, and those that an entry leaves by
    coming again for another period; only these are written anew.
    """
    spark = postings.sparkSession
    fresh = checkpointed(postings.withColumn("month", month_start(F.col("period"))))
    touched = fresh.select("month")
    before = read_periods(spark, f"{target}/entries", "entry_id")
    if before is not None:  # entries that are now booked elsewhere leave their old period
        touched = checkpointed(touched.union(before.join(fresh.select("entry_id"), "entry_id", "left_semi").select("month")).distinct())
    upsert_periods(fresh, f"{target}/entries", "entry_id", "month")
    ledger = read_periods(spark, f"{target}/entries", "entry_id")
    reversals = ledger.where("reverses_entry_id is not null")
    named = fresh.select(F.col("reverses_entry_id").alias("entry_id")).where("entry_id is not null")
    touched = touched.union(ledger.join(named, "entry_id", "left_semi").select("month")).distinct()
    closings = checkpointed(period_closings(ledger.join(touched, "month", "left_semi"), reversals))
    write_periods(closings, f"{target}/closings", ["period"], touched.select(F.col("month").alias("period")))
    return read_periods(spark, f"{target}/closings", "account").select(*closings.columns)


def run_expense_period_close(spark: SparkSession, base: str) -> DataFrame:
    """The ledger's history in one delivery, then its last month of postings by itself."""
    ledger = Tables(spark, base).expense_ledger
    last = month_start(F.lit(ledger.agg(F.max("posting_date")).first()[0]).cast("date"))
    target = fresh_dir(spark, "expense_period_close")
    newest = F.coalesce(F.col("posting_date") >= last, F.lit(False))
    expense_period_close(ledger.where(~newest), target)
    return expense_period_close(ledger.where(newest), target)
