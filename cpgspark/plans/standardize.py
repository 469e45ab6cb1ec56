"""Business data standardization: text fields, merged line versions, and the
validated load of store sales lines.

The load keeps the latest version of every line, flags rule failures
instead of dropping rows, and writes by order month so that a rerun, or a
run bringing late rows, rewrites only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start
from cpgspark.functions.text import norm_text
from cpgspark.operators.dedup import latest_non_null_fields
from cpgspark.plans.clean import LINE_KEY, latest_lines
from cpgspark.session import checkpointed, job_dir
from cpgspark.sources.schemas import schema_of
from cpgspark.sources.sinks import read_periods, write_periods
from cpgspark.sources.tables import Tables, table_path

# Normalized texts that mean "no value".
NULL_TOKENS = ("", "N/A", "NULL")


def text_standardize(products: DataFrame) -> DataFrame:
    """Product names with folded width, single spaces, trimmed and upper-cased; null tokens as null."""
    return products.select("product_id", norm_text("product_name", NULL_TOKENS).alias("std_name"))


def order_line_latest_field(order_lines: DataFrame) -> DataFrame:
    """All versions of each sales line merged: every nullable field takes its
    latest non-null value, status and qty come from the latest version."""
    return latest_non_null_fields(
        order_lines,
        keys=list(LINE_KEY),
        later_cols=["loaded_at", "qty"],
        earlier_col="status",
        fill_cols=["member_id", "unit_price", "line_amount", "currency"],
        last_cols=["status", "qty"],
    ).select("order_no", "line_no", "member_id", "unit_price", "line_amount", "currency", "status", "qty")


def failed_rules(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds the sorted list of failed rule names; a rule that cannot be evaluated fails."""
    known_p = products.select("product_id").distinct().withColumn("_kp", F.lit(True))
    known_s = stores.select("store_id").distinct().withColumn("_ks", F.lit(True))
    df = lines.join(known_p, "product_id", "left").join(known_s, "store_id", "left")
    expected = F.col("qty") * F.col("unit_price") - F.col("discount_amt")
    rules = F.array_compact(F.array(
        F.when(F.coalesce(F.col("line_amount") != expected, F.lit(True)), "amount_mismatch"),
        F.when(F.col("unit_price").isNull() | F.col("line_amount").isNull(), "price_missing"),
        F.when(F.col("_kp").isNull(), "unknown_product"),
        F.when(F.col("_ks").isNull(), "unknown_store"),
    ))
    return df.withColumn("failed_rules", rules).drop("_kp", "_ks")


LOAD_COLUMNS = ("order_no", "line_no", "order_ts", "store_id", "member_id", "product_id", "qty", "line_amount",
                "status", "loaded_at", "failed_rules")


def order_lines_load(
    spark: SparkSession, path: str, products: DataFrame, stores: DataFrame, target: str
) -> DataFrame:
    """The whole sales-line load; returns the line table read back.

    1. Read the delivered rows with the declared schema.
    2. Find the order months they touch, including months where an earlier
       version of one of their lines is stored, and merge with the stored
       rows of those months only (partition pruning keeps the rest unread).
    3. Keep the latest version per line key, flag failed rules.
    4. Replace exactly the touched months in ``target/lines`` (every line
       with its ``failed_rules``), ``target/clean`` (lines passing all rules)
       and ``target/quarantine`` (the others).

    Rerunning the same delivery rewrites the same months with the same rows.
    """
    raw_cols = [f.name for f in schema_of("order_lines").fields]
    new = spark.read.schema(schema_of("order_lines")).parquet(path).withColumn(
        "order_month", month_start(F.col("order_ts"))
    )
    stored = read_periods(spark, f"{target}/lines", "order_no")
    touched = new.select("order_month").distinct()
    if stored is not None:
        touched = new.select("order_month").union(
            stored.join(new.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_semi").select("order_month")
        ).distinct()
        old = stored.join(touched, "order_month", "left_semi").select(*raw_cols, "order_month")
        rows = old.unionByName(new.select(*raw_cols, "order_month"))
    else:
        rows = new.select(*raw_cols, "order_month")
    latest = latest_lines(rows).withColumn("order_month", month_start(F.col("order_ts")))
    checked, touched = checkpointed(failed_rules(latest, products, stores)), checkpointed(touched)
    ok = F.size("failed_rules") == 0
    # months left without a line in a table are emptied there
    write_periods(checked.where(ok), f"{target}/clean", ["order_month"], touched)
    write_periods(checked.where(~ok), f"{target}/quarantine", ["order_month"], touched)
    write_periods(checked, f"{target}/lines", ["order_month"], touched)
    return read_periods(spark, f"{target}/lines", "order_no").select(*LOAD_COLUMNS)


# ---------------------------------------------------------------- entry points

def run_text_standardize(spark: SparkSession, base: str) -> DataFrame:
    return text_standardize(Tables(spark, base).product_master)


def run_order_line_latest_field(spark: SparkSession, base: str) -> DataFrame:
    return order_line_latest_field(Tables(spark, base).order_lines)


def run_order_lines_load(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return order_lines_load(spark, table_path(base, "order_lines"), t.product_master, t.stores,
                            job_dir(spark, "order_lines", base))
