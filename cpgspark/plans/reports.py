"""Distributor sell-out reports: parsing, unit conversion, validation, load
and monthly sell-out, plus one sell-out schema shared with store sales.

Distributors send monthly files where every value is text: dates in four
layouts, amounts with currency signs and thousands separators, units in
English or Chinese, JSON attributes that are sometimes broken. Parsing
never fails a job: a value that cannot be read becomes null and the line
is flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.functions.parse import REPORT_DATE_FORMATS, parse_amount, parse_date, parse_whole_number
from cpgspark.functions.periods import month_start
from cpgspark.functions.text import fold_width
from cpgspark.plans.clean import clean_lines, with_product, with_store
from cpgspark.session import checkpointed, job_dir
from cpgspark.sources.schemas import all_text_schema, schema_of
from cpgspark.sources.sinks import upsert_periods
from cpgspark.sources.tables import Tables, table_path

# Reporting units (trimmed, lower-cased) and pieces per unit; any other
# unit (bag, pack, ...) has no known factor.
UNIT_FACTORS = {"piece": 1, "pcs": 1, "件": 1, "case": 12, "箱": 12}


def unit_factor(unit: Column) -> Column:
    key = F.lower(F.trim(unit))
    out = F.lit(None).cast("bigint")
    for name, factor in UNIT_FACTORS.items():
        out = F.when(key == name, F.lit(factor).cast("bigint")).otherwise(out)
    return out


def parsed_reports(reports: DataFrame) -> DataFrame:
    """Adds typed ``sale_date_v``, ``qty``, ``amount``, ``pieces`` and JSON fields."""
    attrs_ok = F.json_object_keys(F.col("attrs")).isNotNull()
    qty = parse_whole_number(F.col("qty_text"))
    return reports.select(
        "*",
        parse_date(F.col("sale_date"), REPORT_DATE_FORMATS).alias("sale_date_v"),
        qty.alias("qty"),
        parse_amount(F.col("amount_text")).alias("amount"),
        (qty * unit_factor(F.col("unit_text"))).alias("pieces"),
        unit_factor(F.col("unit_text")).isNotNull().alias("_unit_known"),
        attrs_ok.alias("_attrs_ok"),
        F.when(attrs_ok, F.get_json_object("attrs", "$.promo")).alias("promo"),
        F.when(attrs_ok, F.get_json_object("attrs", "$.rebate_pct").try_cast("double")).alias("rebate_pct"),
    )


def report_value_parse(reports: DataFrame) -> DataFrame:
    """Typed sale date, amount and JSON attributes per line, with the sorted
    names of the non-null fields that failed to parse."""
    p = parsed_reports(reports)
    errors = F.array_compact(F.array(
        F.when(F.col("amount_text").isNotNull() & F.col("amount").isNull(), "amount"),
        F.when(F.col("attrs").isNotNull() & ~F.col("_attrs_ok"), "attrs"),
        F.when(F.col("sale_date").isNotNull() & F.col("sale_date_v").isNull(), "sale_date"),
    ))
    return p.select(
        "report_line_id", F.col("sale_date_v").alias("sale_date"), "amount", "promo", "rebate_pct",
        errors.alias("parse_errors"),
    )


def report_unit_convert(reports: DataFrame) -> DataFrame:
    """Reported quantity in pieces; units without a known factor are ``unmatched``."""
    p = parsed_reports(reports)
    return p.select(
        "report_line_id",
        F.when(F.col("_unit_known"), "matched").otherwise("unmatched").alias("unit_status"),
        "pieces",
    )


def validated_reports(reports: DataFrame) -> DataFrame:
    """One row per report line (copies of a line id collapse) with typed values and status."""
    p = parsed_reports(reports.dropDuplicates(["report_line_id"]))
    ok = F.col("sale_date_v").isNotNull() & F.col("qty").isNotNull() & F.col("amount").isNotNull() & F.col("pieces").isNotNull()
    return p.withColumn("status", F.when(ok, "ok").otherwise("bad"))


def read_reports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read sell-out files with a declared schema.

    Text formats (csv, json) are read with every column as text and the
    line ids cast afterwards; Parquet files carry their own id types.
    """
    if fmt == "parquet":
        return spark.read.schema(schema_of("distributor_reports")).parquet(path)
    raw = spark.read.schema(all_text_schema("distributor_reports")).format(fmt).option("header", "true").load(path)
    return raw.withColumn("report_line_id", F.col("report_line_id").try_cast("bigint")).withColumn(
        "row_no", F.col("row_no").try_cast("int")
    )


LOAD_COLUMNS = ("report_line_id", "sale_date", "qty", "amount", "pieces", "status")


def distributor_report_load(spark: SparkSession, path: str, target: str, fmt: str = "parquet") -> DataFrame:
    """The whole sell-out load.

    Parses and validates every line, writes ok lines to ``target/sellout``
    partitioned by sale month and bad lines with their raw text to
    ``target/quarantine`` partitioned by report month text. A delivery may be
    of any size: it replaces its own lines, also where a corrected one moves from
    quarantine to the sell-out table. Returns one row per report line.
    """
    v = checkpointed(validated_reports(read_reports(spark, path, fmt)))
    ok = v.where(F.col("status") == "ok").select(
        "report_line_id", "distributor_code", "file_name", "row_no", "store_text", "sku_text",
        F.col("sale_date_v").alias("sale_date"), "qty", "amount", "pieces", "unit_text", "promo", "rebate_pct",
        "status", month_start(F.col("sale_date_v")).alias("sale_month"),
    )
    bad = v.where(F.col("status") == "bad").select(
        "report_line_id", "distributor_code", "file_name", "row_no", "report_month", F.col("sale_date").alias("sale_date_text"),
        "store_text", "sku_text", "product_text", "qty_text", "unit_text", "amount_text", "attrs",
        F.col("sale_date_v").alias("sale_date"), "qty", "amount", "pieces", "status",
        F.coalesce(F.col("report_month"), F.lit("unknown")).alias("report_month_part"),
    )
    upsert_periods(ok, f"{target}/sellout", "report_line_id", "sale_month", v)
    upsert_periods(bad, f"{target}/quarantine", "report_line_id", "report_month_part", v)
    good = spark.read.schema(ok.schema).parquet(f"{target}/sellout").select(*LOAD_COLUMNS)
    rest = spark.read.schema(bad.schema).parquet(f"{target}/quarantine").select(*LOAD_COLUMNS)
    return good.unionByName(rest).where(F.col("report_line_id").isNotNull())


def norm_store_text(c: Column) -> Column:
    return F.upper(F.trim(c))


def norm_sku_text(c: Column) -> Column:
    """SKU text with width folded and hyphens and spaces removed, upper-cased."""
    return F.upper(F.regexp_replace(fold_width(c), r"[-\s]", ""))


def distributor_monthly_sellout(reports: DataFrame) -> DataFrame:
    """Monthly sell-out per distributor: lines, pieces, amount, stores and SKUs reported."""
    v = validated_reports(reports).where(F.col("status") == "ok")
    store = norm_store_text(F.col("store_text"))
    sku = norm_sku_text(F.col("sku_text"))
    return v.groupBy("distributor_code", month_start(F.col("sale_date_v")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("pieces").cast("bigint").alias("pieces"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.count_distinct(F.when(store != "", store)).alias("stores"),
        F.count_distinct(F.when(sku != "", sku)).alias("skus"),
    )


SELLOUT_COLUMNS = ("source", "record_id", "sale_date", "store_code", "sku", "product_id", "brand", "pieces", "amount")


def sellout_conform(order_lines: DataFrame, reports: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Store sales lines and distributor report lines in one sell-out schema.

    ``source`` tells them apart (``store`` or ``distributor``). Store lines
    are clean lines; distributor lines are parsed ok lines whose SKU text
    is matched to the master by normalized SKU (hyphens ignored) to get
    ``product_id`` and ``brand`` when exactly one product holds it.
    """
    own = clean_lines(order_lines).drop("sku")
    lines = with_product(with_store(own, stores, "store_code"), products, "brand", "sku")
    store_side = lines.select(
        F.lit("store").alias("source"),
        F.concat_ws("#", "order_no", F.col("line_no").cast("string")).alias("record_id"),
        F.col("order_ts").cast("date").alias("sale_date"),
        "store_code",
        "sku",
        "product_id", "brand",
        F.col("qty").alias("pieces"),
        F.col("line_amount").cast("decimal(18,2)").alias("amount"),
    )
    master = products.select(norm_sku_text(F.col("sku")).alias("_k"), "product_id", "brand")
    single = master.groupBy("_k").agg(
        F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("product_id"), F.min("brand").alias("brand")
    ).where(F.col("_n") == 1).drop("_n")
    v = validated_reports(reports).where(F.col("status") == "ok").withColumn("_k", norm_sku_text(F.col("sku_text")))
    dist_side = v.join(single, "_k", "left").select(
        F.lit("distributor").alias("source"),
        F.col("report_line_id").cast("string").alias("record_id"),
        F.col("sale_date_v").alias("sale_date"),
        norm_store_text(F.col("store_text")).alias("store_code"),
        F.col("_k").alias("sku"),
        "product_id", "brand", "pieces", "amount",
    )
    return store_side.unionByName(dist_side)


# ---------------------------------------------------------------- entry points

def run_report_value_parse(spark: SparkSession, base: str) -> DataFrame:
    return report_value_parse(Tables(spark, base).distributor_reports)


def run_report_unit_convert(spark: SparkSession, base: str) -> DataFrame:
    return report_unit_convert(Tables(spark, base).distributor_reports)


def run_distributor_report_load(spark: SparkSession, base: str) -> DataFrame:
    return distributor_report_load(spark, table_path(base, "distributor_reports"), job_dir(spark, "sellout", base))


def run_distributor_monthly_sellout(spark: SparkSession, base: str) -> DataFrame:
    return distributor_monthly_sellout(Tables(spark, base).distributor_reports)


def run_sellout_conform(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sellout_conform(t.order_lines, t.distributor_reports, t.stores, t.product_master)
