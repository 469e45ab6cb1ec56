"""How distributors write products: their texts mapped to the product master, with a queue for open ones.

The mapping holds each combination of SKU text and product text once per
distributor, normalized so that case, width and spacing don't matter. What
matches exactly one product by SKU, or else by name, is mapped. The rest waits in
the review queue with the lines and money that depend on a decision.

A later report adds its texts to the stored mapping. Only the distributors that
sent it are read and matched again, and a file that comes again replaces what it
said before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.functions.parse import parse_amount
from cpgspark.functions.text import norm_text, null_if_in
from cpgspark.operators.lookup import lookup_status
from cpgspark.plans.reports import norm_sku_text
from cpgspark.session import checkpointed, job_dir
from cpgspark.sources.optional import read_if_exists
from cpgspark.sources.sinks import write_periods
from cpgspark.sources.tables import Tables

TEXT_KEY = ("distributor_code", "sku_key", "name_key")


def product_texts(reports: DataFrame) -> DataFrame:
    """Lines and amount per distributor, file and normalized product texts; copies of a line count once."""
    lines = reports.dropDuplicates(["report_line_id"])
    return lines.groupBy(
        "distributor_code", "file_name", null_if_in(norm_sku_text(F.col("sku_text")), [""]).alias("sku_key"), norm_text("product_text").alias("name_key")
    ).agg(F.count(F.lit(1)).alias("n_lines"), F.sum(parse_amount(F.col("amount_text"))).cast("decimal(38,2)").alias("amount"))


def map_texts(texts: DataFrame, master: DataFrame) -> DataFrame:
    """One row per distributor and texts with the product they stand for.

    The first of SKU (tier 1) and name (tier 2) that fits exactly one product
    decides; ``ambiguous`` texts fit several by some tier, ``new`` ones none.
    """
    df = texts.groupBy(*TEXT_KEY).agg(F.sum("n_lines").alias("n_lines"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
    df = lookup_status(df, master, [F.col("sku_key")], [null_if_in(norm_sku_text(F.col("sku")), [""])], ["product_id"], "_s")
    df = lookup_status(df, master, [F.col("name_key")], [norm_text("product_name")], ["product_id"], "_p")
    tier = F.when(F.col("_sn") == 1, 1).when(F.col("_pn") == 1, 2)
    several = (F.col("_sn") > 1) | (F.col("_pn") > 1)
    return df.select(
        *TEXT_KEY, F.when(tier.isNotNull(), "matched").when(several, "ambiguous").otherwise("new").alias("match_status"),
        tier.alias("match_tier"), F.when(tier == 1, F.col("_sproduct_id")).when(tier == 2, F.col("_pproduct_id")).alias("product_id"),
        "n_lines", "amount",
    )


def distributor_product_mapping(reports: DataFrame, master: DataFrame, target: str) -> DataFrame:
    """Adds the texts of ``reports`` to the mapping below ``target`` and returns the mapping.

    Writes ``texts`` (what each file said), ``mapping`` and ``review``, all by distributor.
    """
    spark = reports.sparkSession
    new = product_texts(reports)
    stored = read_if_exists(spark, f"{target}/texts")
    if stored is not None:
        files = new.select("distributor_code", "file_name").distinct()
        kept = stored.join(files.select("distributor_code").distinct(), "distributor_code", "left_semi")
        new = kept.join(files, ["distributor_code", "file_name"], "left_anti").select(*new.columns).unionByName(new)
    texts = checkpointed(new)
    write_periods(texts, f"{target}/texts", ["distributor_code"])
    mapping = checkpointed(map_texts(texts, master))
    write_periods(mapping, f"{target}/mapping", ["distributor_code"])
    write_periods(mapping.where("match_status != 'matched'"), f"{target}/review", ["distributor_code"], mapping)
    return spark.read.schema(mapping.schema).parquet(f"{target}/mapping").select(*mapping.columns)


# ---------------------------------------------------------------- entry points

def run_distributor_product_mapping(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return distributor_product_mapping(t.distributor_reports, t.product_master, job_dir(spark, "distributor_mapping", base))
