"""New-product intake: match arriving product records to the product master.

Feeds, listings and buyer uploads send product records as typed by people:
codes in lower case or padded, names full-width or with runs of spaces,
repeated submissions. Matching normalizes the text first, so case, width
and spacing never change a result, then tries exact keys in order of
trust (SKU, barcode, name with brand), and finally edit distance on names
within a brand. Records matching nothing are new products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start
from cpgspark.functions.text import norm_code, norm_text
from cpgspark.operators.fuzzy import similar_texts
from cpgspark.operators.lookup import lookup_status, status_of
from cpgspark.session import checkpointed, fresh_dir, job_dir
from cpgspark.sources.schemas import schema_of
from cpgspark.sources.sinks import read_back, upsert_periods, write_table
from cpgspark.sources.tables import Tables, table_path

# Keyword rules (priority, keyword, label) for tagging products by name;
# the lowest priority whose keyword occurs in the normalized name wins.
KEYWORD_RULES = (
    (1, "YOGURT", "CHILLED"),
    (2, "DUMPLING", "CHILLED"),
    (3, "SHAMPOO", "HAIR"),
    (4, "酱油", "SAUCE"),
    (5, "FAMILY PACK", "BULK"),
)


def new_product_detection(intake: DataFrame, master: DataFrame) -> DataFrame:
    """Normalized intake SKUs the master does not hold, with arrival count and first arrival."""
    skus = intake.select(norm_code("raw_sku").alias("sku"), "received_at").where(F.col("sku").isNotNull())
    known = master.select(norm_code("sku").alias("sku")).where(F.col("sku").isNotNull())
    fresh = skus.join(known, "sku", "left_anti")
    return fresh.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("received_at").alias("first_received")
    )


def sku_exact_lookup(intake: DataFrame, master: DataFrame) -> DataFrame:
    """Master attributes by exact normalized SKU; SKUs held twice are ambiguous."""
    out = lookup_status(
        intake, master, [norm_code("raw_sku")], [norm_code("sku")], ["product_id", "brand", "category"], "_s"
    )
    return out.select(
        "record_id", status_of(F.col("_sn")).alias("match_status"),
        F.col("_sproduct_id").alias("product_id"), F.col("_sbrand").alias("brand"), F.col("_scategory").alias("category"),
    )


def master_sku_conflicts(master: DataFrame) -> DataFrame:
    """Normalized SKU codes held by two or more master products."""
    keyed = master.select(norm_code("sku").alias("sku"), "product_id").where(F.col("sku").isNotNull())
    return keyed.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_products"), F.array_sort(F.collect_list("product_id")).alias("product_ids")
    ).where(F.col("n_products") >= 2)


def _tiers(intake: DataFrame, master: DataFrame) -> DataFrame:
    """Candidate counts and single product of each key tier per record."""
    df = lookup_status(intake, master, [norm_text("raw_sku")], [norm_text("sku")], ["product_id"], "_t1")
    df = lookup_status(df, master, [norm_text("barcode")], [norm_text("barcode")], ["product_id"], "_t2")
    df = lookup_status(
        df, master,
        [norm_text("raw_name"), norm_text("raw_brand")],
        [norm_text("product_name"), norm_text("brand")],
        ["product_id"], "_t3",
    )
    return df


def cascade_match(intake: DataFrame, master: DataFrame, unmatched: str = "unmatched", keep_input: bool = False) -> DataFrame:
    """First tier with exactly one master product wins (tier 1 SKU, 2 barcode,
    3 name and brand); else ``ambiguous`` if a tier found several, else ``unmatched``.

    With ``keep_input`` the record's own columns come along, which saves
    joining the result back to the records."""
    df = _tiers(intake, master)
    own = [c for c in intake.columns if c != "record_id"] if keep_input else []
    tier = F.when(F.col("_t1n") == 1, 1).when(F.col("_t2n") == 1, 2).when(F.col("_t3n") == 1, 3)
    pid = F.when(F.col("_t1n") == 1, F.col("_t1product_id")).when(F.col("_t2n") == 1, F.col("_t2product_id")).when(
        F.col("_t3n") == 1, F.col("_t3product_id")
    )
    several = (F.col("_t1n") > 1) | (F.col("_t2n") > 1) | (F.col("_t3n") > 1)
    status = F.when(tier.isNotNull(), "matched").when(several, "ambiguous").otherwise(unmatched)
    return df.select(
        "record_id", status.alias("match_status"), tier.cast("int").alias("match_tier"), pid.alias("product_id"), *own
    )


def fuzzy_match(intake: DataFrame, master: DataFrame, max_dist: int = 2) -> DataFrame:
    """Nearest master name within the same normalized brand by edit distance.

    ``matched`` when exactly one product is nearest and within ``max_dist``,
    ``ambiguous`` when several share that distance, else ``unmatched``.
    """
    probe = intake.select("record_id", norm_text("raw_brand").alias("_b"), norm_text("raw_name").alias("_n"))
    ref = master.select("product_id", norm_text("brand").alias("_b"), norm_text("product_name").alias("_n"))
    # names are compared once each; a name stands for all of its products, of
    # which the least and greatest id tell whether there are several
    named = ref.where("_b is not null and _n is not null").groupBy("_b", "_n").agg(
        F.min("product_id").alias("_lo"), F.max("product_id").alias("_hi")
    )
    names = probe.select("_b", "_n").distinct()
    same = names.join(named, ["_b", "_n"]).withColumn("distance", F.lit(0))
    # nothing is nearer than an equal name, so only the other names are searched for
    near = similar_texts(names.join(named, ["_b", "_n"], "left_anti"), named, "_b", "_n", max_dist)
    near = near.join(named.withColumnRenamed("_n", "ref_text"), ["_b", "ref_text"]).drop("ref_text")
    best = same.unionByName(near).groupBy("_b", "_n", "distance").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    best = best.groupBy("_b", "_n").agg(F.min(F.struct("distance", "_lo", "_hi")).alias("_m"))
    out = probe.join(best, ["_b", "_n"], "left")
    one = F.col("_m._lo") == F.col("_m._hi")
    status = F.when(F.col("_m").isNull(), "unmatched").when(one, "matched").otherwise("ambiguous")
    return out.select(
        "record_id", status.alias("match_status"),
        F.when(one, F.col("_m._lo")).alias("product_id"), F.when(one, F.col("_m.distance")).alias("distance"),
    )


def keyword_tags(master: DataFrame, rules: Sequence[tuple[int, str, str]] = KEYWORD_RULES) -> DataFrame:
    """Label of the lowest-priority rule whose keyword occurs in the normalized name.

    The rule list is a short fixed list, so it compiles into one CASE
    expression evaluated inside the scan, with no join.
    """
    name = norm_text("product_name")
    label = F.lit(None).cast("string")
    for _, keyword, lab in sorted(rules, reverse=True):
        label = F.when(name.contains(norm_text(F.lit(keyword))), F.lit(lab)).otherwise(label)
    return master.select("product_id", label.alias("label"))


SUBMISSION_FIELDS = ("raw_sku", "raw_name", "raw_brand", "raw_category", "raw_size", "raw_price", "barcode")


def resubmission_dedup(intake: DataFrame) -> DataFrame:
    """One row per distinct submission (all fields equal, nulls equal): the
    latest received record id, how many times it came and when first."""
    return intake.groupBy(*SUBMISSION_FIELDS).agg(
        F.max_by("record_id", F.struct("received_at", "record_id")).alias("record_id"),
        F.count(F.lit(1)).alias("n_submissions"),
        F.min("received_at").alias("first_received"),
    ).select("record_id", "n_submissions", "first_received")


def intake_batch_match(spark: SparkSession, intake_path: str, master: DataFrame, target: str) -> DataFrame:
    """The whole intake job over one delivery of product records.

    Reads the records with their declared schema, matches them (status
    ``matched``, ``new`` or ``ambiguous``), and writes each group to its own
    table under ``target`` (matched, new-product queue, review), partitioned
    by the month received. A record delivered or matched again leaves the table
    where it was before, so the queues hold open records only. Returns
    one row per record of this delivery, from the same checkpointed result
    the three tables were written from (reading the tables back would also
    return earlier deliveries, and open every small batch file again).
    """
    intake = spark.read.schema(schema_of("intake_records")).parquet(intake_path)
    # matched once; the reliable checkpoint (in the shared folder) feeds the
    # three writes, so they neither repeat the matching nor depend on
    # executors that may be gone
    matched = cascade_match(intake, master, unmatched="new", keep_input=True)
    full = checkpointed(matched.withColumn("received_month", month_start(F.col("received_at"))))
    for status, name in (("matched", "matched"), ("new", "new_products"), ("ambiguous", "review")):
        upsert_periods(full.where(F.col("match_status") == status), f"{target}/{name}", "record_id", "received_month", full)
    return full.select("record_id", "match_status", "match_tier", "product_id")


def master_upsert(master: DataFrame, intake: DataFrame, target: str) -> DataFrame:
    """Next master snapshot from matched and new intake records.

    * Matched records fill in a product's missing name, brand or category, each
      with the latest received value (normalized text). Values that the master
      has stay as they are: feeds cut names off and change their case.
    * New records with the same normalized SKU form one new product, whose
      id is derived from that SKU, so reruns assign the same id.
    * ``action`` is ``updated`` when a value changed, ``unchanged`` otherwise,
      ``inserted`` for new products. Nothing is deleted.

    The snapshot is written to ``target`` (a new folder, never the one read)
    and returned read back.
    """
    matched = cascade_match(intake, master, unmatched="new")
    rec = intake.join(matched, "record_id")
    upd = rec.where(F.col("match_status") == "matched").groupBy("product_id").agg(
        *[F.max_by(norm_text(c), F.when(norm_text(c).isNotNull(), F.struct("received_at", "record_id"))).alias(f"_{c}")
          for c in ("raw_name", "raw_brand", "raw_category")]
    )
    cur = master.select("product_id", "sku", "product_name", "brand", "category", "list_price", "status")
    joined = cur.join(upd, "product_id", "left")
    name = F.coalesce("product_name", "_raw_name")
    brand = F.coalesce("brand", "_raw_brand")
    cat = F.coalesce("category", "_raw_category")
    changed = ~name.eqNullSafe(F.col("product_name")) | ~brand.eqNullSafe(F.col("brand")) | ~cat.eqNullSafe(F.col("category"))
    kept = joined.select(
        "product_id", "sku", name.alias("product_name"), brand.alias("brand"), cat.alias("category"),
        "list_price", "status", F.when(changed, "updated").otherwise("unchanged").alias("action"),
    )
    new = rec.where((F.col("match_status") == "new") & norm_code("raw_sku").isNotNull()).groupBy(
        norm_code("raw_sku").alias("sku")
    ).agg(
        F.max_by(
            F.struct(norm_text("raw_name").alias("n"), norm_text("raw_brand").alias("b"), norm_text("raw_category").alias("c"),
                     F.regexp_replace("raw_price", r"[^0-9.]", "").try_cast("decimal(18,2)").alias("p")),
            F.struct("received_at", "record_id"),
        ).alias("u")
    )
    inserted = new.select(
        # ids of new products: a hash of the SKU in a range far above existing ids
        (F.lit(1 << 62) + F.pmod(F.xxhash64("sku"), F.lit(1 << 61))).alias("product_id"),
        "sku", F.col("u.n").alias("product_name"), F.col("u.b").alias("brand"), F.col("u.c").alias("category"),
        F.col("u.p").alias("list_price"), F.lit("pending").alias("status"), F.lit("inserted").alias("action"),
    )
    snapshot = kept.unionByName(inserted)
    write_table(snapshot, target)
    return read_back(master.sparkSession, target)


# ---------------------------------------------------------------- entry points

def run_new_product_detection(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return new_product_detection(t.intake_records, t.product_master)


def run_sku_exact_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return sku_exact_lookup(t.intake_records, t.product_master)


def run_master_sku_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return master_sku_conflicts(Tables(spark, base).product_master)


def run_product_cascade_match(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return cascade_match(t.intake_records, t.product_master)


def run_product_fuzzy_match(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fuzzy_match(t.intake_records, t.product_master)


def run_product_keyword_tagging(spark: SparkSession, base: str) -> DataFrame:
    return keyword_tags(Tables(spark, base).product_master)


def run_intake_resubmission_dedup(spark: SparkSession, base: str) -> DataFrame:
    return resubmission_dedup(Tables(spark, base).intake_records)


def run_intake_batch_match(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return intake_batch_match(spark, table_path(base, "intake_records"), t.product_master, job_dir(spark, "intake", base))


def run_master_upsert(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return master_upsert(t.product_master, t.intake_records, fresh_dir(spark, "master_snapshot"))
