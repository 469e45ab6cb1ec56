"""Writers that keep reruns idempotent.

Outputs partitioned by period are written with dynamic partition
overwrite: a run replaces exactly the periods present in its data and
leaves every other period untouched. Rerunning the same input therefore
rewrites the same files, and a run carrying late rows replaces only the
months those rows belong to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.operators.joins import join_null_safe
from cpgspark.session import checkpointed
from cpgspark.sources.optional import read_if_exists


def write_periods(df: DataFrame, path: str, partition_by: Sequence[str], touched: DataFrame | None = None) -> None:
    """Replace only the partitions present in ``df`` at ``path``.

    Partitions of ``touched`` without a row in ``df`` lose their rows: they get
    one row in which all else is null, which ``read_periods`` leaves out.
    """
    if touched is not None:
        keys = list(partition_by)
        emptied = touched.select(*keys).distinct().join(df.select(*keys).distinct(), keys, "left_anti")
        df = df.unionByName(emptied, allowMissingColumns=True)
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # REBALANCE lets adaptive execution split a large period over
        # several writer tasks and merge small ones, instead of one task
        # (and one file) per period.
        (df.hint("rebalance", *partition_by)
           .write.mode("overwrite")
           .partitionBy(*partition_by)
           .parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def read_periods(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The table at ``path`` without the marks of emptied partitions, or None before the first write."""
    df = read_if_exists(spark, path)
    return None if df is None else df.where(F.col(key).isNotNull())


def upsert_periods(fresh: DataFrame, path: str, key: str, part: str, delivered: DataFrame | None = None) -> None:
    """Put ``fresh`` rows into the table at ``path`` in place of stored rows with the same ``key``.

    ``delivered`` may list more keys whose stored rows go, such as those of rows
    that now belong in another table. All other rows stay, so a delivery may be
    of any size. Only partitions that hold a delivered key, before or after, are
    rewritten; the merged rows are checkpointed first, so the write never reads
    the files that it replaces. The same delivery again changes nothing.
    """
    keys = (fresh if delivered is None else delivered).select(key).distinct()
    touched, rows = fresh.select(part), fresh
    old = read_periods(fresh.sparkSession, path, key)
    if old is not None:
        touched = touched.union(old.join(keys, key, "left_semi").select(part)).distinct()
        kept = join_null_safe(old, touched, [part], "left_semi").join(keys, key, "left_anti")
        rows = kept.select(*fresh.columns).unionByName(fresh)
        touched = checkpointed(touched)
    write_periods(checkpointed(rows), path, [part], touched)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written table (cutting the lineage of the job that wrote it)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def upsert_by_key(fresh: DataFrame, path: str, key: str, buckets: int = 16) -> DataFrame:
    """Upsert ``fresh`` into the table at ``path`` by ``key`` and return the table.

    The table is partitioned into hash buckets of the key. Only buckets
    holding a fresh key are rewritten: their surviving old rows (keys not in
    ``fresh``) plus the fresh rows, which replace old rows as a whole. The
    merged buckets are checkpointed before the overwrite, so the write never
    reads the files it replaces. Upserting the same rows again changes nothing.
    """
    spark = fresh.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    new = fresh.withColumn("_bucket", bucket)
    old = read_if_exists(spark, path)
    if old is not None:
        touched = new.select("_bucket").distinct()
        kept = old.join(touched, "_bucket", "left_semi").join(new.select(key), key, "left_anti")
        merged = kept.unionByName(new.select(*kept.columns))
    else:
        merged = new
    merged = checkpointed(merged)
    write_periods(merged, path, ["_bucket"])
    return spark.read.parquet(path).drop("_bucket")
