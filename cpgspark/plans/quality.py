"""Data-quality profile of the input tables, run after each load.

For every column of every table: rows, nulls and exact distinct non-null
values, plus the table's count of repeated whole rows. Rows are first spread
over the tasks by their content, and each task groups its share of them. The
distinct rows then give pairs of column and value, which are grouped in turn,
weighting each value by how often its row occurs. So a task never holds a copy
of each row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType

from cpgspark.sources.schemas import TABLES
from cpgspark.sources.tables import read_table


def _as_text(df: DataFrame, name: str) -> Column:
    """The column as text that differs exactly where its values differ."""
    col, kind = F.col(f"`{name}`"), df.schema[name].dataType
    if isinstance(kind, (FloatType, DoubleType)):
        col = col + F.lit(0).cast(kind)  # -0.0 equals 0.0
    return F.hex(col) if isinstance(kind, BinaryType) else col.cast("string")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``, whose columns hold plain values."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    whole = df.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_times"))
    pairs = whole.select("_times", F.posexplode(F.array(*[_as_text(df, c) for c in df.columns])).alias("_i", "_value"))
    values = pairs.groupBy("_i", "_value").agg(F.sum("_times").alias("_times"), F.count(F.lit(1)).alias("_distinct_rows"))
    per_col = values.groupBy("_i").agg(
        F.sum("_times").alias("rows"),
        F.sum(F.when(F.col("_value").isNull(), F.col("_times")).otherwise(0)).alias("nulls"),
        F.count("_value").alias("distinct"),
        (F.sum("_times") - F.sum("_distinct_rows")).alias("repeated_rows"),
    )
    # an empty table has its columns too
    names = df.sparkSession.range(len(cols)).select(
        F.col("id").cast("int").alias("_i"), F.element_at(F.array(*map(F.lit, df.columns)), F.col("id").cast("int") + 1).alias("column_name")
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("rows", "nulls", "distinct", "repeated_rows")]
    return names.join(per_col, "_i", "left").select(F.lit(name).alias("table_name"), "column_name", *counts)


def table_quality_profile(spark: SparkSession, base: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Profile of every column of ``tables`` stored under ``base``."""
    out = None
    for t in tables:
        p = profile_table(t, read_table(spark, base, t, declared=False))
        out = p if out is None else out.unionByName(p)
    return out


def run_table_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    return table_quality_profile(spark, base)
