"""Readers for the business tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cpgspark.sources.schemas import schema_of


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = True) -> DataFrame:
    """Read ``<base>/<name>.parquet``.

    With ``declared`` the table's declared schema is imposed, so only the
    named columns are scanned with known types; Parquet column pruning and
    filter pushdown still apply to whatever the job selects.
    """
    reader = spark.read
    if declared:
        try:
            reader = reader.schema(schema_of(name))
        except KeyError:
            pass
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).order_lines``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
