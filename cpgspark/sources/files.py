"""Readers for business extracts delivered as Parquet, UTF-8 CSV or JSON lines.

Every format is read with a declared schema, never an inferred one, so the
scan is split across tasks from the start (no sampling pass) and a drifted
file cannot change column types. Text formats run in permissive mode: a row
that does not fit the schema keeps its raw text in ``_corrupt_record`` and
nulls in the typed columns, so nothing is dropped on load and a later
validation step can quarantine it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"

_TEXT_DEFAULTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "encoding": "UTF-8"}


def with_corrupt_column(schema: StructType) -> StructType:
    """``schema`` plus the string column that holds rows that did not parse."""
    if CORRUPT in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])


def read_extract(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Typed table from ``path`` in ``fmt`` (``parquet``, ``csv`` or ``json``).

    CSV files are taken to have a header row unless ``options`` says
    otherwise; JSON is one object per line. For the text formats the result
    carries ``_corrupt_record`` (null for rows that parsed). Spark refuses a
    query over raw text files that reads only that column, so count corrupt
    rows together with another column, or after writing the load out.
    """
    fmt = fmt.lower()
    opts = dict(options or {})
    if fmt == "parquet":
        return spark.read.schema(schema).options(**opts).parquet(path)
    if fmt not in ("csv", "json"):
        raise ValueError(f"unsupported extract format: {fmt}")
    merged = dict(_TEXT_DEFAULTS)
    if fmt == "csv":
        merged["header"] = "true"
    merged.update(opts)
    reader = spark.read.schema(with_corrupt_column(schema)).options(**merged)
    return reader.csv(path) if fmt == "csv" else reader.json(path)
