"""Lookups that keep exactly one row per input row and report a match status.

``matched``: exactly one reference row has the key; ``ambiguous``: several
do; ``unmatched``: none, or the key is null. Looked-up values are null
unless matched. The reference side is first reduced to one row per key
(count plus values), so the join never multiplies input rows and a key
repeated many times in the reference costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_reference(ref: DataFrame, keys: Sequence[Column], values: Sequence[str], prefix: str) -> DataFrame:
    """One row per non-null key of ``ref``: ``{prefix}n`` rows and, when single, its values."""
    named = [k.alias(f"{prefix}k{i}") for i, k in enumerate(keys)]
    knames = [f"{prefix}k{i}" for i in range(len(keys))]
    base = ref.select(*named, *values)
    for k in knames:
        base = base.where(F.col(k).isNotNull())
    return base.groupBy(*knames).agg(
        F.count(F.lit(1)).alias(f"{prefix}n"),
        *[F.min(v).alias(f"{prefix}{v}") for v in values],
    )


def lookup_status(
    df: DataFrame,
    ref: DataFrame,
    df_keys: Sequence[Column],
    ref_keys: Sequence[Column],
    values: Sequence[str],
    prefix: str = "_m",
) -> DataFrame:
    """Left-join ``ref`` on the keys; adds ``{prefix}n`` (candidates, 0 if none)
    and ``{prefix}<value>`` holding the reference values when exactly one matches."""
    red = keyed_reference(ref, ref_keys, values, prefix)
    knames = [f"{prefix}k{i}" for i in range(len(ref_keys))]
    probe = df
    for i, k in enumerate(df_keys):
        probe = probe.withColumn(f"{prefix}p{i}", k)
    cond = None
    for i, k in enumerate(knames):
        c = F.col(f"{prefix}p{i}") == F.col(k)
        cond = c if cond is None else cond & c
    joined = probe.join(red, cond, "left")
    n = F.coalesce(F.col(f"{prefix}n"), F.lit(0)).cast("bigint")
    out = joined.withColumn(f"{prefix}n", n)
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(F.col(f"{prefix}n") == 1, F.col(f"{prefix}{v}")))
    return out.drop(*knames, *[f"{prefix}p{i}" for i in range(len(df_keys))])


def status_of(n: Column) -> Column:
    return F.when(n == 1, "matched").when(n > 1, "ambiguous").otherwise("unmatched")
