"""Keeping one row per key.

``latest_per_key`` filters on ``row_number() == 1``; Spark turns this into a
window group limit that already keeps one row per key *before* the shuffle,
so a key repeated millions of times sends one row per map task, not all of
them, to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_non_null_fields(
    df: DataFrame,
    keys: Sequence[str],
    later_cols: Sequence[str],
    earlier_col: str,
    fill_cols: Sequence[str],
    last_cols: Sequence[str],
) -> DataFrame:
    """One row per key merging all versions of it.

    Versions are ordered by ``later_cols`` (larger is later), ties by
    ``earlier_col`` (smaller is later). Each of ``fill_cols`` takes its value
    from the latest version where it is not null; each of ``last_cols`` from
    the latest version as is.

    Two ``min_by`` / ``max_by`` aggregations do this without sorting a key's
    versions in one task: the first settles ties within equal
    ``later_cols``, the second picks across them. Both combine partially on
    the map side, so a key with very many versions stays cheap.
    """
    bucket = [*keys, *later_cols]
    first = []
    for c in fill_cols:
        # among equally late versions the value itself breaks remaining ties
        first.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(F.col(earlier_col), F.col(c)))).alias(c))
    for c in last_cols:
        if c in bucket:
            continue
        first.append(F.min_by(F.col(c), F.col(earlier_col)).alias(c))
    step = df.groupBy(*bucket).agg(*first)
    rank = F.struct(*[F.col(c) for c in later_cols])
    second = []
    for c in fill_cols:
        second.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c))
    for c in last_cols:
        if c in keys:
            continue
        second.append(F.max_by(F.col(c), rank).alias(c))
    return step.groupBy(*keys).agg(*second)
