"""Idempotent per-batch merge into a period-partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from cpgspark.operators.dedup import latest_per_key
from cpgspark.sources.optional import read_if_exists
from cpgspark.session import checkpointed
from cpgspark.sources.sinks import read_periods, write_periods


def merge_latest(batch: DataFrame, target: str, keys: Sequence[str], order: Sequence[Column], part: str) -> None:
    """Merge ``batch`` into ``target`` keeping the first row per key under ``order``.

    Only partitions holding a batch row, or an older row of a batch key,
    are read and rewritten. The merged rows are checkpointed first, so the
    overwrite never reads the files it replaces. Merging the same batch
    twice leaves the table unchanged.
    """
    spark = batch.sparkSession
    best = latest_per_key(batch, keys, order)
    old = read_periods(spark, target, keys[0])
    touched = best.select(part)
    if old is not None:
        moved = old.join(best.select(*keys), list(keys), "left_semi").select(part)
        touched = best.select(part).union(moved).distinct()
        old_rows = old.join(touched, part, "left_semi").select(*best.columns)
        merged = latest_per_key(old_rows.unionByName(best), keys, order)
    else:
        merged = best
    # a row whose new version lies in another partition leaves its old one
    touched = checkpointed(touched.distinct())
    write_periods(checkpointed(merged), target, [part], touched)


def merge_distinct(batch: DataFrame, target: str, part: str) -> None:
    """Add ``batch`` rows to ``target``, each distinct row once (replays add nothing)."""
    spark = batch.sparkSession
    old = read_if_exists(spark, target)
    rows = batch.distinct()
    if old is not None:
        touched = rows.select(part).distinct()
        rows = old.join(touched, part, "left_semi").select(*rows.columns).unionByName(rows).distinct()
    write_periods(checkpointed(rows), target, [part])
