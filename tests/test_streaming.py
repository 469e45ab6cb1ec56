"""Streaming jobs give the same final table when stopped and restarted from saved progress."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cpgspark.reference import reference_sql
from cpgspark.sources.tables import read_table
from cpgspark.streaming import jobs
from tests.compare import assert_same
from tests.conftest import duck_for


def _split(spark, base, table, order_col, parts, folder):
    """Write the table as ``parts`` files in ``order_col`` order (arrival order of a stream)."""
    # a single ordered window is fine for the few thousand rows of a test table
    df = read_table(spark, base, table).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(src_dir, dst_dir, idx):
    """Move one written part's parquet file into the watched folder (as a new arrival)."""
    for name in sorted(os.listdir(src_dir)):
        if name.endswith(".parquet"):
            os.link(os.path.join(src_dir, name), os.path.join(dst_dir, f"{idx:03d}-{name}"))


@pytest.mark.parametrize("job,table,order_col", [
    ("event_stream_dedup", "app_events", "received_at"),
    ("order_lines_stream_load", "order_lines", "loaded_at"),
    ("live_store_sales", "order_lines", "loaded_at"),
])
def test_restart_gives_same_table(spark, odd_dir, job, table, order_col):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split(spark, odd_dir, table, order_col, 4, os.path.join(work, "parts"))
    watched = os.path.join(work, "in")
    os.makedirs(watched)
    fn = getattr(jobs, job)
    target, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for i in (0, 1):
        _land(parts[i], watched, i)
    fn(spark, watched, target, ckpt, files_per_batch=1)
    # stop, more files arrive, restart from the saved progress
    for i in (2, 3):
        _land(parts[i], watched, i)
    fn(spark, watched, target, ckpt, files_per_batch=1)
    # a restart with nothing new changes nothing
    result = fn(spark, watched, target, ckpt, files_per_batch=1)
    assert_same(result, duck_for(odd_dir), reference_sql(job))
