"""Edit-distance matching without comparing all pairs of a block.

Two texts within edit distance ``k`` become equal when at most ``k`` characters
are deleted from each (Mor and Fraenkel, "A hash code method for detecting and
correcting spelling errors", CACM 1982). An equi-join on the texts so shortened
finds every true match, and hardly any other pair: names that share their brand
and kind, and differ in the rest, never meet.

The number of shortened forms grows with the length to the power ``k``, so texts
longer than ``SHORT`` are found by segments instead (Li, Deng, Wang and Feng,
"PASS-JOIN: A Partition-based Method for Similarity Joins", VLDB 2011): of
``k + 1`` segments of a reference string, at least one is untouched by the edits
and occurs in the probe at a position shifted by at most ``k``.

Candidates are verified with ``levenshtein``. Nothing is capped: the candidate
set is a superset of all matches. Rows with equal text have equal matches, so
texts are compared once, however many rows hold them.

Lengths and positions count Unicode code points, as Spark string
functions do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 64  # code points


def _segment(length: Column, i: Column, parts: int) -> tuple[Column, Column]:
    """Start (0-based) and length of segment ``i`` of a string of ``length``.

    The first ``parts - length % parts`` segments are ``length div parts``
    long, the rest one longer.
    """
    base = F.floor(length / parts).cast("int")
    longer_from = parts - length % parts
    seg_len = base + F.when(i >= longer_from, 1).otherwise(0)
    start = i * base + F.greatest(F.lit(0), i - longer_from)
    return start.cast("int"), seg_len.cast("int")


def _shortened(texts: DataFrame, max_dist: int) -> DataFrame:
    """Keys of every form of ``_text`` with up to ``max_dist`` characters deleted."""
    df = texts.select("_id", "_blk", F.col("_text").alias("_form"), F.lit(0).alias("_at"))
    for _ in range(max_dist):
        # deletes the character after the first _at ones, or none at the end
        df = df.select("_id", "_blk", "_form", F.explode(F.sequence("_at", F.length("_form"))).alias("_at"))
        rest = F.substring(F.col("_form"), F.col("_at") + 2, F.length("_form"))
        df = df.withColumn("_form", F.concat(F.substring(F.col("_form"), F.lit(1), F.col("_at")), rest))
    return df.select("_id", F.xxhash64("_blk", "_form").alias("_key"))


def _ref_segments(texts: DataFrame, max_dist: int) -> DataFrame:
    """Keys of the ``max_dist + 1`` segments of every ``_text``."""
    parts = max_dist + 1
    df = texts.withColumn("_len", F.length("_text")).withColumn("_seg", F.explode(F.sequence(F.lit(0), F.lit(max_dist))))
    start, size = _segment(F.col("_len"), F.col("_seg"), parts)
    return df.select("_id", F.xxhash64("_blk", "_len", "_seg", F.substring(F.col("_text"), start + 1, size)).alias("_key"))


def _probe_segments(texts: DataFrame, max_dist: int) -> DataFrame:
    """Keys of every place in ``_text`` where a segment of a long reference text may occur."""
    parts = max_dist + 1
    size_of = F.length("_text")
    lengths = F.sequence(F.greatest(size_of - max_dist, F.lit(SHORT + 1)), size_of + max_dist)
    df = texts.where(size_of + max_dist > SHORT).withColumn("_len", F.explode(lengths))
    df = df.withColumn("_seg", F.explode(F.sequence(F.lit(0), F.lit(max_dist))))
    start, size = _segment(F.col("_len"), F.col("_seg"), parts)
    lo, hi = F.greatest(start - max_dist, F.lit(0)), F.least(start + max_dist, size_of - size)
    # sequence(lo, hi) would count down when lo > hi; such windows are empty
    at = F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>")))
    df = df.withColumn("_pos", at)
    return df.select("_id", F.xxhash64("_blk", "_len", "_seg", F.substring(F.col("_text"), F.col("_pos") + 1, size)).alias("_key"))


def similar_texts(probe: DataFrame, ref: DataFrame, block: str, text: str, max_dist: int) -> DataFrame:
    """All (block, text, ref_text, distance) of distinct texts with equal non-null
    ``block`` and ``levenshtein <= max_dist``. Both inputs carry ``block`` and ``text``."""
    def texts(df: DataFrame) -> DataFrame:
        held = df.where(F.col(block).isNotNull() & F.col(text).isNotNull())
        held = held.select(F.col(block).alias("_blk"), F.col(text).alias("_text")).distinct()
        return held.withColumn("_id", F.xxhash64("_blk", "_text"))

    def spread(df: DataFrame) -> DataFrame:
        # a short text has hundreds of keys, so few bytes of text are much work
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_id")

    p, r = texts(probe), texts(ref)
    size = F.length("_text")
    p_keys = _shortened(spread(p.where(size <= SHORT + max_dist)), max_dist).unionByName(_probe_segments(p, max_dist))
    r_keys = _shortened(spread(r.where(size <= SHORT)), max_dist).unionByName(_ref_segments(r.where(size > SHORT), max_dist))
    # texts that share a hash only add candidates, which the distance then settles
    # the keys are far larger than the texts by which a broadcast would be judged
    near = p_keys.withColumnRenamed("_id", "_pid").join(r_keys.withColumnRenamed("_id", "_rid").hint("merge"), "_key")
    near = near.select("_pid", "_rid").distinct()
    near = near.join(p.withColumnRenamed("_id", "_pid"), "_pid").join(
        r.select(F.col("_id").alias("_rid"), F.col("_blk").alias("_rblk"), F.col("_text").alias("ref_text")), "_rid"
    )
    distance = F.levenshtein(F.col("_text"), F.col("ref_text"), max_dist)  # -1 beyond max_dist
    return near.where(F.col("_blk") == F.col("_rblk")).select(
        F.col("_blk").alias(block), F.col("_text").alias(text), "ref_text", distance.alias("distance")
    ).where("distance >= 0")


def similar_pairs(
    probe: DataFrame,
    ref: DataFrame,
    probe_id: str,
    ref_id: str,
    block: str,
    text: str,
    max_dist: int,
) -> DataFrame:
    """All (probe_id, ref_id, distance) with equal non-null ``block`` and
    ``levenshtein(text) <= max_dist``. Both inputs carry ``block`` and ``text``."""
    texts = similar_texts(probe, ref, block, text, max_dist)
    held = ref.select(block, F.col(text).alias("ref_text"), ref_id)
    pairs = texts.join(held, [block, "ref_text"]).join(probe.select(block, text, probe_id), [block, text])
    return pairs.select(probe_id, ref_id, "distance").dropDuplicates([probe_id, ref_id])
