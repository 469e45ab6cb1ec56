"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpgspark.session import fresh_dir

# ASCII white space: the characters that separate words.
SPACE = r"[\x20\x09-\x0D]"

# Texts handled at once inside a task, in characters, so that a run of very
# long documents does not multiply a worker's memory.
CHUNK_CHARS = 4_000_000

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared one and read back.

    Cuts the lineage like a checkpoint, but in compressed columns of which
    later steps read only those that they use. What the job shuffled is no
    longer needed then, and its files are removed at once.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)


def chunks(texts: pd.Series) -> Iterator[slice]:
    """Consecutive slices of a batch with about CHUNK_CHARS characters each."""
    ends = texts.str.len().fillna(0).cumsum().to_numpy()
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_CHARS, side="right")))
        yield slice(start, stop)
        start = stop


def plain_words(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased.

    ``bytes.split`` separates at exactly the characters of SPACE and
    ``bytes.lower`` changes A-Z alone.
    """
    return text.encode().lower().split()


_NO_MARKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def bare_words(text: str) -> list[bytes]:
    """Lower-cased words without ASCII punctuation, for matching edited texts."""
    return text.lower().encode().translate(_NO_MARKS).split()


def word_hashes(texts: pd.Series, split: Callable[[str], list[bytes]] = plain_words) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and where each text's words end."""
    words = [split(t) if isinstance(t, str) else [] for t in texts]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    flat = np.empty(int(ends[-1]) if len(ends) else 0, dtype=object)
    flat[:] = list(chain.from_iterable(words))
    return pd.util.hash_array(flat, categorize=False), ends


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on (``len - n + 1`` values)."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    out = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        out = (out ^ hashes[i : len(hashes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
