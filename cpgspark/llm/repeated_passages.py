"""Passages that documents share, found by level-wise doubling, and texts without their later copies.

A window of words can only be repeated if its parts are. So the search starts
with sequences of half the window's length. Windows around repeated ones alone
are looked at in full length, and of these, repeated ones alone are extended to
twice the length, again and again, until no candidates survive. Most text drops
out at the first level, which compares about a quarter of all positions: for
each window the sequence with the least hash, the same in every copy.

A word is removed if it lies in a window that also starts in a document with a
smaller id. So the first copy of a passage stays whole, and windows are judged
on the input, not on what is left of it. The longer levels tell how long the
shared passages are, and so a quotation from a copied document.

Words are separated by ASCII white space and compared unchanged. Null and blank
texts have no words, and texts shorter than a window lose none. Rows without an
id come after all others. Rows with equal ids don't take words from each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.common import chunks, ngram_hashes, stored, word_hashes

WINDOW = 13
LAST = 2**63 - 1  # stands for a missing id


def _words(text: str) -> list[bytes]:
    return text.encode().split()


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key of their own and the place of the document's id in the order of all."""
    return docs.select(F.xxhash64("text").alias("key"), F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text")


def _seeds(texts: DataFrame, n: int) -> DataFrame:
    """Runs of ``n``-word windows that share their seed: the sequence of half the length with the least hash."""
    half = (n + 1) // 2

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in chunks(b["text"]):
                hashes, ends = word_hashes(b["text"].iloc[part], _words)
                if len(hashes) < n:
                    continue
                text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                least = np.lib.stride_tricks.sliding_window_view(ngram_hashes(hashes, half), n - half + 1).min(axis=1)
                windows = np.flatnonzero(text[: len(least)] == text[n - 1 :])
                seed, text = least[windows], text[windows]
                new = np.flatnonzero(np.append(True, (seed[1:] != seed[:-1]) | (text[1:] != text[:-1]))[: len(seed)])
                yield pd.DataFrame({
                    "key": b["key"].iloc[part].to_numpy()[text[new]], "hash": seed[new].view(np.int64),
                    "at": windows[new] - np.append(0, ends)[text[new]], "n": np.diff(np.append(new, len(seed))),
                })

    return texts.mapInPandas(seeds, "key long, hash long, at int, n int")


def _repeated(windows: DataFrame, *more: Column) -> DataFrame:
    """The windows found in several texts, with ``more`` about all of one hash."""
    common = windows.groupBy("hash").agg(F.min("key").alias("one"), F.max("key").alias("other"), *more).where("one < other")
    return windows.join(common.drop("one", "other"), "hash")


def _windows(texts: DataFrame, runs: DataFrame, n: int) -> DataFrame:
    """The ``n``-word windows of all runs, with their hashes. ``texts`` holds each text once."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part in chunks(b["text"]):
                piece = b.iloc[part]
                hashes, ends = word_hashes(piece["text"], _words)
                grams = ngram_hashes(hashes, n).view(np.int64)
                counts = [np.array([r["n"] for r in runs]) for runs in piece["runs"]]
                starts = [np.repeat([r["at"] for r in runs], c) + _places(c) for runs, c in zip(piece["runs"], counts)]
                sizes = [len(s) for s in starts]
                at = np.concatenate(starts)
                yield pd.DataFrame({
                    "key": np.repeat(piece["key"].to_numpy(), sizes), "doc": np.repeat(piece["doc"].to_numpy(), sizes),
                    "at": at, "hash": grams[at + np.repeat(np.append(0, ends[:-1]), sizes)],
                })

    return texts.join(runs, ["key", "doc"]).mapInPandas(windows, "key long, doc long, at int, hash long")


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _doubled(windows: DataFrame, length: int) -> DataFrame:
    """Windows of twice the length whose two halves are both among ``windows``."""
    half_on = Window.partitionBy("key").orderBy("at").rangeBetween(length, length)
    both = windows.select("key", "doc", "at", "hash", F.first("hash").over(half_on).alias("rest")).where("rest is not null")
    return both.select("key", "doc", "at", F.xxhash64("hash", "rest").alias("hash"))


def _uncovered(n: int) -> Callable[..., Column]:
    """A function that gives the words of texts outside their windows at ``starts``, or none of a copy."""

    @F.pandas_udf("struct<text string, n_words long, n_removed long, shared_length long>")
    def uncovered(texts: pd.Series, starts: pd.Series, copy: pd.Series, length: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at, whole, longest in zip(texts, starts, copy, length):
            words = _words(text) if isinstance(text, str) else []
            if whole and len(words) >= n:
                rows.append(("", len(words), len(words), n << (len(words) // n).bit_length() - 1))
                continue
            change = np.zeros(len(words) + 1, np.int64)
            if at is not None:
                change[at] += 1
                change[np.add(at, n)] -= 1
            keep = np.cumsum(change)[:-1] == 0
            rows.append((b" ".join(compress(words, keep)).decode(), len(words), len(words) - int(keep.sum()), longest))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed", "shared_length"])

    return uncovered


def first_holders(docs: DataFrame) -> DataFrame:
    """Per text its key and the first document (``doc``) that holds it."""
    return stored(_keyed(docs).groupBy("key").agg(F.min("doc").alias("doc"), F.max("doc").alias("last")), "passage_texts")


def shared_windows(docs: DataFrame, holders: DataFrame, n: int = WINDOW) -> Iterator[tuple[int, DataFrame]]:
    """For lengths n, 2n, 4n, ... the windows (key, doc, at, hash, first) that several texts hold.

    Of equal texts only the first takes part. Ends with the first length at
    which there are no such windows.
    """
    texts = _keyed(docs)
    runs = _repeated(stored(_seeds(texts, n), "passage_seeds")).groupBy("key").agg(F.collect_set(F.struct("at", "n")).alias("runs"))
    runs = stored(runs.join(holders.select("key", "doc"), "key"), "passage_runs")
    found = stored(_windows(texts, runs, n), "passage_windows")
    first = F.min("doc").alias("first")
    found = stored(_repeated(found, first), "passages")
    while not found.isEmpty():
        yield n, found
        found, n = stored(_repeated(_doubled(found, n), first), "passages"), 2 * n


def without_repeats(docs: DataFrame, n: int = WINDOW) -> DataFrame:
    """``docs`` with the words left in ``text``, joined by single spaces.

    Adds ``n_words`` of the whole text, ``n_removed`` of them, and ``shared_length``:
    the longest of the lengths n, 2n, 4n, ... of which an earlier document
    holds a window, or 0. Columns of these names are replaced.
    """
    holders = first_holders(docs)
    known = holders.where("doc < last").select("key", "doc", F.array().cast("array<int>").alias("starts"), F.lit(0).alias("length"))
    for length, windows in shared_windows(docs, holders, n):
        # words lie in windows of the first length already
        starts = F.collect_set("at") if length == n else F.array().cast("array<int>")
        known = known.union(windows.where("first < doc").groupBy("key", "doc").agg(starts, F.lit(length)))
    known = known.groupBy("key", "doc").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.max("length").alias("length"))

    new = ("text", "n_words", "n_removed", "shared_length")
    rows = docs.select(
        F.xxhash64("text").alias("key"), F.coalesce("doc_id", F.lit(LAST)).alias("id"),
        F.struct(*[c for c in docs.columns if c not in new]).alias("others"), "text",
    ).join(known, "key", "left")
    left = rows.select("others", _uncovered(n)("text", "starts", F.coalesce(F.col("id") > F.col("doc"), F.lit(False)), F.coalesce("length", F.lit(0))).alias("left"))
    return left.select("others.*", "left.*")


def run_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What each document loses if later copies of 13-word windows are removed, with a digest of the rest."""
    left = without_repeats(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "shared_length")
