"""Fill-in-the-middle: documents cut in three, with the middle moved to the end.

Texts are cut between words, never inside one. Where words end is kept in a
compressed set of offsets, like those of bitmap indexes: containers cover
65,536 characters each, in the smallest of three forms. Running counts over the
containers lead to the one that holds the k-th offset, and a local search in it
gives the place of a cut, so both cuts are found without walking the text.

The two cuts and the form of the output follow from a hash of the document's
id, so every run gives the same result. Texts stay where they are: Python sees
them once and returns only the offsets.

A null text counts as empty. Empty texts, and texts that hold a mark already,
stay plain. Documents without an id share one hash, that of an empty id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.llm.common import let

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPAN = 1 << 16  # offsets that one container covers


class Container:
    """Sorted offsets below SPAN as an array, a bitmap or runs, whichever takes the fewest bytes."""

    def __init__(self, low: np.ndarray):
        starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        sizes = {"array": 2 * len(low), "bitmap": SPAN // 8, "runs": 4 * len(starts)}
        self.form = min(sizes, key=sizes.get)
        if self.form == "array":
            self.data = low.astype(np.uint16)
        elif self.form == "runs":
            self.data = low[starts].astype(np.uint16)
            self.before = starts.astype(np.uint16)  # offsets in earlier runs
        else:
            bits = np.zeros(SPAN, bool)
            bits[low] = True
            self.data = np.packbits(bits, bitorder="little")
            counts = bits.reshape(-1, 512).sum(axis=1)
            self.before = np.cumsum(counts) - counts  # offsets in earlier blocks of 512

    def select(self, k: int) -> int:
        """The offset with ``k`` smaller ones."""
        if self.form == "array":
            return int(self.data[k])
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        if self.form == "runs":
            return int(self.data[at]) + k - int(self.before[at])
        block = np.unpackbits(self.data[64 * at : 64 * at + 64], bitorder="little")
        return 512 * at + int(np.flatnonzero(block)[k - int(self.before[at])])


class Boundaries:
    """A set of offsets of any size, with access by rank."""

    def __init__(self, offsets: np.ndarray):
        high, first = np.unique(offsets // SPAN, return_index=True)
        self.high = high
        self.before = first  # offsets in earlier containers
        self.containers = [Container(part % SPAN) for part in np.split(offsets, first[1:])] if len(offsets) else []
        self.size = len(offsets)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.high[at]) * SPAN + self.containers[at].select(k - int(self.before[at]))


def unit_ends(text: str) -> np.ndarray:
    """Where units end, in code points: each word with the white space before it, and white space at the end."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    ends = ~space & np.append(space[1:], True)
    ends[-1:] = True
    return np.flatnonzero(ends) + 1


def cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of units, and the offsets of two cuts whose places among them follow from two numbers."""
    rows = []
    for t, a, b in zip(text, one, other):
        ends = Boundaries(unit_ends(t))
        places = sorted((a % (ends.size + 1), b % (ends.size + 1)))
        rows.append((ends.size, *(ends.select(k - 1) if k else 0 for k in places)))
    return pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")


def rearranged(text: Column, form: Column, first: Column, second: Column) -> Column:
    """The text in its form: ``psm`` has prefix, suffix, middle; ``spm`` has suffix, prefix, middle."""
    prefix = F.substring(text, F.lit(1), first)
    middle = F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    return (
        F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` was given, from its output and form alone."""

    def parts(second_mark: str) -> Column:
        after = lambda text, part: F.substring(text, F.length(part) + 4, F.length(text))  # a mark has 3 characters
        body = F.substring(output, F.lit(4), F.length(output))
        return let(F.struct(body.alias("body"), F.substring_index(body, second_mark, 1).alias("a")), lambda x: let(
            after(x["body"], x["a"]), lambda rest: let(F.substring_index(rest, MIDDLE, 1), lambda b: F.struct(
                x["a"].alias("a"), b.alias("b"), after(rest, b).alias("middle")))))

    psm = let(parts(SUFFIX), lambda p: F.concat(p["a"], p["middle"], p["b"]))
    spm = let(parts(PREFIX), lambda p: F.concat(p["b"], p["middle"], p["a"]))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, percent_spm: int = 80) -> DataFrame:
    """``docs`` with ``percent`` of the texts rearranged, of these ``percent_spm`` with the suffix first.

    Adds ``n`` (units of the text), ``form`` (plain, psm or spm), and the
    characters of prefix and middle, null if plain. Columns of these names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = let(digest, lambda d: F.array(*[F.conv(F.substring(d, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]))
    new = ("text", "n", "form", "prefix_chars", "middle_chars")
    others = F.struct(*[c for c in docs.columns if c not in new])
    rows = docs.select(others.alias("others"), F.coalesce("text", F.lit("")).alias("text"), numbers.alias("h"))
    text, h = F.col("text"), F.col("h")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (h[2] % 100 >= percent), "plain").when(h[3] % 100 < percent_spm, "spm").otherwise("psm")
    find = F.pandas_udf(cuts, "struct<n long, first long, second long>")
    cut = rows.select("others", "text", form.alias("form"), find(text, h[0], h[1]).alias("cut"))
    moved, first, second = F.col("form") != "plain", F.col("cut.first"), F.col("cut.second")
    return cut.select(
        "others.*",
        rearranged(text, F.col("form"), first.cast("int"), second.cast("int")).alias("text"),
        "cut.n", "form", F.when(moved, first).alias("prefix_chars"), F.when(moved, second - first).alias("middle_chars"),
    )


def run_fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """Form, cuts and digest of every document's output, and of the text restored from it."""
    out = fill_in_middle(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
