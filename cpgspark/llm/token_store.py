"""Token ids in directly addressable codes: compact files with access to any token.

Ids are split into bytes. The first level holds the lowest byte of every id; a
bitmap marks ids that go on, and the next level holds only those, and so forth.
A directory counts the marks before each block of the bitmap, so the place of
an id's next byte is found by counting within one block. One token is read
without decoding others.

A store is a table of segments of whole documents in ascending id order, each
with its levels, bitmaps and directories. It is written by Spark, so tasks that
fail or repeat leave no half-written files, and any storage that Spark knows
will do.

Null texts count as empty: their one token is the end mark. Documents without an
id come first. Rows of equal ids follow one another in an order set by their text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.common import chunks, stored

BLOCK = 512  # bits that a directory entry covers
SEGMENT = 1 << 20  # tokens after which a new segment begins
END = 1
KNOWN_WORDS = 1_200_000  # words whose ids a worker remembers, about 200 MB
#: Marks between a letter or digit (ASCII or Latin-1) and white space are always a token sequence by themselves.
#: The first mark comes first in the pattern, for speed, and then looks back.
_MARK = rb"[!-/:-@\[-`{-~]"
MARKS = re.compile(
    rb"(%b(?:(?<=[0-9A-Za-z]%b)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]%b))%b*)(?=[\x20\x09-\x0D]|\Z)" % (_MARK, _MARK, _MARK, _MARK)
)


class Codes:
    """A sequence of ids below 2 ** 32."""

    def __init__(self, levels: list[bytes], more: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.more = [np.frombuffer(x, np.uint8) for x in more]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    @staticmethod
    def encode(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """Levels, bitmaps and directories as bytes."""
        levels, more, ranks = [], [], []
        while len(ids) or not levels:
            rest = ids >> 8
            on = rest > 0
            bits = np.packbits(on, bitorder="little")
            counts = np.add.reduceat(on, np.arange(0, len(on), BLOCK), dtype=np.uint32) if len(on) else np.empty(0, np.uint32)
            levels.append((ids & 255).astype(np.uint8).tobytes())
            more.append(bits.tobytes())
            ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
            ids = rest[on]
        return levels, more, ranks

    def __getitem__(self, i: int) -> int:
        value = 0
        for k, level in enumerate(self.levels):
            value |= int(level[i]) << 8 * k
            bits = self.more[k]
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            first = i // BLOCK * (BLOCK // 8)
            before = np.unpackbits(bits[first : (i >> 3) + 1], bitorder="little")[: i - 8 * first]
            i = int(self.ranks[k][i // BLOCK]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        out = np.zeros(len(self.levels[0]), np.uint32)
        at = np.arange(len(out))
        for k, level in enumerate(self.levels):
            out[at] |= level.astype(np.uint32) << np.uint32(8 * k)
            at = at[np.unpackbits(self.more[k], count=len(level), bitorder="little").astype(bool)]
        return out


class WordTokens:
    """Ids of texts by way of their words, each of which is encoded once.

    Right for tokenizers that lower-case, never join characters across white
    space and drop it, and keep letters, digits and marks apart.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_str(tokenizer).encode_batch_fast
        self.forget()

    def forget(self) -> None:
        self.places = {b" ": 0}  # stands for the end of a text
        self.ids, self.starts, self.counts = np.array([END], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    @staticmethod
    def split(text: bytes) -> list[bytes]:
        """Parts that are encoded alone. Case and marks are taken off so that fewer parts differ.

        ``bytes.split`` knows ASCII white space alone; the tokenizer sees to
        the rest. Names of special tokens would change meaning in lower case.
        """
        return text.split() if b"<|" in text else MARKS.sub(rb" \1", text.lower()).split()

    def __call__(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, an END after each, and the number of ids per text."""
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        texts = [[*(self.split(t.encode()) if isinstance(t, str) else ()), b" "] for t in texts]
        words = list(chain.from_iterable(texts))
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = list(dict.fromkeys(words[i] for i in unknown))
            found = [e.ids for e in self.encode([w.decode() for w in new], add_special_tokens=False)]
            counts = np.array([len(x) for x in found], np.int64)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.counts = np.concatenate([self.counts, counts])
            places[unknown] = [self.places[words[i]] for i in unknown]
        counts = self.counts[places]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[places] - ends + counts, counts) + np.arange(counts.sum())]
        upto = ends[np.cumsum([len(t) for t in texts]) - 1] if texts else ends
        return ids, np.diff(upto, prepend=0)


@lru_cache(maxsize=1)
def _tokens(tokenizer: str) -> WordTokens:
    """One per worker process, so that a task knows the words of earlier ones."""
    return WordTokens(tokenizer)


SEGMENTS = "part int, segment long, n long, docs array<long>, counts array<long>, levels array<binary>, more array<binary>, ranks array<binary>"


def write_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes whole texts and writes the store; returns its segments as read back.

    ``tokenizer`` is the content of a tokenizer file.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, part, made = _tokens(sent.value), 0, 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def segment() -> pd.DataFrame:
            names, ids, counts = zip(*held)
            ids = np.concatenate(ids)
            row = (part, made, len(ids), list(chain.from_iterable(names)), np.concatenate(counts), *Codes.encode(ids))
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENTS.split(", ")])

        for b in batches:
            part = int(b["part"].iloc[0]) if len(b) else part
            for piece in chunks(b["text"]):
                names = [None if pd.isna(d) else int(d) for d in b["doc_id"].iloc[piece]]
                held.append((names, *tokens(b["text"].iloc[piece])))
                if sum(len(ids) for _, ids, _ in held) >= SEGMENT:
                    yield segment()
                    held, made = [], made + 1
        if held:
            yield segment()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ranged.withColumn("part", F.spark_partition_id()).mapInPandas(encode, SEGMENTS), "tokens")


def read_tokens(store: DataFrame) -> DataFrame:
    """Per document its first token's place in the whole store, its number of tokens and their checksum.

    The checksum is the CRC-32 of all ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                ids = Codes(r.levels, r.more, r.ranks).all().astype("<u4")
                ends = np.cumsum(r.counts)
                sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, r.counts)]
                docs = pd.array([None if pd.isna(d) else int(d) for d in r.docs], dtype="Int64")
                yield pd.DataFrame({"part": r.part, "segment": r.segment, "doc_id": docs, "within": ends - r.counts, "n_tokens": r.counts, "ids_crc32": sums})

    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = store.groupBy("part").agg(F.sum("n").alias("n")).select("part", earlier(Window.orderBy("part")).alias("before"))
    inside = store.select("part", "segment", earlier(Window.partitionBy("part").orderBy("segment")).alias("inside"))
    starts = stored(inside.join(parts, "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("first")), "token_starts")
    rows = store.select("part", "segment", "docs", "counts", "levels", "more", "ranks").mapInPandas(
        decode, "part int, segment long, doc_id long, within long, n_tokens long, ids_crc32 long"
    )
    return rows.join(starts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def run_token_store(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Encodes every document, writes the store and reports from its files.

    The tokenizer file is looked for in ``folder``, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    return read_tokens(write_tokens(spark.read.parquet(f"{base}/documents.parquet"), tokenizer))
