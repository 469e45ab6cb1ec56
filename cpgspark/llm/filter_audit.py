"""How quality filters overlap: what each removes in every order in which they can be applied.

A filter that runs late seems to remove little, as earlier ones took its
documents. The audit counts, for each order and step, what the filter removes
there, what it would have removed had it come first, and which labelled
documents go. Summed over all orders, a filter's removals give its Shapley
value, a fair share that doesn't depend on the order.

Texts are read once. Documents then count only by the set of filters that they
fail, of which a part of the corpus has at most 32. Each of these cells is
folded across all orders by array functions, and the cells are added up place
by place, so the cost of the orders doesn't grow with the corpus.

A null text counts as empty, a null part as the empty string. Documents without
an id fail the copy filter if any document with an id has their text. Rows with
equal ids don't count as copies of each other. Documents without labels are
neither good nor toxic. An empty corpus has no parts and gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.llm.common import let, words_of

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """Bits of the failed filters that look at a text alone.

    A: fewer than 200 words. B: less than half of the words differ. C: over 2%
    capitals. D: one of the characters # $ % & * |.
    """
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    few = let(words_of(text), lambda w: F.when(F.size(w) < 200, 1).otherwise(0) + F.when(100 * F.size(F.array_distinct(w)) < 50 * F.size(w), 2).otherwise(0))
    return few + F.when(100 * capitals > 2 * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents per part and set of failed filters: all (``n``), good and toxic ones.

    Bit 16 is E: the text equals that of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    last = F.lit(2**63 - 1)  # the place of a missing id
    rows = docs.select("doc_id", F.coalesce("doc_id", last).alias("place"), F.coalesce(part, F.lit("")).alias("part"), text_failures(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    # first documents are found by digest and id, so a large group of copies spreads over many tasks
    firsts = rows.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    marked = rows.join(firsts, ["digest", "place"], "left").join(marks, "doc_id", "left")
    copy = F.when(F.col("first"), 0).otherwise(16)
    return marked.groupBy("part", (F.col("fails") + copy).alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def _steps(order: Column) -> Column:
    """What each step of one order does to a cell: an array of structs with the MEASURES."""

    def step(a: Column, i: Column) -> Column:
        letter = F.substring(order, i, F.lit(1))
        bit = F.element_at(F.create_map(*[F.lit(x) for k, f in enumerate(FILTERS) for x in (f, 1 << k)]), letter)
        fails = F.col("mask").bitwiseAND(bit) > 0
        now = fails & ~a["gone"]
        count = lambda condition, column="n": F.when(condition, F.col(column)).otherwise(F.lit(0).cast("long"))
        values = (count(~fails & ~a["gone"]), count(now), count(fails & a["gone"]), count(F.col("mask") == bit), count(now, "good"), count(now, "toxic"))
        done = F.struct(order.alias("filter_order"), i.alias("step"), letter.alias("filter"), *[v.alias(m) for v, m in zip(values, MEASURES)])
        return F.struct((a["gone"] | fails).alias("gone"), F.concat(a["steps"], F.array(done)).alias("steps"))

    nothing = F.array().cast("array<struct<filter_order:string,step:int,filter:string," + ",".join(f"{m}:long" for m in MEASURES) + ">>")
    start = F.struct(F.lit(False).alias("gone"), nothing.alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), start, step, lambda a: a["steps"])


def audit(cells: DataFrame) -> DataFrame:
    """The measures per part, order and step, with each filter's removals over all orders."""
    folded = cells.select("part", F.explode(F.flatten(F.transform(F.lit(ORDERS), _steps))).alias("s")).select("part", "s.*")
    sums = folded.groupBy("part", "filter_order", "step", "filter").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def run_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """All orders of five filters over every source's documents."""
    return audit(failure_cells(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")))
