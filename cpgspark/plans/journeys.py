"""Which pages of the app lead visitors to a purchase."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cpgspark.plans.app import unique_events, with_visit
from cpgspark.session import checkpointed
from cpgspark.sources.tables import Tables

START, BOUGHT, LEFT = ("start", None), ("bought", None), ("left", None)


def page_steps(events: DataFrame) -> DataFrame:
    """Rows (device_id, visit, from, to): the steps of each visit up to its first purchase.

    A state is a struct of its kind (start, page, bought or left) and the page.
    """
    visits = with_visit(unique_events(events)).select("device_id", "visit", "event_ts", "event_id", "event_type", "page")
    visit = Window.partitionBy("device_id", "visit").orderBy("event_ts", "event_id")
    state = lambda kind, page=F.lit(None): F.struct(F.lit(kind).alias("kind"), page.cast("string").alias("page"))
    reached = F.when(F.col("event_type") == "purchase", state("bought")).otherwise(state("page", F.col("page")))
    bought_before = F.coalesce(
        F.max((F.col("event_type") == "purchase").cast("int")).over(visit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    path = visits.select(
        "device_id", "visit", reached.alias("to"), bought_before.alias("done"),
        F.lag(reached).over(visit).alias("before"), F.lead(F.lit(1)).over(visit).isNull().alias("last"),
    ).where("done = 0")
    steps = path.select("device_id", "visit", F.coalesce("before", state("start")).alias("from"), "to")
    ends = path.where("last and to.kind = 'page'").select("device_id", "visit", F.col("to").alias("from"), state("left").alias("to"))
    return steps.union(ends)


def lost_without(counts: dict[tuple, int]) -> dict[tuple, float | None]:
    """Per page, the share of purchases lost if every visit ended on reaching it.

    ``counts`` holds how often each (from, to) step occurs. A purchase is lost
    when the visit passes the page, so the loss is the chance of reaching the page
    at all, times that of buying from there, over that of buying from the start.
    One inverse gives these for all pages.
    """
    states = [START, *sorted({s for pair in counts for s in pair if s[0] == "page"}, key=str)]
    place = {s: i for i, s in enumerate(states)}
    moves, buys, total = np.zeros((len(states), len(states))), np.zeros(len(states)), np.zeros(len(states))
    for (a, b), n in counts.items():
        total[place[a]] += n
        if b in place:
            moves[place[a], place[b]] += n
        elif b == BOUGHT:
            buys[place[a]] += n
    share = np.maximum(total, 1)
    expected = np.linalg.inv(np.eye(len(states)) - moves / share[:, None])  # times that each state is passed
    buying = expected @ (buys / share)
    reaching = expected[0] / expected.diagonal()
    return {s: float(reaching[i] * buying[i] / buying[0]) if buying[0] else None for s, i in place.items() if s != START}


def app_page_contribution(events: DataFrame) -> DataFrame:
    """Purchases that each page carries, by what would be lost if visits ended there.

    Spark counts the steps between pages; only these counts, one per pair of pages
    that follow each other, reach the driver. Losses overlap, as a visit passes
    several pages, so purchases are shared out in proportion to them.
    """
    spark = events.sparkSession
    steps = checkpointed(page_steps(events))
    counts = {
        (tuple(r["from"]), tuple(r["to"])): r["n"]
        for r in steps.groupBy("from", "to").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    bought = sum(n for (_, to), n in counts.items() if to == BOUGHT)
    losses = lost_without(counts)
    summed = sum(loss or 0 for loss in losses.values())
    rows = [(page, loss, bought * loss / summed if summed else None) for (_, page), loss in losses.items()]
    found = spark.createDataFrame(rows, "page string, loss double, purchases double")
    visits = (
        steps.where("to.kind = 'page'").select("device_id", "visit", F.col("to.page").alias("_page")).distinct()
        .groupBy("_page").agg(F.count(F.lit(1)).alias("visits"))
    )
    return visits.join(found, F.col("_page").eqNullSafe(F.col("page"))).select("page", "visits", "loss", "purchases")


def run_app_page_contribution(spark: SparkSession, base: str) -> DataFrame:
    return app_page_contribution(Tables(spark, base).app_events)
