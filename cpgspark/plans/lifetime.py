"""What each member is expected to buy in the coming year."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cpgspark.functions.periods import month_start, months_between_starts
from cpgspark.plans.clean import member_paid_lines
from cpgspark.session import checkpointed
from cpgspark.sources.tables import Tables


def _rising(start: float, n: int) -> np.ndarray:
    """Logarithms of start * (start + 1) * ... for 0 to ``n`` factors."""
    return np.concatenate([[0.0], np.log(start + np.arange(n)).cumsum()])


class BuyingModel:
    """Orders of members who may drop out unseen.

    An active member orders at a monthly rate of their own, and after each month
    leaves for good with a chance of their own. Rates vary between members by a
    gamma distribution (shape a, scale 1 / b), chances by a beta distribution
    (c, d). All that matters of a member is the pattern ``orders``, ``last`` and
    ``months``: how many orders, the number of the last month with one, and how
    many months there were.
    """

    def __init__(self, parameters: np.ndarray, most_orders: int, most_months: int):
        self.a, self.b, self.c, d = parameters
        self.rising = _rising(self.a, most_orders + 1)
        self.stay, self.either = _rising(d, most_months + 1), _rising(self.c + d, most_months + 1)

    def _ordered(self, orders: np.ndarray, within: np.ndarray) -> np.ndarray:
        return self.rising[orders] + self.a * np.log(self.b) - (self.a + orders) * np.log(self.b + within)

    def log_likelihood(self, orders: np.ndarray, last: np.ndarray, months: np.ndarray) -> np.ndarray:
        """Up to a part that doesn't depend on the parameters."""
        total = self._ordered(orders, months) + self.stay[months] - self.either[months]
        for i in range(int((months - last).max(initial=0))):
            at = np.minimum(last + i, months)
            left = self._ordered(orders, at) + np.log(self.c) + self.stay[at] - self.either[at + 1]
            total = np.where(last + i < months, np.logaddexp(total, left), total)
        return total

    def expected(self, orders: np.ndarray, last: np.ndarray, months: np.ndarray, ahead: int) -> np.ndarray:
        """Orders in the next ``ahead`` months."""
        seen = self._ordered(orders, months) - self.log_likelihood(orders, last, months)
        rate = (self.a + orders) / (self.b + months)
        return rate * sum(np.exp(seen + self.stay[months + i] - self.either[months + i]) for i in range(1, ahead + 1))


def fit(orders: np.ndarray, last: np.ndarray, months: np.ndarray, members: np.ndarray, steps: int = 400) -> np.ndarray:
    """The parameters under which the patterns are likeliest, by a search in ever smaller steps."""
    most = int(orders.max(initial=0)), int(months.max(initial=0)) + 1

    def cost(x: np.ndarray) -> float:
        return -float(members @ BuyingModel(np.exp(x), *most).log_likelihood(orders, last, months))

    x, width = np.log([1.0, 5.0, 0.5, 10.0]), 1.0
    best, both = cost(x), np.array([[1, 1, 0, 0], [0, 0, 1, 1]])
    for _ in range(steps):
        begin = x
        for move in np.vstack([np.eye(4), -np.eye(4), both, -both]) * width:
            tried = np.clip(x + move, -7, 7)
            found = cost(tried)
            if found < best:
                x, best = tried, found
        if np.array_equal(x, begin):
            width /= 2
            if width < 0.005:
                break
    return np.exp(x)


def member_orders(order_lines: DataFrame) -> DataFrame:
    """Each paid order of a member with its month and net."""
    return member_paid_lines(order_lines).groupBy("member_id", "order_no").agg(
        month_start(F.min("order_ts")).alias("month"), F.coalesce(F.sum("line_amount"), F.lit(0)).cast("double").alias("net")
    )


def order_patterns(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Per member: orders, last and months as in ``BuyingModel``, with the sum of net and of its squares.

    A member's months run from sign-up, or the first order if that is earlier, or
    the first month of all sales if that is later, to the last month of sales.
    """
    span = placed.agg(F.min("month").alias("first"), F.max("month").alias("final")).first()
    bought = placed.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("month").alias("earliest"), F.max("month").alias("latest"),
        F.sum("net").alias("net"), F.sum(F.col("net") * F.col("net")).alias("squares"),
    )
    first, final = F.lit(span["first"]).cast("date"), F.lit(span["final"]).cast("date")
    joined = F.coalesce(F.greatest(month_start(F.col("signup_at")), first), first)
    begin = F.least(joined, "earliest", final)
    zero = lambda c: F.coalesce(c, F.lit(0))
    people = members.where("member_id is not null").groupBy("member_id").agg(F.min("signup_at").alias("signup_at"))
    return people.join(bought, "member_id", "left").select(
        "member_id", zero("orders").alias("orders"),
        zero(months_between_starts(F.col("latest"), begin) + 1).alias("last"),
        zero(months_between_starts(final, begin) + 1).alias("months"),
        zero("net").alias("net"), zero("squares").alias("squares"),
    )


def _net_per_order(patterns: DataFrame) -> Column:
    """A member's mean order, drawn towards that of all members as far as it may be chance."""
    mean = F.col("net") / F.col("orders")
    s = patterns.where("orders > 0").agg(
        (F.sum("net") / F.sum("orders")).alias("all"),
        (F.sum(F.col("squares") - F.col("net") * mean) / F.nullif(F.sum(F.col("orders") - 1), F.lit(0))).alias("within"),
        F.var_samp(mean).alias("means"), F.avg(1 / F.col("orders")).alias("chance"),
    ).first()
    overall, within = s["all"] or 0.0, s["within"] or 0.0
    between = (s["means"] or 0.0) - within * (s["chance"] or 0.0)
    if between <= 0:
        return F.lit(overall)
    weight = within / between  # orders that the mean of all counts for
    return F.coalesce((F.col("net") + weight * overall) / F.nullif(F.col("orders") + weight, F.lit(0.0)), F.lit(overall))


def season(placed: DataFrame, ahead: int) -> float:
    """Orders in the coming months against an average month, as they were a year ago.

    1 for whole years, and where sales don't go back a year; 0 without any sales.
    """
    number = {12 * r["month"].year + r["month"].month: r["count"] for r in placed.groupBy("month").count().collect()}
    if not number:
        return 0.0
    final = max(number)
    if final - min(number) < 11:
        return 1.0
    year = [number.get(final - 11 + i, 0) for i in range(12)]
    return sum(year[i % 12] for i in range(ahead)) / ahead / (sum(year) / 12)


def member_lifetime_value(members: DataFrame, order_lines: DataFrame, ahead: int = 12) -> DataFrame:
    """Expected orders and net sales of each member in the next ``ahead`` months.

    Members are counted by pattern, and only these counts reach the driver, where
    the model is fitted; each member then looks up the forecast of their pattern.
    There are at most as many patterns as different numbers of orders times pairs
    of months, however many members there are. Members without orders are included.
    """
    spark = members.sparkSession
    placed = checkpointed(member_orders(order_lines))
    patterns = checkpointed(order_patterns(members, placed))
    kinds = patterns.groupBy("orders", "last", "months").agg(F.count(F.lit(1)).alias("n")).collect()
    orders, last, months, n = np.array([tuple(k) for k in kinds], dtype=np.int64).reshape(-1, 4).T
    model = BuyingModel(fit(orders, last, months, n), int(orders.max(initial=0)), int(months.max(initial=0)) + ahead)
    forecast = model.expected(orders, last, months, ahead) * season(placed, ahead)
    rows = list(zip(orders.tolist(), last.tolist(), months.tolist(), np.broadcast_to(forecast, len(kinds)).tolist()))
    table = spark.createDataFrame(rows, "orders long, last int, months int, expected_orders double")
    return patterns.join(table, ["orders", "last", "months"]).select(
        "member_id", "orders", "net", "expected_orders",
        (F.col("expected_orders") * _net_per_order(patterns)).alias("expected_net"),
    )


def run_member_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return member_lifetime_value(t.members, t.order_lines)
