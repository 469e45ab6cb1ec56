"""Expected purchases of members."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cpgspark.plans.clean import member_paid_lines
from cpgspark.plans.lifetime import BuyingModel, fit, member_lifetime_value
from cpgspark.sources.tables import Tables


def test_chances_of_all_histories_sum_to_one():
    """Over three months of up to 60 orders each, with the part that the likelihood leaves out."""
    model = BuyingModel(np.array([1.2, 2.0, 0.6, 4.0]), 200, 5)
    counts = np.array(list(itertools.product(range(60), repeat=3)))
    orders, months = counts.sum(axis=1), np.full(len(counts), 3)
    last = ((counts > 0) * np.arange(1, 4)).max(axis=1)
    ways = np.array([math.lgamma(k + 1) for k in range(60)])[counts].sum(axis=1)
    chance = np.exp(model.log_likelihood(orders, last, months) - ways)
    assert chance.sum() == pytest.approx(1, abs=1e-6)
    # orders expected of month 3 after each first two months add up to those of all histories
    two, inverse = np.unique(counts[:, :2], axis=0, return_inverse=True)
    two_last = ((two > 0) * np.arange(1, 3)).max(axis=1)
    expected = model.expected(two.sum(axis=1), two_last, np.full(len(two), 2), 1)
    assert (expected[inverse] * chance).sum() == pytest.approx((counts[:, 2] * chance).sum(), rel=1e-4)


def test_planted_members_are_told_apart():
    """Made-up members: each orders at a rate of their own, and a tenth of them leave each month."""
    rng = np.random.default_rng(1)
    size, months = 4000, 24
    month = np.arange(1, months + 13)
    bought = rng.poisson(rng.gamma(1.5, 0.5, size)[:, None], (size, months + 12)) * (month <= rng.geometric(0.1, size)[:, None])
    seen = bought[:, :months]
    orders, last = seen.sum(axis=1), ((seen > 0) * month[:months]).max(axis=1)
    all_months = np.full(size, months)
    model = BuyingModel(fit(orders, last, all_months, np.ones(size)), orders.max(), months + 12)
    expected, real = model.expected(orders, last, all_months, 12), bought[:, months:].sum(axis=1)
    assert expected.sum() == pytest.approx(real.sum(), rel=0.15)
    assert ((expected - real) ** 2).mean() < 0.8 * ((seen[:, -12:].sum(axis=1) - real) ** 2).mean()


@pytest.mark.parametrize("start, ahead", [("2024-10-01", 3), ("2024-01-01", 12)])
def test_beats_last_years_rate_on_held_out_months(spark, sf_dir, start, ahead):
    t = Tables(spark, sf_dir)
    cut = F.lit(start).cast("timestamp_ntz")
    before, after = t.order_lines.where(F.col("order_ts") < cut), member_paid_lines(t.order_lines.where(F.col("order_ts") >= cut))
    count = lambda lines, name: lines.groupBy("member_id").agg(F.count_distinct("order_no").alias(name))
    year = member_paid_lines(before).where(F.col("order_ts") >= cut - F.expr("interval 12 months"))
    rows = (
        member_lifetime_value(t.members, before, ahead).join(count(after, "real"), "member_id", "left")
        .join(count(year, "year"), "member_id", "left").fillna(0, ["real", "year"])
    )
    error = lambda guess: F.avg((guess - F.col("real")) * (guess - F.col("real")))
    model, rate = rows.agg(error(F.col("expected_orders")), error(F.col("year") * ahead / 12)).first()
    assert model < rate


def test_every_member_once_on_odd_and_empty_rows(spark, odd_dir):
    t = Tables(spark, odd_dir)
    found = member_lifetime_value(t.members, t.order_lines)
    assert found.count() == t.members.where("member_id is not null").select("member_id").distinct().count()
    assert found.where("expected_orders is null or expected_net is null or isnan(expected_orders) or expected_orders < 0").count() == 0
    assert member_lifetime_value(t.members, t.order_lines.limit(0)).where("expected_orders > 0 or expected_orders is null").count() == 0
    assert member_lifetime_value(t.members.limit(0), t.order_lines).count() == 0
