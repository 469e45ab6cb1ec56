"""Product pairs bought together, checked against counting every pair by brute force."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import math
import random
from collections import Counter

from cpgspark.plans.sales import basket_pair_counts

LINES = (
    "order_no string, line_no int, order_ts timestamp, store_id bigint, member_id bigint, product_id bigint, "
    "sku string, qty bigint, unit_price decimal(18,2), discount_amt decimal(18,2), line_amount decimal(18,2), "
    "currency string, pay_method string, status string, loaded_at timestamp, source_file string"
)


def _made_up_lines():
    """Made-up orders for the test: random baskets, one order holding every
    product (with repeated products), line versions that cancel or return a
    line later, and a line without a product."""
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 3, 1, 10)
    price = decimal.Decimal("2.50")
    rows = []

    def line(order, no, product, status, loaded_min, qty=1):
        rows.append((order, no, t0, 1, None, product, None, qty, price, decimal.Decimal("0.00"), price * qty,
                     "CNY", "card", status, t0 + dt.timedelta(minutes=loaded_min), "f"))

    for o in range(400):
        products = [rnd.randrange(100, 112) for _ in range(rnd.randint(1, 6))]
        for no, p in enumerate(products):
            status = rnd.choice(["paid"] * 6 + ["returned", "cancelled"])
            line(f"O{o}", no, p, status, 0)
            if rnd.random() < 0.15:
                # a later version of the same line changes its status
                line(f"O{o}", no, p, rnd.choice(["paid", "cancelled", "returned"]), 5, qty=2)
    for no, p in enumerate(list(range(100, 112)) * 3):
        line("BIG", no, p, "paid", 0)
    line("BIG", 99, None, "paid", 0)
    return rows


def _brute(rows, min_orders):
    latest = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in latest or r[14] > latest[key][14]:
            latest[key] = r
    baskets = {}
    for r in latest.values():
        if r[13] == "paid" and r[5] is not None:
            baskets.setdefault(r[0], set()).add(r[5])
    n = len(baskets)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pq for b in baskets.values() for pq in itertools.combinations(sorted(b), 2))
    out = {}
    for (a, b), c in pairs.items():
        if c >= min_orders:
            s = c / n
            out[(a, b)] = (c, s, s / ((single[a] / n) * (single[b] / n)))
    return out


def test_pairs_match_brute_force(spark):
    rows = _made_up_lines()
    df = spark.createDataFrame(rows, LINES)
    for min_orders in (1, 5, 20):
        want = _brute(rows, min_orders)
        got = {(r.product_a, r.product_b): (r.n_orders, r.support, r.lift)
               for r in basket_pair_counts(df, min_orders).collect()}
        assert want, min_orders
        assert set(got) == set(want)
        for k, (c, s, lift) in want.items():
            assert got[k][0] == c
            assert math.isclose(got[k][1], s, rel_tol=1e-12)
            assert math.isclose(got[k][2], lift, rel_tol=1e-12)


def test_count_above_every_basket_gives_no_pairs(spark):
    df = spark.createDataFrame(_made_up_lines(), LINES)
    res = basket_pair_counts(df, 10_000)
    assert res.count() == 0
    assert res.columns == ["product_a", "product_b", "n_orders", "support", "lift"]
