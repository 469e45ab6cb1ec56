"""Approximate counts and quantiles stay within their stated error of the exact values."""

from __future__ import annotations

import pytest

from cpgspark.plans import market
from tests.conftest import duck_for

CLEAN_PAID = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no, line_no
      ORDER BY loaded_at DESC, qty DESC, status ASC) AS rn FROM order_lines) WHERE rn = 1)
SELECT l.*, p.brand, p.category FROM latest l LEFT JOIN product_master p USING (product_id)
WHERE l.status = 'paid'
"""


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_brand_buyers_within_five_percent(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    con = duck_for(base)
    exact = dict(
        ((b, str(m)), n)
        for b, m, n in con.execute(
            f"SELECT brand, CAST(date_trunc('month', order_ts) AS DATE), count(DISTINCT member_id) "
            f"FROM ({CLEAN_PAID}) WHERE member_id IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.brand, str(r.month)): r.buyers for r in market.run_approx_brand_buyers(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_price_quantiles_rank_error(spark, sf_dir):
    con = duck_for(sf_dir)
    rows = con.execute(
        f"SELECT category, CAST(date_trunc('month', order_ts) AS DATE) AS month, "
        f"list(CAST(line_amount AS DOUBLE) / qty) AS prices FROM ({CLEAN_PAID}) "
        f"WHERE line_amount IS NOT NULL AND qty > 0 GROUP BY 1, 2"
    ).fetchall()
    exact = {(c, str(m)): sorted(p) for c, m, p in rows}
    got = market.run_approx_price_quantiles(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        prices = exact[(r.category, str(r.month))]
        n = len(prices)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for p in prices if p < v - 1e-9)
            hi = sum(1 for p in prices if p <= v + 1e-9)
            target = q * n
            # some rank between lo and hi must lie within 1% of n of the exact rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, lo, hi, target)
