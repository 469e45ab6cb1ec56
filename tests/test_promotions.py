"""Uplifts planted in made-up sales are found, and none where there was none."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from cpgspark.plans.promotions import promotion_uplift


def test_planted_uplift_is_found(spark):
    rnd, rows = np.random.default_rng(3), []
    for k, (brand, slope, festival) in enumerate([("both", 2.0, 3.0), ("none", 0.0, 1.0), ("festival", 0.0, 2.0), ("discount", 1.5, 1.0), (None, 0.0, 1.0)]):
        for d in range(731):
            day = date(2023, 1, 1) + timedelta(d)
            depth = [0.0, 0.1, 0.3][(day.toordinal() // 7 * 7 + 3 * k) // 7 % 3]
            season = 1 + 0.5 * np.sin(d / 58)  # all brands alike
            special = festival if day.month == 11 and day.day <= 11 else 1.0
            units = float(rnd.poisson(200 * season * special * (1 + slope * depth)))
            rows.append((brand, day, units, units * 10 * (1 - depth), units * 10 * depth))
    daily = spark.createDataFrame(rows, "brand string, day date, units double, net double, discount double")
    got = {(r.promotion, r.brand, r.year): r for r in promotion_uplift(daily).collect()}
    assert len(got) == 20
    for year in (2023, 2024):
        assert {b for p, b, y in got if y == year and p == "festival" and got[p, b, y].significant} == {"both", "festival"}
        assert {b for p, b, y in got if y == year and p == "discount" and got[p, b, y].significant} == {"both", "discount"}
        share = {b: got["discount", b, year].uplift_units / got["discount", b, year].units for b in ("both", "discount")}
        # planted: 2 * 0.4 / 3 of the sales without discounts, and 1.5 * 0.4 / 3
        assert abs(share["both"] - 0.267 / 1.267) < 0.05 and abs(share["discount"] - 0.2 / 1.2) < 0.05
        assert 0.35 < got["festival", "festival", year].uplift_units / got["festival", "festival", year].units < 0.65


def test_no_sales_no_uplift(spark):
    assert promotion_uplift(spark.createDataFrame([], "brand string, day date, units double, net double, discount double")).count() == 0
