"""Purchases carried by each page of the app."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from cpgspark.plans.journeys import BOUGHT, LEFT, START, app_page_contribution, lost_without, page_steps
from cpgspark.sources.tables import Tables


def _visits(spark, paths):
    """Made-up events: one visit per path, each on its own device; ``!`` is a purchase."""
    begin, rows = datetime(2024, 7, 1), []
    for device, path in enumerate(paths):
        for i, page in enumerate(path):
            at = begin + timedelta(minutes=i)
            rows.append((len(rows), f"d{device}", at, at, "purchase" if page == "!" else "view_item", page, None))
    return spark.createDataFrame(
        rows, "event_id long, device_id string, event_ts timestamp_ntz, received_at timestamp_ntz, event_type string, page string, member_id long"
    )


def test_hand_solved_chain(spark):
    # from a: half to b, half to c; b always buys; c buys half the time; d is a dead end
    events = _visits(spark, ["ab!", "ab!b", "ac!", "ac", "d"])
    found = {r["page"]: r for r in app_page_contribution(events).collect()}
    assert {p: r["visits"] for p, r in found.items()} == {"a": 4, "b": 2, "c": 2, "d": 1}
    assert {p: r["loss"] for p, r in found.items()} == pytest.approx({"a": 1, "b": 2 / 3, "c": 1 / 3, "d": 0})
    assert {p: r["purchases"] for p, r in found.items()} == pytest.approx({"a": 1.5, "b": 1, "c": 0.5, "d": 0})


def test_no_purchases_and_no_events(spark):
    found = app_page_contribution(_visits(spark, ["ab", "!"][:1])).collect()
    assert {(r["page"], r["visits"], r["loss"], r["purchases"]) for r in found} == {("a", 1, None, None), ("b", 1, None, None)}
    assert app_page_contribution(_visits(spark, ["a"]).limit(0)).count() == 0


def _chance(counts, closed=None):
    """Chance of a purchase by following the steps many times, with ``closed`` leading nowhere."""
    states = list({s for pair in counts for s in pair})
    moves = np.zeros((len(states), len(states)))
    for (a, b), n in counts.items():
        moves[states.index(a), states.index(LEFT if b == closed and LEFT in states else b)] += n
    for end in (BOUGHT, LEFT):
        moves[states.index(end), states.index(end)] = 1
    moves /= moves.sum(axis=1, keepdims=True)
    for _ in range(20):
        moves = moves @ moves
    return moves[states.index(START), states.index(BOUGHT)]


def test_losses_match_closing_each_page(spark, sf_dir):
    steps = page_steps(Tables(spark, sf_dir).app_events)
    counts = {(tuple(r["from"]), tuple(r["to"])): r["count"] for r in steps.groupBy("from", "to").count().collect()}
    base = _chance(counts)
    for page, loss in lost_without(counts).items():
        assert loss == pytest.approx(1 - _chance(counts, page) / base, abs=1e-9)
