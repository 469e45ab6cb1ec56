"""Partition-based edit-distance matching finds exactly what comparing every pair finds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cpgspark.operators.fuzzy import SHORT, similar_pairs, similar_texts
from cpgspark.plans import intake


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute(probe, ref, k):
    out = set()
    for pid, pb, pt in probe:
        for rid, rb, rt in ref:
            if pb is not None and pb == rb and pt is not None and rt is not None:
                d = lev(pt, rt)
                if d <= k:
                    out.add((pid, rid, d))
    return out


@pytest.mark.parametrize("k", [1, 2, 3])
def test_similar_pairs_equals_all_pairs(spark, k):
    rnd = random.Random(7 + k)
    alphabet = "ab酱油 x"
    words = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(60)]
    ref = [(i, rnd.choice(["p", "q", None]), w) for i, w in enumerate(words)]
    probe = []
    for j in range(80):
        w = list(rnd.choice(words))
        for _ in range(rnd.randint(0, 3)):
            op = rnd.randint(0, 2)
            pos = rnd.randint(0, len(w))
            if op == 0:
                w.insert(pos, rnd.choice(alphabet))
            elif w and op == 1:
                del w[min(pos, len(w) - 1)]
            elif w:
                w[min(pos, len(w) - 1)] = rnd.choice(alphabet)
        probe.append((1000 + j, rnd.choice(["p", "q", None]), "".join(w)))
    pdf = spark.createDataFrame(probe, "pid long, blk string, txt string")
    rdf = spark.createDataFrame(ref, "rid long, blk string, txt string")
    got = {(r.pid, r.rid, r.distance) for r in similar_pairs(pdf, rdf, "pid", "rid", "blk", "txt", k).collect()}
    assert got == brute(probe, ref, k)


def test_long_texts_equal_all_pairs(spark):
    # made-up texts around the length from which segments are compared
    rnd = random.Random(3)
    ref = [(i, "p", "".join(rnd.choice("ab") for _ in range(SHORT - 3 + i))) for i in range(7)]
    probe = [(10 * i + j, "p", w[:j] + "x" * (j % 3) + w[j + j % 2:]) for i, _, w in ref for j in range(5)]
    pdf = spark.createDataFrame(probe, "pid long, blk string, txt string")
    rdf = spark.createDataFrame(ref, "rid long, blk string, txt string")
    got = {(r.pid, r.rid, r.distance) for r in similar_pairs(pdf, rdf, "pid", "rid", "blk", "txt", 2).collect()}
    assert got == brute(probe, ref, 2) and len(got) > 20


def test_names_are_compared_once_and_only_with_similar_ones(spark):
    # made-up products: many copies of one name, and names that share all but a number
    names = ["Acme red bolt"] * 300 + [f"Acme bolt {i * 1111:06d}" for i in range(300)]
    products = spark.createDataFrame([(i, "Acme", n) for i, n in enumerate(names)], "id long, b string, n string")
    found = similar_texts(products, products, "b", "n", 2)
    assert found.where("n = 'Acme red bolt'").count() == 1
    master = products.select(F.col("id").alias("product_id"), F.col("b").alias("brand"), F.col("n").alias("product_name"))
    records = spark.createDataFrame([(1, "acme", "acme red bol"), (2, "acme", "acme bolt 00111")],
                                    "record_id long, raw_brand string, raw_name string")
    got = {r.record_id: (r.match_status, r.product_id, r.distance) for r in intake.fuzzy_match(records, master).collect()}
    assert got == {1: ("ambiguous", None, None), 2: ("matched", 301, 1)}


def test_fuzzy_match_statuses(spark):
    # made-up product names for the test
    master = spark.createDataFrame(
        [(1, "Acme", "red bolt"), (2, "Acme", "red belt"), (3, "Acme", "blue nut"), (4, "Other", "red bolt")],
        "product_id long, brand string, product_name string",
    )
    recs = spark.createDataFrame(
        [(10, "acme", "red bol"), (11, "ACME", "red blt"), (12, "Acme", "green"), (13, None, "red bolt"),
         (14, "Ａｃｍｅ", "ＢＬＵＥ　　ＮＵＴ")],
        "record_id long, raw_brand string, raw_name string",
    )
    got = {r.record_id: (r.match_status, r.product_id, r.distance) for r in intake.fuzzy_match(recs, master).collect()}
    assert got[10] == ("matched", 1, 1)
    assert got[11] == ("ambiguous", None, None)
    assert got[12] == ("unmatched", None, None)
    assert got[13] == ("unmatched", None, None)
    assert got[14] == ("matched", 3, 0)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_fuzzy_match_on_tables(spark, sf_dir, odd_dir, which):
    from cpgspark.functions.text import norm_text
    from cpgspark.sources.tables import Tables

    base = sf_dir if which == "sf" else odd_dir
    t = Tables(spark, base)
    probe = [(r[0], r[1], r[2]) for r in t.intake_records.select(
        "record_id", norm_text("raw_brand"), norm_text("raw_name")).collect()]
    ref = [(r[0], r[1], r[2]) for r in t.product_master.select(
        "product_id", norm_text("brand"), norm_text("product_name")).collect()]
    pairs = brute(probe, ref, 2)
    want = {}
    for pid, _, _ in probe:
        mine = [(d, rid) for p, rid, d in pairs if p == pid]
        if not mine:
            want[pid] = ("unmatched", None, None)
            continue
        best = min(d for d, _ in mine)
        top = [rid for d, rid in mine if d == best]
        want[pid] = ("matched", top[0], best) if len(top) == 1 else ("ambiguous", None, None)
    got = {r.record_id: (r.match_status, r.product_id, r.distance)
           for r in intake.fuzzy_match(t.intake_records, t.product_master).collect()}
    assert got == want
