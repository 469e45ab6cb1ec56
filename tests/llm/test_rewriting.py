"""Repeated passages, fill-in-the-middle and the filter audit against plain reference versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cpgspark.llm import fill_in_middle, filter_audit, repeated_passages

WORD = r"[^\x20\x09-\x0D]+"


def _prose(rnd, n):
    return " ".join(f"{rnd.choice('abcdef')}{rnd.randrange(40)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts that share passages, with copies, nulls, blank and long ones, repeated ids and repeated rows."""
    rnd = random.Random(6)
    shared = [_prose(rnd, n) for n in (12, 13, 14, 30, 60)]
    texts = [f"{_prose(rnd, rnd.randrange(40))}\n{rnd.choice(shared)} {_prose(rnd, rnd.randrange(20))} {rnd.choice(shared)}\t" for _ in range(60)]
    texts += [shared[4], shared[4] + " ", None, "", " \n", "one", "x " * 50, _prose(rnd, 5000), "中文 é\x1c😀 <P> a$"]
    texts += ["HOLD This $ TEXT", "HOLD This $ TEXT", "y " * 300 + texts[7]]
    ids = rnd.sample(range(1000), len(texts))
    found = [(i, t, "old", rnd.choice(["a", "b", None])) for i, t in zip(ids, texts)]
    return found + [found[3], (found[4][0], found[5][1], "other", "a"), (None, found[6][1], None, "b"), (None, None, None, "c")]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, form string, source string").repartition(3)


def _without(rows, n):
    """Every word in a window that a row with a smaller id holds, taken out one by one."""
    key = lambda r: 2**63 if r[0] is None else r[0]
    words = [re.findall(WORD, r[1] or "") for r in rows]
    first = {}
    for r, w in zip(rows, words):
        for i in range(len(w) - n + 1):
            first[tuple(w[i : i + n])] = min(key(r), first.get(tuple(w[i : i + n]), 2**63))
    out = []
    for r, w in zip(rows, words):
        gone = {j for i in range(len(w) - n + 1) if first[tuple(w[i : i + n])] < key(r) for j in range(i, i + n)}
        out.append((r[0], len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("n", [13, 4, 1])
def test_later_copies_of_windows_are_removed(spark, rows, n):
    got = repeated_passages.without_repeats(_frame(spark, rows), n)
    assert got.columns == ["doc_id", "form", "source", "text", "n_words", "n_removed", "shared_length"]
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "text").collect()), key=str) == _without(rows, n)


def test_lengths_double_until_no_window_is_shared(spark):
    rnd = random.Random(1)
    long, short = _prose(rnd, 60), _prose(rnd, 20)
    docs = spark.createDataFrame([(1, f"{long} {short}"), (2, f"x {long}"), (3, f"{short} y"), (4, "z " * 100), (5, "z " * 100)], "doc_id long, text string")
    holders = repeated_passages.first_holders(docs)
    assert [n for n, _ in repeated_passages.shared_windows(docs, holders)] == [13, 26, 52]
    assert {r.doc_id: r.shared_length for r in repeated_passages.without_repeats(docs).collect()} == {1: 0, 2: 52, 3: 13, 4: 0, 5: 52}
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_boundaries_are_found_by_rank():
    rnd = np.random.default_rng(0)
    span = fill_in_middle.SPAN
    parts = [np.arange(10, 9000), span + rnd.choice(span, 30_000, replace=False), 3 * span + rnd.choice(span, 40, replace=False), np.array([5 * span, 6 * span - 1])]
    offsets = np.sort(np.concatenate(parts))
    found = fill_in_middle.Boundaries(offsets)
    assert [c.form for c in found.containers] == ["runs", "bitmap", "array", "array"]
    assert [found.select(k) for k in range(len(offsets))] == offsets.tolist()
    every = fill_in_middle.Container(np.arange(span))
    assert every.form == "runs" and every.select(span - 1) == span - 1


def _rearranged(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), form, len(p), len(m), out


def test_texts_are_rearranged_and_restored(spark, rows):
    odd = [(2000 + k, f"{'<' * (k % 3)}a <S b{' ' * k}> M>\n" + "w😀 " * k, None, None) for k in range(40)] + [(3000, "long word " * 20_000, None, None)]
    docs = _frame(spark, rows + odd)
    got = fill_in_middle.fill_in_middle(docs)
    columns = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "text")
    assert sorted(map(tuple, got.select(*columns).collect()), key=str) == sorted((_rearranged(r[0], r[1]) for r in rows + odd), key=str)
    assert got.columns == ["doc_id", "source", "text", "n", "form", "prefix_chars", "middle_chars"]
    back = got.select("doc_id", fill_in_middle.restored(F.col("text"), F.col("form")).alias("text"))
    assert back.exceptAll(docs.select("doc_id", F.coalesce("text", F.lit("")))).count() == 0
    assert {r.form for r in got.collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def _audit(rows, labels):
    """Applies the filters one after the other, in every order."""
    def fails(r):
        text, words = r[1] or "", re.findall(WORD, r[1] or "")
        copy = any((o[1] or "") == text and o[0] is not None and (r[0] is None or o[0] < r[0]) for o in rows)
        capitals = len(re.findall("[A-Z]", text))
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text), re.search(r"[#$%&*|]", text), copy)
        return {f for f, hit in zip("ABCDE", tests) if hit}

    out, failed = {}, [(r, fails(r)) for r in rows]
    for part in {r[3] or "" for r in rows}:
        mine, total = [(r, f) for r, f in failed if (r[3] or "") == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            stay = mine
            for step, f in enumerate(order, 1):
                gone = [r for r, x in stay if f in x]
                stay = [(r, x) for r, x in stay if f not in x]
                total[f] += len(gone)
                label = lambda k: sum(labels.get(r[0], (0, 0))[k] for r in gone)
                hits = sum(f in x for _, x in mine)
                out[part, order, step] = [len(stay), len(gone), hits - len(gone), sum(x == {f} for _, x in mine), label(0), label(1), f]
        for key in out:
            if key[0] == part:
                out[key][-1] = total[out[key][-1]]
    return {(*k, *v) for k, v in out.items()}


def test_every_order_of_filters_is_counted(spark, rows):
    labels = {r[0]: (int(k % 2 == 0), int(k % 5 == 0)) for k, r in enumerate(rows) if r[0] is not None and k % 3}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_cells(_frame(spark, rows), table))
    assert got.columns == ["part", "filter_order", "step", *filter_audit.MEASURES, "shapley"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == 4 * 600 and set(found) == _audit(rows, labels)
    assert filter_audit.audit(filter_audit.failure_cells(_frame(spark, rows).limit(0), table)).count() == 0
