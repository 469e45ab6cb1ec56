"""Corpus operators on small made-up rows, odd ones included, against plain reference versions."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cpgspark.llm import main_text, pseudonyms, token_store, toxicity, url_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rnd, n):
    return " ".join(rnd.choice(["river", "stone", "green", "walks", "under", "early", "light", "seven", "paper", "music"]) + str(rnd.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, ties, nulls, blank, very long and repeated rows."""
    rnd = random.Random(3)
    base = [_prose(rnd, n) for n in (5, 12, 25, 40, 80, 200)]
    near = [" ".join(w if k != len(t.split()) // 2 else "changed" for k, w in enumerate(t.split())) for t in base]
    texts = [*base, *near, *base[:3], None, "", " \n\t ", "one", "One", "two words", "word " * 3000, _prose(rnd, 20_000)]
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], (None, base[1], None, "b", None), (3, "another text with a repeated id", "en", "a", 0)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def _sets(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def test_rules_match_a_scan_of_all(spark):
    rules = [*url_rules.EXAMPLE_RULES, url_rules.Rule("block", "org", "/a*/secret/"), url_rules.Rule("allow", "org", "/a/b"), url_rules.Rule("block", "org", "/a/b")]
    hosts = ["example.com", "WWW.Example.com", "a.b.net", "notexample.com", "x.org", "org", ""]
    urls = [f"http{s}://{h}{p}" for s in ("", "s") for h in hosts for p in ("", "/", "/en/1", "/es/2?x=/fr/", "/a/1/secret/x", "/a/bc", "#/en/", "/En/")] + [None, "", "no scheme/en/"]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for r in url_rules.judge_urls(rows, rules).collect():
        fits = [(len(x.host), len(x.path), -k, x) for k, x in enumerate(rules) if x.pattern().match(f"{r.host}\n{r.path}")]
        best = max(fits)[3] if fits else None
        assert (r.rule, r.verdict) == ((best.name, best.verdict) if best else (None, "allow"))


# a made-up page without an article element
PAGE = """<html><body><div class="menu"><a href=/>Home</a></div><div id=content><h2>Title &amp; more</h2><p>First  paragraph, long enough to count.
It goes on.<p>Second one, with <b>bold</b> words; and more of them.<ul><li>A point.</ul></div>
<div class="comments"><p>Reader says, at length, that this is not so good at all.</p></div><form>Name</form><footer>Imprint</footer>"""


def test_main_text_of_pages(spark):
    want = "Title & more\nFirst paragraph, long enough to count. It goes on.\nSecond one, with bold words; and more of them.\nA point."
    assert main_text.main_text(PAGE) == want
    rows = spark.createDataFrame([(1, None), (2, ""), (3, PAGE), (4, "<nav>x</nav>"), (5, "<article>a</article>" * 2), (6, "<p>" * 5000 + "x, y.")], "page_id long, html string")
    assert {r.page_id: r.text for r in main_text.with_main_text(rows).collect()} == {1: "", 2: "", 3: want, 4: "", 5: "a\na", 6: "x, y."}


def test_head_may_lack_its_end_tag():
    text = "First paragraph, long enough to count. It goes on."
    head = "<html><head><meta charset=utf-8>\n<title>Site</title><style>p {}</style>\n"
    for rest in (f"<body><p>{text}</p></body>", f"<p>{text}", f"<div><p>{text}</div>", f"<b>First</b>{text[5:]}", text, f"<noscript><body><p>{text}", f"</head><body><p>{text}"):
        assert main_text.main_text(head + rest) == text


def test_toxicity_is_learned(spark):
    rnd = random.Random(2)
    # made-up insults mark the toxic texts
    rows = [(i, _prose(rnd, 60) + (f" you {rnd.choice(['blorg', 'snarf'])}! " if i % 4 == 0 else " ") + _prose(rnd, 60), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (9000, None, 0), (9001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 400 or doc_id >= 9000").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in table.select("doc_id", toxicity.toxicity_score(table, model).alias("score")).collect()}
    assert all((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:])
    assert 0 <= scores[9000] == scores[9001] < 0.7
    assert len(model[0]) < 1000


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data; the numbers ending in 2 and .300 are not valid
    texts = ["Card 4111 1111 1111 1111, again 4111 1111 1111 1111.", "No card: 4111 1111 1111 1112", "On 2024-02-29 or 2023-02-29", "IP 10.0.0.1 and 10.0.0.300", "Call +1 (017) 555-7713", "", None, "x" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.with_pseudonyms(rows, "k").orderBy("doc_id").collect()]
    numbers = got[0].replace("Card ", "").rstrip(".").split(", again ")
    assert numbers[0] == numbers[1] != "4111 1111 1111 1111" and len(numbers[0]) == 19
    digits = [int(c) for c in numbers[0] if c != " "][::-1]
    assert sum(digits[::2]) % 10 == -sum(d * 2 - 9 * (d > 4) for d in digits[1::2]) % 10
    assert got[1] == texts[1] and got[5:] == texts[5:]
    assert got[2].endswith("or 2023-02-29") and got[2] != texts[2] and got[3].endswith("and 10.0.0.300")
    every = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d")).withColumn("p", pseudonyms.permute_digits(F.col("d"), "k"))
    assert every.select("p").distinct().count() == 1000
    assert every.where(pseudonyms.permute_digits(F.col("p"), "k", back=True) != F.col("d")).count() == 0


def test_addresses_and_secrets_of_any_length_are_replaced(spark):
    # made-up addresses and keys
    secret = "0123456789abcdef" * 8
    before = ["", "请" * 100, "field|" * 20, "to:", "https://example.org/" + "a/" * 50 + "?m:"]
    texts = [f"{b}zhang.san@example.com" for b in before] + ["n" * 80 + "@example.com", "张三@example.com", "josé@example.com", secret, secret.upper(), "a." * 50_000, "请" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.with_pseudonyms(rows, "k").orderBy("doc_id").collect()]
    assert len(got[0]) == len("@example.com") + 12 and got[:5] == [b + got[0] for b in before]
    assert all(len(t) == len(got[0]) and t.endswith("@example.com") for t in got[5:8]) and len(set(got[5:8])) == 3
    assert all(len(t) == 128 and t.lower() != secret for t in got[8:10]) and got[10:] == texts[10:]


def test_codes_give_any_token():
    rnd = np.random.default_rng(0)
    for n in (0, 1, 511, 512, 513, 3000):
        ids = rnd.choice(np.array([0, 7, 255, 256, 49_000, 70_000, 2**32 - 1], np.uint32), n)
        codes = token_store.Codes(*token_store.Codes.encode(ids))
        assert (codes.all() == ids).all() and [codes[i] for i in range(n)] == ids.tolist()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_stored_tokens_match_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start, want = Tokenizer.from_file(path), 0, []
    odd = spark.createDataFrame([(100, "Hi!, it's 3.5, a.. b.,c <|ENDOFTEXT|>, <|endoftext|>. É, x\x1cy z é, a. ,"), (101, "a,")], "doc_id long, text string")
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").union(odd).cache()
    for r in sorted(rows.collect()):
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    with open(path, encoding="utf-8") as f:
        store = token_store.write_tokens(rows, f.read())
    assert sorted(map(tuple, token_store.read_tokens(store).collect())) == want


@pytest.mark.parametrize("outer", ["page has-sidebar", "content no-sidebar", "site nav-open", "widget"])
def test_names_of_the_whole_page_dont_drop_it(outer):
    # made-up pages without an article element
    text = "First paragraph, long enough to count. It goes on, and on.\nSecond one, with more words; and more of them."
    body = "".join(f"<p>{t}</p>" for t in text.split("\n"))
    # readers may write more than the author, but then the outer name must not be one of a part
    comments = "" if outer == "widget" else f"<div id=comments><p>{'So good, really. ' * 40}</div>"
    assert main_text.main_text(f"<body><div class='{outer}'><div class=sidebar>Latest posts</div><div>{body}</div>{comments}</div>") == text


def test_article_elements_of_teasers_dont_hide_the_text():
    text = "First paragraph, long enough to count. It goes on, and on.\nSecond one, with more words; and more of them."
    page = "<article><h3>Other news</h3></article>" * 3 + "<div>" + "".join(f"<p>{t}</p>" for t in text.split("\n")) + "</div>"
    assert main_text.main_text(page).endswith(text)


def test_large_pages_take_time_in_proportion():
    line = "A line of text, with marks."
    assert main_text.main_text("".join(f"<p id=a{k}>{line}</p>" for k in range(50_000))).count("\n") == 49_999
    assert main_text.main_text("<div>" * 10_000 + line + "</p></b></section>" * 10_000) == line


def test_more_kinds_of_personal_numbers_are_replaced(spark):
    # made-up numbers; the second of each pair isn't valid or no such number
    pairs = [("1984-02-03T00:00:00", "1984-02-31T00:00:00"), ("(555) 555-1234", "(555) 555-12345"), ("13812345678", "12812345678"),
             ("11010519491231002X", "110105194912310021"), ("call (555)555-1234", "f(555)"), ("ID 110105194912310038.", "ID 110105194913310038.")]
    texts = [x for pair in pairs for x in pair]
    got = [r.text for r in pseudonyms.with_pseudonyms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    form = lambda t: "".join("9" if c.isdigit() else c for c in t)
    for k, (old, new) in enumerate(zip(texts, got)):
        assert (old == new) == bool(k % 2) and form(old.replace("X", "0")) == form(new.replace("X", "0")), (old, new)
    for number in (got[6], got[10][3:-1]):
        assert (sum(int(c) * 2 ** (17 - i) for i, c in enumerate(number[:17])) + (10 if number[17] == "X" else int(number[17]))) % 11 == 1
    assert got[0].endswith("T00:00:00") and got[4][0] == "1"
