"""Allow and block rules for URLs, indexed by their rarest literal token.

A rule names a host, which stands for its subdomains too, and the beginning of
a path, in which ``*`` matches anything. Each rule is filed under that of its
literal tokens (runs of letters and digits) that the fewest URLs hold. A URL's
own tokens then fetch the few rules that could fit, and only those run their
regular expressions, however long the rule list is. The longest rule that fits
decides: longest host first, then longest path; of equal ones the first given.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
end, with A-Z lower-cased; the path runs on up to ``?``, ``#`` or the end. Null
URLs and those without ``://`` have neither. Where no rule fits, a default
holds. Rules go to every task, so a list must fit a worker's memory, which is
checked: MAX_RULES is about a gigabyte.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_RULES = 2_000_000
TOKEN = re.compile(r"[0-9A-Za-z]+")
_ASCII_LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def pattern(self) -> re.Pattern:
        """Matches host and path joined by a line break, which neither can hold within a URL."""
        path = ".*".join(map(re.escape, self.path.split("*")))
        return re.compile(rf"(?:[^\n]*\.)?{re.escape(self.host)}\n{path}", re.DOTALL)

    def tokens(self) -> set[str]:
        """Tokens that every fitting URL holds as a whole: those with a literal border on either side."""
        inner = TOKEN.finditer(self.path)
        whole = {m[0] for m in inner if m.start() and self.path[m.start() - 1] != "*" and self.path[m.end() : m.end() + 1] not in ("", "*")}
        return {*TOKEN.findall(self.host), *whole}


#: Example hosts by language section.
EXAMPLE_RULES = (
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, empty if there is none."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    letters = "".join(map(chr, range(65, 91)))
    return F.translate(rest, letters, letters.lower()), path


def token_counts(urls: DataFrame, tokens: Iterable[str]) -> dict[str, int]:
    """How many URLs (columns host, path) hold each of the tokens; at most one entry per token."""
    held = F.explode(F.array_distinct(F.regexp_extract_all(F.concat_ws("\n", "host", "path"), F.lit("([0-9A-Za-z]+)"))))
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted(set(tokens))], "token string")
    # MAX_RULES bounds the tokens, so tokens of URLs needn't be shuffled to meet them
    return {r["token"]: r["count"] for r in urls.select(held.alias("token")).join(F.broadcast(wanted), "token").groupBy("token").count().collect()}


class RuleIndex:
    """Rules by their rarest token; those without a token are tried on every URL."""

    def __init__(self, rules: Sequence[Rule], counts: dict[str, int]):
        self.by_token: dict[str, list[int]] = {}
        self.always: list[int] = []
        self.rules = rules
        self.patterns: dict[int, re.Pattern] = {}
        for k, rule in enumerate(rules):
            tokens = rule.tokens()
            rarest = min(tokens, key=lambda t: (counts.get(t, 0), t), default=None)
            (self.always if rarest is None else self.by_token.setdefault(rarest, [])).append(k)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"patterns": {}}

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits."""
        text = f"{host}\n{path}"
        fetched = [k for t in set(TOKEN.findall(text)) for k in self.by_token.get(t, ())]
        best = None
        for k in [*fetched, *self.always]:
            rule = self.rules[k]
            rank = (len(rule.host), len(rule.path), -k)
            if best is None or rank > best[0]:
                if k not in self.patterns:
                    self.patterns[k] = rule.pattern()
                if self.patterns[k].match(text):
                    best = (rank, rule)
        return best and best[1]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of their ``url``; columns of these names are replaced."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules don't fit a worker; the most is {MAX_RULES}")
    # ASCII hosts only differ in case; others are taken as they are
    rules = [r._replace(host=r.host.translate(_ASCII_LOWER)) for r in rules]
    host, path = url_parts(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})
    counts = token_counts(parts.select("host", "path"), [t for r in rules for t in r.tokens()])
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(rules, counts))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [index.value.find(h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [r and r.name for r in found], "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    judged = parts.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")


def run_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, EXAMPLE_RULES).select("page_id", "host", "path", "rule", "verdict")
