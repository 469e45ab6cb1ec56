"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root. Blocks of an article
share a path and are long and punctuated; those of menus, adverts and notices
are short, or many for little text. So for each path of a page the text length
per block and the punctuation per block are aggregated, smoothed over
neighbouring blocks and fused into one score. Paths whose score passes a
threshold relative to the page's best are content. Their common container then
gives the text, with its headings, lists and short paragraphs.

Elements that are never content by name (menus, headers, footers, forms, scripts)
are left out beforehand. Classes, ids and roles speak against an element too
(sidebars, notices, adverts, comments of readers), but not if it holds most of
the page's text: then the name describes the page, not the element. An ``article``
or ``main`` element around the best path is taken as the container.

White space inside a block becomes one space, and blocks are joined by line
breaks in page order. Null, empty and text-free pages give an empty text.
Unclosed and stray tags are tolerated; whole pages are read, however long, in
time that grows with their length alone.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that hold no main text.
DROPPED = frozenset(
    "aside button canvas dialog embed footer form head header iframe input label math menu nav noscript object script select style svg template textarea title".split()
)
#: Elements that break the text into blocks.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements that can stand in a head; others end it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound html link meta noframes noscript script style template title".split())
#: Words in class, id or role of elements that hold no main text.
LABELS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|masthead|menu|nav\w*|newsletter|notices?|popup|promo\w*|"
    r"related|replies|reply|responses|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I
)
#: Names that tell the state of a page instead, like has-sidebar or nav-open.
STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without|is|show|hide)[_-]\S+|\S+[_-](?:open|closed|left|right|on|off|enabled|disabled|visible|hidden))(?!\S)", re.I)
#: Readers may write more than the author, so these hold no main text at any length.
READERS = re.compile(r"(?<!\S)(?:comments?|disqus|replies|reply|responses)(?:$|[\s_-])", re.I)
MOST = 0.8  # of a page's text
MARKS = re.compile(r"[,.;:!?…、。，！？]")
THRESHOLD = 0.3


class _Page(HTMLParser):
    """The tree of a page's block elements, and its text blocks in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.labels, self.paths = ["", ], [0], [""], [0]  # one entry per element, the first is the page
        self.known: dict[tuple[int, str], int] = {}  # number of a path, by its parent's and its last name
        self.open = [0]
        self.counts: dict[str, int] = defaultdict(int)  # open elements by tag
        self.silent = 0  # open elements without main text
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text))
        self.text = []

    def in_head(self) -> bool:
        """Whether the innermost open element is the head."""
        return self.tags[self.open[-1]] == "head"

    def leave(self) -> str:
        tag = self.tags[self.open.pop()]
        self.counts[tag] -= 1
        self.silent -= tag in DROPPED
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.in_head() and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag not in BLOCKS and tag not in DROPPED:
            self.text += [" "] * (tag == "br")
            return
        self.flush()
        while tag in ENDS.get(self.tags[self.open[-1]], ()):
            self.leave()
        if tag in VOID:
            return
        found = dict(attrs)
        above = self.paths[self.open[-1]]
        self.paths.append(self.known.setdefault((above, f"{tag}.{found.get('class') or ''}"), len(self.known) + 1))
        self.parents.append(self.open[-1])
        self.labels.append(" ".join(found[k] for k in ("class", "id", "role") if found.get(k)))
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.counts[tag] += 1
        self.silent += tag in DROPPED

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.flush()
            while self.counts[tag] and self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.in_head() and not data.isspace():
            self.handle_endtag("head")
        if not self.silent:
            self.text.append(data)

    def left_out(self) -> list[bool]:
        """For each element whether its names, or those of one around it, say that it holds no main text."""
        held = [0] * len(self.tags)
        for element, text in self.blocks:
            held[element] += len(text)
        for k in range(len(held) - 1, 0, -1):
            held[self.parents[k]] += held[k]
        out = [False]
        for k in range(1, len(held)):
            names = STATES.sub("", self.labels[k])
            against = self.tags[k] not in ("html", "body", "main") and bool(LABELS.search(names))
            out.append(out[self.parents[k]] or against and (held[k] < MOST * held[0] or bool(READERS.search(names))))
        return out


def path_scores(blocks: list[tuple[int, str]]) -> dict[int, float]:
    """Smoothed and fused text and punctuation ratios of each tag path."""
    ratios: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for path, text in blocks:
        for k, x in enumerate((1, len(text), len(MARKS.findall(text)))):
            ratios[path][k] += x
    fused = [math.sqrt(ratios[p][1] * (ratios[p][2] + 1)) / ratios[p][0] for p, _ in blocks]
    weights = (0.1, 0.2, 0.4, 0.2, 0.1)
    sums: dict[int, float] = defaultdict(float)
    for i, (path, _) in enumerate(blocks):
        near = [(w, fused[j]) for w, j in zip(weights, range(i - 2, i + 3)) if 0 <= j < len(fused)]
        sums[path] += sum(w * x for w, x in near) / sum(w for w, _ in near)
    return {p: s / ratios[p][0] for p, s in sums.items()}


def main_text(html: str | None) -> str:
    """The article of a page as plain text."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    out = page.left_out()
    blocks = [(element, text) for element, text in page.blocks if not out[element]]
    if not blocks:
        return ""
    scores = path_scores([(page.paths[element], text) for element, text in blocks])
    content = {p for p, s in scores.items() if s >= THRESHOLD * max(scores.values())}
    sizes: dict[int, int] = defaultdict(int)
    example: dict[int, int] = {}
    for element, text in blocks:
        sizes[page.paths[element]] += len(text)
        example.setdefault(page.paths[element], element)
    best = example[max(content, key=sizes.__getitem__)]
    # the container: an outermost article around the best path, or else what holds that path's blocks
    around = [best]
    while around[-1]:
        around.append(page.parents[around[-1]])
    articles = [k for k in around if page.tags[k] in ("article", "main")]
    container = articles[-1] if articles else best if page.tags[best] in ("", "body", "section", "div") else page.parents[best]
    inside = [False] * len(page.tags)
    for k in range(len(inside)):
        inside[k] = page.paths[k] == page.paths[container] or k > 0 and inside[page.parents[k]]
    return "\n".join(text for element, text in blocks if inside[element] or not articles and page.paths[element] in content)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of their ``html``; a column of this name is replaced."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extract("html"))


def run_page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    pages = with_main_text(spark.read.parquet(f"{base}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
