"""The main text of web pages, found by composite text density.

Every element of a page gets a density: characters for each tag in it, where text and tags of links
count against it. The element whose children have the greatest sum of densities holds the article.
The lowest density on the way from there to the body is the threshold above which other parts of
the page belong to it too. Pages that mark their article say more than a density can: there the
density picks one of the marked elements, which is then taken whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinora.functions.markup import BLOCKS, attributes, walk

#: Elements that never hold text of an article.
NO_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer head iframe input menu nav noscript object script select style "
    "svg template textarea title video".split())
NO_TEXT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
#: Words in the class or id of elements that stand around an article or between its paragraphs.
NO_TEXT_NAMES = frozenset(
    "ad ads adbox advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements that a page names after what stands beside them, such as a body "with-sidebar".
WHOLE = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class _Page:
    """Elements in page order: each one's parent, the element after its last descendant, and its figures."""

    def __init__(self, html: str):
        self.names, self.parents, self.ends, self.skipped = [""], [0], [0], [False]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [0], [0], [0]
        #: ``(element, number of the block, text)``; white space is as in the page.
        self.texts: list[tuple[int, int, str]] = []
        self._read(html)
        self._sum_up()

    def _read(self, html: str) -> None:
        at, block, links, articles, headers, headings, forms = 0, 0, 0, 0, 0, 0, []
        for kind, name, attribute_text in walk(html):
            if kind == "text":
                # Of an article's own header only the headings are text.
                if not self.skipped[at] and (headings or not headers):
                    size = len(" ".join(name.split()))
                    self.chars[at] += size
                    self.link_chars[at] += size if links else 0
                    self.texts.append((at, block, name))
                continue
            step = 1 if kind == "open" else -1
            if name in BLOCKS:
                block += 1
                articles += step * (name in ("article", "main"))
                headers += step * (name == "header")
                headings += step * (name in HEADINGS)
            elif name == "a":
                links += step
            if kind == "close":
                self.ends[at] = len(self.names)
                at = self.parents[at]
                continue
            if name == "br" and not self.skipped[at]:
                self.texts.append((at, block, " "))
            self.skipped.append(self.skipped[at] or _is_beside(name, attribute_text, articles > 0))
            self.names.append(name)
            self.parents.append(at)
            self.ends.append(0)
            self.chars.append(0)
            self.link_chars.append(0)
            self.tags.append(1)
            self.link_tags.append(int(links > 0))
            at = len(self.names) - 1
            if name == "form" and not self.skipped[at]:
                forms.append(at)
        self.ends[0] = len(self.names)
        for form in forms:
            inside = slice(form, self.ends[form])
            # Some sites wrap the whole page into one form.
            if 2 * sum(self.chars[inside]) <= sum(self.chars):
                self.skipped[inside] = [True] * (inside.stop - form)

    def _sum_up(self) -> None:
        for node in range(len(self.names) - 1, 0, -1):
            if not self.skipped[node]:
                parent = self.parents[node]
                self.chars[parent] += self.chars[node]
                self.tags[parent] += self.tags[node]
                self.link_chars[parent] += self.link_chars[node]
                self.link_tags[parent] += self.link_tags[node]
        ratio = self.link_chars[0] / max(self.chars[0], 1)
        self.density = [0.0 if skipped else _density(*figures, ratio) for skipped, *figures in zip(
            self.skipped, self.chars, self.tags, self.link_chars, self.link_tags)]
        self.sums = [0.0] * len(self.names)
        for node in range(1, len(self.names)):
            self.sums[self.parents[node]] += self.density[node]

    def main_elements(self) -> list[int]:
        """The elements that hold the main text, in page order, none within another."""
        marked, node = [], 1
        while node < len(self.names):
            if self.names[node] in ("article", "main") and self.chars[node] and not self.skipped[node]:
                marked.append(node)
                # An article within the main element is preferred to it.
                node = node + 1 if self.names[node] == "main" else self.ends[node]
            else:
                node += 1
        articles = [n for n in marked if self.names[n] == "article"]
        if marked:
            return [max(articles or marked, key=lambda n: (max(self.sums[n:self.ends[n]]), self.chars[n], -n))]
        return self._dense_elements()

    def _dense_elements(self) -> list[int]:
        top = max(range(len(self.names)), key=self.sums.__getitem__)
        threshold, node = self.density[top], top
        while self.names[node] not in ("body", "html", ""):
            node = self.parents[node]
            threshold = min(threshold, self.density[node])
        found, node = [], 0
        while node < len(self.names):
            apart = not node < top < self.ends[node] and not self.skipped[node]
            if node == top or apart and (self.density[node] >= threshold or self.names[node] == "h1"):
                found.append(node)
                node = self.ends[node]
            else:
                node += 1
        return found

    def text(self) -> str:
        """The main text; inside a block all white space is one space, and each block has its line."""
        blocks: dict[int, list[str]] = {}
        ranges, place = [(n, self.ends[n]) for n in self.main_elements()], 0
        for node, block, text in self.texts:
            if self.skipped[node]:
                continue
            while place < len(ranges) and ranges[place][1] <= node:
                place += 1
            if place < len(ranges) and ranges[place][0] <= node:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def _is_beside(name: str, attribute_text: str, in_article: bool) -> bool:
    """Whether an element stands beside the article's text: menus, headers, notices, adverts, comments."""
    if name in NO_TEXT or not in_article and name == "header" or in_article and name == "form":
        return True
    if not attribute_text:
        return False
    found = attributes(attribute_text)
    if "hidden" in found or found.get("role", "").lower() in NO_TEXT_ROLES:
        return True
    words = {w.lower() for w in _NAME_WORDS.findall(found.get("class", "") + " " + found.get("id", ""))}
    return not words.isdisjoint(("comment", "comments") if name in WHOLE else NO_TEXT_NAMES)


def _density(chars: int, tags: int, link_chars: int, link_tags: int, ratio: float) -> float:
    """Characters for each tag, more where few of both belong to links; ``ratio`` is the page's share of link text."""
    if not chars:
        return 0.0
    tags, links = max(tags, 1), max(link_chars, 1)
    base = log(chars / max(chars - link_chars, 1) * link_chars + ratio * chars + e) + e - 1
    return chars / tags * log(max(chars / links * tags / max(link_tags, 1), 1)) / log(base)


def main_text(html: str | None) -> str:
    """The text of a page's article, one line for each block; empty for null and for pages without text."""
    return _Page(html).text() if html else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the main text of every row of ``pages`` and its characters.

    Takes ``page_id``, ``url`` and ``html``; null html has no text. Pages are independent, so rows that
    share an id keep their own texts, and nothing is shuffled.
    """
    columns = pages.selectExpr("bigint(page_id) page_id", "string(url) url", "string(html) html")
    return columns.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
