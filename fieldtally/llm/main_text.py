"""Main text of web pages by a tree-structured graphical model.

A page's block elements form a tree; each is either part of the article or
not.  What an element is (tag, class and id words, length and links of its own
text) speaks for either, and a potential between parent and child makes
neighbours agree.  Messages go from the leaves to the root and back, which
gives every element's exact chance of being content.  The weights are fitted
on labelled pages by the same messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.session import ship_package

#: Pages whose elements bear data-label="main" or "rest", for them and all below.
LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")
PASSES = 60

#: Elements that stand inside a line of text, so their text belongs to the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that a new one of the same group ends, and those that keep them apart.
_SIBLINGS = {"li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
_CONTAINERS = frozenset("ul ol dl table select".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>"""
    r"|<[!?/][^>]*>|<[a-z/!?][^>]*\Z",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role|data-label|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.IGNORECASE)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Page:
    """Elements in page order, parents first, and the text blocks they hold."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["page"])
    names: list[set[str]] = field(default_factory=lambda: [set()])
    labels: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def features(self) -> list[list[str]]:
        """What each element shows of itself."""
        chars, linked = [0] * len(self.tags), [0] * len(self.tags)
        for node, text, in_links in self.blocks:
            chars[node] += len(text)
            linked[node] += in_links
        return [
            ["any", f"<{tag}>", f"long {min(3, n // 40) if n else -1}", f"links {round(2 * of / n) if n else -1}", *names]
            for tag, names, n, of in zip(self.tags, self.names, chars, linked, strict=True)
        ]


def parse(html: str) -> Page:
    """Read a page, closing what its author left open."""
    page, stack, text, at = Page(), [0], [], 0
    links = in_links = 0

    def flush():
        nonlocal in_links
        if block := " ".join(unescape("".join(text)).split()):
            page.blocks.append((stack[-1], block, min(in_links, len(block))))
        text.clear()
        in_links = 0

    def close(tags: set[str], within: frozenset[str] = frozenset()):
        for depth in range(len(stack) - 1, 0, -1):
            if page.tags[stack[depth]] in tags:
                del stack[depth:]
                return
            if page.tags[stack[depth]] in within:
                return

    for mark in _MARKUP.finditer(html):
        if mark.start() > at:
            text.append(html[at : mark.start()])
            in_links += (mark.start() - at) * bool(links)
        at = mark.end()
        if not mark[3]:
            continue
        tag, ends = mark[3].lower(), bool(mark[2])
        if tag in INLINE:
            if tag == "a":
                links = 0 if ends else 1
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        links = 0
        if ends:
            close({tag})
            continue
        if page.tags[stack[-1]] == "p":
            stack.pop()
        if group := _SIBLINGS.get(tag):
            close({t for t, g in _SIBLINGS.items() if g == group}, _CONTAINERS)
        label, names = page.labels[stack[-1]], set()
        for name in _NAMES.finditer(mark[4]):
            value = name[2] or name[3] or name[4] or ""
            if name[1].lower() == "data-label":
                label = int(value == "main")
            else:
                names.update(w.lower() for w in _WORD.findall(value) or [name[1]])
        page.parents.append(stack[-1])
        page.tags.append(tag)
        page.names.append(names)
        page.labels.append(label)
        if tag not in EMPTY:
            stack.append(len(page.tags) - 1)
    text.append(html[at:])
    flush()
    return page


def content_chances(parents: list[int], scores: list[float], bond: float) -> tuple[list[float], float]:
    """Sum-product messages over one tree: every element's chance of being
    content, and the expected number of parents and children that agree.

    ``scores``: log odds of each element by itself; ``bond``: log potential of
    a parent and child with the same label.
    """
    same = exp(bond)

    def passed(odds: float) -> float:
        """Log odds that an element with these log odds gives its neighbour."""
        x = exp(max(-30.0, min(30.0, odds)))
        return log((same * x + 1) / (x + same))

    n = len(parents)
    below, upward = list(scores), [0.0] * n
    for i in range(n - 1, 0, -1):
        upward[i] = passed(below[i])
        below[parents[i]] += upward[i]
    full, agreeing = list(below), 0.0
    for i in range(1, n):
        rest = full[parents[i]] - upward[i]
        full[i] = below[i] + passed(rest)
        a, b = (exp(max(-30.0, min(30.0, x))) for x in (rest, below[i]))
        agreeing += same * (1 + a * b) / (same * (1 + a * b) + a + b)
    return [1 / (1 + exp(max(-30.0, min(30.0, -x)))) for x in full], agreeing


@dataclass
class Extractor:
    """Fitted weights of features, and of the bond between parent and child."""

    weights: dict[str, float]
    bond: float

    def chances(self, page: Page, features: list[list[str]]) -> tuple[list[float], float]:
        scores = [sum(self.weights.get(name, 0.0) for name in own) for own in features]
        return content_chances(page.parents, scores, self.bond)

    def main_text(self, html: str) -> str:
        page = parse(html)
        chances, _ = self.chances(page, page.features())
        return "\n\n".join(text for node, text, _ in page.blocks if chances[node] >= 0.5)


def fit(pages: list[str], passes: int = PASSES, rate: float = 0.3, decay: float = 0.01) -> Extractor:
    """Raise the likelihood of the labels step by step: observed minus
    expected features, with smaller steps for what was corrected often."""
    model = Extractor({}, 1.0)
    parsed = [(page, page.features()) for page in map(parse, pages)]
    past: dict[str, float] = {}
    for _ in range(passes):
        slope: dict[str, float] = {name: -decay * w for name, w in model.weights.items()}
        bond = -decay * model.bond
        for page, features in parsed:
            chances, agreeing = model.chances(page, features)
            pairs = zip(page.labels[1:], page.parents[1:], strict=True)
            bond += sum(label == page.labels[parent] for label, parent in pairs) - agreeing
            for own, label, chance in zip(features, page.labels, chances, strict=True):
                for name in own:
                    slope[name] = slope.get(name, 0.0) + label - chance
        for name, step in slope.items():
            past[name] = past.get(name, 1e-6) + step * step
            model.weights[name] = model.weights.get(name, 0.0) + rate * step / past[name] ** 0.5
        past["bond"] = past.get("bond", 1e-6) + bond * bond
        model.bond = max(0.0, model.bond + rate * bond / past["bond"] ** 0.5)
    return model


def labelled_pages(path: Path = LABELLED_PAGES) -> list[str]:
    """The pages of a file, each of which begins with a doctype."""
    return re.split("(?=<!doctype)", path.read_text(encoding="utf-8"))[1:]


def _extract(model: Extractor):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(html.as_py() or "") for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return extract


def main_texts(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Rows (page_id, url, text, n_chars), one per input row.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms and comments: its blocks in page order with an empty line
    between them, white space inside a block as one blank.  A page without an
    article, an empty and a null one give an empty text.  ``labelled`` replaces
    the pages that the model learns from.
    """
    ship_package(pages.sparkSession)
    model = fit(labelled or labelled_pages())
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    found = rows.mapInArrow(_extract(model), f"page_id {kind}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return main_texts(spark.read.parquet(f"{base_dir}/pages.parquet"))
