"""Main text of web pages: boosted trees score DOM nodes, and one pass over the tree decides.

Every block element is described by how dense its subtree is in text, links and tags, by
words in its own and its ancestors' attributes, its depth and its siblings. A subtree is
then kept, dropped or split between its children, whichever suits the scores best; what is
kept or dropped as a whole is never contradicted further down.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtsync.llm.boosting import BoostedTrees, boost
from courtsync.llm.common import read

#: Elements that run along in a line of text; all others begin a block of their own.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not page text.
HIDDEN = set("head script style noscript template svg math iframe object canvas select textarea title".split())
#: Elements whose content is read as raw text up to their end tag.
RAW = set("script style textarea title iframe noscript".split())
#: Which open elements a new one closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements at which the search for an element to close stops.
SCOPES = set("html body table ul ol dl div section article aside main nav header footer form td th blockquote".split())
#: Words in class, id and role that speak for the article.
ARTICLE_WORDS = set("article post entry story content body text main prose page blog news".split())
#: Words in class, id and role that speak for something else.
OTHER_WORDS = set("""ad ads advert advertisement sponsor sponsored promo banner nav navigation menu breadcrumb breadcrumbs header masthead
footer foot sidebar side aside widget rail related recommended share social comment comments disqus reply replies respond discussion cookie
consent notice alert popup modal subscribe newsletter signup login search form tags tag pagination pager copyright legal toolbar""".split())
OTHER_TAGS = set("nav footer aside form header menu dialog button fieldset".split())

#: The value of an attribute. A quote without a partner is no value; quotes inside or after a value are ordinary characters.
_VALUE = r"""(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+))"""
_ATTRIBUTE = rf"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+{_VALUE})?+"
#: Comments, tags and declarations; a tag that the page breaks off ends with it.
_MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|" + _ATTRIBUTE
                     + r")*+)(?:>|\Z)|<(?:[!?]|/(?=[^a-zA-Z]))[^>]*>", re.S)
_NAMES = re.compile(_ATTRIBUTE)
_PARTS = re.compile(r"[a-z]+")


class Page:
    """Block elements of a page in order; ``text`` of a leaf is a stretch of its parent's own text."""

    def __init__(self, source: str):
        self.parent, self.tag, self.words, self.text, self.links = [-1], ["#page"], [set()], [""], [0]
        open_tags, at, skip, link = [("#page", 0)], 0, 0, 0
        parts: list[str] = []
        linked = 0

        def flush():
            nonlocal parts, linked
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                self._add(open_tags[-1][1], "#text", set(), text, min(linked, len(text)))
            parts, linked = [], 0

        length = len(source)
        while at < length:
            found = _MARKUP.search(source, at)
            stop = found.start() if found else length
            if stop > at and not skip:
                parts.append(source[at:stop])
                linked += (stop - at) if link else 0
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            name = found[2].lower()
            if name in INLINE or name == "br":
                if name == "a":
                    link = 0 if found[1] else 1
                elif name == "br" and not skip:
                    parts.append(" ")
                continue
            if found[1]:
                if any(t == name for t, _ in open_tags[1:]):
                    flush()
                    while True:
                        tag, _ = open_tags.pop()
                        skip -= tag in HIDDEN
                        if tag == name:
                            break
                continue
            flush()
            link = 0
            closes = CLOSES.get(name, set()) | {"p"}
            for k in range(len(open_tags) - 1, 0, -1):
                if open_tags[k][0] in closes:
                    del open_tags[k:]
                    break
                if open_tags[k][0] in SCOPES:
                    break
            if name in VOID or found[3].endswith("/") and name in HIDDEN:
                continue
            names = {w for m in _NAMES.finditer(found[3]) if m[1].lower() in ("class", "id", "role")
                     for w in _PARTS.findall((m[2] or m[3] or m[4] or "").lower())} if found[3] else set()
            if name == "body":  # ends a head that was left open
                open_tags, skip = [t for t in open_tags if t[0] not in HIDDEN], 0
            open_tags.append((name, self._add(open_tags[-1][1], name, names, "", 0)))
            skip += name in HIDDEN
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(source, at)
                at = end.start() if end else length
        flush()

    def _add(self, parent, tag, words, text, links) -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        self.words.append(words)
        self.text.append(text)
        self.links.append(links)
        return len(self.tag) - 1


def describe(page: Page) -> np.ndarray:
    """Features of every node: subtree densities, attribute words, depth and siblings."""
    n, parent = len(page.tag), page.parent
    good = [len(w & ARTICLE_WORDS) + (t in ("article", "main")) for w, t in zip(page.words, page.tag)]
    bad = [len(w & OTHER_WORDS) + (t in OTHER_TAGS) for w, t in zip(page.words, page.tag)]
    chars, links, tags = [len(t) for t in page.text], list(page.links), [1] * n
    stops = [t.count(".") + t.count(",") if t else 0 for t in page.text]
    leaves, paragraphs = [int(t == "#text") for t in page.tag], [int(t == "p") for t in page.tag]
    inside_good, inside_bad = list(good), list(bad)
    for k in range(n - 1, 0, -1):  # children come after their parents
        p = parent[k]
        chars[p] += chars[k]
        links[p] += links[k]
        stops[p] += stops[k]
        leaves[p] += leaves[k]
        tags[p] += tags[k]
        paragraphs[p] += paragraphs[k]
        inside_good[p] += inside_good[k]
        inside_bad[p] += inside_bad[k]
    depth, above_good, above_bad, place, siblings, start, passed = ([0] * n for _ in range(7))
    for k in range(1, n):
        p = parent[k]
        depth[k], above_good[k], above_bad[k] = depth[p] + 1, above_good[p] + good[p], above_bad[p] + bad[p]
        place[k], siblings[p] = siblings[p], siblings[p] + 1
        start[k] = start[p] + passed[p]
        passed[p] += chars[k]
    (chars, links, stops, leaves, tags, paragraphs, good, bad, inside_good, inside_bad, depth, above_good, above_bad, place, siblings,
     start) = np.array([chars, links, stops, leaves, tags, paragraphs, good, bad, inside_good, inside_bad, depth, above_good, above_bad,
                        place, siblings, start], float)
    up = np.maximum(parent, 0)
    heading = np.array([t[0] == "h" and t[1:].isdigit() for t in page.tag], float)
    return np.stack([np.log1p(chars), links / (chars + 1), stops / (chars + 1), np.log1p(chars / leaves.clip(1)), leaves / tags,
                     np.log1p(paragraphs), good, bad, above_good, above_bad, inside_good - good, inside_bad - bad, depth, place / siblings[up].clip(1),
                     np.log1p(siblings[up]), chars / (chars[up] + 1), start / (chars[0] + 1), chars / (chars[0] + 1), heading], 1)


def decide(page: Page, odds: np.ndarray, split_cost: float = 0.5) -> np.ndarray:
    """Whether each node is kept: the best way to keep, drop or split every subtree."""
    n = len(page.tag)
    keep, drop, split = odds.tolist(), (-odds).tolist(), [-split_cost] * n
    leaf = [True] * n
    for k in range(n - 1, 0, -1):
        p = page.parent[k]
        leaf[p] = False
        keep[p] += keep[k]
        drop[p] += drop[k]
        split[p] += max(keep[k], drop[k], -1e9 if leaf[k] else split[k])
    state = [0] * n  # 1 kept, -1 dropped, 0 split
    for k in range(n):
        above = state[page.parent[k]] if k else 0
        if above:
            state[k] = above
        elif leaf[k] or max(keep[k], drop[k]) >= split[k]:
            state[k] = 1 if keep[k] > drop[k] else -1
    return np.array(state) == 1


def main_texts(sources: list[str], model: BoostedTrees) -> list[str]:
    """The article of each page, one line per block."""
    pages = [Page(source) for source in sources]
    if not pages:
        return []
    odds = np.split(model.odds(np.concatenate([describe(p) for p in pages])), np.cumsum([len(p.tag) for p in pages])[:-1])
    return ["\n".join(t for t, k in zip(p.text, decide(p, o)) if k and t) for p, o in zip(pages, odds)]


class _Layouts:
    """Made-up pages of many layouts whose article is known, to learn from."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def text(self, low: int, high: int) -> str:
        words = ["".join(self.rng.choice("aeioulnrst") for _ in range(self.rng.randrange(2, 9))) for _ in range(self.rng.randrange(low, high))]
        return " ".join(w + self.rng.choice([""] * 8 + [",", "."]) for w in words).capitalize() + self.rng.choice([".", ".", ""])

    def element(self, tags: str, names: str, inner: str) -> str:
        tag = self.rng.choice(tags.split())
        name = self.rng.choice(names.split() + [""] * 2) if tag != "div" else self.rng.choice(names.split())
        return f"<{tag}" + (f' {self.rng.choice(["class", "id"])}="{name}"' if name else "") + f">{inner}</{tag}>"

    def links(self, tags: str, names: str, low: int = 2, high: int = 12) -> str:
        items = [f'<a href="/x">{self.text(1, 5)}</a>' for _ in range(self.rng.randrange(low, high))]
        return self.element(tags, names, "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else " | ".join(items))

    def other(self) -> str:
        some, text = self.rng.random, self.text
        return self.rng.choice([
            lambda: self.element("div aside", "ad ads advert sponsored promo banner", text(3, 30)),
            lambda: self.links("div aside section", "related sidebar widget share social tags recommended"),
            lambda: self.element("aside div", "sidebar widget side rail", f"<h3>{text(1, 4)}</h3><p>{text(5, 60)}</p>" * (1 + (some() < 0.4))),
            lambda: self.element("div section", "cookie-notice notice consent alert newsletter", f"<p>{text(5, 40)}</p><button>{text(1, 3)}</button>"),
            lambda: self.element("form div", "search login subscribe signup", f"<label>{text(1, 4)}</label><input name=q><button>{text(1, 2)}</button>"),
        ])()

    def comments(self) -> str:
        one = lambda: self.element("div li article", "comment reply", f"<p>{self.text(1, 3)}</p><p>{self.text(4, 80)}</p>")
        return self.element("section div ol", "comments discussion respond disqus", f"<h3>{self.text(1, 3)}</h3>" + "".join(one() for _ in range(self.rng.randrange(1, 8))))

    def article(self) -> str:
        some, text, parts = self.rng.random, self.text, [f"<h1>{self.text(3, 14)}</h1>"] if self.rng.random() < 0.8 else []
        for _ in range(self.rng.choice([0, 1, 1, 2, 3, 4, 6, 9, 15])):
            body = text(*self.rng.choice([(2, 8), (8, 60), (30, 120), (60, 300)]))
            parts.append(self.rng.choice([f"<p>{body}</p>"] * 8 + [f'<p><a href="/x">{text(2, 12)}</a></p><p>{body}</p>', f'<p>{text(3, 20)} <a href="/x">{text(1, 6)}</a> {body}</p>', f"<p><b>{body}<br><p>{text(5, 50)}</p>", f"<h2>{text(2, 8)}</h2><p>{body}</p>", f"<ul><li>{text(3, 20)}</li><li>{text(3, 20)}</li></ul>",
                                         f"<blockquote>{body}</blockquote>", f"<table><tr><td>{text(1, 5)}</td><td>{text(1, 5)}</td></tr></table>", f"<div>{body}</div>", f"<pre>{body}</pre>"]))
            if some() < 0.06:
                parts.append(f"<!--x-->{self.other()}<!--/x-->")
        if self.rng.random() < 0.15:
            return f'<div class="{self.rng.choice(["col", "wrap", "c1", "inner"])}"><!--a-->' + "".join(parts) + "<!--/a--></div>"
        return self.element("article article main div section", "content post entry-content article-body story main-text", "<!--a-->" + "".join(parts) + "<!--/a-->")

    def page(self) -> str:
        some, text = self.rng.random, self.text
        top = [self.element("header div", "header masthead top", f"<p>{text(1, 6)}</p>" + self.links("nav div", "menu nav navigation") * (some() < 0.5))] if some() < 0.6 else []
        top += [self.links("nav nav div", "menu nav navigation breadcrumb")] * (some() < 0.8) + [self.other() for _ in range(self.rng.randrange(3))]
        end = [self.comments()] * (some() < 0.4) + [self.other() for _ in range(self.rng.randrange(3))]
        end += [self.element("footer footer div", "footer copyright legal", f"&copy; {text(3, 30)}" + self.links("div nav", "menu links") * (some() < 0.3))] * (some() < 0.9)
        middle = self.article()
        if some() < 0.3:
            middle = f'<div class="{self.rng.choice(["container", "wrapper", "row", "layout"])}">' + middle + (end.pop(0) if end and some() < 0.5 else "") + "</div>"
        return "<html><head><title>t</title></head><body>" + "".join([*top, middle, *end]) + "</body></html>"


def _labels(source: str) -> np.ndarray:
    """For each node of a made-up page, 1 if all its text is of the article, 0 if none is, else -1."""
    for mark, sign in (("<!--a-->", "\1"), ("<!--/a-->", "\2"), ("<!--x-->", "\3"), ("<!--/x-->", "\4")):
        source = source.replace(mark, f"<hr>{sign}<hr>")
    page = Page(source)
    inside, nested, marks, labels = False, False, [], np.zeros((len(page.tag), 2), bool)
    for k, text in enumerate(page.text):
        if text in ("\1", "\2"):
            inside = text == "\1"
        elif text in ("\3", "\4"):
            nested = text == "\3"
        elif text:
            labels[k, int(inside and not nested)] = True
        marks.append(text in ("\1", "\2", "\3", "\4"))
    for k in range(len(page.tag) - 1, 0, -1):
        labels[page.parent[k]] |= labels[k]
    return np.where(labels.all(1) | ~labels.any(1), -1, labels[:, 1])[~np.array(marks)]


@functools.cache
def layout_model(pages: int = 1000, seed: int = 5) -> BoostedTrees:
    """Trees fitted to the nodes of made-up pages."""
    layouts, x, y = _Layouts(seed), [], []
    for _ in range(pages):
        source = layouts.page()
        labels = _labels(source)
        known = labels >= 0
        x.append(describe(Page(source))[known])
        y.append(labels[known])
    return boost(np.concatenate(x), np.concatenate(y).astype(float))


def extract_text(pages: DataFrame, model: BoostedTrees | None = None, html_column: str = "html"):
    """``pages`` with a column ``main_text``: the article of the whole page, empty if it has none or html is null."""
    shared = pages.sparkSession.sparkContext.broadcast(model or layout_model())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sources = batch.fillna("").tolist()
            yield pd.Series([t for k in range(0, len(sources), 200) for t in main_texts(sources[k:k + 200], shared.value)], dtype=object)

    return pages.withColumn("main_text", extract(html_column))


def extract_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
