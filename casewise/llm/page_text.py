"""Main text of web pages by composite text density.

A page's elements form a tree.  Each element's density is its characters for each
tag, lowered where much of the text is links.  The element whose children have
the largest sum of densities is the core of the article, and what encloses it as
one article is kept whole, short parts included; the lowest density on the core's
way up to the body is the threshold that other parts must reach to belong to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never article text.
LEFT_OUT = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "button",
            "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "menu", "dialog"}
# Words in a class, id or role that mark an element as something beside the article.
BESIDE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
          "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus",
          "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo",
          "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "topbar"}
# Of these, the words that say so even of a paragraph or phrase of the article.
CERTAIN = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "comment", "comments", "consent", "cookie",
           "cookies", "disqus", "sponsor", "sponsored"}
# Names are also written as one word, such as siteheader or commentlist.
JOINED = re.compile(r"^[a-z]+(header|footer|menu|sidebar)$|^(comment)(?!ary$|aries$|ator)")
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dt", "dd", "figcaption"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
IN_HEAD = {"title", "style", "script", "noscript", "template"}
# An element that opens inside one of these of its own kind ends it.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
# Of these, the words for texts that can be longer than the article.
LONG_BESIDE = {"comment", "comments", "consent", "cookie", "cookies", "disqus", "modal", "newsletter", "notice", "notices",
               "popup", "subscribe"}
WORDS = re.compile(r"[a-z0-9]+")
# Names such as has-sidebar or no-comments describe the layout around them.
LAYOUT = re.compile(r"(?<![a-z0-9])(?:has|no|with|without)[-_]+[a-z0-9]+")
# The header of an article holds its headline.
OWN_HEADER = re.compile(r"(?<![a-z0-9])(?:article|blog|content|entry|news|page|post|section|story)[-_]*header")


def beside_words(names: str) -> set[str]:
    """The words in an element's names that say it stands beside the article."""
    words = WORDS.findall(OWN_HEADER.sub(" ", LAYOUT.sub(" ", names.lower())))
    joined = (JOINED.search(word) for word in words)
    return BESIDE.intersection(words) | {found[1] or found[2] for found in joined if found}


class PageTree(HTMLParser):
    """Elements of one page in document order, with their text by block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.links = [-1], [0]  # of each element; links: how many it holds itself
        self.tags: list[str] = ["body"]
        self.marks: list[set[str]] = [set()]  # words that say the element stands beside the article
        self.pieces: list[tuple[int, int, bool, str]] = []  # element, block, within a link, text
        self.block = 0
        self.stack: list[tuple[str, int, bool]] = [("body", 0, False)]  # tag, element, left out
        self.open: dict[str, int] = {"body": 1}

    def pop(self) -> None:
        tag = self.stack.pop()[0]
        self.open[tag] -= 1
        self.block += tag not in INLINE

    def close_to(self, tag: str) -> None:
        while self.stack[-1][0] != tag:
            self.pop()
        self.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.block += 1
            elif tag in ("br", "img"):
                self.handle_data(" ")
            return
        if tag == "body" or tag not in IN_HEAD and self.open.get("head"):
            while len(self.stack) > 1:
                self.pop()
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            if self.open.get("p"):
                self.close_to("p")
            self.block += 1
            if tag in ENDS:
                ended, within = ENDS[tag]
                for depth in range(len(self.stack) - 1, 0, -1):
                    if self.stack[depth][0] in within:
                        break
                    if self.stack[depth][0] in ended:
                        while len(self.stack) > depth:
                            self.pop()
                        break
        elif tag == "a" and self.open.get("a"):
            self.close_to("a")
        _, element, out = self.stack[-1]
        if not out:
            out = tag in LEFT_OUT or (tag == "header" and not (self.open.get("article") or self.open.get("main")))
        if not out:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            marks = beside_words(names) if names else set()
            if self.open.get("article") or self.open.get("main"):
                marks.discard("header")
            if marks or tag not in INLINE:
                self.parents.append(element)
                self.links.append(0)
                self.tags.append(tag)
                self.marks.append(marks | {"form"} if tag == "form" else marks)
                element = len(self.parents) - 1
            if tag == "a":
                self.links[element] += 1
        self.stack.append((tag, element, out))
        self.open[tag] = self.open.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body") and self.open.get(tag):
            self.close_to(tag)

    def handle_data(self, data: str) -> None:
        _, element, out = self.stack[-1]
        if not out:
            self.pieces.append((element, self.block, bool(self.open.get("a")), data))


def density(chars: int, tags: int, link_chars: int, link_tags: int, body_link_share: float) -> float:
    """Characters for each tag, lowered by the share of links; zero without text."""
    if not chars:
        return 0.0
    links = max(link_chars, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + body_link_share * chars + math.e)
    evidence = math.log(1 + chars / links * tags / max(link_tags, 1))
    return chars / tags * evidence / math.log(1 + base)


def elements_beside(tree: PageTree, plain: list[int], links: list[int]) -> list[bool]:
    """Whether each element is, or stands in, a form or a part named as something beside the article.

    ``plain`` and ``links`` have the characters outside and within links that stand
    directly in each element.  A part around the page's longest article is layout, whatever its
    name, and so is one with most of the page's text.  Forms, comments and notices
    can be longer than an article, so they also need the headline; a form is
    layout too if there is no text outside it.  A paragraph or phrase of the article
    stays whatever its name, unless most of it is links or the name is ``CERTAIN``.
    """
    parents, tags, n = tree.parents, tree.tags, len(tree.parents)
    inside, linked, headed = plain[:], links[:], [tag == "h1" for tag in tags]
    for i in range(n - 1, 0, -1):
        inside[parents[i]] += inside[i]
        linked[parents[i]] += linked[i]
        headed[parents[i]] |= headed[i]
    articles = [i for i in range(n) if tags[i] in ("article", "main") and not tree.marks[i]]
    layout = {0}
    at = max(articles, key=inside.__getitem__, default=0)
    while at:
        layout.add(at)
        at = parents[at]
    # Without an article element, the one with the most text in paragraphs of its own.
    told = [0] * n
    for i in range(1, n):
        if tags[i] in PARAGRAPHS and not tree.marks[i]:
            told[parents[i]] += inside[i]
    most_told = 0 if articles else max(told)
    within = [0 < most_told == x for x in told]
    beside = [False] * n
    for i in range(1, n):
        marks = tree.marks[i]
        part = tags[i] in PARAGRAPHS or tags[i] in INLINE
        within[i] |= tags[i] in ("article", "main") or within[parents[i]] and (part or bool(articles))
        if part and within[i] and inside[i] > linked[i] and marks.isdisjoint(CERTAIN):
            marks = set()
        if marks and i not in layout and tags[i] not in ("article", "main"):
            most = 2 * inside[i] > inside[0]
            can_be_long = "form" in marks or not LONG_BESIDE.isdisjoint(marks)
            whole = marks == {"form"} and inside[i] == inside[0]
            beside[i] = not (most and (headed[i] or whole or not can_be_long))
        beside[i] |= beside[parents[i]]
    return beside


def article_root(tree: PageTree, path: list[int], chars: list[int], links: list[int]) -> int:
    """The element on the ``path`` from the densest one up to the body that holds the whole article.

    That is the main element if no article element stands on the path.  Otherwise
    it is the outermost article, or the highest element around it within main that
    adds no part made up mostly of links.  On a page without either, the search
    for such an element goes from the densest one up to the body.
    """
    articles = [i for i in path if tree.tags[i] == "article"]
    mains = [i for i in path if tree.tags[i] == "main"]
    if not articles and mains:
        return mains[-1]
    at = articles[-1] if articles else path[0]
    last = mains[-1] if mains else at if articles else 0
    linked = [2 * b > a for a, b in zip(chars, links)]
    heavy = [0] * len(chars)
    for i in range(1, len(chars)):
        heavy[tree.parents[i]] += linked[i]
    while at != last and heavy[tree.parents[at]] == linked[at]:
        at = tree.parents[at]
    return at


def article_elements(tree: PageTree) -> set[int]:
    """Elements of the article around the densest subtree and of the parts beside it that reach the threshold."""
    parents, n = tree.parents, len(tree.parents)
    own, own_links = [0] * n, [0] * n
    for element, _, linked, text in tree.pieces:
        length = len(text) - text.count(" ")
        own[element] += length
        own_links[element] += length if linked else 0
    beside = elements_beside(tree, [a - b for a, b in zip(own, own_links)], own_links)
    held = lambda column: [0 if out else x for x, out in zip(column, beside)]
    own, own_links, own_tags = held(own), held(own_links), held(tree.links)
    chars, links, tags, link_tags = own[:], own_links[:], held([1] * n), own_tags[:]
    for i in range(n - 1, 0, -1):  # children come after their parent
        for column in (chars, links, tags, link_tags):
            column[parents[i]] += column[i]
    share = links[0] / max(chars[0], 1)
    dense = [density(*x, share) for x in zip(chars, tags, links, link_tags)]
    # Text that stands directly in an element counts as a child without tags.
    direct = [density(own[i], 1, own_links[i], own_tags[i], share) for i in range(n)]
    total = direct[:]
    for i in range(1, n):
        total[parents[i]] += dense[i]
    best = max(range(n), key=total.__getitem__)

    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    threshold = min(dense[i] for i in path)
    root = article_root(tree, path, chars, links)
    # 0: above the article, so only its dense parts count; 1: article; 2: beside it.
    place = [2] * n
    for i in path[path.index(root):]:
        place[i] = 0
    place[root] = 1
    for i in range(1, n):
        if place[i] == 2 and (place[parents[i]] == 1 or place[parents[i]] == 0 and dense[i] >= threshold):
            place[i] = 1
    return {i for i in range(n) if not beside[i] and (place[i] == 1 or place[i] == 0 and direct[i] >= threshold)}


def main_text(html: str | None) -> str:
    """Article of a page: a line for each block, white space inside a block as one space."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    kept = article_elements(tree)
    blocks: dict[int, list[str]] = {}
    for element, block, _, text in tree.pieces:
        if element in kept:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(texts).split()) for texts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add ``out_col``, the main text of the whole page in ``html_col``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  A null page and a page without such text
    give an empty string.  A column named ``out_col`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn(out_col, extract(F.col(html_col)))
