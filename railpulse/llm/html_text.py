"""Main text of web pages by scoring the tree of their elements.

Boilerplate elements are cut out first, by tag and by the words of their class and id, unless they
wrap the article itself; then only the boilerplate inside them goes. Each paragraph then passes points for its length and commas to the elements around it, less the further away they
are. An element's points are discounted by the share of its text that lies in links. From the best
container the search climbs to the element that holds all the page's prose, and keeps what is in it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from heapq import heappop, heappush
from html import unescape
from itertools import count
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from railpulse.llm.rows import per_value
from railpulse.sources.readers import read_table, table_path

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|"""
                    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CUT = frozenset("button select option svg canvas object audio video head "
                "script style textarea title noscript iframe template xmp".split())
HEAD_ONLY = frozenset("base link meta script style title noscript template".split())
# Elements that are boilerplate unless they hold the article.
SECTIONS = frozenset("nav header footer aside dialog menu".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Words of a class, id or role that name boilerplate.
BOILERPLATE = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored sponsors promo promotion
    banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup
    paywall sidebar aside rail widget widgets nav navbar navigation menu breadcrumb breadcrumbs pagination pager header
    masthead topbar footer bottom copyright comment comments commentlist disqus respond reply replies discussion related
    recommended recommendations share sharing social toolbar login search form contentinfo complementary""".split())
# Those that name a kind of text; the others also tell how a page around an article is laid out.
TEXTS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsors promo promotion cookie cookies
    consent gdpr copyright comment comments commentlist disqus respond reply replies discussion related recommended
    recommendations""".split())
# Words beside those above that leave a name as clear as it was, as in "comment-list"; "related-work" is not clear.
FILLERS = frozenset("""area articles bar block box button buttons container inner item items link links list message outer panel
    posts region section site stories title top wrap wrapper""".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# The end of a sentence, and a line that closes a page.
SENTENCE = re.compile(r"[.!?…](?!\w)|[。！？।؟۔]")
IMPRINT = re.compile(r"©|copyright|all rights reserved", re.I)
# Share of the points that reaches the parent, of those the grandparent, and so on.
FADE = 0.5
# A marked article counts as the page's own from this share of the prose outside it; teasers are shorter.
ARTICLE_SHARE = 0.2


# How sure it is that an element is boilerplate: by a word of layouts, by its tag or a word for texts, as it is hidden.
LAYOUT, SECTION, UNSEEN = 1, 2, 3


class Element:
    __slots__ = ("tag", "parent", "content", "cut", "doubt", "marked", "inside", "prose", "article", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, cut: bool = False, doubt: int = 0, marked: bool = False):
        self.tag, self.parent, self.cut, self.doubt, self.marked = tag, parent, cut, doubt, marked
        self.inside = marked or parent is not None and parent.inside
        self.content: list[Element | str] = []
        self.prose = self.article = self.points = 0.0
        self.chars = self.linked = 0


def judge(tag: str, attributes: str, inside: bool = False) -> tuple[int, bool]:
    """How sure it is that an element is boilerplate, and whether it is marked as an article.

    Headings, paragraphs and whatever stands ``inside`` a marked article are only boilerplate if a whole
    name says so: "comment-list" does, "related-work" and "share-price" do not. A heading may be named
    after the layout, and the header of an article holds its title, so both stay.
    """
    names = " ".join(next(filter(None, found), "") for found in NAMED.findall(attributes)) if attributes else ""
    words = set()
    for name in names.split():
        parts = {w.lower() for w in WORDS.findall(name)}
        if parts <= BOILERPLATE | FILLERS or not (inside or tag == "p" or tag in HEADINGS):
            words |= parts & BOILERPLATE
    if tag in HEADINGS:
        words &= TEXTS
    if tag in ("html", "body", *ARTICLE):
        return 0, tag == "main" or tag == "article" and not words
    if attributes and HIDDEN.search(attributes):
        return UNSEEN, False
    if tag == "header" and inside and not words & TEXTS:
        return 0, False
    return SECTION if tag in SECTIONS or words & TEXTS else LAYOUT if words or tag == "form" else 0, False


def parse(html: str) -> list[Element]:
    """The elements of a page's tree, from the outside in.

    Pages may be broken or cut off: unclosed elements end with their container, end tags without a
    start are skipped, a new block closes an open paragraph, and raw content without an end runs on.
    """
    root = here = Element("html", None)
    elements, at = [root], 0
    while found := MARKUP.search(html, at):
        if found.start() > at and not here.cut:
            here.content.append(unescape(html[at:found.start()]))
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if closing:
            there = here
            while there.parent and there.tag != tag and (tag not in INLINE or there.tag in INLINE):
                there = there.parent
            if there.tag == tag and there.parent:
                here = there.parent
            continue
        if here.tag == "head" and tag not in HEAD_ONLY:  # its end tag may be left out
            here = here.parent
        if tag not in INLINE:  # a block ends an open paragraph, and an item the one before it
            there = here
            while there.parent and (there.tag in INLINE or there.tag == "p"):
                there = there.parent
                if there.tag != "p" and there.tag not in INLINE:
                    here = there
            if tag in ("li", "dt", "dd", "tr", "td", "th") and here.tag == tag and here.parent:
                here = here.parent
        if tag == "br" or tag in VOID:
            if not here.cut and tag not in INLINE:
                here.content.append(" ")
            continue
        element = Element(tag, here, here.cut or tag in CUT, *judge(tag, found[3], here.inside))
        if not element.cut:
            here.content.append(element)
            elements.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif not found[3].endswith("/") or tag not in ("svg", "path"):
            here = element
    if not here.cut:
        here.content.append(unescape(html[at:]))
    return elements


def cut_boilerplate(elements: list[Element]) -> list[Element]:
    """The elements that stay, after a look at what each doubtful one holds.

    One that holds the article or most of the page's prose is a wrapper: it stays, and the doubtful
    elements inside it are looked at in turn. Texts of their own, such as comments or a cookie notice,
    may well be longer than the article, so they only stay if hardly anything else is on the page.
    """
    for element in reversed(elements):
        own = [" ".join(c.split()) for c in element.content if isinstance(c, str)]
        if any(own):
            element.prose += sum(len(t) / 100 + t.count(",") for t in own) + (element.tag not in INLINE)
        if element.tag == "a":
            element.prose = 0.0
        if element.marked and element.prose:
            element.article = inf if element.tag == "main" else max(element.article, element.prose)
        if element.parent:
            element.parent.prose += element.prose
            element.parent.article = max(element.parent.article, element.article)

    root = elements[0]
    part, inner, with_article = {root: root}, defaultdict(list), set()
    for element in elements[1:]:
        around = part[element.parent]
        part[element] = element if element.doubt else around
        if element.doubt:
            inner[around].append(element)
        elif element.article and element.marked:
            with_article.add(around)
    kept, found, waiting, opened, number = 0.0, False, [], root, count()
    while opened or waiting:
        if opened:
            kept += opened.prose - sum(e.prose for e in inner[opened])
            found |= opened in with_article
            opened.doubt = 0
            for e in inner[opened]:
                heappush(waiting, (e.doubt, -e.prose, next(number), e))
            opened = None
            continue
        e = heappop(waiting)[-1]
        if e.doubt == LAYOUT:
            wraps = e.article == inf or not found and e.article > kept * ARTICLE_SHARE or e.prose > max(kept, 1.5)
        else:
            wraps = (e.doubt == SECTION and (e.article == inf or not found and e.article > kept)
                     or kept < 3 and e.prose > 10)
        opened = e if wraps else None
    for element in elements[1:]:
        element.cut = element.parent.cut or element.doubt > 0
    return [e for e in elements if not e.cut]


def text_of(element: Element) -> str:
    """All text below ``element`` that is not cut: blocks stand apart, white space is single."""
    parts: list[str] = []
    todo: list[Element | str] = [element]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item.cut:
            parts.append("" if item.tag in INLINE else " ")
        elif item.tag in INLINE:
            todo += reversed(item.content)
        else:
            todo += [" ", *reversed(item.content), " "]
    return " ".join("".join(parts).split())


def climb(best: Element, elements: list[Element]) -> Element:
    """The element around ``best`` that holds all prose of the page, however short; lists of links in it are cut."""
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    # For each element its lowest place on the path, and the branch in which it leaves the path.
    place: dict[Element, tuple[int, Element | None]] = {e: (n, None) for n, e in enumerate(path)}
    links: dict[Element | None, int] = defaultdict(int)
    for e in elements:
        if e not in place:
            n, branch = place[e.parent]
            place[e] = n, branch or e
        links[place[e][1]] += e.tag == "a"
    lists = {e for e, n in links.items() if e and n > 1 and e.linked > e.chars / 2
             and e.tag not in INLINE and e.tag != "p" and e.tag not in HEADINGS and place[e][0] > 0}
    height = 0
    for e in elements:
        n, branch = place[e]
        if n > height and branch not in lists and e.linked <= e.chars / 2:
            own = " ".join(c for c in e.content if isinstance(c, str))
            if (e.tag == "p" and e.chars or SENTENCE.search(own)) and not IMPRINT.search(own):
                height = n
    for e in lists:
        e.cut = True
    return path[height]


def main_text(html: str | None) -> str:
    """Text of the article of one page, its title included; empty for null, empty and text-free pages.

    Articles that stand side by side all count, unless they are much shorter than the longest.
    """
    elements = cut_boilerplate(parse(html or ""))
    for element in reversed(elements):
        own = [c for c in element.content if isinstance(c, str)]
        chars = sum(len(" ".join(t.split())) for t in own)
        element.chars += chars
        if element.tag == "a":
            element.linked = element.chars
        holder = element
        while holder.tag in INLINE and holder.parent:
            holder = holder.parent
        if chars:
            points = chars / 100 + sum(t.count(",") for t in own) + (holder is element)
            while holder and points > 0.01:
                holder.points += points
                holder, points = holder.parent, points * FADE
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked

    def score(e: Element) -> float:
        return e.points * (1 - e.linked / e.chars) if e.chars else 0.0

    containers = [e for e in elements if e.tag not in INLINE and e.tag not in ("p", "li", *HEADINGS)]
    best = max(containers, key=score)
    around = best
    while around:  # a part of a marked article stands for the whole of it
        if around.tag in ARTICLE:
            best = around
        around = around.parent
    if best.tag == "article" and best.parent:  # a page may hold several; teasers are much shorter
        beside = [e for e in best.parent.content if isinstance(e, Element) and e.tag == "article" and not e.cut
                  and (e is best or e.marked and score(e) >= ARTICLE_SHARE * score(best))]
        return " ".join(filter(None, map(text_of, beside)))
    if best.parent is None or best.tag in ("body", *ARTICLE):
        return text_of(best)
    top = climb(best, elements)
    kept = [e for e in top.parent.content if isinstance(e, Element) and (
        e is top or e.tag in ("h1", "h2", "h3"))] if top.parent and top.tag != "body" else [top]
    return " ".join(filter(None, map(text_of, kept)))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the page's main text; no row is dropped.

    A column that is already called ``text`` gives way.
    """
    others = [c for c in pages.columns if c not in (html, "text")]
    return pages.select(*others, per_value(F.col(html), StringType(), lambda: main_text).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    pages = read_table(spark, table_path(folder, "pages")).select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
