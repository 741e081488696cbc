"""The main text of web pages, by tag-path ratios.

A page is cut into blocks of text, each with its path of tags from the root. Content
paths hold much text and punctuation for each of their nodes, menus and notices little of
both. Those two ratios are smoothed in page order, fused and compared with the page's own
mean; the blocks that pass name the container that holds the article, and the article is
everything in it but markup that is never part of a text (menus, forms, adverts, comments...).

Names only hint at such markup: a section on related work may be called so. In the article, an element
with a suspicious name goes only if none of its tag paths has the ratios of content.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import table

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't begin a new block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never part of an article.
NEVER = set("aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object script select "
            "style svg template textarea title video".split())
#: Words in class, id or role that hint at such parts.
PARTS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
            "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification "
            "pagination popup promo promotion related replies respond search share sharing sidebar social sponsor sponsored "
            "subscribe subscription toolbar widget complementary contentinfo".split())
#: Whole names of adverts and discussions. They can be prose like the article, so that ratios don't tell them from it.
ADVERT = re.compile(r"(?<!\S)(?:ads?|adverts?|advertisement)(?:[-_](?:banner|box|container|slot|unit|wrapper|[0-9]+))*(?!\S)")
DISCUSSION = re.compile(r"(?<!\S)(?:comments?|disqus)(?:[-_](?:area|body|container|content|list|section|thread|wrapper|[0-9]+))*(?!\S)")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: How an element is suspected: by an id that may come from its heading, as a header, by another name.
SECTION, HEADER, PART = 1, 2, 3
#: What may hold a whole article, besides being named so.
HOLDERS = {"article", "main"}
#: An open element of these ends where another of its group begins.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements that end an open paragraph.
ENDS_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
             "nav ol pre section table ul".split())
WORD = re.compile(r"[^\W_]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


class Blocks(HTMLParser):
    """Cuts a page into ``(path, text)``; a path is a tuple of ``(tag, number of the element, suspicion, suspicious class)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, int, str]] = []  # tag, number, whether it is left out, suspicion, class
        self.found: list[tuple[tuple, str]] = []
        self.text: list[str] = []
        self.count = 0
        self.ids: dict[int, list[str]] = {}  # words of the ids of suspected elements

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not any(left_out for _, _, left_out, _, _ in self.open):
            blocks = [(tag, number, suspicion, name) for tag, number, _, suspicion, name in self.open if tag not in INLINE]
            self.found.append((tuple(blocks), text))
        self.text = []

    def close_until(self, at: int) -> None:
        if any(tag not in INLINE or left_out for tag, _, left_out, _, _ in self.open[at:]):
            self.flush()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        ended = ENDS.get(tag, {"p"} if tag in ENDS_P else set())
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ended:
                self.close_until(at)
                break
            if self.open[at][0] not in INLINE:
                break
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            elif tag not in INLINE:
                self.flush()
            return
        values = dict(attrs)
        left_out = tag in NEVER or "hidden" in values or str(values.get("aria-hidden")).lower() == "true"
        suspicion, name = self.suspect(tag, values) if not left_out else (0, "")
        left_out = left_out or suspicion < 0
        if tag not in INLINE or left_out:
            self.flush()
        self.count += 1
        self.open.append((tag, self.count, left_out, suspicion, name))
        if suspicion == PART and values.get("id"):
            self.ids[self.count] = WORD.findall(values["id"].lower())

    def suspect(self, tag: str, values: dict) -> tuple[int, str]:
        """How an element is suspected, and the words of its class and role that say so; -1 if it surely isn't part of a text."""
        # The header of an article carries its headline; that of a page doesn't.
        header = HEADER if tag == "header" and not any(x[0] in HOLDERS for x in self.open) else 0
        if not values or tag in HEADINGS or tag in {"html", "body"}:
            return header, ""
        given, own = (" ".join(str(values.get(k) or "") for k in keys).lower() for keys in (("class", "role"), ("id",)))
        section = tag == "section" or "section" in given.split()
        whole = given if section else f"{given} {own}"
        if tag not in HOLDERS - {"article"} and (
                tag != "article" and ADVERT.search(whole) or tag not in INLINE and DISCUSSION.search(whole)):
            return -1, ""
        if tag in HOLDERS or tag in INLINE:
            return 0, ""
        by_class, by_id = (PARTS.intersection(re.split(r"[^a-z]+", x)) for x in (given, own))
        if by_class | by_id <= {"header"}:
            inside = any(x[0] in HOLDERS for x in self.open)
            return (HEADER if (header or by_class | by_id) and not inside else 0), ""
        return (SECTION if section and not by_class else PART), " ".join(sorted(by_class))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash before the end has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_until(at)
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def path_scores(blocks: list[tuple[tuple, str]]) -> tuple[list[float], list[float]]:
    """For each block, text and punctuation per node of its tag path, fused; and the same smoothed in page order.

    Elements with a suspicious class have paths of their own.
    """
    paths = ["/".join(f"{tag}.{name}" if name else tag for tag, _, _, name in path) for path, _ in blocks]
    nodes = Counter(paths)
    length, marks = defaultdict(int), defaultdict(int)
    for path, (_, text) in zip(paths, blocks):
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
    raw = [(length[p] / nodes[p], marks[p] / nodes[p]) for p in paths]

    def smooth(values: list[float]) -> list[float]:
        padded = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]

    return [a * (1 + b) for a, b in raw], [a * (1 + b) for a, b in zip(*map(smooth, zip(*raw)))] if raw else []


def container(content: list[tuple[tuple, str]], sure: list[tuple]) -> tuple:
    """The path of the element that holds the article.

    It is the article element around nearly all text of the blocks in ``content``. Without one, it is the
    innermost element around all paths in ``sure``, so that no section beside the longest is lost.
    """
    weight: Counter = Counter()
    for path, text in content:
        weight.update({path[:i]: len(text) for i in range(len(path) + 1)})
    best = max((path for path, n in weight.items() if n >= 0.7 * weight[()]), key=len)
    named = [i for i, element in enumerate(best) if element[0] in HOLDERS]
    if named:
        return best[:named[-1] + 1]
    best = tuple(os.path.commonprefix(sure or [path for path, _ in content]))
    # A paragraph or list isn't an article: take what is around it.
    while best and best[-1][0] not in {"body", "div", "html", "section", "td"}:
        best = best[:-1]
    return best


def main_text(html: str | None) -> str:
    """The article of one page; blocks are separated by an empty line. Empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = parser.found
    if not blocks:
        return ""
    own, smooth = path_scores(blocks)
    # Blocks that reach half the mean score are content, surely so if they do without their neighbours.
    least = 0.5 * sum(smooth) / len(smooth)
    content = [block for block, score in zip(blocks, smooth) if score >= least]
    sure = [path for (path, _), a, b in zip(blocks, own, smooth) if min(a, b) >= least]

    # What holds most of the content is no part beside it, whatever its name; nor is what has its id from its heading.
    held = Counter()
    for path, text in content:
        held.update({element[1]: len(text) for element in path if element[2] >= HEADER})
    most = 0.5 * sum(len(text) for _, text in content)
    titled = {element[1] for path, text in blocks if parser.ids and path and path[-1][0] in HEADINGS
              for element in path if parser.ids.get(element[1]) == WORD.findall(text.lower())}

    def beside(path: tuple) -> bool:
        return any(suspicion >= HEADER and held[number] <= most and number not in titled for _, number, suspicion, _ in path)

    content = [(path, text) for path, text in content if not beside(path)] or content
    inside = container(content, [path for path in sure if not beside(path)])
    depth = len(inside)
    alive = {element[1] for path, a in zip((path for path, _ in blocks), own) if a >= least for element in path}

    def kept(path: tuple) -> bool:
        for i, (_, number, suspicion, _) in enumerate(path[depth:], depth):
            if suspicion == HEADER:
                # Without an article element, a header below the page's own level may hold the headline.
                if held[number] <= most and (not i or path[i - 1][0] in {"html", "body"} or path[-1][0] not in HEADINGS):
                    return False
            elif suspicion and number not in alive:
                return False
        return True

    return "\n\n".join(text for path, text in blocks if path[:depth] == inside and kept(path))


def extract_main_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the markup.

    Null and empty pages, and pages without an article, give an empty text. Repeated rows stay. If ``to`` names a
    column that exists, it is replaced.
    """
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(x) for x in pages], dtype=str), "string")
    return pages.withColumn(to, extract(F.col(html_col))).drop(*({html_col} - {to}))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, notices and comments."""
    pages = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
