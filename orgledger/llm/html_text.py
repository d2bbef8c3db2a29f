"""The main text of web pages, told from menus and other furniture by its density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that start a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)

#: Elements that never hold main text.
FURNITURE = frozenset(
    "annotation annotation-xml aside audio button canvas datalist dialog footer head iframe menu nav noscript object option script search select style "
    "svg template textarea title video".split()
)

#: Elements that may hold the main text and so are the regions to choose from.
REGIONS = frozenset("article body div main section table td".split())

#: Start tags that end an open element of the named kinds, as their end tags may be left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = frozenset("ul ol dl table tr article section div main body html".split())

ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())

#: Words in class names and ids that mark furniture.
HINTS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent cookie cookies discussion disqus footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion reader-comments "
    "recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: The hints that hold for articles too, whatever they hold; a page may call its article "with-sidebar".
STRONG_HINTS = frozenset("ad ads advert adverts advertisement comment comments disqus replies reply sponsored".split())
#: The hints that hold for pieces of a line too; highlighted code has comments as well.
ADVERTS = frozenset("ad ads advert adverts advertisement sponsored".split())
#: Headings and paragraphs, whose ids are often made from titles.
TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Characters outside links that make a line a sentence or more, and such text that no furniture has on pages without an article.
SENTENCE, MUCH_TEXT = 40, 500
CONTENT = frozenset("article body content entry main post story text".split())
NOT_HINTS = re.compile(r"^(has|with|no|without|is|show|hide)[-_]", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_furniture(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    style = re.sub(r"\s", "", attrs.get("style") or "").lower()
    return "hidden" in attrs or "display:none" in style or (attrs.get("role") or "").lower() in ROLES


def _hint(tag: str, attrs: dict[str, str | None], in_text: bool) -> str:
    """Whether class names and id hint at furniture: "strong", "weak" or not at all.

    Inside a text, ids are often made from titles ("related-work"), so only classes tell there,
    and of pieces of a line only those that are adverts.
    """
    if tag in ("html", "body", "main"):
        return ""
    found = ""
    for attribute in ("class", "id"):
        if attribute == "id" and tag in TEXTS:
            continue
        for name in (attrs.get(attribute) or "").split():
            words = {w.lower() for w in WORD.findall(name)}
            if not words & HINTS or NOT_HINTS.match(name):
                continue
            if words & (STRONG_HINTS if tag in BLOCKS or not in_text else ADVERTS):
                return "strong"
            if not words & CONTENT and not (in_text and (attribute == "id" or tag not in BLOCKS)):
                found = "weak"
    return found


class _Lines(HTMLParser):
    """Collects the lines of a page from parser events, furniture left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, is or is in furniture, region, doubt
        self.doubts: list[int] = [0]  # elements that are furniture unless they hold much text: the one around each
        self.forms: set[int] = set()  # such elements that are so only as forms
        self.around_articles: set[int] = set()  # such elements right around an article
        self.doubted: list[int] = []  # for each line, the innermost such element; 0: none
        self.regions: list[tuple[str, int]] = [("", 0)]  # tag, region around it; the first is the page
        self.lines: list[tuple[str, int, int, int, bool]] = []  # text, characters outside links, tags, region, is a heading
        self.parts: list[str] = []
        self.tags = self.plain = self.links = self.articles = self.texts = self.in_forms = 0
        self.heading = False
        self.names: Counter[str] = Counter()  # of the open elements

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't used, so they aren't counted."""
        return j

    def _end_line(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.lines.append((text, self.plain, self.tags, self.open[-1][2] if self.open else 0, self.heading))
            self.doubted.append(self.open[-1][3] if self.open else 0)
        self.parts, self.tags, self.plain = [], 0, 0

    def _close(self, n: int) -> None:
        """Close all open elements from the n-th on."""
        for tag, *_ in self.open[n:]:
            self.names[tag] -= 1
            self.links -= tag == "a"
            self.articles -= tag in ("article", "main")
            self.texts -= tag in TEXTS
            self.in_forms -= tag == "form"
        del self.open[n:]

    def _close_implied(self, tag: str) -> None:
        ends = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        if not any(self.names[t] for t in ends):
            return
        for n in range(len(self.open) - 1, -1, -1):
            if self.open[n][0] in ends:
                self._close(n)
                ends = ends - {"p"}
                if not ends or tag == "p":
                    return
            elif self.open[n][0] in KEEPS_OPEN and not (tag == "tr" and self.open[n][0] == "tr"):
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end_line()
            self._close_implied(tag)
            self.heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "option":
            self._close_implied(tag)
        self.tags += 1
        if tag in VOID:
            return
        _, hidden, region, doubt = self.open[-1] if self.open else ("", False, 0, 0)
        attributes = dict(attrs)
        hidden = hidden or _is_furniture(tag, attributes, self.articles > 0) or self.in_forms > 0 and tag in ("label", "legend")
        if not hidden and (tag == "form" or tag in BLOCKS and (attributes.get("role") or "").lower() == "form"):
            self.doubts.append(doubt)
            doubt = len(self.doubts) - 1
            self.forms.add(doubt)
        in_text = self.articles > 0 or self.texts > 0 or self.names["pre"] > 0 or self.names["code"] > 0
        if attributes and not hidden and (hint := _hint(tag, attributes, in_text)):
            if hint == "strong":
                hidden = True
            elif not (self.texts or tag == "article" or tag in TEXTS):
                if tag in BLOCKS:
                    self.doubts.append(doubt)
                    doubt = len(self.doubts) - 1
                else:
                    hidden = True
        if tag in ("article", "main") and not hidden:
            self.around_articles.add(doubt)
        if tag in REGIONS and not self.articles:  # an article is one region with all in it
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        self.links += tag == "a"
        self.articles += tag in ("article", "main")
        self.texts += tag in TEXTS
        self.in_forms += tag == "form"
        self.names[tag] += 1
        self.open.append((tag, hidden, region, doubt))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
            self.heading = False
        if self.names[tag]:
            n = len(self.open) - 1
            while self.open[n][0] != tag:
                n -= 1
            self._close(n)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            if not self.links:
                self.plain += len(data.strip())

    def finish(self) -> list[tuple[str, int, int, int, bool]]:
        self.close()
        self._end_line()
        return self._without_furniture() if any(self.doubted) else self.lines

    def _without_furniture(self) -> list[tuple[str, int, int, int, bool]]:
        """The lines that aren't in a doubted element of little text.

        Much text is over half of the page's sentences, or a fixed length if the page has no article or the element has one.
        For a form an article is enough, as pages may wrap all they hold in one.
        """
        text = [0] * len(self.doubts)
        least = SENTENCE if any(line[1] >= SENTENCE for line in self.lines) else 0
        for (_, plain, *_), doubt in zip(self.lines, self.doubted):
            text[doubt] += plain if plain >= least else 0
        for i in range(len(text) - 1, 0, -1):
            text[self.doubts[i]] += text[i]
            if i in self.around_articles:
                self.around_articles.add(self.doubts[i])
        kept = [True]
        for i in range(1, len(text)):
            if i in self.forms:
                much = i in self.around_articles
            else:
                much = text[i] >= MUCH_TEXT and (i in self.around_articles or not self.around_articles)
            kept.append(kept[self.doubts[i]] and (much or 2 * text[i] > text[0]))
        return [line for line, doubt in zip(self.lines, self.doubted) if kept[doubt]]


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over three standard deviations; the ends are weighed anew."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    inside = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[inside] / np.convolve(np.ones(len(values)), kernel)[inside]


def _container(lines: list[tuple[str, int, int, int, bool]], dense: list[bool], regions: list[tuple[str, int]]) -> set[int]:
    """The regions of the innermost element that holds nearly all dense text.

    Sections, tables and elements of a single line are parts of a text, so the element around them is taken.
    """
    text, count = [0] * len(regions), [0] * len(regions)
    for (_, plain, _, region, _), is_dense in zip(lines, dense):
        text[region] += plain * is_dense
        count[region] += 1
    for i in range(len(regions) - 1, 0, -1):
        text[regions[i][1]] += text[i]
        count[regions[i][1]] += count[i]
    top = max(i for i in range(len(regions)) if text[i] >= 0.9 * text[0])
    while top and (regions[top][0] in ("section", "table") or count[top] == 1):
        top = regions[top][1]
    inside = {top}
    for i in range(top + 1, len(regions)):
        if regions[i][1] in inside:
            inside.add(i)
    return inside


def main_text(html: str | None) -> str:
    """The main text of one page, with an empty line between blocks; empty if there is none.

    A line's density is its text outside links for each tag in it.  The densities are
    smoothed, so that a short paragraph gains from its neighbours, and clustered by a
    threshold, their standard deviation.  A region of the page (an article, or else the
    nearest division) with a dense line is content, and so is a heading right before one;
    content is kept whole.  If articles have most of the text, nothing else is content.  On pages
    without a dense article, so is all in the element around the dense text, as tables, lists and
    short sections belong to the text too.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    lines = parser.finish()
    if not lines:
        return ""
    density = smoothed(np.array([plain / max(1, tags) for _, plain, tags, _, _ in lines]))
    threshold = min(density.std(), density.max())
    dense = [bool(d >= threshold and line[1]) for line, d in zip(lines, density)]
    content = {line[3] for line, is_dense in zip(lines, dense) if is_dense}
    articles = {i for i in content if parser.regions[i][0] in ("article", "main")}
    if content and not articles:
        content |= _container(lines, dense, parser.regions)
    elif 2 * sum(line[1] for line in lines if line[3] in articles) > sum(line[1] for line in lines):
        content = articles
    kept = [line[3] in content for line in lines]
    for i in range(len(lines) - 2, -1, -1):
        titled = lines[i + 1][3] in articles and lines[i + 1][4]  # then a heading before it is the site's
        kept[i] = kept[i] or lines[i][4] and kept[i + 1] and not titled
    return "\n\n".join(line[0] for line, keep in zip(lines, kept) if keep)


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text, na_action=None)


def extract_main_text(html: Column) -> Column:
    """The main text of each page, see :func:`main_text`; null and empty pages have none."""
    return _main_texts(html)
