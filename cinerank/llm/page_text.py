"""The main text of web pages.

Parser events give one line per block of a page: its text, how many tags it
holds and where it stands. Lines in menus, footers and the like are no
candidates. Text-to-tag ratios of the others are smoothed with a Gaussian, and a
threshold tells two clusters of them apart where they lie clearly apart. Forms and
blocks named like boilerplate are left out, unless the page has no prose elsewhere and
so one of them must be a wrapper of the article. The region that holds most of what is
left is the article, with the sections beside it that are alike. All its lines are
kept, short ones too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks

UNSEEN = frozenset("script style noscript template head title svg annotation iframe object".split())
ASIDE = frozenset("nav footer aside button select textarea menu dialog".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
REGIONS = frozenset("article main body section div td".split())
CLOSED_BY_BLOCKS = frozenset(("p",))
BOILERPLATE = re.compile(
    r"(^|[-_\s])(ad|ads|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|"
    r"comment\w*|disqus|repl(y|ies)|responses?|respond|discussion|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|share|social|"
    r"related|recommend\w*|newsletter|subscribe|signup|login|widget|pager|pagination|toolbar|"
    r"copyright|legal|skip)([-_\s]|$)", re.I)
# Names of an article's own parts, which hold words like header.
OWN_PART = re.compile(r"(^|\s)(entry|post|article|story)[-_]+(header|head|title|heading|body|content|text)(\s|$)", re.I)
COMMENTS = re.compile(r"(^|[-_\s])(comment\w*|disqus|repl(y|ies)|responses?|respond|discussion)([-_\s]|$)", re.I)
PROSE = 8  # words from which a line counts as prose
LEAST_PROSE = 20  # words of prose below which the article must lie in a doubtful block
APART = 2.0  # how many times the higher cluster's mean must exceed the lower one's
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())


class _Lines(HTMLParser):
    """Collects (text, tags inside, region) per block, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = []  # tag, region, left out
        self.lines: list[tuple[str, int, int]] = []
        self.region_kind = {0: "body"}
        self.parent = {0: 0}
        self.doubtful = {0: 0}  # the innermost form or block with a boilerplate name around a region
        self.comments: set[int] = set()  # doubtful blocks named like reader comments
        self.headed: set[int] = set()  # regions with a main headline, an article or a main element
        self.marked = False  # the page has an article or a main element
        self.top = {0}  # regions of the whole page
        self.parts: list[str] = []
        self.tags = 0

    def _where(self) -> tuple[int, bool]:
        return (self.stack[-1][1], self.stack[-1][2]) if self.stack else (0, False)

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self._where()[0]))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_line()
            # The end tag of a head may be missing.
            if tag == "body" or self.stack and self.stack[-1][0] == "head":
                head = next((i for i, x in enumerate(self.stack) if x[0] == "head"), len(self.stack))
                del self.stack[head:]
            # A block ends a paragraph that was left open, with what is open inside it.
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] in BLOCKS:
                    if self.stack[i][0] in CLOSED_BY_BLOCKS or self.stack[i][0] == tag == "li":
                        del self.stack[i:]
                    break
        else:
            self.tags += 1
            if tag == "br":
                self.parts.append(" ")
        if tag in VOID:
            return
        region, left_out = self._where()
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        own_part = bool(OWN_PART.search(names)) or (tag == "header" and self.region_kind[region] == "article")
        doubtful = tag in BLOCKS and tag not in ("body", "html", "article", "main") and not own_part and (
            tag == "form" or (named.get("role") or "").lower() == "form" or bool(BOILERPLATE.search(names)))
        if tag in ("h1", "article", "main") and not left_out:
            self.headed.add(region)
            self.marked |= tag != "h1"
        left_out = (left_out or tag in UNSEEN or tag in ASIDE or "hidden" in named
                    or (tag == "header" and not own_part)
                    or (named.get("role") or "").lower() in ROLES
                    or "display:none" in (named.get("style") or "").replace(" ", "").lower())
        if tag in REGIONS or doubtful:
            self.parent[new := len(self.parent)] = region
            self.region_kind[new] = tag if tag in ("article", "main") else self.region_kind[region]
            self.doubtful[new] = new if doubtful else self.doubtful[region]
            if doubtful and COMMENTS.search(names):
                self.comments.add(new)
            if tag == "body":
                self.top.add(new)
            region = new
        self.stack.append((tag, region, left_out))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_line()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in REGIONS and tag not in BLOCKS:
                return  # an inline end tag closes nothing outside its block

    def handle_data(self, data):
        if not self._where()[1]:
            self.parts.append(data)

    def close(self):
        super().close()
        self._end_line()


def _threshold(values: np.ndarray) -> float:
    """The value between two clusters of ratios, from two means moved until they rest.

    It is the lowest of all where the clusters don't lie clearly apart.
    """
    low, high = values.min(), values.max()
    for _ in range(50):
        middle = (low + high) / 2
        above = values > middle
        if not above.any() or above.all():
            break
        moved = values[~above].mean(), values[above].mean()
        if moved == (low, high):
            break
        low, high = moved
    return (low + high) / 2 if high > APART * low else values.min()


def _dense(lines: list[tuple[str, int, int]], spread: float) -> np.ndarray:
    """Characters of each line whose smoothed text-to-tag ratio is above the threshold, else 0."""
    ratios = np.array([len(text) / (tags + 1) for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    weights = np.exp(-reach ** 2 / (2 * spread ** 2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), weights / weights.sum(), "valid")
    content = smooth >= min(_threshold(smooth), smooth.max())
    return np.array([len(text) for text, _, _ in lines]) * content


def _held(parser: _Lines, lines: list[tuple[str, int, int]], dense: np.ndarray) -> dict[int, int]:
    """Dense text of each region and all that lie in it."""
    held = dict.fromkeys(parser.parent, 0)
    for (_, _, region), size in zip(lines, dense.tolist()):
        held[region] += size
    for region in sorted(held, reverse=True)[:-1]:
        held[parser.parent[region]] += held[region]
    return held


def _prose(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines are long enough for prose."""
    return np.array([len(text.split()) >= PROSE for text, _, _ in lines])


def _without_boilerplate(parser: _Lines) -> list[tuple[str, int, int]]:
    """Lines outside doubtful blocks. While these hold hardly any prose, the doubtful block with
    most text is opened, if the page's headline or article lies in it. A page without an article
    element, and without any prose outside, may also have its text in another block, but
    never in reader comments."""
    sizes = np.array([len(text) for text, _, _ in parser.lines])
    words = np.array([len(text.split()) for text, _, _ in parser.lines]) * _prose(parser.lines)
    held = _held(parser, parser.lines, sizes)
    headed = set(parser.headed)
    for region in sorted(parser.parent, reverse=True):
        if region in headed:
            headed.add(parser.parent[region])
    around = {r: parser.doubtful[parser.parent[r]] for r, own in parser.doubtful.items() if r and r == own and held[r]}
    opened = {0}
    while True:
        good = np.array([parser.doubtful[region] in opened for _, _, region in parser.lines])
        prose = words[good].sum()
        closed = [r for r, outer in around.items() if outer in opened and r not in opened and (
            r in headed or not (parser.marked or prose or r in parser.comments))]
        if not closed or prose >= LEAST_PROSE:
            return [line for line, ok in zip(parser.lines, good) if ok]
        opened.add(max(closed, key=held.get))


def main_text(html: str, spread: float = 1.0) -> str:
    """Blocks of the main text, joined by blank lines; empty if the page has none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = _without_boilerplate(parser) if parser.lines else []
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in lines])
    held, whole = _held(parser, lines, _dense(lines, spread)), _held(parser, lines, sizes)
    prose = _held(parser, lines, sizes * _prose(lines))
    # The innermost region that still holds nearly all dense text, with the article it lies in
    # and with the sections beside it in the same block, if they are mostly prose.
    best = max(r for r, size in held.items() if size >= 0.8 * held[0])
    while best not in parser.top:
        outer = parser.parent[best]
        if parser.region_kind[best] != "body":
            if parser.region_kind[outer] != parser.region_kind[best]:
                break
        elif outer in parser.top or 2 * (prose[outer] - prose[best]) < whole[outer] - whole[best]:
            break
        best = outer

    def inside(region: int) -> bool:
        while region > best:
            region = parser.parent[region]
        return region == best

    return "\n\n".join(t for t, _, r in lines if inside(r))


def extract_text(html: Column) -> Column:
    """The main text of a column of pages; empty for a null or empty page."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page) if page else "" for page in batch.to_pylist()],
                           pa.string())

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its number of code points."""
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


ship_with_tasks(__name__)
