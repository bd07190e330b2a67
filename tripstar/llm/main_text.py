"""The main text of web pages, without menus, notices, adverts, forms and comments.

The standard library's streaming parser turns a page into lines, one for each
block of text, with the characters of text and of links and the tags in each.
The ratio of text to tags, smoothed over neighbouring lines with a Gaussian,
separates content from the rest by a threshold between the two clusters of
its values. The region that holds the content lines is taken whole, so short
paragraphs inside an article stay. Where no article or main element holds most
of the content, the headline, the lead and other running text beside the region
are added.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripstar.llm.text import small_batches

#: Elements whose content is never main text.
SKIPPED = frozenset("""script style noscript template head title button select textarea iframe svg canvas object
    audio video""".split())
#: Elements that mostly hold something other than main text, but can also stand around all of it.
MARKED = frozenset("nav footer aside form dialog menu".split())
#: Words of a class, id or role that mark an element as something other than main text.
BOILERPLATE = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal
    |nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|related|share|sharing|social
    |newsletter|subscribe|widget|pagination|complementary|contentinfo)(?:$|[\s_-])""", re.I | re.X)
#: Those of them for what readers wrote, which is often longer than the main text.
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that end where the next of the same kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
CONTENT_ROOTS = ("article", "main")
#: Elements that can hold a region of several blocks.
CONTAINERS = frozenset("article main section div td center body html".split())
PARTS = CONTAINERS - {"body", "html"}
HEADLINES = ("h1", "h2")
SIGMA = 1.5  # lines over which the ratio is smoothed
NEARLY_ALL = 0.9
RUNNING_TEXT = 12  # characters for each tag that sentences have and menus do not


class _Lines(HTMLParser):
    """The blocks of text of a page, each with its enclosing elements, its tags and the marks on its pieces.

    A mark stands for an element whose name, class or id speaks against main text. Elements with the same
    names, numbers left out, share a mark, so text dealt over several of them stays together.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, tuple | None]] = []  # tag, number of the element, marks (None: skipped)
        self.count = 0
        self.blocks: list[tuple[list, tuple, int]] = []  # pieces of text with their marks, enclosing elements, tags
        self.replies: set = set()                        # marks of readers' comments
        self.parts: list[tuple[str, tuple]] = []
        self.tags = 0

    def end_line(self) -> None:
        if self.parts:
            self.blocks.append((self.parts, tuple((tag, k) for tag, k, _ in self.open if tag in CONTAINERS or tag in HEADLINES), self.tags))
        self.parts, self.tags = [], 0

    def lines(self, lifted: tuple = ()) -> list[tuple[str, tuple, int]]:
        """Text, enclosing elements and tags of each block, without text under marks other than the lifted ones."""
        found = []
        for parts, around, tags in self.blocks:
            text = "".join(t for t, marks in parts if marks == lifted[:len(marks)])
            if text := " ".join(text.split()):
                found.append((text, around, tags))
        return found

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in SELF_CLOSING:
            self._close(tag, within={"ul", "ol", "dl", "table", "select", "article", "section", "div"})
        self.tags += 1
        if tag == "br":
            self.parts.append((" ", ()))
        if tag in VOID:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or (k, v) == ("aria-hidden", "true") for k, v in attrs)
        root = tag in ("main", "body", "html")
        head = tag == "header" and not any(t in CONTENT_ROOTS for t, _, _ in self.open)
        marks = self.open[-1][2] if self.open else ()
        self.count += 1
        if tag in SKIPPED or hidden:
            marks = None
        elif marks is not None and (tag in MARKED or head or (not root and BOILERPLATE.search(named))):
            mark = (tag, *(w for w in named.split() if not any(c.isdigit() for c in w))) if named else self.count
            marks = (*marks, mark)
            if REPLIES.search(named):
                self.replies.add(mark)
        self.open.append((tag, self.count, marks))

    def _close(self, tag: str, within: set = frozenset()) -> None:
        """End the innermost open element of this tag and all inside it, unless one of `within` lies between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        marks = self.open[-1][2] if self.open else ()
        if marks is not None:
            self.parts.append((data, marks))


def _two_clusters(values: np.ndarray) -> float:
    """The threshold between the two clusters of the values (their means, moved until they settle)."""
    low, high = values.min(), values.max()
    for _ in range(20):
        cut = (low + high) / 2
        above = values > cut
        if above.all() or not above.any():
            break
        new = values[~above].mean(), values[above].mean()
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def _dense(lines: list[tuple[str, tuple, int]]) -> np.ndarray:
    """Which lines lie where the page has much text for its tags."""
    ratio = np.array([len(text) / max(1, tags) for text, _, tags in lines])
    reach = np.arange(-4, 5)
    weights = np.exp(-reach ** 2 / (2 * SIGMA ** 2))
    smooth = np.convolve(np.pad(ratio, 4, mode="edge"), weights / weights.sum(), mode="valid")
    return smooth >= _two_clusters(smooth)


def _marks_around_content(page: _Lines) -> tuple:
    """The marks on elements that stand around the main text, which therefore do not count.

    Text under the same marks belongs together. The largest running text under
    marks, first of all one in an article, is the main text if it exceeds that
    without marks. Readers' comments, and any marked text beside an unmarked
    article, must be NEARLY_ALL of both.
    """
    size, in_root = Counter(), set()
    for parts, around, tags in page.blocks:
        lengths = [(len(text.strip()), marks) for text, marks in parts]
        if sum(n for n, _ in lengths) >= RUNNING_TEXT * max(1, tags):
            for n, marks in lengths:
                size[marks] += n
            if any(tag in CONTENT_ROOTS for tag, _ in around):
                in_root.update(marks for n, marks in lengths if n)
    plain = size.pop((), 0)
    if not size:
        return ()
    best = max(size, key=lambda m: (m in in_root and page.replies.isdisjoint(m), size[m]))
    doubtful = () in in_root or not page.replies.isdisjoint(best)
    share = size[best] / max(1, size[best] + plain)
    return best if share > (NEARLY_ALL if doubtful else 0.5) else ()


def content_lines(html: str | None) -> list[str]:
    """The blocks of main text in page order, with single spaces inside."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines(_marks_around_content(parser))
    if not lines:
        return []
    dense = _dense(lines)
    headlines = {i for i, (_, around, _) in enumerate(lines) if around and around[-1][0] in HEADLINES}
    # Each dense line votes with its length for the elements around it.
    votes: Counter = Counter()
    for (text, around, _), content in zip(lines, dense):
        if content:
            for element in around:
                votes[element] += len(text)
    total = sum(len(text) for (text, _, _), content in zip(lines, dense) if content)
    # Articles and main parts win if together they hold most of the dense text.
    roots = {e for e, n in votes.items() if e[0] in CONTENT_ROOTS}
    in_roots = [not roots.isdisjoint(around) for _, around, _ in lines]
    if 2 * sum(len(text) for (text, _, _), content, inside in zip(lines, dense, in_roots) if content and inside) > total:
        return [text for (text, _, _), inside in zip(lines, in_roots) if inside]
    # Otherwise the innermost part of the page that holds a headline and most of the dense text is the main text.
    headed = {e for i in headlines for e in lines[i][1] if e[0] in PARTS and 2 * votes[e] > total}
    if headed:
        part = max(headed, key=lambda e: e[1])
        return [text for text, around, _ in lines if part in around]
    # Without one, the innermost container of nearly all of the dense text is the region.
    region = max((e for e, n in votes.items() if e[0] in CONTAINERS and n >= NEARLY_ALL * total), key=lambda e: e[1], default=None)
    if region is None:
        return [text for (text, _, _), content in zip(lines, dense) if content]
    inside = [region in around for _, around, _ in lines]
    first = inside.index(True)
    headline = next((i for i in range(first - 1, -1, -1) if i in headlines), first)
    # Running text from the headline to the region, and dense running text elsewhere, belongs to it.
    return [text for i, (text, _, tags) in enumerate(lines) if inside[i] or i == headline
            or (dense[i] or headline < i < first) and len(text) >= RUNNING_TEXT * max(1, tags)]


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Every row of pages with its main text, blocks joined by an empty line, in place of the html.

    NULL, empty and text-free pages give empty text. Broken markup is read as
    far as it goes. Other columns pass through; one named like the new column
    is replaced.
    """
    kept = [f for f in pages.schema if f.name not in (html_col, text_col)]
    schema = T.StructType([*kept, T.StructField(text_col, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, html_col):
            texts = ["\n\n".join(content_lines(html)) for html in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())],
                                             schema.names)

    return pages.mapInArrow(extract, schema)
