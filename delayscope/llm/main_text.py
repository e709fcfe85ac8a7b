"""Main text of web pages by text density.

The standard library's parser streams a page's events into lines, one per block
element, each with its text, its number of tags and the containers around it. The
text-to-tag ratio of each line, smoothed with a Gaussian over its neighbours,
separates dense lines from sparse ones at a threshold found by clustering. The
dense lines vote for the container that holds the article; all of its lines are
the main text, short ones too, except those in menus, notices and the like. Names
such as "sidebar" also stand on wrappers around whole pages, so a part is only
left out for its name, or for being a form, if the article isn't in it. Reader
comments go however long they are. Markup that is cut off or never closed costs no
more text than it must.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from delayscope.llm.tables import corpus_table

#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section select summary table"
    " tbody td tfoot th thead tr ul".split()
)
#: Blocks that can hold an article.
CONTAINERS = frozenset("article body center div main section td".split())
#: Elements whose content is never main text.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer head iframe input menu nav noscript object script search select"
    " style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id and role values that mark what isn't the article.
BOILERPLATE = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disqus dropdown footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice notification pagination pager popup promo promoted promotion related replies reply"
    " respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Words among them that mark reader comments, and words that turn such a mark into a state of the page.
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
STATES = frozenset("allowed closed count disabled enabled has no off on open with".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Skipped blocks before the article, and what they hold besides text if their end tag is missing.
LEADING = frozenset("header menu nav".split())
LISTS = frozenset("dd dl dt li menu ol ul".split())
#: Elements that the start of another one closes, as browsers do.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: Text, number of tags, containers around it, number of its line.
Piece = tuple[str, int, tuple[int, ...], int]
_NAMES = re.compile(r"[a-z]+")
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
_SMOOTHING = np.exp(-0.5 * (np.arange(-3, 4) / 1.5) ** 2)


class PageLines(HTMLParser):
    """Collects a page's lines, in pieces where a doubtful part lies within a line.

    `unclosed`: places of menus and the like known to have no end tag."""

    def __init__(self, unclosed: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        #: Places of open leading parts, by depth, and of those that turned out to have no end tag.
        self.leading: dict[int, tuple[int, int]] = {}
        self.unclosed, self.found_unclosed = unclosed, set()
        self.pieces: list[Piece] = []
        self.line = 0
        # Open containers, inside doubtful ones all blocks and inside skipped ones all elements;
        # whether each starts a skipped part, and whether it has a number in `around`.
        self.open: list[tuple[str, bool, bool]] = []
        self.skipping = 0
        self.around: list[int] = [0]
        #: The element and the container around each container, by number.
        self.names, self.parents = [""], [0]
        #: Containers that may be boilerplate, and the elements of those still open.
        self.doubtful: set[int] = set()
        self.doubts: list[str] = []
        #: Containers named for reader comments, and those around the first heading.
        self.comments: set[int] = set()
        self.first_heading: tuple[int, ...] = ()
        #: Lines that are headings, and paragraphs with text outside links.
        self.headings: set[int] = set()
        self.paragraphs: set[int] = set()
        self.block, self.linked = "", False
        self.text: list[str] = []
        self.tags = 0

    def end_piece(self) -> None:
        if self.text:
            self.pieces.append(("".join(self.text), self.tags, tuple(self.around), self.line))
            self.tags = 0
            self.text.clear()

    def end_line(self) -> None:
        if self.text and not any(map(str.strip, self.text)):
            self.text.clear()
        self.end_piece()
        self.line += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.block, self.linked = tag, False
            if tag not in LISTS:
                for depth, place in list(self.leading.items()):
                    if place in self.unclosed:
                        self.close_to(depth)
                        break
        elif tag == "a":
            self.linked = True
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if self.open:
            top = self.open[-1][0]
            if top in CLOSED_BY.get(tag, ()) or tag in BLOCKS and top in ("p", "head"):
                self.pop()
        skipped, doubtful, comments = tag in SKIPPED, tag == "form", False
        if not skipped and attrs and tag not in ("html", "body", "main"):
            marks = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
            if marks and not BOILERPLATE.isdisjoint(_NAMES.findall(marks)):
                names = [set(_NAMES.findall(mark)) for mark in marks.split()]
                comments = any(n & COMMENTS and not n & STATES for n in names)
                doubtful |= comments or tag != "article"
        if not skipped and tag == "header":  # a page's header, not an article's
            skipped = not any(name in ("article", "main") for name, *_ in self.open)
        numbered = not (skipped or self.skipping) and (doubtful or tag in CONTAINERS)
        if skipped or self.skipping or numbered or self.doubts and (tag in BLOCKS or tag == self.doubts[-1]):
            if skipped and tag in LEADING and not self.skipping:
                self.leading[len(self.open)] = self.getpos()
            self.open.append((tag, skipped, numbered))
            self.skipping += skipped
        if numbered:
            self.end_piece()
            self.parents.append(self.around[-1])
            self.around.append(len(self.names))
            if doubtful:
                self.doubtful.add(len(self.names))
                self.doubts.append(tag)
            if comments:
                self.comments.add(len(self.names))
            self.names.append(tag)

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self.pop()

    def pop(self) -> None:
        _, skipped, numbered = self.open.pop()
        self.leading.pop(len(self.open), None)
        self.skipping -= skipped
        if numbered:
            self.end_piece()
            if self.around.pop() in self.doubtful:
                self.doubts.pop()

    def enclosing(self, container: int) -> list[int]:
        """The container and all around it, from the inside out."""
        found = [container]
        while found[-1]:
            found.append(self.parents[found[-1]])
        return found

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.block = ""
        elif tag == "a":
            self.linked = False
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name == tag:
                self.found_unclosed.update(place for at, place in self.leading.items() if at > depth)
                self.close_to(depth)
                return
            if name in CONTAINERS and tag not in CONTAINERS and tag not in SKIPPED:
                return  # a stray end tag doesn't close the container around it

    def handle_data(self, data: str) -> None:
        if self.skipping:
            return
        self.text.append(data)
        if self.block in HEADINGS and not data.isspace():
            self.headings.add(self.line)
            self.first_heading = self.first_heading or tuple(self.around)
        elif self.block == "p" and not self.linked and any(map(str.isalnum, data)):
            self.paragraphs.add(self.line)

    def close(self) -> None:
        if _CUT_OFF.match(self.rawdata):  # the page ends within a tag or comment
            self.rawdata = ""
        super().close()
        self.end_line()
        self.found_unclosed.update(self.leading.values())


def dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio lies in the upper of two clusters."""
    reach = len(_SMOOTHING) // 2
    weight = np.convolve(np.ones(len(ratios)), _SMOOTHING)[reach : reach + len(ratios)]
    smooth = np.convolve(ratios, _SMOOTHING)[reach : reach + len(ratios)] / weight
    cut = smooth.mean()
    for _ in range(20):
        high = smooth >= cut
        if high.all():
            break
        middle = (smooth[high].mean() + smooth[~high].mean()) / 2
        if middle == cut:
            break
        cut = middle
    return smooth >= cut


def joined(pieces: list[Piece]) -> list[Piece]:
    """Whole lines with single spaces, each in the containers around all of its pieces."""
    lines: list[Piece] = []
    for text, tags, around, line in pieces:
        if lines and lines[-1][3] == line:
            before = lines.pop()
            text, tags, around = before[0] + text, before[1] + tags, min(before[2], around, key=len)
        lines.append((text, tags, around, line))
    return [(text, *rest) for whole, *rest in lines if (text := " ".join(whole.split()))]


def dense_text(lines: list[Piece]) -> Counter[int]:
    """How much text in dense lines each container holds; 0 is the page."""
    held: Counter[int] = Counter()
    dense = dense_lines(np.array([len(text) / max(1, tags) for text, tags, *_ in lines]))
    for (text, _, around, _), chosen in zip(lines, dense, strict=True):
        if chosen:
            for container in around:
                held[container] += len(text)
    return held


def boilerplate(page: PageLines) -> set[int]:
    """The doubtful containers that don't hold the article.

    The article is the article or main element with the most text of its own. What
    lies around it stays, and so does what holds most of the page's dense text,
    unless the article stands elsewhere. Reader comments never stay; a part named for
    them that begins with the page's first heading or text is a wrapper."""
    comments = page.comments.difference(page.first_heading or page.pieces[0][2])
    pieces = [piece for piece in page.pieces if comments.isdisjoint(piece[2])]
    if not pieces:
        return comments
    own: Counter[int] = Counter()
    for text, _, around, _ in pieces:
        nearest = next((c for c in reversed(around) if c in page.doubtful or page.names[c] in ("article", "main")), 0)
        if page.names[nearest] in ("article", "main"):
            own[nearest] += len(text)
    article = max(own, key=own.__getitem__, default=0)
    around, within, held = set(page.enclosing(article)), {article}, dense_text(pieces)
    for c in range(article + 1, len(page.names)):
        if page.parents[c] in within:
            within.add(c)
    return comments | {c for c in page.doubtful - around if 2 * held[c] <= held[0] or c not in within}


def with_surroundings(page: PageLines, lines: list[Piece], best: int) -> list[str]:
    """The text of a container, with a title and paragraphs that stand beside it.

    A container around it counts as the article if it directly holds the title, where
    none is inside, or further paragraphs, where `best` is a plain block. Of the body
    only these lines count, as it also holds the rest of the page."""
    beside: set[int] = set()
    for outer in page.enclosing(best)[1:]:
        inside = {line for _, _, around, line in lines if best in around}
        wanted = set() if page.names[best] in ("article", "main") else set(page.paragraphs)
        if page.headings.isdisjoint(inside | beside):
            wanted.update(line for line in page.headings if line < min(inside))
        direct = {line for _, _, around, line in lines if around[-1] == outer} & wanted
        if page.names[outer] in ("", "html", "body"):
            beside |= direct
        elif direct:
            best = outer
    return [text for text, _, around, line in lines if best in around or line in beside]


def main_text(html: str | None, share: float = 0.7) -> str:
    """The article of a page, one line per block; empty if the page has no text.

    The innermost container with at least `share` of the text in dense lines shows
    where the article is. The article is the article or main element around it, or
    else the smallest container with all dense lines, with the title beside it."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    if page.found_unclosed:  # such a part ends where something else than its list begins
        page = PageLines(frozenset(page.found_unclosed))
        page.feed(html)
        page.close()
    left_out = boilerplate(page) if page.pieces and page.doubtful else set()
    lines = joined([piece for piece in page.pieces if left_out.isdisjoint(piece[2])])
    if not lines:
        return ""
    held = dense_text(lines)
    densest = max(c for c, n in held.items() if n >= share * held[0])  # later containers lie deeper
    whole = max(c for c, n in held.items() if n == held[0])
    best = next((c for c in page.enclosing(densest) if page.names[c] in ("article", "main")), whole)
    return "\n".join(with_surroundings(page, lines, best))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: (id, url, text, n_chars).

    Null, empty and text-free pages have an empty text; broken and cut-off markup is
    read as far as it goes; repeated rows give repeated results; other columns are
    not carried."""

    def work(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), sizes], ["id", "address", "text", "n_chars"])

    kind, url_kind = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))
    found = pages.select(id_col, url_col, html_col).mapInArrow(work, f"id {kind}, address {url_kind}, text string, n_chars bigint")
    return found.toDF(id_col, url_col, "text", "n_chars")


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every stored web page."""
    return extract_main_text(corpus_table(spark, tables_dir, "pages"))
