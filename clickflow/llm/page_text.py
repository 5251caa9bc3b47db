"""Main text of web pages, by markup and by differencing neighbouring pages.

A page is read as blocks of text. Markup tells much of what is not content:
menus, forms, scripts, adverts, comments. Pages next to each other by URL path
on the same host are then compared: lines are aligned by longest common
subsequence, and those shared with the site's template go. A page that declares
its article shows the template around it; without one, all that neighbours
share is template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import span_hashes
from clickflow.operators.ordered import numbered
from clickflow.session import stage

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|svg|textarea|title|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>
    |<[a-z/!?][^>]*+>""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

ARTICLE = frozenset({"article", "main"})
NOT_CONTENT = frozenset({"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"})
# Words of class, id and role attributes that mark an element as not content.
NOT_CONTENT_WORDS = frozenset("""ad ads advert advertisement sponsored promo banner cookie cookies
consent notice popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer
header masthead comment comments disqus share sharing social newsletter subscribe related widget
toolbar pagination search login complementary contentinfo""".split())
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section
summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# "no-sidebar" and the like say what an element has around it, not what it is.
ABOUT_OTHERS = re.compile(r"(?<![a-z0-9])(?:no|has|with|without|hide)[-_][a-z0-9]+")


class Page(NamedTuple):
    """Blocks of a page in order: those of its text, and those around a declared article."""

    text: list[str]
    declared: bool
    headings: set[int]  # places in the text of an article
    around: list[str]  # without marked elements: a site marks those on every page
    covered: list[tuple[int, tuple[int, ...]]]


def page_blocks(html: str) -> Page:
    """The blocks of a page's text, and whether they are a declared article.

    Blocks have their character references decoded and white space collapsed.
    Without a declared article all blocks outside marked elements count. Where
    the only articles are in marked elements, the longest one is the page's
    article, unless a block outside is longer.
    """
    page = _read(html, frozenset())
    if page.covered and not page.declared:
        uncovered = _read(html, max(page.covered)[1])
        if sum(map(len, uncovered.text)) > max(map(len, page.text), default=0):
            return uncovered._replace(declared=True)
    return page


def _read(html: str, shown: Collection[int]) -> Page:
    """The page with the articles that marked elements cover.

    Each covered article is its length in the page and the places of the marked
    elements around it. Elements at the places ``shown`` are not left out.
    """
    around: list[str] = []
    article: list[str] = []
    headings: set[int] = set()
    chunks: list[str] = []
    stack: list[tuple[str, bool, bool, int]] = []  # name, left out, article, place
    covered: list[tuple[int, tuple[int, ...]]] = []
    hidden = inside = 0
    declared = False
    at = 0

    def end_block() -> None:
        if chunks:
            if text := " ".join("".join(chunks).split()):
                if inside and last(*HEADINGS) is not None:
                    headings.add(len(article))
                (article if inside else around).append(text)
            chunks.clear()

    def close(depth: int, end: int) -> None:
        nonlocal hidden, inside
        for i in range(depth, len(stack)):
            name, left_out, is_article, place = stack[i]
            hidden -= left_out
            inside -= is_article
            if name in ARTICLE and not is_article and not left_out:
                around = [s for s in stack[:i] if s[1]]
                if all(s[0] == "form" or s[0] not in NOT_CONTENT for s in around):
                    covered.append((end - place, tuple(s[3] for s in around)))
        del stack[depth:]

    def last(*names: str) -> int | None:
        return next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in names), None)

    for tag in TAG.finditer(html):
        if not hidden and tag.start() > at:
            chunks.append(unescape(html[at:tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            chunks.append(" ")
        if name in BLOCKS:
            end_block()
            if (depth := last("p")) is not None:
                close(depth, tag.start())  # a paragraph ends at the next block
        if not name or name in VOID or tag["attributes"].endswith("/"):
            continue
        if tag["close"]:
            if (depth := last(name)) is not None:
                close(depth, tag.start())
        elif name in BLOCKS or name in NOT_CONTENT or tag["attributes"]:
            if name == "li" and (depth := last("li", "ul", "ol", "menu")) is not None and stack[depth][0] == "li":
                close(depth, tag.start())  # often not closed
            marks = {word for found in MARKS.findall(tag["attributes"])
                     for word in re.split(r"[^a-z0-9]+", ABOUT_OTHERS.sub("", "".join(found).lower()))}
            left_out = (name in NOT_CONTENT or bool(marks & NOT_CONTENT_WORDS)
                        or name == "header" and not inside) and name not in ("body", "html", "main")
            if name == "article" and last("article") is None or tag.start() in shown:
                left_out = False  # only an article within another one can be a comment or the like
            is_article = name in ARTICLE and not hidden and not left_out
            declared |= is_article
            hidden += left_out
            inside += is_article
            stack.append((name, left_out, is_article, tag.start()))
    if not hidden:
        chunks.append(unescape(html[at:]))
    end_block()
    close(0, len(html))
    return Page(article if declared else around, declared, headings, around, covered)


def shared_lines(one: Sequence[int], other: Sequence[int]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``other``."""
    places: dict[int, list[int]] = {}
    for j, line in enumerate(other):
        places.setdefault(line, []).append(j)
    ends: list[int] = []  # least end in ``other`` of a common subsequence of each length
    links: list[tuple] = []
    for i, line in enumerate(one):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _line_hashes(blocks: Sequence[str]) -> np.ndarray:
    raw = [b.encode("utf-8", "surrogatepass") for b in blocks]
    ends = np.cumsum([len(b) for b in raw], dtype=np.int64)
    return span_hashes(b"".join(raw), np.concatenate([[0], ends[:-1]]).astype(np.int64),
                       ends).view(np.int64) if raw else np.empty(0, np.int64)


def _outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line hashes of each page's text, and of what stands around its article if it declares one.

    Lines of an article that cannot be the template's are null: headings, which
    other pages quote in links, and lines that the page has around it as well.
    """
    for batch in batches:
        lines, around = [], []
        for html in batch["html"]:
            page = page_blocks(html.as_py() or "")
            own, outer = _line_hashes(page.text).tolist(), None
            if page.declared:
                outer = _line_hashes(page.around).tolist()
                template = set(outer)
                own = [None if i in page.headings or line in template else line for i, line in enumerate(own)]
            lines.append(own if own or outer else None)
            around.append(outer)
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["host"], batch["path"],
             *(pa.array(c, pa.list_(pa.int64())) for c in (lines, around))],
            names=["key", "host", "path", "lines", "around"])


def template_places(lines: Sequence[int | None], around: Sequence[int] | None,
                    neighbours: Sequence[dict]) -> set[int]:
    """Places of a page's ``lines`` that belong to the template of its neighbours.

    Each neighbour has its own ``lines`` and ``around``, which is null without a
    declared article. A line of a declared article goes only if two neighbours
    have it around theirs, so copied and quoted articles stay whole.
    """
    if around is not None:
        shared = [shared_lines(lines, n["around"]) for n in neighbours if n["around"] is not None]
        return shared[0] & shared[1] if len(shared) == 2 else set()
    # A copy says nothing about the template.
    return set().union(*(shared_lines(lines, n["lines"] if n["around"] is None else n["around"])
                         for n in neighbours if n["lines"] != lines))


def _template_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the lines that a page shares with the template of the pages before and after it."""
    for batch in batches:
        cuts = [sorted(template_places(lines, around, [n for n in neighbours if n])) for lines, around, *neighbours
                in zip(*(batch[c].to_pylist() for c in ("lines", "around", "before", "after")))]
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(cuts, pa.list_(pa.int32()))],
                                         names=["key", "cut"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``url`` and ``text``: the blocks of the page that are
    neither marked as something else nor shared with the template of neighbouring
    pages, joined by spaces. A null or empty page has an empty text. A page without
    neighbours on its host, or whose neighbours are copies of it, keeps all
    unmarked lines. Repeated rows each have their text; a null url forms a
    host of its own. Other columns are ignored.
    """
    keyed = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"),
                         F.xxhash64("page_id", "url", "html").alias("key"))
    address = F.coalesce("url", F.lit(""))
    outlines = keyed.select(
        "key", "html", F.lower(F.regexp_extract(address, r"^(?:[a-zA-Z]+:)?//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^(?:(?:[a-zA-Z]+:)?//[^/?#]*)?([^?#]*)", 1).alias("path")).mapInArrow(
        _outlined, "key long, host string, path string, lines array<long>, around array<long>")
    placed = stage(numbered(outlines.where("lines is not null").dropDuplicates(["key"]),
                            ["host", "path", "key"]), "page-outlines")
    outline = F.struct("lines", "around")
    before = placed.select((F.col("position") + 1).alias("position"), "host", outline.alias("before"))
    after = placed.select((F.col("position") - 1).alias("position"), "host", outline.alias("after"))
    cuts = stage(placed.join(before, ["position", "host"], "left").join(after, ["position", "host"], "left")
                 .select("key", "lines", "around", "before", "after")
                 .mapInArrow(_template_lines, "key long, cut array<int>").where("size(cut) > 0"),
                 "page-template-lines")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, cut in zip(batch["html"], batch["cut"].to_pylist()):
                blocks = page_blocks(html.as_py() or "").text
                gone = set(cut or ())
                texts.append(" ".join(b for i, b in enumerate(blocks) if i not in gone))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    return (keyed.join(cuts, "key", "left").select("page_id", "url", "html", "cut")
            .mapInArrow(extracted, f"page_id {kind}, url string, text string"))
