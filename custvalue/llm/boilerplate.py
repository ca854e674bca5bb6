"""Main text of web pages by paths that the pages of a host agree on.

Every page is cut into containers, and each container has a generalised path: the tags
from the body down, with classes but without the digits that differ from page to page.
The container with the best score gives its path a vote for the page's host. The path
with most votes is then used for all pages of the host, and a page that lacks it keeps
its own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*[^\s\"'<>][^\s<>]*|[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
SKIPPED = frozenset("head title nav header footer aside button select dialog menu figure-menu object canvas audio video map".split())
#: Class, id or role words of parts beside the main text.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promoted promotion nav navbar navigation menu menubar breadcrumb breadcrumbs "
    "header masthead footer contentinfo complementary search searchform sidebar aside rail widget widgets related recommended recommendations "
    "comment comments commentlist respond disqus replies cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social toolbar pagination pager copyright legal disclaimer skip hidden".split())
#: With these around it, a word of ``SKIPPED_NAMES`` still names such a part: 'post-comments'.
_PARTS = frozenset("area article articles bar block box button buttons entry icon item items link links list post posts section site".split())
#: With these around it, the word tells of the layout: 'no-sidebar', 'with-comments'.
_LAYOUT = frozenset("no not has with without overflow".split())
#: A header of these is the article's own heading group: 'entry-header'.
_OWN = frozenset("article content entry page post section story".split())
#: Elements that a word of ``SKIPPED_NAMES`` within a longer name makes doubtful are left out
#: if those of the same name hold less than this share of the page's text; else their text
#: counts by ``DOUBTFUL`` in the choice of the container.
LITTLE = 0.2
DOUBTFUL = 0.5
#: A form is left out unless it holds this share: some pages are one form from end to end.
MOST = 0.5
_FORM = "<form>"
#: Elements whose start and end separate blocks of text.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
CONTAINERS = frozenset("body article main section div td".split())
#: Blocks of running text, and elements that always hold the page's main part.
_NEVER_DOUBTFUL = frozenset("html body article main p h1 h2 h3 h4 h5 h6".split())
#: A new start of these ends an open one.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Container:
    path: str
    depth: int
    blocks: list[int] = field(default_factory=list)
    weight: float = 0.0
    score: float = 0.0


@dataclass
class _Open:
    tag: str
    path: str
    skipped: bool
    container: int
    doubts: tuple[str, ...] = ()


def _meaning(name: str) -> str:
    """What a class, id or role says of its element: ``aside``, ``doubtful``, ``heading`` or
    nothing."""
    if name in SKIPPED_NAMES:
        return "aside"
    parts = set(re.split(r"[-_:]+", name)) - {""}
    listed = parts & SKIPPED_NAMES
    if not listed or parts & _LAYOUT:
        return ""
    if listed == {"header"} and parts & _OWN:
        return "heading"
    return "aside" if parts - listed <= _PARTS else "doubtful"


def _step(tag: str, attributes: str) -> tuple[str, bool, bool, str]:
    """The path step of an element, whether its names set it beside the main text, whether
    they make it a heading group, and its doubtful names."""
    if not attributes:
        return tag, False, False, ""
    names, aside, heading, doubtful = [], False, False, []
    for kind, *values in _NAMES.findall(attributes):
        kind, value = kind.lower(), next((v for v in values if v), "").lower()
        if kind == "hidden" or kind == "aria-hidden" and value == "true":
            aside = True
        words = value.split()
        for word in words:
            meaning = _meaning(word)
            aside, heading = aside or meaning == "aside", heading or meaning == "heading"
            if meaning == "doubtful":
                doubtful.append(re.sub(r"\d+", "#", word))
        if kind == "class":
            names += sorted({re.sub(r"\d+", "#", w) for w in words})
    return ".".join([tag, *names]), aside, heading, " ".join(sorted(doubtful))


def _left_out(blocks: list[str], doubts: list[tuple[str, ...]]) -> set[int]:
    """Blocks in doubtful elements that hold little of the page's text. Where these hold
    most of it together, such names mean nothing on the page, and none is left out."""
    total, held = sum(map(len, blocks)), Counter()
    for block, names in zip(blocks, doubts, strict=True):
        for name in set(names):
            held[name] += len(block)
    out = {k for k, names in enumerate(doubts) if any(held[name] < (MOST if name == _FORM else LITTLE) * total for name in names)}
    return out if 2 * sum(len(blocks[k]) for k in out) <= total else set()


def containers(html: str) -> tuple[list[str], list[Container]]:
    """The page's blocks of text in order, and its containers with the blocks directly
    or indirectly in them; text beside the article is left out."""
    blocks: list[str] = []
    doubts: list[tuple[str, ...]] = []
    found = [Container("", 0)]
    stack = [_Open("", "", False, 0)]
    pieces: list[str] = []
    holder = 0
    parents = [0]

    def flush() -> None:
        nonlocal pieces
        if pieces:
            text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
            if text:
                found[holder].blocks.append(len(blocks))
                blocks.append(text)
                doubts.append(stack[-1].doubts)
            pieces = []

    def close(depth: int) -> None:
        nonlocal holder
        if any(o.tag in BLOCKS or o.tag == "form" or o.skipped for o in stack[depth:]):
            flush()
        del stack[depth:]
        holder = stack[-1].container

    at = 0
    for m in _TAG.finditer(html):
        if m.start() > at and not stack[-1].skipped:
            pieces.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            if not stack[-1].skipped:
                pieces.append(" ")
            continue
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if stack[depth].tag in CONTAINERS and tag not in BLOCKS:
                    break
            continue
        if tag in _CLOSES or tag in BLOCKS:
            ends = _CLOSES.get(tag, {"p"} if tag not in ("html", "body") else set())
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    close(depth)
                    break
                if stack[depth].tag in CONTAINERS or stack[depth].tag in ("ul", "ol", "dl", "table"):
                    break
        if tag in BLOCKS:
            flush()
        if tag in VOID or m[4].rstrip().endswith("/") and tag not in BLOCKS:
            continue
        top = stack[-1]
        step, aside, heading, doubtful = _step(tag, m[4])
        # an article's own heading group may be a header
        skipped = top.skipped or tag in SKIPPED and tag != "header" or tag == "header" and not heading and "article" not in top.path or aside and tag not in ("html", "body", "article", "main")
        if skipped and not top.skipped:
            flush()
        container, path = top.container, f"{top.path}/{step}" if tag in CONTAINERS else top.path
        if tag in CONTAINERS and not skipped:
            found.append(Container(path, len(stack)))
            parents.append(top.container)
            container = len(found) - 1
        inner = (*top.doubts, doubtful) if doubtful and tag in BLOCKS and tag not in _NEVER_DOUBTFUL else top.doubts
        if tag == "form" and not skipped:
            flush()
            inner = (*inner, _FORM)
        stack.append(_Open(tag, path, skipped, container, inner))
        holder = container
    if at < len(html) and not stack[-1].skipped:
        pieces.append(html[at:])
    flush()
    for k in range(len(found) - 1, 0, -1):  # a container also holds what is in its inner ones
        found[parents[k]].blocks += found[k].blocks
    if any(doubts):
        out = _left_out(blocks, doubts)
        for c in found:
            c.blocks = [k for k in c.blocks if k not in out]
    weights = [len(b) * (DOUBTFUL if set(d) - {_FORM} else 1) for b, d in zip(blocks, doubts, strict=True)]
    for c in found:
        c.weight = sum(weights[k] for k in c.blocks)
    return blocks, found


def best_container(blocks: list[str], found: list[Container]) -> int:
    """The container with most text, less what it could leave to an inner one."""
    for c in found:
        named = re.search(r"/(article|main)\b[^/]*$", c.path) is not None
        # of nested containers with nearly the same text, the inner one wins
        c.score = c.weight * (1 + 0.01 * c.depth) * (1.5 if named else 1.0)
    return max(range(len(found)), key=lambda k: (found[k].score, found[k].depth, -k)) if blocks else 0


def _text(blocks: list[str], found: list[Container], path: str | None) -> str:
    """Text of all containers with the path, or of the page's own best one."""
    chosen = {k for c in found if c.path == path for k in c.blocks} if path is not None else set()
    if not chosen:
        chosen = set(found[best_container(blocks, found)].blocks)
    return "\n".join(blocks[k] for k in sorted(chosen))


def host_of(url: str = "url"):
    """Lower-case host of a URL; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    ``text`` holds the article's blocks in page order, joined by line feeds; it is empty
    for a page without any or a NULL page. Pages without a host vote together.
    """
    pages = pages.select("page_id", "url", "html", host_of().alias("host"))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for html in batch.column("html"):
                blocks, found = containers(html.as_py() or "")
                paths.append(found[best_container(blocks, found)].path if blocks else None)
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])

    counted = pages.select("host", "html").mapInArrow(votes, "host string, path string").where("path is not null").groupBy("host", "path").count()
    winners = counted.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_text(*containers(html.as_py() or ""), path.as_py()) for html, path in zip(batch.column("html"), batch.column("path"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return (pages.join(winners, "host", "left").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "path")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
