"""Main text of web pages by tag-path ratios.

Every piece of text on a page has a path: the tags from the root down to it.
Pieces with the same path play the same part on the page. For each path, the
amount of text and of punctuation is summed; navigation has many short pieces
without punctuation, an article has long sentences. The ratios are smoothed
along the page and fused, and paths above the page's threshold hold the content.
Short paragraphs of an article are kept, because their path is. Text in <article>
or <main> tags scores higher if they hold most of the page's text, and lower if
they hold little of it, as those of teasers do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from claimgate.llm.tables import slices

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*+>"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>]|<(?![a-z/!?]))*+)>",
    re.I | re.S,
)
_SPACE = re.compile(r"\s+")
_LABEL = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_MARKS = re.compile(r"[.,;:!?。，！？、]")

#: Tags without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that do not start a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr img label".split()
)
#: Tags whose content never belongs to an article.
OUTSIDE = set("nav footer aside form button dialog menu head".split())
#: Words in class, id and role names of page furniture.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu menubar "
    "breadcrumb breadcrumbs sidebar side aside rail widget footer contentinfo cookie cookies consent gdpr "
    "notice alert popup modal overlay newsletter subscribe subscription signup login share sharing social comment comments "
    "disqus reply replies respond discussion related recommended recommendations complementary search pagination pager "
    "toolbar skip".split()
)
#: Words of these that are also topics: they count in a name only beside words for a piece of a page, and never in an id
#: inside an article, where ids mark the places that links jump to.
TOPICS = set("discussion side search related share sharing social notice alert reply replies respond rail skip login".split())
PIECES = set("left right bar box block col column panel section area list items links buttons wrapper container content inner".split())
#: Words in names of a page's heading, which is furniture, and in those of an article's heading, which is not.
HEADINGS = {"header", "masthead"}
ARTICLES = {"article", "post", "entry", "story", "content"}
#: Words that make a name tell of the page's layout instead of the element's part in it.
LAYOUT = {"has", "with", "no"}
#: Tags that a new tag of the same kind closes, and the tags that stop the search for them.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "blockquote"}


def _is_furniture(name: str, labels: list[tuple[str, str]], in_article: bool) -> bool:
    """Whether a tag's name, classes, role and id tell of page furniture."""
    if name in FURNITURE or name in HEADINGS and not in_article:
        return True
    words = {word for _, label in labels for word in _WORDS.findall(label)}
    if not HEADINGS.isdisjoint(words) and not in_article and ARTICLES.isdisjoint(words):
        return True
    if not LAYOUT.isdisjoint(words):
        return False
    for kind, label in labels:
        for part in label.split():
            words = set(_WORDS.findall(part))
            if not words.isdisjoint(FURNITURE - TOPICS):
                return True
            if not words.isdisjoint(TOPICS) and words <= TOPICS | PIECES and not (kind == "id" and in_article):
                return True
    return False


_WORDS = re.compile(r"[a-z]+")
_NEVER_FURNITURE = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}


class _Paths:
    """Numbers for the paths of a page: a path is its parent's number and one more step."""

    def __init__(self) -> None:
        self.parents: list[int] = []
        self._numbers: dict[tuple[int, str], int] = {}

    def number(self, parent: int, step: str) -> int:
        found = self._numbers.setdefault((parent, step), len(self.parents))
        if found == len(self.parents):
            self.parents.append(parent)
        return found

    def below(self, top: int) -> set[int]:
        """A path and all paths that go on from it."""
        inside = {top}
        for number in range(top + 1, len(self.parents)):
            if self.parents[number] in inside:
                inside.add(number)
        return inside


class _Element:
    """An open tag: its name, the number of its path from the root, and whether it is page furniture."""

    __slots__ = ("name", "path", "outside", "article")

    def __init__(self, name: str, attributes: str, parent: _Element | None, paths: _Paths):
        labels = [(kind.lower(), text.strip("\"'").lower()) for kind, text in _LABEL.findall(attributes)] if "=" in attributes else []
        self.name = name
        in_article = name in ("article", "main") or bool(parent and parent.article)
        self.outside = (
            bool(parent and parent.outside)
            or name in OUTSIDE
            or (name not in _NEVER_FURNITURE and _is_furniture(name, labels, in_article))
            or bool(_HIDDEN.search(attributes))
        )
        named = " ".join(text for _, text in labels)
        step = name if name in ("html", "body") or not labels else f"{name}.{re.sub(r'[0-9]+', '', named)}"
        above = parent.path if parent else -1
        self.path = paths.number(above, step)
        #: The innermost <article> or <main> around the text, or 0; articles side by side count as one.
        self.article = paths.number(above, f"<{name}>") if name in ("article", "main") else parent.article if parent else 0


def _blocks(html: str, paths: _Paths) -> list[tuple[_Element, str, int]]:
    """Blocks of text in page order: the element around it, its text, and the characters that are links."""
    root = _Element("page", "", None, paths)
    open_tags, blocks = [root], []
    open_names: Counter[str] = Counter()
    pieces: list[str] = []
    holder, linked, links = root, 0, 0

    def finish() -> None:
        nonlocal pieces, linked
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            blocks.append((holder, text, min(linked, len(text))))
        pieces, linked = [], 0

    def close(names: set[str], scopes: set[str]) -> None:
        """Close the innermost open tag of these names and all tags in it, unless a scope lies between."""
        if any(open_names[name] for name in names):
            for place in range(len(open_tags) - 1, 0, -1):
                if open_tags[place].name in names:
                    open_names.subtract(element.name for element in open_tags[place:])
                    del open_tags[place:]
                    return
                if open_tags[place].name in scopes:
                    return

    at = 0
    for match in _TAG.finditer(html):
        if match.start() > at:
            if not pieces:
                holder = open_tags[-1]
            pieces.append(html[at : match.start()])
            if links:
                linked += match.start() - at
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if match[2] else 1
        if name in INLINE:
            continue
        finish()
        if name in VOID or match[4].endswith("/") and name not in SELF_CLOSING:
            continue
        if match[2]:
            close({name}, set())
            continue
        if name in SELF_CLOSING or open_tags[-1].name == "p":
            close({name, "p"}, _SCOPES)
        open_tags.append(_Element(name, match[4], open_tags[-1], paths))
        open_names[name] += 1
    if at < len(html):
        if not pieces:
            holder = open_tags[-1]
        pieces.append(html[at:])
    finish()
    return blocks


def _path_scores(blocks: list[tuple[_Element, str, int]]) -> tuple[dict[int, float], set[int]]:
    """Text and punctuation per piece of each path, smoothed with the paths next to it, fused, and weighted by article tags.

    Also returns the paths of lists of links: three pieces or more that are almost all links.
    """
    order: dict[int, int] = {}
    sums: list[list[float]] = []
    articles: dict[int, int] = {}
    marked: Counter[int] = Counter()
    all_links: Counter[int] = Counter()
    for element, text, linked in blocks:
        row = order.setdefault(element.path, len(order))
        if row == len(sums):
            sums.append([0, 0, 0])
        sums[row][0] += len(text) - linked
        sums[row][1] += len(_MARKS.findall(text)) if linked < len(text) else 0
        sums[row][2] += 1
        all_links[element.path] += linked >= 0.8 * len(text)
        articles[element.path] = element.article
        marked[element.article] += len(text) - linked
    length = [chars / pieces for chars, _, pieces in sums]
    marks = [count / pieces for _, count, pieces in sums]

    def smooth(values: list[float]) -> list[float]:
        around = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for (a, b), (_, c) in pairwise(pairwise(around))]

    total = max(1, marked.total())
    weights = [2 * marked[article] / total if article else 1 for article in articles.values()]
    scores = dict(zip(order, (a * (1 + b) * weight for a, b, weight in zip(smooth(length), smooth(marks), weights))))
    return scores, {path for path, row in order.items() if sums[row][2] >= 3 and all_links[path] >= 0.8 * sums[row][2]}


def extract_main_text(html: str | None) -> str:
    """The article on a page: its blocks in page order, one per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out. All blocks of the best path's container count,
    headings and lists too, but for lists of links; the container is the <article>
    or <main> around the path, if there is one. A null page, or one without text, gives an empty text.
    """
    paths = _Paths()
    blocks = [block for block in _blocks(html or "", paths) if not block[0].outside]
    if not blocks:
        return ""
    scores, link_lists = _path_scores(blocks)
    best = max((element for element, _, _ in blocks), key=lambda element: scores[element.path])
    threshold = sum(scores.values()) / len(scores) / 2
    container = paths.below(paths.parents[best.path])
    kept = []
    for element, text, linked in blocks:
        if best.article and element.article == best.article:
            if element.path not in link_lists:
                kept.append(text)
        elif linked < 0.8 * len(text) and (scores[element.path] >= threshold or element.path in container):
            kept.append(text)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        texts = pa.array([extract_main_text(html) for html in part.column("text").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every row; pages needs page_id, url and html."""
    kinds = {field.name: field.dataType.simpleString() for field in pages.schema}
    named = pages.selectExpr("page_id", "url", "html as text")
    return named.mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
