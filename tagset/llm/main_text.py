"""Extract the main text of web pages with paths that a host's pages agree on.

Every page is searched for its article or, without one, for the smallest container that
holds its title and nearly all text outside menus, adverts and the like. The path of such a
container, made of tags and classes without their numbers, is a vote, and Spark counts the
votes of each host. The pages are then read again with the winning path.

Text outside the container can still be part of the article, such as a closing section. It
is kept unless other pages of the host have the same block there too. So the host's pages
correct one that seems to have its article in a larger container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagset.llm.storage import broadcast_if_short, stored

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"""|</?[a-zA-Z!?][^>]*(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NUMBERS = re.compile(r"\d+")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: The share of a page's text that its container holds at least.
NEARLY_ALL = 0.9
#: A block outside the container is no part of an article if so many pages have it.
REPEATED = 3
#: Elements whose content is not markup.
_RAW = {name: re.compile(rf"</{name}\b", re.I) for name in ("script", "style", "title", "textarea", "noscript", "iframe")}
#: Elements that never belong to an article.
_FOREIGN = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav",
    "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
_CONTAINERS = {"article", "blockquote", "body", "div", "html", "main", "section", "table", "tbody", "td", "tr", "ul", "ol", "dl", "figure"}
#: Elements inside a line of text; all others separate blocks.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
    "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike",
    "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements without content.
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_ROW_PARTS = {"td", "th", "tr", "tbody", "thead", "tfoot"}
#: Words in class, id or role that mark menus, notices, adverts, reader comments and so on.
_FOREIGN_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner",
    "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo",
    "cookie", "cookies", "disqus", "footer", "form", "header", "masthead", "menu", "nav",
    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "widget",
}


#: Those that also occur in names of parts of an article, such as ``share-price``: they only
#: count if the rest of the name says nothing else.
_AMBIGUOUS_NAMES = {
    "alert", "form", "notice", "promotion", "related", "search", "share", "sharing", "social", "widget",
}
_LAYOUT_NAMES = {
    "area", "articles", "bar", "block", "bottom", "box", "btn", "button", "buttons", "container", "content",
    "group", "icons", "inner", "item", "items", "left", "line", "links", "list", "main", "media", "outer",
    "page", "panel", "posts", "right", "row", "section", "site", "top", "wrap", "wrapper",
}


def _named_foreign(names: list[str]) -> bool:
    """Whether a class, id or role starts or ends with a word for something foreign."""
    for name in names:
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
        if not words or words[0] in ("with", "has", "no"):
            continue
        found = _FOREIGN_NAMES.intersection((words[0], words[-1]))
        if found - _AMBIGUOUS_NAMES or found and _FOREIGN_NAMES.union(_LAYOUT_NAMES).issuperset(words):
            return True
    return False


class _Element:
    """An element knows the one around it and its own step of the path."""

    __slots__ = ("foreign", "held", "matched", "score", "step", "tag", "titled", "up")

    def __init__(self, tag: str, attributes: str, up: _Element | None):
        self.tag, self.up, self.score = tag, up, 0.0
        self.held, self.titled, self.matched = 0, False, 0
        self.foreign = tag in _FOREIGN or up is not None and up.foreign
        self.step = ""
        if not self.foreign:
            classes, names = _names(attributes)
            if tag not in ("html", "body", "article", "main") or "comment" in attributes.lower():
                self.foreign = _named_foreign(classes + names)
            general = sorted({_NUMBERS.sub("#", name).replace("/", "_") for name in classes})
            if up and tag not in ("html", "body"):  # often left out in pages
                self.step = ".".join([tag, *general])

    @property
    def path(self) -> str:
        steps, element = [], self
        while element:
            if element.step:
                steps.append(element.step)
            element = element.up
        return "/".join(["", *reversed(steps)])


def _names(attributes: str) -> tuple[list[str], list[str]]:
    """The classes, and the id and role, of a tag."""
    found = _NAMES.findall(attributes) if "=" in attributes else []
    values = [(kind.lower(), a or b or c) for kind, a, b, c in found]
    classes = [c for kind, value in values if kind == "class" for c in value.split()]
    return classes, [value for kind, value in values if kind != "class"]


def _ends_with(tag: str, opened: str) -> bool:
    """Whether an element without closing tag ends where another one begins."""
    if opened == "p":
        return tag not in _INLINE
    if opened in ("td", "tr"):
        return tag in _ROW_PARTS and (opened == "td" or tag not in ("td", "th"))
    return opened == tag == "li" or {opened, tag} <= {"dt", "dd"}


def _texts(page: str) -> Iterator[tuple[_Element, str]]:
    """Pieces of text with the element that holds them; a space separates blocks."""
    current = _Element("", "", None)
    opened: Counter = Counter()
    at = 0
    while True:
        mark = _MARKUP.search(page, at)
        if not current.foreign:
            text = page[at : mark.start() if mark else len(page)]
            if text:
                yield current, html.unescape(text)
        if not mark:
            return
        at = mark.end()
        tag = (mark[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            yield current, " "
        if tag in _HEADINGS:
            current.titled = True
        holds = tag in _CONTAINERS or tag in _FOREIGN
        if mark[1]:
            around = current
            # Other elements are only followed if foreign; their end lies in the same container.
            while opened[tag] and around.tag != tag and (holds or around.tag not in _CONTAINERS):
                around = around.up
            if opened[tag] and around.tag == tag:
                while current is not around.up:
                    opened[current.tag] -= 1
                    current = current.up
            continue
        while current.up and _ends_with(tag, current.tag):
            opened[current.tag] -= 1
            current = current.up
        if holds:
            follow = not mark[3].endswith("/") or tag in _CONTAINERS
        elif current.foreign:
            follow = tag == current.tag
        else:
            follow = tag not in _EMPTY and "=" in mark[3] and _named_foreign(sum(_names(mark[3]), []))
        if follow:
            current = _Element(tag, mark[3], current)
            opened[tag] += 1
            if tag in _RAW:
                end = _RAW[tag].search(page, at)
                at = end.start() if end else len(page)


def _title(pieces: list[tuple[_Element, str]]) -> _Element | None:
    """The element around the first heading."""
    return next((element for element, _ in pieces if element.titled and not element.foreign), None)


def _length(text: str) -> int:
    return sum(map(len, text.split()))


def _container(pieces: list[tuple[_Element, str]]) -> str:
    """The path of the article with most text, or of the smallest element with nearly all."""
    best = None
    for element, text in pieces:
        length = len(text)
        element.score += length
        element.held += _length(text)
        if element.up:
            element.up.score += length / 2
    for element, _ in pieces:
        for one in (element, element.up):
            if one and not one.foreign and (best is None or one.score > best.score):
                best = one
    around = best
    while around and around.tag not in ("article", "main"):
        around = around.up
    if around or not best:
        return around.path if around else ""
    elements = list(dict.fromkeys(element for element, _ in pieces))  # outer ones first
    for element in reversed(elements):
        if element.up:
            element.up.held += element.held
    least = max(NEARLY_ALL * elements[0].held, 1)
    chosen = [elements[0], *(each for each in elements if each.held >= least)][-1]
    holders, holder = set(), _title(pieces) or chosen
    while holder:
        holders.add(holder)
        holder = holder.up
    while chosen not in holders:
        chosen = chosen.up
    return chosen.path


def _blocks(pieces: list[tuple[_Element, str]], path: str) -> list[tuple[bool, str]]:
    """Blocks of text in page order, and whether each lies in a container with the path."""
    steps = path.split("/")[1:]
    for element, _ in pieces:  # outer ones come first
        matched = element.up.matched if element.up else 0
        if element.step and 0 <= matched < len(steps):
            matched = matched + 1 if element.step == steps[matched] else -1
        element.matched = matched
    blocks, parts, was_inside = [], [], None
    for element, text in [*pieces, (None, " ")]:
        inside = element is not None and element.matched == len(steps)
        if (text == " " or inside != was_inside) and parts:
            blocks.append((was_inside, " ".join("".join(parts).split())))
            parts = []
        if text != " " or parts:
            parts.append(text)
        was_inside = inside
    return [block for block in blocks if block[1]]


def _is_article(path: str) -> bool:
    """Whether the page itself says that the container holds the article."""
    return path.rsplit("/", 1)[-1].split(".")[0] in ("article", "main")


def _digest(block: str) -> int:
    return int.from_bytes(blake2b(block.encode(), digest_size=8).digest(), "big", signed=True)


_CHOICE = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("outside", T.ArrayType(T.LongType()))]
)


@F.arrow_udf(_CHOICE)
def chosen_container(pages: pa.Array) -> pa.Array:
    """The path of the container that seems to hold the article of each page, and hashes of
    the different blocks outside it."""
    paths, outside = [], []
    for page in pages:
        pieces = list(_texts(page.as_py() or ""))
        path = _container(pieces)
        paths.append(path)
        blocks = [] if _is_article(path) else _blocks(pieces, path)
        outside.append(sorted({_digest(text) for inside, text in blocks if not inside}))
    columns = [pa.array(paths, pa.string()), pa.array(outside, pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays(columns, _CHOICE.names)


@F.arrow_udf(T.StringType())
def text_at(pages: pa.Array, paths: pa.Array, repeated: pa.Array) -> pa.Array:
    """The text in the containers with the given path, one for each page.

    Character references are decoded, blocks are joined by one space, and white space is
    one space. Blocks outside the containers stay if their hash is not among the repeated
    ones; only an article that the page itself marks has nothing outside. A page without
    the path is read at its own container.
    """
    texts = []
    for page, path, hashes in zip(pages, paths, repeated):
        pieces, root = list(_texts(page.as_py() or "")), path.as_py()
        own = _container(pieces)
        blocks = _blocks(pieces, root or own)
        if not any(inside for inside, _ in blocks) or _is_article(own):
            root, blocks = own, _blocks(pieces, own)
        dropped = set(hashes.as_py() or ())
        strict = _is_article(root or own)
        kept = [text for inside, text in blocks if inside or not strict and _digest(text) not in dropped]
        texts.append(" ".join(kept))
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and the ``path`` it was read from, for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Null or empty pages have an empty
    text. Pages without a host in their url vote together. Repeated rows vote and are
    returned once each; an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages["url"], r"^[A-Za-z]+://([^/:?#]+)", 1)), F.lit(""))
    read = pages.select(pages["page_id"], pages["url"], pages["html"], host.alias("host"))
    choices = stored(read.select("host", chosen_container("html").alias("choice")), "containers")
    votes = choices.where("choice.path != ''").groupBy("host", "choice.path").agg(F.count("*").alias("votes"))
    winner = F.max_by("path", F.struct("votes", "path")).alias("path")
    # Few pages have text outside their container, and what they share is shorter still.
    outside = choices.select("host", F.explode("choice.outside").alias("block")).groupBy("host", "block")
    repeated = outside.count().where(F.col("count") >= REPEATED).groupBy("host").agg(
        F.collect_list("block").alias("repeated")
    )
    hosts = votes.groupBy("host").agg(winner).join(repeated, "host", "full_outer")
    hosts = stored(hosts.withColumnRenamed("host", "of_host"), "hosts")
    chosen = read.join(broadcast_if_short(hosts), read.host == hosts.of_host, "left")
    return chosen.select("page_id", "url", text_at("html", "path", "repeated").alias("text"), "path")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")
