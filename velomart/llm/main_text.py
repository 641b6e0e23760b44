"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the share of its
characters and tags that belong to links.  An element's density sum is the sum of its
children's densities.  The element with the highest sum is the core of the article.  Elements
beside it, or beside an element around it, belong to the article if they are at least as dense
as the sparsest element on the way from the core up to the body.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.rows import map_texts
from velomart.llm.stored import table

# A tag without an end stops at the next "<", so that broken pages are read once too.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_MARKED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is markup or code up to their end tag.
RAW = set("script style textarea title noscript template iframe svg math".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks of text that do not hold an article; short ones between its sections, such as headings, belong to it.
TEXT_BLOCKS = set("p li td th h1 h2 h3 h4".split())
#: Elements that are never part of an article's text.
OUTSIDE = set("head nav footer aside form button select datalist dialog menu object canvas audio video "
              "fieldset input".split()) | RAW
#: Words that mark an element as no part of the article, if its class, id or role has no words but these and PLACES.
OUTSIDE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie "
                    "cookies consent disqus footer form header login menu modal nav navbar navigation newsletter notice "
                    "pagination popup promo promoted related search share sharing sidebar signup skip social sponsor "
                    "sponsored subscribe toolbar widget".split())
PLACES = set("area bar block bottom box container global inner left list main outer page primary right secondary section site "
             "top wrap wrapper".split())
#: An element with this share of a page's text outside links is kept, whatever its name: it wraps the article.
MOST = 0.75
#: Start tags that end an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: What such an element can be open in without being ended from outside.
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}


class Element:
    __slots__ = ("name", "parent", "content", "outside", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Element | None, outside: bool = False):
        self.name, self.parent, self.outside, self.content = name, parent, outside, []


def _is_marked(attributes: str) -> bool:
    """Whether a whole class name, id or role says that the element is no part of the article."""
    for a, b, c in _MARKED.findall(attributes):
        for name in (a or b or c).split():
            words = {word.lower() for word in re.findall(r"[A-Z]*[a-z]+|[A-Z]+", name)}
            if words & OUTSIDE_WORDS and words <= OUTSIDE_WORDS | PLACES:
                return True
    return False


def _is_outside(name: str, attributes: str, parent: Element) -> bool:
    if name in OUTSIDE or name == "header" and parent.name not in ("article", "main"):
        return True
    return bool(attributes) and name not in ("body", "html", "article", "main") and _is_marked(attributes)


def parse(html: str) -> Element:
    """The page as a tree; unclosed and misplaced tags are closed or dropped as a browser would."""
    root = current = Element("html", None)
    opened = Counter(["html"])

    def leave(inner: Element, outer: Element) -> Element:
        while inner is not outer:
            opened[inner.name] -= 1
            inner = inner.parent
        return outer
    at = 0
    while token := _TOKEN.search(html, at):
        if token.start() > at:
            current.content.append(html[at:token.start()])
        at = token.end()
        closing, name, attributes = token.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            if opened[name] and name != "html":
                closed = next(x for x in _path(current) if x.name == name)
                current = leave(current, closed.parent)
            continue
        if name in ("html", "body") and opened[name]:
            continue
        if name not in INLINE and (opened["p"] or any(opened[x] for x in ENDS.get(name, ()))):
            current = leave(current, _before_block(current, name))
        element = Element(name, current, _is_outside(name, attributes, current))
        current.content.append(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:  # a slash does not close an HTML element
            current = element
            opened[name] += 1
    if at < len(html):
        current.content.append(html[at:])
    return root


def _path(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _before_block(current: Element, name: str) -> Element:
    """Where a block-level element goes: an open paragraph, or a sibling such as a list item, ends before it."""
    for opened in _path(current):
        if opened.name == "p" or opened.name in ENDS.get(name, ()):
            return opened.parent
        if opened.name in SCOPES.get(name, ()) or opened.name not in INLINE and name not in ENDS:
            break
    return current


def _in_order(root: Element) -> list[Element]:
    """All elements, each before those in it."""
    found, pending = [], [root]
    while pending:
        element = pending.pop()
        found.append(element)
        pending.extend(x for x in reversed(element.content) if isinstance(x, Element))
    return found


def _keep_wrappers(elements: list[Element]) -> None:
    """Take back the mark of forms and of elements with a telling name that hold most of the page."""
    for element in reversed(elements):
        inner = [x for x in element.content if isinstance(x, Element)]
        own = sum(len(x) - x.count(" ") for x in element.content if isinstance(x, str))
        element.chars = 0 if element.name == "a" or element.name in RAW else own + sum(x.chars for x in inner)
    for element in elements:
        if element.outside and element.name not in OUTSIDE - {"form"} and element.chars > MOST * elements[0].chars:
            element.outside = False


def measure(root: Element) -> list[Element]:
    """Set the density and density sum of all elements but those outside; return them in page order."""
    elements, everything = [], _in_order(root)
    _keep_wrappers(everything)
    for element in everything:
        element.outside = element.outside or bool(element.parent and element.parent.outside)
        if not element.outside:
            elements.append(element)
    for element in reversed(elements):
        inner = [x for x in element.content if isinstance(x, Element) and not x.outside]
        own = sum(len("".join(x.split())) for x in element.content if isinstance(x, str))
        element.chars = own + sum(x.chars for x in inner)
        element.tags = len(inner) + sum(x.tags for x in inner)
        is_link = element.name == "a"
        element.link_chars = element.chars if is_link else sum(x.link_chars for x in inner)
        element.link_tags = element.tags + 1 if is_link else sum(x.link_tags for x in inner)
    page = root.chars or 1
    share = root.link_chars / page
    for element in reversed(elements):
        chars, tags = element.chars, max(1, element.tags)
        links, link_tags = max(1, element.link_chars), max(1, element.link_tags)
        if chars:
            # Many link characters raise the base of the logarithm and shrink its argument.
            base = log(chars / max(1, chars - element.link_chars) * element.link_chars + share * chars + e)
            element.density = chars / tags * max(0.0, log(max(1.0, chars / links * tags / link_tags)) / base)
        else:
            element.density = 0.0
        element.total = sum(x.density for x in element.content if isinstance(x, Element) and not x.outside)
    return elements


def article(root: Element) -> Element:
    """The element that holds all of the article; other parts in it are set outside."""
    elements = measure(root)
    if root.outside or not elements:
        return root
    blocks = [x for x in elements if x.name not in INLINE and x.name not in TEXT_BLOCKS]
    densest = max(blocks, key=lambda x: x.total)
    path = list(_path(densest))
    threshold = min(x.density for x in path)
    top, sparse, passed = densest, [], []
    for inner, around in zip(path, path[1:]):
        beside = [x for x in around.content if isinstance(x, Element) and x is not inner and not x.outside and x.chars]
        passed += [x for x in beside if x.density < threshold and x.name not in INLINE and x.name not in TEXT_BLOCKS]
        if any(x.density >= threshold for x in beside):
            top, sparse = around, list(passed)
    for element in sparse:
        element.outside = True
    return top


def block_texts(root: Element) -> list[str]:
    """Texts of the blocks in an element, in page order, without what stands outside the article."""
    blocks, text, pending = [], [], [root]

    def end_block():
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append(joined)
        text.clear()
    while pending:
        item = pending.pop()
        if isinstance(item, str):
            text.append(item)
        elif item is None:
            end_block()
        elif item.name == "br":
            text.append(" ")
        elif not item.outside:
            if item.name not in INLINE:
                end_block()
                pending.append(None)
            pending.extend(reversed(item.content))
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space within a block as single spaces."""
    return "\n".join(block_texts(article(parse(html)))) if html else ""


def extract_main_text(pages: DataFrame, returned: Iterable[str] = ("page_id", "url")) -> DataFrame:
    """The ``returned`` columns with ``text``, the main text of the whole ``html``.

    NULL, empty or text-free HTML gives an empty text.  Repeated rows stay, and an empty table
    gives an empty result.
    """
    def extract(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(html) for html in part.column("html").to_pylist()], pa.string())]
    return map_texts(pages, extract, "text string", returned, text="html")


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main texts of ``pages``."""
    return extract_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
