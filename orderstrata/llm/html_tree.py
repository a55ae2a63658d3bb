"""A small, forgiving HTML reader: structural elements as a tree, text as blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Container

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>?|[^<]++|<""", re.S)
_NAMES = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title template noscript iframe svg math".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt
ruby s samp small span strike strong sub sup time tt u var""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
DEEPEST = 150  # elements nested deeper than this dissolve into the one above them
CLOSES_P = frozenset("""address article aside blockquote center details dialog div dl fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table ul""".split())
#: An opening tag ends an open element of these names, unless one of the others lies between.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("table", "tr")),
        "th": (("td", "th"), ("table", "tr")), "option": (("option",), ("select",))}


class Element:
    """A structural element: ``parts`` holds text and child elements in page order.

    ``names`` has its classes, id and role; ids of headings and paragraphs only name their subject. ``label`` tells what kind of element it is, so it leaves out
    ids and numbers, which often differ from page to page (``post-17``).
    """

    __slots__ = ("tag", "names", "label", "parts", "linked")

    def __init__(self, tag: str, names: str = "", kind: str = ""):
        self.tag, self.names = tag, names
        self.label = f"{tag} {_DIGITS.sub('', kind)}" if kind else tag
        self.parts: list[str | Element] = []
        self.linked = 0  # characters of its own text inside links

    def children(self) -> list[Element]:
        return [x for x in self.parts if isinstance(x, Element)]


def read_html(page: str | None) -> Element:
    """The page's tree. Inline elements dissolve into the text around them, comments, scripts,
    styles and other raw elements vanish, and missing end tags are supplied. Elements below
    ``DEEPEST`` levels end a block but are not part of the tree, so it can be walked at any depth of the page."""
    root = Element("root")
    stack = [root]
    page = page or ""
    at, size, links = 0, len(page), 0
    while at < size:
        token = _TOKEN.match(page, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            if not token[0].startswith(("<!", "<?")):
                text = html.unescape(token[0])
                stack[-1].parts.append(text)
                if links:
                    stack[-1].linked += len(text)
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[1] else 1
        elif token[1]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    if len(stack) > DEEPEST:
                        stack[k].parts.append(Element("break"))
                    del stack[k:]
                    break
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = _TOKEN.match(page, end.start()).end() if end else size
        elif tag in VOID:
            stack[-1].parts.append(" ")
        else:
            if tag in CLOSES_P:
                _end(stack, ("p",), ("td", "th", "table", "button", "object"))
            if tag in ENDS:
                _end(stack, *ENDS[tag])
            found = [(name.lower(), (a or b or c).lower()) for name, a, b, c in _NAMES.findall(token[3])] if token[3] else []
            kind = " ".join(x for name, x in found if name != "id")
            element = Element(tag, kind if tag in HEADINGS or tag == "p" else " ".join(x for _, x in found), kind)
            if len(stack) > DEEPEST:
                stack[-1].parts.append(Element("break"))
                element.parts = stack[-1].parts
            else:
                stack[-1].parts.append(element)
            stack.append(element)
            links = 0
    return root


def _end(stack: list[Element], names: tuple, walls: tuple) -> None:
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in names:
            del stack[k:]
            return
        if stack[k].tag in walls:
            return


def own_blocks(element: Element) -> list[str | Element]:
    """The element's own text, one string per block, and its child elements, in page order."""
    out: list[str | Element] = []
    run: list[str] = []
    for part in [*element.parts, None]:
        if isinstance(part, str):
            run.append(part)
            continue
        if run:
            text = _SPACE.sub(" ", "".join(run)).strip()
            if text:
                out.append(text)
            run = []
        if part is not None:
            out.append(part)
    return out


def blocks(element: Element, skip, without: Container[tuple[int, str]] = ()) -> list[str]:
    """The element's text, one string per block, leaving out the elements that ``skip`` names and
    the blocks in ``without``, each given as its element's ``id()`` and its text."""
    out: list[str] = []
    for part in own_blocks(element):
        if isinstance(part, str):
            if (id(element), part) not in without:
                out.append(part)
        elif not skip(part):
            out += blocks(part, skip, without)
    return out
