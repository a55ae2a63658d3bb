"""Main text of web pages by wrapper induction.

The pages of one host are aligned by simple tree matching, and every node of the aligned tree counts
on how many pages it holds which text. Text that a node holds on most of the host's pages is template;
all other text fills a slot. A page's main text is what its slots hold, without those that are
menus, adverts or other parts beside the article.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from orderstrata.llm.html_tree import HEADINGS, Element, blocks, own_blocks, read_html
from orderstrata.llm.storage import stored
from orderstrata.llm.text_batches import text_blocks

BESIDE_TAGS = frozenset("nav header footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark parts beside the article.
BESIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
comments complementary consent contentinfo cookie cookies disqus footer header login masthead menu modal nav
navbar navigation newsletter notice notices popup promo promoted promotion recommended related replies reply
respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
#: Words that tell that a "header" is the article's own, as in ``article-header``.
ARTICLE_NAMES = frozenset("article content entry headline page post recipe story title".split())
_WORD = re.compile("[a-z]+")
MERGE_GROUPS = 64
LEAST_PAGES = 2  # text on fewer pages is no template
LEAST_PAGES_IN_ARTICLE = 5  # a paragraph of the article itself may well be the same on a few pages
KEPT_PAGES = 100  # a node keeps the counts of about as many texts as so many pages have


def beside_article(element: Element, in_article: bool = False) -> bool:
    if element.tag in BESIDE_TAGS:
        return not (in_article and element.tag == "header")
    return bool(element.names) and element.tag not in ("html", "body", "article", "main") and \
        any(map(_names_side_part, element.names.split()))


@lru_cache(1 << 16)
def _names_side_part(name: str) -> bool:
    """Whether a class, id or role of up to three words marks a part beside the article."""
    words = set(_WORD.findall(name))
    found = words & BESIDE_NAMES
    return bool(found) and len(words) <= 3 and not (found == {"header"} and words & ARTICLE_NAMES)


# A template node is [label, most texts on one page, {text hash: pages}, children]; siblings with one label form one node.

def outline(element: Element) -> list:
    """The template of one page. Parts beside the article are never read, so they are left out."""
    groups: dict[str, list] = {}
    texts: dict[str, int] = {}
    for part in own_blocks(element):
        if isinstance(part, str):
            texts[xxh64_hexdigest(part)] = 1
        elif not beside_article(part, True):
            node = outline(part)
            groups[node[0]] = merge(groups[node[0]], node, same_page=True) if node[0] in groups else node
    return [element.label, len(texts), texts, list(groups.values())]


def matching(a: list, b: list) -> int:
    """Simple tree matching: the most nodes that two trees can pair, in order and level by level."""
    if a[0] != b[0]:
        return 0
    return 1 + sum(size for _, _, size in align(a[3], b[3]))


def align(a: list, b: list) -> list[tuple[int, int, int]]:
    """The pairs (place in ``a``, place in ``b``, matched nodes) of the best ordered matching."""
    if [x[0] for x in a] == [x[0] for x in b]:
        return [(k, k, 1) for k in range(len(a))]
    best = [[(0, ())] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            size = matching(x, y)
            total, pairs = best[i][j]
            take = (total + size, (pairs, (i, j, size))) if size else (-1, ())
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], take, key=lambda t: t[0])
    out, pairs = [], best[-1][-1][1]
    while pairs:
        pairs, pair = pairs
        out.append(pair)
    return out[::-1]


def merge(a: list, b: list, same_page: bool = False) -> list:
    """One template for two, made from ``a``: pages are added up, and nodes of either side are kept in order."""
    texts = a[2]
    for text, pages in b[2].items():
        texts[text] = 1 if same_page else texts.get(text, 0) + pages
    width = len(texts) if same_page else max(a[1], b[1])
    children, i, j = [], 0, 0
    for x, y, _ in align(a[3], b[3]):
        children += a[3][i:x] + b[3][j:y] + [merge(a[3][x], b[3][y], same_page)]
        i, j = x + 1, y + 1
    return [a[0], width, texts if same_page else _frequent(texts, KEPT_PAGES * width), children + a[3][i:] + b[3][j:]]


def _frequent(texts: dict[str, int], most: int) -> dict[str, int]:
    """Bound the counts by a Misra-Gries summary, so that a node does not grow with its pages.

    Counts come out too low by about one in ``KEPT_PAGES`` pages at most and never too high: no slot is
    taken for template, and text on clearly more than half of the pages is always found.
    """
    if len(texts) <= 2 * most:
        return texts
    less = sorted(texts.values(), reverse=True)[most]
    return {text: pages - less for text, pages in texts.items() if pages > less}


def constant_part(node: list, pages: int) -> list:
    """``[label, {text hash: pages}, children]`` with only the texts that stand on most of ``pages`` pages."""
    groups: dict[str, list] = {}
    for child in node[3]:  # a label comes twice where pages differ in order
        groups[child[0]] = merge(groups[child[0]], child) if child[0] in groups else child
    children = [constant_part(child, pages) for child in groups.values()]
    texts = {text: n for text, n in node[2].items() if n >= LEAST_PAGES and 2 * n > pages}
    return [node[0], texts, [child for child in children if child[1] or child[2]]]


def induce_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` from every page of each host.

    Each task folds its pages into one small tree per host; the trees are then merged in two steps, so
    that a host with a third of all pages sends one tree per task and no page text.
    """

    def fold(frames):
        trees: dict[str, list] = {}
        pages: Counter = Counter()
        for rows in text_blocks(frames, "html"):
            for host, page in zip(rows["host"], rows["html"]):
                if isinstance(page, str) and page:
                    tree = outline(read_html(page))
                    trees[host] = merge(trees[host], tree) if host in trees else tree
                    pages[host] += 1
        yield frame([(host, pages[host], tree) for host, tree in trees.items()])

    def frame(rows: list) -> pd.DataFrame:
        return pd.DataFrame([(host, n, json.dumps(tree)) for host, n, tree in rows], columns=["host", "pages", "template"]).astype(
            {"host": object, "pages": "int64", "template": object})

    def join(group: pd.DataFrame) -> tuple[str, int, list]:
        return group["host"].iloc[0], int(group["pages"].sum()), reduce(merge, map(json.loads, group["template"]))

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        host, n, tree = join(group)
        return frame([(host, n, constant_part(tree, n))])

    columns = "host string, pages long, template string"
    part = F.pmod(F.xxhash64("template"), F.lit(MERGE_GROUPS))
    folded = pages.select("host", "html").mapInPandas(fold, columns)
    joined = folded.groupBy("host", part).applyInPandas(lambda group: frame([join(group)]), columns)
    return stored(joined.groupBy("host").applyInPandas(finish, columns).select("host", "template"))


@lru_cache(4096)
def _template(text: str | None) -> list | None:
    return json.loads(text) if text else None


def main_text(page: str | None, template: list | None) -> str:
    """The blocks of the article, one per line.

    All text outside the template counts: where a page marks its article (``article`` or ``main``), all
    such text inside it, and every heading there, as recipes or reports share theirs. Where the marked part
    holds less than half of the page's text (a teaser), and on other pages, that of the whole page counts,
    unless most of it is links. A page that
    holds nothing but template is one of many copies and has no slots to tell apart; then only the
    parts beside the article are left out.
    """
    root = read_html(page)
    marked = _outermost(root, ("article", "main"))
    constant: set[tuple[int, str]] = set()
    own: set[tuple[int, str]] = set()  # as constant, but what an article may well share with others stays
    if template:
        _find_constant(root, template, LEAST_PAGES, constant)
        _find_constant(root, template, LEAST_PAGES_IN_ARTICLE, own, HEADINGS)

    def read(elements: list[Element], skip, without) -> list[str]:
        return [x for element in elements for x in blocks(element, skip, without) or blocks(element, skip)]

    inside = read(marked, lambda element: beside_article(element, True), own)
    whole = read([root], lambda element: beside_article(element) or _mostly_links(element), constant)
    return "\n".join(whole if 2 * sum(map(len, inside)) < sum(map(len, whole)) else inside)


def _find_constant(element: Element, node: list, least_pages: int, found: set[tuple[int, str]],
                   never: frozenset = frozenset()) -> None:
    """Find the page's blocks that are template, each as its element's ``id()`` and its text, but for those in ``never``."""
    children = {child[0]: child for child in node[2]}
    for part in own_blocks(element):
        if isinstance(part, str):
            if element.tag not in never and node[1] and node[1].get(xxh64_hexdigest(part), 0) >= least_pages:
                found.add((id(element), part))
        elif part.label in children:
            _find_constant(part, children[part.label], least_pages, found, never)


def _outermost(element: Element, tags: tuple) -> list[Element]:
    out = []
    for child in element.children():
        if child.tag in tags:
            out.append(child)
        elif not beside_article(child):
            out += _outermost(child, tags)
    return out


def _mostly_links(element: Element) -> bool:
    def count(e: Element) -> tuple[int, int]:
        linked, total = e.linked, sum(len(x.strip()) for x in e.parts if isinstance(x, str))
        for child in e.children():
            more = count(child)
            linked, total = linked + more[0], total + more[1]
        return linked, total

    linked, total = count(element)
    return total > 0 and linked > 0.6 * total and element.tag in ("ul", "ol", "div", "section", "table", "dl")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    White space inside a block becomes one space, character references are decoded, and blocks
    are joined by line breaks. Pages may be nested to any depth. Null, empty and text-free pages give an empty text. Pages
    without a URL share one template. Repeated rows give repeated results; other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = induce_templates(pages)

    def extract(frames):
        for rows in text_blocks(frames, "html"):
            text = [main_text(page if isinstance(page, str) else None, _template(template))
                    for page, template in zip(rows["html"], rows["template"])]
            yield rows[["page_id", "url"]].assign(text=pd.Series(text, rows.index, dtype=object),
                                                  n_chars=[len(t) for t in text])

    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
