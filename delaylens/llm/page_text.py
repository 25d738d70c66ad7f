"""Extracting the main text of web pages with wrappers inferred from the pages of each host.

Pages of one host mostly come from one template.  Their tokens (tags and texts) are aligned one page after the other into a
union-free regular expression: a sequence of elements, each with such an expression for its content.  Where two
sequences differ, an element that one lacks becomes optional, and one that comes again, or in another order, becomes a
repeated group.  Where texts differ, the text becomes a slot.  Every task aligns its own pages; the expressions of all
tasks are then aligned with each other in the same way, so all pages of a host count and none of them moves.

The finished wrapper tells which element holds the article: an ``article`` or ``main`` element, or else the innermost
element with most of the text that is not in links.  Elements that by name, class or role are menus, adverts, forms or
comments do not count, nor does a text that all pages share around differing articles.  Pages that lack the host's
element, and pages without a host, are read by their own expression.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.common import free_name, store

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+>|[^>]*>)|([^<]+|<)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "xmp", "noframes"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements within a line of text; all others start a new block.
_INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rp rt s samp
    small span strike strong sub sup time tt u var wbr""".split())
# Elements that end an open one of the same kind, and where the search for that ends.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_NOISE_TAGS = set("""applet aside audio button canvas dialog footer form head iframe input menu nav noscript object script select
    style svg template textarea title video""".split())
_NOISE_NAMES = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer menu modal nav navbar navigation newsletter notice notification pagination popup promo
    related search share sharing sidebar social sponsor sponsored subscribe toolbar""".split())
# Noise at the top of a page, but part of an article in one.
_HEADER_NAMES = {"header", "masthead"}
_ARTICLE_TAGS = {"article", "main"}
# Elements that tell little by name: the first ones of an element are told apart by number, later ones are a repeated group.
_NUMBERED, _LAST_NUMBER = {"div", "section", "table", "td"}, 8

# An element of an expression is [label, optional, repeated, text, pages, letters, letters in links, content]; the text is null
# without one, a number that stands for it while all pages have the same, and SLOT once they differ.
SLOT = -1
_LABEL, _OPTIONAL, _REPEATED, _TEXT, _PAGES, _LETTERS, _LINKED, _CONTENT = range(8)
# So many pages must share a text around differing articles before it counts as part of the template.
TEMPLATE_PAGES = 10


def _label(tag: str, attributes: str) -> str:
    """Name of an element with the words of its class, id and role that tell what it is for."""
    words = {w for found in _NAMED.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())} if attributes else set()
    return ".".join([tag, *sorted(words & (_NOISE_NAMES | _HEADER_NAMES | {"article", "content"}))])


def _is_noise(label: str, in_article: bool) -> bool:
    tag, *names = label.split(".")
    header = tag in _HEADER_NAMES or not _HEADER_NAMES.isdisjoint(names)
    return tag in _NOISE_TAGS or not _NOISE_NAMES.isdisjoint(names) or (header and not in_article)


def page_blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Blocks of text of a page in order: the labels of the elements around it, the text, and its letters in links."""
    path: list[str] = []
    tags: list[str] = []
    numbers: list[dict[str, int]] = [{}]
    parts: list[str] = []
    linked, in_link, at, page = 0, 0, 0, page or ""
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        end, tag, attributes, text = token.groups()
        if text:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            in_link = not end if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        if block := " ".join(html.unescape("".join(parts)).split()):
            yield tuple(path) or ("text",), block, linked
        parts, linked, in_link = [], 0, 0
        if end:
            if tag in tags:
                keep = len(tags) - 1 - tags[::-1].index(tag)
                del tags[keep:], path[keep:], numbers[keep + 1:]
            continue
        if tag in _RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if tag in _EMPTY:
            continue
        # A block ends an open paragraph; items and cells end the one before.
        closed, within = _CLOSES.get(tag, (set(), set()))
        for k in range(len(tags) - 1, -1, -1):
            if tags[k] == "p" or tags[k] in closed:
                del tags[k:], path[k:], numbers[k + 1:]
            elif tags[k] in within or not closed:
                break
        label = _label(tag, attributes)
        if tag in _NUMBERED:
            number = numbers[-1][label] = min(numbers[-1].get(label, 0) + 1, _LAST_NUMBER)
            label = f"{label}.{number}"
        tags.append(tag)
        path.append(label)
        numbers.append({})
    if block := " ".join(html.unescape("".join(parts)).split()):
        yield tuple(path) or ("text",), block, linked


def _align(mine: list, other: list) -> list:
    """One expression for two sequences of elements, in each of which every label comes once."""
    places = {e[_LABEL]: i for i, e in enumerate(other)}
    merged, done, last = [], 0, -1
    for element in mine:
        place = places.get(element[_LABEL])
        if place is None:
            merged.append([element[_LABEL], True, *element[2:]])
            continue
        # What only the other sequence has before this element.
        merged += [[e[_LABEL], True, *e[2:]] for e in other[done:place] if all(e[_LABEL] != m[_LABEL] for m in mine)]
        done = max(done, place + 1)
        same = other[place]
        text = element[_TEXT] if same[_TEXT] is None or same[_TEXT] == element[_TEXT] else same[_TEXT] if element[_TEXT] is None else SLOT
        merged.append([element[_LABEL], element[_OPTIONAL] or same[_OPTIONAL], element[_REPEATED] or same[_REPEATED] or place < last, text,
                       *(element[i] + same[i] for i in (_PAGES, _LETTERS, _LINKED)), _align(element[_CONTENT], same[_CONTENT])])
        last = max(last, place)
    labels = {m[_LABEL] for m in merged}
    return merged + [[e[_LABEL], True, *e[2:]] for e in other[done:] if e[_LABEL] not in labels]


def expression(blocks: list[tuple[tuple[str, ...], str, int]]) -> list:
    """The expression of one page; elements that come again are one repeated group."""
    root: list = []
    for path, text, linked in blocks:
        level, element = root, None
        for label in path:
            element = next((e for e in level if e[_LABEL] == label), None)
            if element is None:
                element = [label, False, False, None, 1, 0, 0, []]
                level.append(element)
            level = element[_CONTENT]
        if element:
            digest = zlib.crc32(text.encode("utf-8", "surrogatepass"))
            element[_REPEATED] |= element[_TEXT] is not None
            element[_TEXT] = digest if element[_TEXT] is None else SLOT
            element[_LETTERS] += len(text)
            element[_LINKED] += linked
    return root


def main_elements(wrapper: list) -> dict[str, list[str]]:
    """Paths of the elements that hold the article (``main``) and of template texts in them (``template``)."""

    def prose(element: list, in_article: bool) -> int:
        inside = in_article or element[_LABEL].split(".")[0] in _ARTICLE_TAGS
        if _is_noise(element[_LABEL], in_article):
            return 0
        return max(0, element[_LETTERS] - 2 * element[_LINKED]) + sum(prose(e, inside) for e in element[_CONTENT])

    def articles(elements: list, path: str) -> Iterator[tuple[str, list]]:
        for e in elements:
            if not _is_noise(e[_LABEL], False):
                here = f"{path}/{e[_LABEL]}"
                if e[_LABEL].split(".")[0] in _ARTICLE_TAGS and prose(e, True):
                    yield here, e
                else:
                    yield from articles(e[_CONTENT], here)

    found = list(articles(wrapper, ""))
    if not found:
        path, level, element = "", wrapper, None
        while level:
            best = max(level, key=lambda e: prose(e, False))
            if not prose(best, False) or prose(best, False) < 0.7 * sum(prose(e, False) for e in level) or (
                    element and element[_LETTERS] > prose(best, False)) or best[_REPEATED]:
                break
            path, level, element = f"{path}/{best[_LABEL]}", best[_CONTENT], best
        found = [(path, element)] if element else []
    template = []

    def constants(element: list, path: str, varies: bool) -> None:
        for e in element[_CONTENT]:
            here = f"{path}/{e[_LABEL]}"
            if varies and e[_TEXT] not in (None, SLOT) and not e[_REPEATED] and e[_PAGES] >= TEMPLATE_PAGES:
                template.append(here)
            constants(e, here, varies)

    def slots(element: list) -> bool:
        return any((e[_TEXT] == SLOT and not e[_REPEATED]) or slots(e) for e in element[_CONTENT])

    for path, element in found:
        constants(element, path, slots(element))
    return {"main": [path for path, _ in found], "template": template}


def main_text(page: str | None, rule: dict[str, list[str]] | None = None) -> str:
    """Main text of a page by the rule of its host, or by its own expression where that finds nothing."""
    blocks = list(page_blocks(page))
    for use in (rule, None):
        if use is None:
            use = main_elements(expression(blocks))
            use["template"] = []
        chosen = []
        for path, text, _ in blocks:
            here = "/" + "/".join(path)
            main = next((m for m in use["main"] if here == m or here.startswith(m + "/")), None)
            if main is None or here in use["template"]:
                continue
            depth = main.count("/")
            if not any(_is_noise(label, True) for label in path[depth - 1:]):
                chosen.append(text)
        if chosen:
            return "\n".join(chosen)
    return ""


def host_rules(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The wrapper of each ``host`` and, read from it, which elements hold the article (``rule``), both as JSON.

    Takes ``host`` and ``html``; rows without a host are left out.
    """

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list] = {}
        flush = lambda: pd.DataFrame({"host": list(wrappers), "part": [zlib.crc32(json.dumps(w).encode()) % 64 for w in wrappers.values()],
                                      "wrapper": list(map(json.dumps, wrappers.values()))})
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                if own := expression(list(page_blocks(page))):
                    wrappers[host] = _align(wrappers[host], own) if host in wrappers else own
            if len(wrappers) > 10_000:
                yield flush()
                wrappers.clear()
        if wrappers:
            yield flush()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged = json.loads(group["wrapper"].iloc[0])
        for other in group["wrapper"].iloc[1:]:
            merged = _align(merged, json.loads(other))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "part": 0, "wrapper": [json.dumps(merged)]})

    schema = "host string, part long, wrapper string"
    partial = pages.where(F.col("host").isNotNull()).select("host", "html").mapInPandas(infer, schema)
    # The wrappers of a host with very many pages are merged in two steps.
    wrappers = partial.groupBy("host", "part").applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema)
    rule = F.pandas_udf(lambda texts: texts.map(lambda w: json.dumps(main_elements(json.loads(w)))), "string")
    return store(spark, wrappers.select("host", "wrapper", rule("wrapper").alias("rule")), "page-wrappers")


def with_main_text(spark: SparkSession, pages: DataFrame, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page: its article without menus, headers, footers, sidebars, adverts, forms and comments.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by line breaks.
    The column ``into`` replaces one of that name.  Pages that are null, empty or without text get an empty text;
    long pages are read whole; repeated rows stay.  A table without rows stays one.
    """
    host, rule = free_name(pages, "page_host"), free_name(pages, "page_rule")
    pages = pages.withColumn(host, F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))))
    rules = host_rules(spark, pages.select(F.col(host).alias("host"), F.col(page).alias("html")))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str | None, dict | None] = {None: None}
        for texts, chosen in batches:
            for r in set(chosen) - known.keys():
                known[r] = json.loads(r)
            yield pd.Series([main_text(text, known[r]) for text, r in zip(texts, chosen)], dtype=object)

    joined = pages.join(rules.select(F.col("host").alias(host), F.col("rule").alias(rule)), host, "left")
    return joined.withColumn(into, extract(page, rule)).select(*pages.drop(host, into).columns, into)
