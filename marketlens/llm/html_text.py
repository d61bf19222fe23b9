"""Main text of web pages by a vote of each host's pages.

Pages of one host share their layout.  Every page names its best container, the
element whose own blocks hold most text outside links.  Spark counts these
votes per host and generalised path (tags and classes, without digits), and each
page is then read again from the container that its host prefers.  A page whose
own scores would mislead (a short article beside a long comment) so follows the
others.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import id_type, map_columns, pick

#: comments, elements whose content isn't markup, tags, and declarations
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
SPACES = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: elements that end an open paragraph, list item or cell of the same kind
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("html body main article section div table tbody td ul ol".split())
DROPPED = frozenset("head nav footer aside form button dialog menu input".split())
#: words of a class, id or role that mark an element as no part of the article
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|"
    r"nav\w*|menus?|breadcrumbs?|sidebar|side|widget\w*|footer|masthead|toolbar|share|sharing|social|related|"
    r"recommend\w*|newsletter|subscri\w*|signup|login|search|pagination|pager|comments?|replies|respond|disqus|"
    r"complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
#: a path joins the vote's result when it leads on this share of its host's pages
LEAST_SHARE = 0.02


def _element(tag: str, attributes: str) -> tuple[str, bool]:
    """Generalised name of an element, and whether it is set aside."""
    found = {}
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        found[name.lower()] = next(filter(None, values), "")
    marks = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    hidden = "hidden" in found or found.get("aria-hidden") == "true"
    aside = tag in DROPPED or hidden or (tag not in ("html", "body", "article", "main") and bool(ASIDE.search(marks)))
    kind = ".".join(sorted({re.sub(r"\d+", "", c) for c in found.get("class", "").split()} - {""}))
    return f"{tag}.{kind}" if kind else tag, aside


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page in order: path of elements, text, characters in links.

    Unclosed and stray tags are mended the way browsers do it: a block element
    ends an open paragraph, an end tag closes what lies inside its element.
    """
    stack: list[tuple[str, str, bool]] = []  # tag, generalised name, set aside
    text: list[str] = []
    linked = link = at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal linked
        whole = SPACES.sub(" ", html.unescape("".join(text))).strip()
        if whole:
            yield tuple(name for _, name, _ in stack), whole, linked
        text.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if not (stack and stack[-1][2]):
            text.append(page[at:token.start()])
            linked += (token.start() - at) * (link > 0)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            link = max(0, link + (-1 if token[2] else 1)) if tag == "a" else link
            if tag == "br":
                text.append(" ")
            if token[2] or tag in VOID or not _element(tag, token[4])[1]:
                if token[2] and stack and stack[-1][0] == tag:
                    stack.pop()  # the end of an inline element that was set aside
                continue
        yield from flush()
        link = 0 if tag != "a" else link
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        while stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ())):
            stack.pop()
        if tag not in VOID:
            name, aside = _element(tag, token[4])
            if tag == "header":  # a page's header goes, an article's own holds its title
                aside = aside or not any(t in ("article", "main") for t, _, _ in stack)
            stack.append((tag, name, aside or bool(stack and stack[-1][2])))
    if not (stack and stack[-1][2]):
        text.append(page[at:])
    yield from flush()


def best_container(page: str) -> str:
    """Path of the element that holds most text outside links; empty if there is none.

    A block counts in full for the nearest container around it and half for the
    next one; ``article`` and ``main`` count double.
    """
    score: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked in blocks(page):
        holders = [k + 1 for k, name in enumerate(path) if name.split(".")[0] in HOLDERS]
        for share, depth in zip((1.0, 0.5), reversed(holders)):
            known = path[depth - 1].split(".")[0] in ("article", "main")
            score[path[:depth]] += share * (1 + known) * max(0, len(text) - 2 * linked)
    return ">".join(max(score, key=lambda p: (score[p], p))) if score else ""


def main_text(page: str, containers: Sequence[str]) -> str:
    """Text of the first of ``containers`` that the page has, or of its own best one."""
    found = list(blocks(page))
    for container in chain(containers, map(best_container, [page])):
        path = tuple(container.split(">"))
        inside = [text for where, text, _ in found if where[:len(path)] == path]
        if inside:
            return "\n".join(inside)
    return "\n".join(text for _, text, _ in found)


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                  html_column: str = "html") -> DataFrame:
    """Main text of every page.

    Returns ``page_id, url, text, n_chars``.  White space inside a block is one
    space and blocks are joined by a line feed.  A NULL or empty page has the
    empty text; pages with a NULL url vote together; repeated rows are kept.
    """
    source = pick(pages, page_id=page_id, url=url, html=html_column).withColumn(
        "host", F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit("")))

    def vote(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for hosts, bodies in batches:
            yield [hosts, [best_container(b or "") for b in bodies]]

    votes = (map_columns(source.select("host", "html"), "host string, path string", vote)
             .where("path <> ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")))
    share = F.col("pages") / F.sum("pages").over(Window.partitionBy("host"))
    chosen = (votes.withColumn("share", share).where(F.col("share") >= LEAST_SHARE)
              .groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("pages")).alias("n"), "path"))).alias("v"))
              .select("host", F.concat_ws("\n", F.col("v.path")).alias("paths")))

    def extract(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for ids, urls, bodies, paths in batches:
            texts = [main_text(b or "", p.split("\n") if p else []) for b, p in zip(bodies, paths)]
            yield [ids, urls, texts, [len(t) for t in texts]]

    schema = f"page_id {id_type(source, 'page_id')}, url {id_type(source, 'url')}, text string, n_chars bigint"
    return map_columns(source.join(chosen, "host", "left").select("page_id", "url", "html", "paths"), schema, extract)
