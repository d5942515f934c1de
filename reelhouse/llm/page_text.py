"""Main text of web pages, with each site's own templates removed.

Menus, footers and banners look alike on many pages of a host.  Every element
is hashed with all it contains; Spark counts the pages of each host on which a
hash occurs, and elements that recur on several of them are deleted.  Elements
whose tag or class names say that they are not content go too, except where a
form or one so named holds most of the text.  Inside an ``article`` or ``main`` element
only blocks on most pages of the host go, such as notices and share lines.
Pages with the same body count as one, so articles published twice keep their
text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import settled
from reelhouse.llm.url_filter import host_of

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("annotation iframe noscript script style svg template textarea title xmp".split())
#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr "
    # Not shown at all, or as a picture or field within the line.
    "iframe noscript script style svg template textarea "
    # Formulas.
    "annotation maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
MAIN = frozenset(("article", "main"))
#: Elements that never hold the article.
BOILERPLATE = frozenset("aside button dialog footer head header label legend menu nav select".split())
#: Words in a class, id or role that mark the same.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_\"'-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|login|menu|"
    r"modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_\"'-])",
    re.I,
)
#: Names that only say what stands beside an element, or is missing there.
NEIGHBOUR_NAMES = re.compile(r"(?<![^\s_\"'-])(?:with|without|has|no)[_-][^\s\"']*", re.I)
#: Share of a host's pages from which an element is common there.
COMMON = 0.1
#: The same for a block inside an article, where only what most pages have is no part of the text.
MOST = 0.5
#: Characters from which a block that recurs is no chance, such as a table cell or a heading.
CHANCE = 16
#: More than any share: never a template on this page.
NEVER = 2.0
#: Largest table that is sent to every executor; beyond it, both sides of a join are shuffled.
BROADCAST_BYTES = 32 << 20


def drop_named(pieces: list[tuple[int, str]], named: list[tuple[int, int, int]], scopes: list[int]) -> None:
    """Blank the elements in ``named``, unless one holds at least half of what is left of its article or page.

    ``named`` has ``(first piece, end piece, scope)``, inner elements before
    outer ones; ``scopes`` has the article of each piece, 0 for none.
    """
    before, left = [0], {}
    for (_, text), scope in zip(pieces, scopes, strict=True):
        size = len(text.strip())
        before.append(before[-1] + size)
        left[scope] = left.get(scope, 0) + size
    dropped: list[tuple[int, int, int]] = []  # first piece, end piece, size
    for first, end, scope in named:
        inner = len(dropped)
        while inner and dropped[inner - 1][0] >= first:
            inner -= 1
        size = before[end] - before[first] - sum(d[2] for d in dropped[inner:])
        if 2 * size < left.get(scope, 0):
            left[scope] -= size
            dropped[inner:] = [(first, end, before[end] - before[first])]
    for first, end, _ in dropped:
        for i in range(first, end):
            pieces[i] = (pieces[i][0], "")


def parse(page: str) -> tuple[list[tuple[int, str]], list[tuple[int, int, int, float]], int]:
    """Text pieces, template candidates and body hash of a page.

    Pieces are ``(block, text)`` in page order without boilerplate elements;
    candidates are ``(hash, first piece, end piece, least share)`` for each
    element, with the share of the host's pages that it must be on.  If there is an article or main element, only pieces inside
    one are returned.  Missing and stray end tags are tolerated.
    """
    pieces: list[tuple[int, str]] = []
    scopes: list[int] = []
    candidates = []
    named = []
    articles = 0
    stack: list[list] = [["", 0, 0, 0, False, False]]  # tag, first piece, running hash, article, in boilerplate, named so
    is_open: dict[str, int] = {}
    block = at = 0

    def close():
        tag, first, running, article, _, by_name = stack.pop()
        is_open[tag] -= 1
        if len(pieces) > first:
            if article:
                if tag not in INLINE:
                    candidates.append((running - (1 << 63), first, len(pieces), MOST))
            else:
                short = tag in INLINE or sum(len(text.strip()) for _, text in pieces[first : first + CHANCE]) < CHANCE
                candidates.append((running - (1 << 63), first, len(pieces), COMMON if short else 0.0))
            if by_name:
                named.append((first, len(pieces), article))
        stack[-1][2] = xxhash.xxh3_64_intdigest(running.to_bytes(8, "little"), stack[-1][2])

    def add(text: str):
        top = stack[-1]
        if text and not text.isspace():
            top[2] = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), top[2])
        if text and not top[4]:
            pieces.append((block, html.unescape(text)))
            scopes.append(top[3])

    while at < len(page):
        found = TOKEN.search(page, at)
        add(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "br":
            add(" ")
        elif tag not in INLINE:
            block += 1
        if found[1]:
            if is_open.get(tag):
                while stack[-1][0] != tag:
                    close()
                close()
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not found[3].endswith("/"):
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == tag:
                close()
            names = NEIGHBOUR_NAMES.sub("", " ".join(ATTRIBUTE.findall(found[3])))
            by_name = bool(names and tag not in ("html", "body") and tag not in MAIN and BOILERPLATE_NAMES.search(names))
            by_name = by_name or tag == "form"  # some sites put the whole page into one
            article = stack[-1][3]
            # The header of an article has its headline.
            hidden = stack[-1][4] or (tag in BOILERPLATE and not (article and tag == "header"))
            if tag in MAIN and not article:
                articles += 1
                article, hidden = articles, False  # an article counts even inside an element that was never closed
            stack.append([tag, len(pieces), xxhash.xxh3_64_intdigest(tag), article, hidden, by_name])
            is_open[tag] = is_open.get(tag, 0) + 1
    while len(stack) > 1:
        close()
    if any(scopes):
        pieces = [p if article else (p[0], "") for p, article in zip(pieces, scopes, strict=True)]
        named = [n for n in named if n[2]]
        candidates = [c if c[3] == MOST else (*c[:3], NEVER) for c in candidates]
    if named:
        drop_named(pieces, named, scopes)
    return pieces, candidates, stack[0][2] - (1 << 63)


def main_text(page: str | None, common: frozenset[int] = frozenset(), rare: frozenset[int] = frozenset()) -> str:
    """The page's blocks, one per line, without recurring elements: first the ``common`` ones, then the ``rare``.

    Elements with half of the text stay, and so do all others of their kind if
    they hold half of it together: such a page is a near copy, not a filled-in
    template.
    """
    pieces, candidates, _ = parse(page or "")
    for recurring in (common, rare):
        if not recurring:
            continue
        before = [0, *accumulate(len(text.strip()) for _, text in pieces)]
        gone = {
            i for mark, first, end, _ in candidates
            if mark in recurring and 2 * (before[end] - before[first]) < before[-1] for i in range(first, end)
        }
        if 2 * sum(before[i + 1] - before[i] for i in gone) < before[-1]:
            pieces = [(block, "" if i in gone else text) for i, (block, text) in enumerate(pieces)]
    lines: dict[int, list[str]] = {}
    for block, text in pieces:
        lines.setdefault(block, []).append(text)
    return "\n".join(line for parts in lines.values() if (line := " ".join("".join(parts).split())))


def sendable(table: DataFrame, row_bytes: Column) -> DataFrame:
    """``table``, marked for broadcast if it is small."""
    size = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def site_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``page_key, common, rare``: hashes of the recurring elements of each page that has any.

    An element recurs when it is on at least ``min_pages`` pages of its host,
    however large the host is; single words and short lines must be common
    there too.  Pages of a host with the same body count once, so copies of a
    page do not make templates of its paragraphs.
    """

    @F.pandas_udf("body long, marks array<struct<mark: long, least: double>>")
    def parsed(pages: pd.Series) -> pd.DataFrame:
        rows = []
        for page in pages:
            _, candidates, body = parse(page or "")
            marks = {mark: least for mark, _, _, least in candidates}
            rows.append((body, [{"mark": mark, "least": least} for mark, least in marks.items()]))
        return pd.DataFrame(rows, columns=["body", "marks"])

    found = settled(pages.select("host", "page_key", parsed("html").alias("parsed")).select("host", "page_key", "parsed.*"))
    bodies = settled(found.select("host", "body", "marks.mark").dropDuplicates(["host", "body"]))
    hosts = bodies.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = bodies.select("host", F.explode("mark").alias("mark")).groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n"))
    often = counts.filter(F.col("n") >= min_pages).join(hosts, "host")
    templates = settled(often.select("host", "mark", (F.col("n") / F.col("pages")).alias("share")))

    wanted = found.withColumn("marks", F.filter("marks", lambda m: m["least"] <= 1)).select("host", "page_key", F.inline("marks"))
    recurring = wanted.join(sendable(templates, F.octet_length("host") + 16), ["host", "mark"]).filter("share >= least")
    common = F.col("share") >= COMMON
    return recurring.groupBy("page_key").agg(
        F.collect_set(F.when(common, F.col("mark"))).alias("common"), F.collect_set(F.when(~common, F.col("mark"))).alias("rare")
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    Blocks are joined in page order by line feeds, white space inside a block
    is one space, and character references are decoded.  A NULL or empty page
    has an empty text; a NULL url belongs to the host with the empty name.
    """
    own = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    own = own.withColumn("page_key", F.xxhash64("host", "html"))
    templates = settled(site_templates(own))
    # A broadcast spares moving the pages.
    templates = sendable(templates, 8 * (F.size("common") + F.size("rare") + 1))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [
                main_text(page, *(frozenset(() if marks is None else marks) for marks in recurring))
                for page, *recurring in zip(*batch, strict=True)
            ]
            yield pd.Series(found, dtype=object)

    extracted = own.join(templates, "page_key", "left").select("page_id", "url", extract("html", "common", "rare").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
