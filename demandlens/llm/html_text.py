"""Extract the main text of web pages, by agreement among the pages of each host.

Pages of one host share a template. Each page scores its containers by the text they hold
outside links, and votes for the path of the best one: its tags and classes from the root,
with digits generalised. The votes of a host name its main path. It is widened to the
outermost container that adds article text, such as a headline or lead beside the body, and
all pages of the host are extracted along it. Links, and text that stands beside different
articles, are no article text. A page that lacks the path falls back on its own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.store import keep, small_batches
from demandlens.llm.words import slices

BROADCAST_HOSTS = 100_000

# Elements whose text is no part of an article.
SKIPPED_TAGS = frozenset(
    "head title script style noscript template svg math iframe object canvas audio video nav header footer aside form "
    "button select option textarea label input dialog menu".split()
)
# Words in a class, id or role that mark such elements.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login sidebar side comment comments disqus "
    "respond reply replies share sharing social related recommended breadcrumb breadcrumbs menu nav navbar navigation header "
    "footer widget pagination pager toolbar masthead contentinfo complementary search hidden".split()
)
RAW_TAGS = frozenset("script style textarea title noscript iframe template".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that hold one block of text and end when another block begins.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th".split())
CLOSED_BY_BLOCKS = frozenset(["p"])
CLOSED_BY_SAME = frozenset("li dt dd td th tr option".split())
COMMENT_NAMES = frozenset("comment comments disqus respond reply replies".split())  # always left out
STATES = frozenset("has no not with without is hide show".split())  # begin names that tell what a page has or lacks
TRUSTED = frozenset(["html", "body", "article", "main"])  # never skipped for their names

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
_NAME = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")


def _element(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """The element's step in a path, and whether its text is skipped.

    0: no; 1: for its names, unless it holds most of the page; 2: always. An article's header
    has its headline and stays.
    """
    by_tag = 2 * (tag in SKIPPED_TAGS and not (in_article and tag == "header"))
    if not attributes or attributes.isspace():
        return tag, by_tag
    names = {k.lower(): (a or b or c).lower() for k, a, b, c in _NAME.findall(attributes)}
    step = ".".join([tag, *sorted(_DIGITS.sub("0", names.get("class", "")).split())])
    words = [_WORD.findall(name) for value in names.values() for name in value.split()]
    marks = {w for name in words if name and name[0] not in STATES for w in name} & SKIPPED_NAMES
    if in_article:
        marks.discard("header")
    by_name = 0 if tag in TRUSTED or not marks else 2 if marks & COMMENT_NAMES else 1
    return step, max(by_tag, by_name)


def blocks(page: str, kept: frozenset[int] = frozenset()) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's blocks of text as (path of the container, text, characters in links).

    An element whose names mark it as no part of the article is kept all the same if it holds
    most of the page's text outside links. ``kept`` has the places of such elements.
    """
    out: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, str, int]] = []  # tag, step, skipped
    hidden: defaultdict[int, int] = defaultdict(int)  # characters in elements skipped for their names
    always, articles, marked = 0, 0, 0
    text: list[str] = []
    linked, skipped, links, at = 0, 0, 0, 0

    def flush():
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                path = ("page", *(step for tag, step, _ in stack if tag not in INLINE_TAGS and tag not in TEXT_BLOCKS))
                out.append((path, joined, linked))
            text.clear()
        linked = 0

    def pop(depth: int):
        nonlocal skipped, always, articles, links
        for tag, _, skip in stack[depth:]:
            skipped -= skip > 0
            always -= skip == 2
            articles -= tag == "article"
            links -= tag == "a"
        del stack[depth:]

    def close(tags) -> None:
        """End the innermost open element of ``tags`` within the current container."""
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in tags:
                return pop(depth)
            if stack[depth][0] not in INLINE_TAGS:
                return None

    def add(end: int):
        nonlocal linked
        if end > at and not skipped:
            text.append(page[at:end])
            if links:
                linked += end - at
        elif end > at and not always and not links:
            hidden[marked] += len(page[at:end].strip())

    while found := _TOKEN.search(page, at):
        add(found.start())
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        inline = tag in INLINE_TAGS
        if not inline:
            flush()
        elif tag == "br" and not skipped:
            text.append(" ")
        if found[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    pop(depth)
                    break
                if inline and stack[depth][0] not in INLINE_TAGS:
                    break
            continue
        if tag in VOID_TAGS or found[3].endswith("/") and tag not in RAW_TAGS and not inline:
            continue
        if not inline:
            close(CLOSED_BY_BLOCKS)
        if tag in CLOSED_BY_SAME:
            close((tag,))
        if tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        step, skip = _element(tag, found[3], articles > 0)
        if skip == 1 and found.start() in kept:
            skip = 0
        if skip == 1 and not skipped:
            marked = found.start()
        stack.append((tag, step, skip))
        skipped += skip > 0
        always += skip == 2
        articles += tag == "article"
        links += tag == "a"
    add(len(page))
    flush()
    most = max(hidden, key=lambda k: hidden[k], default=0)
    others = sum(max(0, len(t) - links) for _, t, links in out) + sum(hidden.values()) - hidden[most]
    return blocks(page, kept | {most}) if hidden[most] > others else out


def best_path(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...] | None:
    """The container with the most text outside links.

    Text counts in full for its own container and, decreasingly, for those around it, so
    that an article split into sections wins over each of them.
    """
    scores: defaultdict[tuple[str, ...], float] = defaultdict(float)
    for path, text, linked in found:
        share = max(0.0, len(text) - 2 * linked) + 1
        for up in range(min(3, len(path))):
            scores[path[: len(path) - up]] += share * (1.0, 0.7, 0.4)[up]
    return max(scores, key=lambda p: (scores[p], p)) if scores else None


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def beside(found: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> list[dict[str, int]]:
    """The blocks outside ``path``: steps they share with it, text hash, characters outside and in links."""
    out = []
    for other, text, linked in found:
        if other[: len(path)] != path:
            depth = next((i for i, (a, b) in enumerate(zip(other, path)) if a != b), min(len(other), len(path)))
            linked = min(linked, len(text))
            out.append({"depth": depth, "text": text_hash(text), "own": len(text) - linked, "other": linked})
    return out


def widened(path: tuple[str, ...], levels: Iterable[tuple[int, int, int]]) -> tuple[str, ...]:
    """The outermost container around ``path`` that adds article text and little else.

    ``levels`` has the characters of article text and of other text that the container of
    so many steps adds to the one within it.
    """
    best, all_own, all_other = len(path), 0, 0
    for depth, own, other in sorted(levels, reverse=True):
        all_own, all_other = all_own + own, all_other + other
        if own > 2 * other and all_own > 2 * all_other:
            best = depth
    return path[:best]


def own_path(found: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...] | None:
    """The page's best container, widened by what the page alone tells."""
    path = best_path(found)
    if path is None:
        return None
    levels: defaultdict[int, list[int]] = defaultdict(lambda: [0, 0])
    for block in beside(found, path):
        levels[block["depth"]][0] += block["own"]
        levels[block["depth"]][1] += block["other"]
    return widened(path, [(depth, *sums) for depth, sums in levels.items()])


def main_text(page: str | None, path: str | None) -> str:
    """The blocks within ``path``, or within the page's best container if it lacks that."""
    found = blocks(page or "")
    inside: tuple[str, ...] | None = tuple(path.split(">")) if path else None
    if inside is None or not any(p[: len(inside)] == inside for p, _, _ in found):
        inside = own_path(found)
    return "\n".join(text for p, text, _ in found if inside is not None and p[: len(inside)] == inside)


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """Each host's main path as (host, path). Every page has one vote, ties go to the smaller path."""
    block = pa.struct([("depth", pa.int32()), ("text", pa.int64()), ("own", pa.int64()), ("other", pa.int64())])

    def vote(batches):
        for whole in batches:
            for batch in slices(whole, "html"):
                paths, articles, around = [], [], []
                for page in batch.column("html").to_pylist():
                    found = blocks(page or "")
                    best = best_path(found)
                    rest = beside(found, best) if best else []
                    paths.append(best and ">".join(best))
                    articles.append(text_hash("\n".join(t for p, t, _ in found if p[: len(best)] == best)) if rest else None)
                    around.append(rest)
                columns = [batch.column("host"), pa.array(paths, pa.string()), pa.array(articles, pa.int64()), pa.array(around, pa.list_(block))]
                yield pa.RecordBatch.from_arrays(columns, ["host", "path", "article", "beside"])

    def widen(batches):
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("levels").to_pylist())
            paths = [">".join(widened(tuple(p.split(">")), [(x["depth"], x["own"], x["other"]) for x in levels or []])) for p, levels in rows]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    kind = "host string, path string, article long, beside array<struct<depth int, text long, own long, other long>>"
    votes = keep(pages.select(_host().alias("host"), "html").mapInArrow(vote, kind).where("path IS NOT NULL"), "votes")
    main = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    main = main.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path"))["path"].alias("path"))
    texts = votes.select("host", "path", "article", F.inline("beside")).groupBy("host", "path", "depth", "text").agg(
        F.sum("own").alias("own"), F.sum("other").alias("other"), (F.min("article") != F.max("article")).alias("repeated")
    )
    levels = texts.groupBy("host", "path", "depth").agg(
        F.expr("sum(if(repeated, 0, own))").alias("own"), F.expr("sum(if(repeated, own + other, other))").alias("other")
    ).groupBy("host", "path").agg(F.collect_list(F.struct("depth", "own", "other")).alias("levels"))
    return main.join(levels, ["host", "path"], "left").mapInArrow(widen, "host string, path string")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars (code points). Blocks such as headings, paragraphs
    and list items are joined by line breaks in page order; white space within one becomes one
    space; character references are decoded. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out.

    A null or empty page, or one without text, gives an empty text. Pages without url count as
    one host. Repeated pages are extracted row by row. Other columns are ignored.
    """
    small_batches(pages.sparkSession, 500)
    paths = keep(host_paths(pages), "host_paths")
    few = paths.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(F.broadcast(paths) if few else paths, "host", "left")

    def extract(batches):
        for whole in batches:
            for batch in slices(whole, "html"):
                texts = [main_text(p, path) for p, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
                columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.select("page_id", "url", "html", "path").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
