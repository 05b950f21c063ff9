"""Main text of web pages, by the style tree that the pages of a site share."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftlens.llm.common import slices, stored
from riftlens.sources.tables import read_table

#: Comments, tags as browsers read them (a quote counts only after an equals sign; what is never closed reaches to the end), and declarations.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
STYLE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements that stand in a line of text and don't end it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold an article, nor its text.
NOISE = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Names in class, id or role of what is never part of an article, even if it holds article elements: comments, adverts, teasers.
FOREIGN_WORDS = frozenset("ad ads advert advertisement adverts comment comments disqus promo promoted related sponsor sponsored".split())
#: Names of other parts of a page that surround the article.
NOISE_WORDS = FOREIGN_WORDS | frozenset(
    "banner breadcrumb breadcrumbs consent contentinfo cookie cookies footer masthead menu menubar nav navbar navigation newsletter notice popup "
    "share sharing sidebar signup social subscribe toolbar widget".split())
#: Words that say nothing in such a name: a "site-footer" is a footer, but "no-sidebar" isn't a sidebar.
NEUTRAL_WORDS = frozenset("area bar block body bottom box buttons container form global inner item left links list outer panel primary right row secondary section site slot text top unit wrap wrapper".split())
#: An open paragraph or item ends where the next one begins.
CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
CLOSES |= dict.fromkeys("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), "p")
#: What an element is to the article: part of it, unknown, around it, or never part of one.
ARTICLE, UNKNOWN, AROUND, FOREIGN = 1, 0, -1, -2


def kind_of(tag: str, names: set[str], above: int, parent: str) -> int:
    """What an element is to the article, given its class names, ids and roles, and what its parent is.

    A main element is always the article's, and so is an article element unless it is, or lies in, something foreign.
    A form around the whole body says nothing.
    """
    words = [set(filter(None, re.split(r"[^a-z]+", name))) for name in names]
    marks = [w for w in words if w & NOISE_WORDS and w <= NOISE_WORDS | NEUTRAL_WORDS]
    foreign = any(w & FOREIGN_WORDS for w in marks)
    if tag == "main":
        return ARTICLE
    if tag in NOISE or above == FOREIGN or foreign and tag not in ("html", "body"):
        return FOREIGN
    if tag == "article":
        return ARTICLE
    if above == AROUND or marks and tag not in ("html", "body") or tag == "header" and above != ARTICLE or tag == "form" and parent != "body":
        return AROUND
    return above


def blocks(page: str | None) -> list[tuple[int, int, str]]:
    """The page's blocks of text: a hash of the path of elements, what the innermost is to the article, and the text.

    Time and memory grow in proportion to the page, broken markup included.
    """
    page = page or ""
    found: list[tuple[int, int, str]] = []
    open_tags: list[tuple[str, int, int]] = []
    depth = Counter()
    text: list[str] = []

    def close() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            found.append((*(open_tags[-1][1:] if open_tags else (0, UNKNOWN)), words))

    def pop() -> str:
        tag = open_tags.pop()[0]
        depth[tag] -= 1
        return tag

    at = 0
    while match := MARKUP.search(page, at):
        text.append(page[at: match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if depth[tag]:
                close()
                while pop() != tag:
                    pass
            elif tag not in INLINE:
                close()
            continue
        names = {w for m in STYLE.findall(match[3]) for w in "".join(m).lower().split()} if "=" in match[3] else set()
        parent, path, above = open_tags[-1] if open_tags else ("", 0, UNKNOWN)
        if tag in VOID or tag in INLINE and (not names or kind_of(tag, names, above, parent) == above):
            if tag in INLINE:
                text.append(" " if tag == "br" else "")
            else:
                close()
            continue
        close()
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "body":
            open_tags.clear()
            depth.clear()
        while open_tags and open_tags[-1][0] in CLOSES.get(tag, "").split():
            pop()
        parent, path, above = open_tags[-1] if open_tags else ("", 0, UNKNOWN)
        name = ".".join([tag, *sorted({w for n in names for w in re.split(r"[^a-z]+", n) if w})])
        open_tags.append((tag, xxhash.xxh3_64_intdigest(name.encode(), path) >> 1, kind_of(tag, names, above, parent)))
        depth[tag] += 1
    text.append(page[at:])
    close()
    return found


def site_nodes(pages: DataFrame) -> DataFrame:
    """What each page adds to its site's style tree.

    Columns: ``host``, ``node`` (a hash of its path), ``inside`` (whether it belongs to an article element), ``size`` (characters),
    and checksums of the node's ``content`` and the whole ``page``. Menus, notices and the like, which their elements give away, are left out.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                rows = []
                for host, page in zip(piece.column("host").to_pylist(), piece.column("html").to_pylist()):
                    nodes: dict[tuple[int, bool], tuple[int, int]] = {}
                    whole = 0
                    for node, kind, text in blocks(page):
                        if kind >= UNKNOWN:
                            raw = text.encode("utf-8", "replace")
                            size, content = nodes.get((node, kind == ARTICLE), (0, 0))
                            nodes[node, kind == ARTICLE], whole = (size + len(text), zlib.crc32(raw, content)), zlib.crc32(raw, whole)
                    rows += [(host, node, inside, size, content, whole) for (node, inside), (size, content) in nodes.items()]
                kinds = pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ((),) * 6, kinds)], ["host", "node", "inside", "size", "content", "page"])

    return pages.select("host", "html").mapInArrow(work, "host string, node long, inside boolean, size long, content long, page long")


def template_nodes(pages: DataFrame, least: float = 0.3, least_inside: float = 0.1, min_pages: int = 4, short: int = 200) -> DataFrame:
    """Per ``host``, the nodes of its style tree that are of ``low`` importance.

    A node's importance is the entropy of its contents over the pages that have it, as
    a share of the entropy of these pages themselves: near 0 for what every page
    repeats, near 1 for what tells pages apart. Copies of a page lower both, so they don't make its text a
    template. An article or main element raises the importance of what it holds: ``least_inside`` is enough there.
    On fewer than ``min_pages`` pages, equal text can also be one article under two addresses, so only nodes outside
    article elements with at most ``short`` characters are judged there.
    """
    n = F.col("n")
    keys = ["host", "node", "inside"]
    contents = (site_nodes(pages).groupBy(*keys, "content", "page").agg(F.count("*").alias("n"), F.max("size").alias("size"))
                .groupBy(*keys, "content").agg(F.sum(n * F.log2(n)).alias("by_page"), F.count("*").alias("different"), F.sum("n").alias("n"), F.max("size").alias("size")))
    total = F.sum("n")
    nodes = contents.groupBy(*keys).agg(
        total.alias("pages"), F.sum("different").alias("different"), F.max("size").alias("size"),
        (F.log2(total) - F.sum(n * F.log2(n)) / total).alias("entropy"), (F.log2(total) - F.sum("by_page") / total).alias("whole"))
    judged = (F.col("different") > 1) & ((F.col("pages") >= min_pages) | ~F.col("inside") & (F.col("size") <= short))
    low = F.col("entropy") < F.when(F.col("inside"), least_inside).otherwise(least) * F.col("whole")
    return nodes.where(judged & low).groupBy("host").agg(F.collect_set("node").alias("low"))


def article(found: list[tuple[int, int, str]], low: list[int]) -> str:
    """The text of a page's ``blocks`` that matters, given its site's nodes of low importance.

    Text outside article and main elements stays only if its node holds more than they do.
    """
    low = set(low)
    found = [x for x in found if x[1] >= UNKNOWN and x[0] not in low]
    inside, sizes = 0, Counter()
    for node, kind, text in found:
        inside += len(text) * kind
        sizes[node] += len(text)
    return "\n".join(text for node, kind, text in found if kind == ARTICLE or sizes[node] > inside)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each row of ``pages`` (page_id, url, html).

    Pages of one host are merged into a style tree. Its branches of low importance
    are removed from each page, and so are menus, notices, adverts and the like that their elements
    give away. Beside an article or main element, other text stays only if there is more of it. Blocks are joined by line
    breaks. A null or empty page has an empty text; a null url is a site of its own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # Stored, the site table has a known size: pages move only if it is too large to broadcast.
    known = rows.join(stored(template_nodes(rows), "site-templates"), "host", "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                texts = [article(blocks(page), low or []) for page, low in zip(*(piece.column(c).to_pylist() for c in ("html", "low")))]
                yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return (known.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "low")
            .mapInArrow(work, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return main_text(read_table(spark, tables_dir, "pages"))
