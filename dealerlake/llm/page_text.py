"""Main text of web pages by site style trees.

The pages of a host are merged into one tree whose nodes are element paths.
A node that shows the same layout and the same content on page after page is
part of the template; a node that differs from page to page carries
content. Importance is the entropy of a node's layouts and contents over the host's distinct pages,
joined with what its tag and class names say about it. Branches below unimportant nodes are removed
from each page, and so are those that a tag or name marks as menu, advert, comments or the like: these
differ from page to page as articles do, so entropy can't speak for them. The blocks that are left are the page's text.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.session import new_run_folder

# A node is removed below this importance. Names weigh NAMED and entropy the rest, so that a node named as content goes only if
# it is the same on nearly all pages. Fewer than FEWEST pages can't show that a node repeats.
LEAST_IMPORTANCE, FEWEST, NAMED = 0.45, 4, 0.4

# Elements dropped with all they hold. Unclosed code runs to the end of the page; of the others, an unclosed or self-closed tag holds nothing.
RAW = "noscript|template|svg|iframe|textarea|select|button|title|object"
_attributes = r"(?:\"[^\"]*\"|'[^']*'|[^'\">])*"
_opened = rf"(?=[\s/>])(?!/>){_attributes}(?<![\s\"']/)>"
_tokens = re.compile(rf"<!--.*?(?:-->|$)|<(script|style){_opened}.*?(?:</\1\s*>|$)|<({RAW}){_opened}(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>"
                     rf"|<(/?)([a-z][^\s/>]*)({_attributes})>|<[!?][^>]*>", re.I | re.S).finditer
_names = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I).findall
_numbers = re.compile(r"(?<![a-z0-9])(?=[a-f]*\d)[0-9a-f]{6,}(?![a-z0-9])|\d+").sub
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(RAW.split("|")) | frozenset("""script style a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br
math mi mn mo ms mtext mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover semantics annotation""".split())
# An element that opens closes an open one of its kind, up to the nearest container.
CLOSES = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}
# Nodes of the tree. Other elements belong to the node around them.
NODES = frozenset("article aside details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
NOISE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTENT_TAGS = frozenset("article main".split())
NOISE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form gdpr header
login masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promotion recommended related reply replies respond
search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
CONTENT_NAMES = frozenset("article body content entry main page post story text".split())
# "has-sidebar" and "tag-search" say what a page has or is about, not what the node is.
MODIFIERS = frozenset("has with no without is tag tags category".split())


@lru_cache(4096)
def judged(tag: str, attributes: str) -> tuple[str, float | None]:
    """A node's name, and how far tag and class names speak for content: 1, 0 or None.
    Names go without numbers, so that "post-123" and "post-124" are one node of the site."""
    names = _numbers("", " ".join("".join(n) for n in _names(attributes)).lower())
    words = [set(re.split(r"[^a-z]+", name)) for name in names.split() if re.split(r"[^a-z]+", name)[0] not in MODIFIERS]
    content, noise = any(w & CONTENT_NAMES and not w & NOISE_NAMES for w in words), any(w & NOISE_NAMES for w in words)
    said = None
    if tag in CONTENT_TAGS or tag not in NOISE_TAGS and content:
        said = 1.0  # "post related", "page sidebar-left": an article stays whatever else its names say
    elif tag in NOISE_TAGS or noise:
        said = 0.0  # "post-comments" and "entry-footer" too
    return ".".join([tag, *names.split()]), said


class Page:
    """Blocks of text, each with the node it is in; nodes with their path, what
    names say about them, their parent, and what they hold."""

    def __init__(self, html: str) -> None:
        self.blocks: list[tuple[int, str]] = []
        self.nodes: list[tuple[str, float | None, int]] = [("", None, -1)]
        self.layout: list[list[str]] = [[]]
        self._parts: list[str] = []
        stack, at = [("", 0)], 0
        for token in _tokens(html):
            if token.start() > at:
                self._parts.append(html[at : token.start()])
            at = token.end()
            tag = (token[4] or "").lower()
            if not tag or tag in INLINE:
                if tag in VOID and tag != "wbr":
                    self._parts.append(" ")
                continue
            node = stack[-1][1]
            self._end(node)
            if token[3]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                stack = stack[:depth] if depth else stack
                continue
            until = CLOSES.get(tag, ())
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in until or stack[k][0] in NODES and tag not in CLOSES:
                    break
                if stack[k][0] == tag and until or stack[k][0] == "p":
                    stack = stack[:k]
                    break
            node = stack[-1][1]
            self.layout[node].append(tag)
            if tag in VOID:
                continue
            if tag in NODES:
                name, said = judged(tag, token[5])
                path, around, _ = self.nodes[node]
                if tag == "header" and any(self.nodes[n][1] == 1.0 for _, n in stack):
                    said = None  # the heading of an article, not of the site
                self.nodes.append((f"{path}/{name}", said, node))
                self.layout.append([])
                node = len(self.nodes) - 1
            stack.append((tag, node))
        self._parts.append(html[at:])
        self._end(stack[-1][1])

    def _end(self, node: int) -> None:
        if self._parts:
            text = " ".join(entities.unescape("".join(self._parts)).split())
            self._parts = []
            if text:
                self.blocks.append((node, text))

    def contents(self) -> list[int]:
        """A checksum of each node's text, with all below it."""
        sums = [0] * len(self.nodes)
        for node, text in self.blocks:
            check = zlib.crc32(text.encode("utf-8", "replace"))
            while node >= 0:
                sums[node] = zlib.crc32(check.to_bytes(4, "little"), sums[node])
                node = self.nodes[node][2]
        return sums

    def text(self, repeated: set[str]) -> str:
        """Blocks that no removed node holds: nodes marked as noise, and the site's ``repeated`` paths.
        If that leaves nothing, as when a whole page stands in a form, marks of nodes around content don't count."""
        around = [said == 1.0 for _, said, _ in self.nodes]
        for k in range(len(self.nodes) - 1, 0, -1):
            around[self.nodes[k][2]] |= around[k]
        for spared in ([False] * len(self.nodes), around):
            kept = [True] * len(self.nodes)
            for k, (path, said, parent) in enumerate(self.nodes[1:], 1):
                kept[k] = kept[parent] and (said != 0.0 or spared[k]) and path not in repeated
            blocks = [text for node, text in self.blocks if kept[node]]
            if blocks:
                break
        return "\n\n".join(blocks)


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for site, html in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page, check = Page(html or ""), zlib.crc32((html or "").encode("utf-8", "replace"))
            paths, shown = set(), set()
            for (path, said, _), layout, content in list(zip(page.nodes, page.layout, page.contents(), strict=True))[1:]:
                node = path, zlib.crc32(" ".join(layout).encode()), content
                if node not in shown:
                    rows.append((site, path, said, check, *node[1:], int(path not in paths)))
                    paths.add(path)
                    shown.add(node)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                                             ["site", "path", "said", "page", "layout", "content", "first"])


def style_tree(pages: DataFrame) -> DataFrame:
    """Importance (0 to 1) of every node path of every host, from ``site`` and ``html``.

    Exact copies of a page count once. The entropy of layouts and of contents
    is taken relative to its largest value, the logarithm of the number of nodes with the path.
    """
    nodes = pages.mapInArrow(_described, "site string, path string, said double, page bigint, layout bigint, content bigint, first bigint").distinct()

    def entropy(kind: str) -> DataFrame:
        seen = nodes.groupBy("site", "path", kind).agg(F.count("*").alias("n"), F.sum("first").alias("pages"), F.max("said").alias("said"))
        total = F.sum("n")
        return seen.groupBy("site", "path").agg(F.max("said").alias("said"), F.sum("pages").alias("pages"), (
            F.when(total > 1, (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)).otherwise(1.0)).alias(f"{kind}_entropy"))

    both = entropy("layout").join(entropy("content").drop("said", "pages"), ["site", "path"])
    varied = F.when(F.col("pages") >= FEWEST, F.greatest("layout_entropy", "content_entropy")).otherwise(1.0)
    return both.withColumn("importance", NAMED * F.coalesce("said", F.lit(0.5)) + (1 - NAMED) * varied)


def repeated_paths(tree: DataFrame) -> DataFrame:
    """Unimportant paths by site that no tag or name marks as noise already. Only these have to reach the pages: a
    path needs FEWEST pages to be one, so they grow with a site's templates and not with its pages."""
    unmarked = ~F.col("said").eqNullSafe(F.lit(0.0))
    return tree.where((F.col("importance") < LEAST_IMPORTANCE) & unmarked).groupBy("site").agg(F.collect_set("path").alias("repeated"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. White space
    in a block is one space, blocks are joined by an empty line. NULL pages and pages without
    content have an empty text. Pages without a host form a site of their own. Repeated rows stay repeated.
    """
    sites = pages.select("page_id", "url", "html", host(F.col("url")).alias("site"))
    # Written first, so that its size is known when the join is planned: while it is small, no page has to move.
    folder = new_run_folder(pages.sparkSession, "templates")
    repeated_paths(style_tree(sites.select("site", "html"))).write.parquet(folder)
    paths_by_site = pages.sparkSession.read.parquet(folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html or "").text(set(paths or ())) for html, paths in zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist(), strict=True)]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    schema = pages.select("page_id", "url").schema.add("text", "string")
    return sites.join(paths_by_site, "site", "left").select("page_id", "url", "html", "repeated").mapInArrow(cut, schema).withColumn("n_chars", F.length("text").cast("bigint"))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
