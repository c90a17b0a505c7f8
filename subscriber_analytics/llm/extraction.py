"""Main text of web pages by wrapper induction over the pages of a host.

Pages of a host share a template. Each page's tree is aligned with a reference tree of its host
by simple tree matching, so that corresponding nodes of all pages fall on one slot. Slots whose
text stays the same on pages that differ are template; varying ones are content.
"""

from __future__ import annotations

import hashlib
import json
import html as markup
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import read, stored

# Elements whose content isn't text of the page.
SILENT = frozenset("script style noscript template svg head title iframe object select textarea button".split())
# Elements around the main text, by tag or by a whole class name, id or role.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disclaimer disqus footer menu nav navbar navigation newsletter notice pagination popup promo related search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-unit comment-form comment-list comments-area comments-section cookie-banner cookie-consent "
    "cookie-notice main-menu main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup page-footer related-articles "
    "related-posts search-form share-buttons site-footer site-nav site-navigation social-links social-share widget-area".split()
)
# Names of reader comments and of lists of them. Blog software marks each comment as an article.
COMMENT_NAMES = frozenset("comment comments comment-body comment-content comment-item comment-list commentlist comments-area comments-section".split())
# Elements that hold the main text. What their names or those around them say is about layout.
MAIN_TAGS = frozenset(("html", "body", "main", "article"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var "
    "br img wbr del".split()
)
# Elements that a new one of the same kind ends when its end tag is missing.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# What shows that a form is wrapped around the page rather than part of it.
PAGE_PARTS = frozenset(("main", "article", "nav", "header", "footer", "h1"))
# Elements nested deeper become children of the last one above, in page order.
MAX_DEPTH = 200
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|</([a-zA-Z][^\s/>]*+)[^>]*+(?:>|$)|<([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(>|$)", re.S)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Node:
    """An element: its tag, a label that pages of one template share, children and text.

    ``parts`` holds text and child nodes in page order.
    """

    __slots__ = ("tag", "label", "parts", "aside", "comment")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.parts = tag, []
        names = " ".join(a or b or c for a, b, c in LABEL.findall(attributes)) if attributes else ""
        self.label = tag + ("." + re.sub(r"\d+", "", names) if names else "")
        # Names may be numbered, as in comment-12.
        plain = {n.rstrip("0123456789-_") for n in names.lower().split()}
        self.comment = tag not in ("html", "body", "main") and not COMMENT_NAMES.isdisjoint(plain)
        self.aside = tag in ASIDE_TAGS or self.comment or (tag not in MAIN_TAGS and not ASIDE_NAMES.isdisjoint(plain))


class _Builder:
    """A tree under construction: the open elements, and where new parts go."""

    def __init__(self):
        self.root = Node("root")
        self.stack = [self.root]
        self.open: Counter[str] = Counter()
        # Below the depth limit: the element whose text came last, and the outermost aside.
        self.latest: tuple[Node, Node] | None = None
        self.hidden = 0
        # How many open elements are comments, and how many ``reveal`` has dealt with, by cause.
        self.comments = 0
        self.revealed = {"form": 0, "main": 0}

    def text(self, text: str) -> None:
        if len(self.stack) <= MAX_DEPTH:
            self.stack[-1].parts.append(text)
        elif text and not self.hidden:
            block = next(n for n in reversed(self.stack) if n.tag not in INLINE)
            if not self.latest or self.latest[0] is not block or self.stack[MAX_DEPTH - 1].parts[-1] is not self.latest[1]:
                self.latest = block, Node(block.tag)
                self.stack[MAX_DEPTH - 1].parts.append(self.latest[1])
            self.latest[1].parts.append(text)

    def start(self, node: Node) -> None:
        if len(self.stack) < MAX_DEPTH:
            self.stack[-1].parts.append(node)
        elif node.tag == "br":
            self.text(" ")
        if node.tag not in VOID and node.tag not in SILENT:
            self.stack.append(node)
            self.open[node.tag] += 1
            self.comments += node.comment
            if len(self.stack) > MAX_DEPTH and node.aside and not self.hidden:
                self.hidden = len(self.stack)

    def close(self, depth: int) -> None:
        """End the open elements from ``depth`` on."""
        self.open.subtract(n.tag for n in self.stack[depth:])
        self.comments -= sum(n.comment for n in self.stack[depth:])
        del self.stack[depth:]
        self.revealed = {cause: min(n, depth) for cause, n in self.revealed.items()}
        if len(self.stack) < self.hidden:
            self.hidden = 0

    def end(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1) if self.open[tag] else ():
            if self.stack[depth].tag == tag:
                self.close(depth)
                break
            # An end tag of a phrase doesn't end the block around it.
            if tag in INLINE and self.stack[depth].tag not in INLINE:
                break

    def end_open(self, tags: set[str] | frozenset[str]) -> None:
        """End elements of these kinds that a new block ends."""
        for depth in range(len(self.stack) - 1, 0, -1) if any(self.open[t] for t in tags) else ():
            if self.stack[depth].tag in tags:
                self.close(depth)
            elif self.stack[depth].tag not in INLINE:
                break

    def reveal(self, tag: str) -> None:
        """Let what is around the main text count as layout, whatever its names say."""
        if tag in PAGE_PARTS and self.open["form"]:
            for around in self._not_yet_revealed("form"):
                around.aside = around.aside and around.tag != "form"
        if tag in MAIN_TAGS and not self.comments:
            for around in self._not_yet_revealed("main"):
                around.aside = around.aside and around.tag in ASIDE_TAGS
        if self.hidden and not self.stack[self.hidden - 1].aside:
            self.hidden = next((i for i, n in enumerate(self.stack[self.hidden :], self.hidden + 1) if n.aside), 0)

    def _not_yet_revealed(self, cause: str) -> list[Node]:
        start, self.revealed[cause] = self.revealed[cause], len(self.stack)
        return self.stack[start:]


def parse(page: str) -> Node:
    """The tree of a page. Missing end tags are inferred, and stray ones ignored."""
    tree, at, unended = _Builder(), 0, set()
    while match := TOKEN.search(page, at):
        if match[2] and not match[4]:
            break  # a tag that never ends is text
        if match.start() > at:
            tree.text(page[at : match.start()])
        at = match.end()
        if match[1]:
            tree.end(match[1].lower())
        elif match[2]:
            tag = match[2].lower()
            if tag not in INLINE:
                tree.end_open(ENDS.get(tag, frozenset(("p",))))
            node = Node(tag, match[3])
            if tag in PAGE_PARTS or tag in MAIN_TAGS:
                if not node.comment:
                    tree.reveal(tag)
            tree.start(node)
            if tag in SILENT:
                end = None if tag in unended else re.compile(rf"</{re.escape(tag)}\s*+>", re.I).search(page, at)
                if not end:
                    unended.add(tag)
                at = end.end() if end else (len(page) if tag in ("script", "style") else at)
    tree.text(page[at:])
    return tree.root


Shape = tuple  # (label, (shape of each child, ...)), with runs of equal siblings as one


def shape(node: Node) -> Shape:
    """The block structure below a node, without text and phrases."""
    children: list[Shape] = []
    for part in node.parts:
        if isinstance(part, Node) and part.tag not in INLINE and part.tag not in SILENT and part.tag not in VOID:
            child = shape(part)
            if not children or children[-1] != child:
                children.append(child)
    return (node.label, tuple(children))


@lru_cache(maxsize=1 << 16)
def tree_match(a: Shape, b: Shape) -> int:
    """Size of the largest common subtree from the roots down that keeps the order of children."""
    if a[0] != b[0]:
        return 0
    return _align(a[1], b[1])[-1][-1] + 1


def _align(left: tuple, right: tuple) -> list[list[int]]:
    best = [[0] * (len(right) + 1)]
    for a in left:
        above, row = best[-1], [0]
        for j, b in enumerate(right):
            row.append(max(above[j + 1], row[-1], above[j] + tree_match(a, b)))
        best.append(row)
    return best


@lru_cache(maxsize=1 << 12)
def slots(page: Shape, reference: Shape, path: str = "") -> dict[tuple[int, ...], str]:
    """For the nodes of ``page``, by position, the slot of the reference they are aligned with.

    Nodes without a counterpart get a slot of their own, named by their labels.
    """
    found: dict[tuple[int, ...], str] = {(): path}
    left, right = page[1], reference[1]
    best = _align(left, right)
    i, j, partner = len(left), len(right), {}
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            partner[i] = j
    for i, child in enumerate(left):
        if i in partner:
            other, name = right[partner[i]], f"{path}/{partner[i]}"
        else:
            other, name = (child[0], ()), f"{path}/+{child[0]}"
        for place, slot in slots(child, other, name).items():
            found[(i, *place)] = slot
    return found


def blocks(page: str, reference: Shape | None) -> list[tuple[str, str, bool]]:
    """(slot, text, heading) of every block of text outside asides, in page order."""
    root = parse(page)
    outline = shape(root)
    names = slots(outline, reference or outline)
    found: list[tuple[str, str, bool]] = []
    pending: list[str] = []

    def finish(slot: str, heading: bool) -> None:
        text = " ".join(markup.unescape("".join(pending)).split())
        pending.clear()
        if text:
            found.append((slot, text, heading))

    # Depth first with a stack of its own, since pages may nest deeper than calls can.
    stack = [(root, (), iter(root.parts), [-1, None])]
    while stack:
        node, place, parts, count = stack[-1]
        inline = node.tag in INLINE
        part = next(parts, None)
        if part is None:
            stack.pop()
            if not inline:
                finish(names.get(place, ""), node.tag in HEADINGS)
        elif isinstance(part, str):
            pending.append(part)
        elif part.tag in ("br", "img", "wbr"):
            pending.append("" if part.tag == "wbr" else " ")
        elif part.tag in INLINE:
            if not part.aside:
                stack.append((part, place, iter(part.parts), count))
        else:
            finish(names.get(place, ""), node.tag in HEADINGS)
            if part.tag in SILENT or part.tag in VOID:
                continue
            outline = shape(part)
            if outline != count[1]:
                count[0], count[1] = count[0] + 1, outline
            if not part.aside:
                stack.append((part, (*place, count[0]), iter(part.parts), [-1, None]))
    return found


def _shape_from(value: list) -> Shape:
    return (value[0], tuple(_shape_from(child) for child in value[1]))


def _fingerprint(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outlines = [json.dumps(shape(parse(page.as_py() or ""))) for page in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(outlines, pa.string())], ["host", "outline"])


def _slot_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, page, outline in zip(*(column.to_pylist() for column in batch.columns)):
            found = blocks(page or "", _shape_from(json.loads(outline)))
            body = _fingerprint("\n".join(text for _, text, _ in found))
            rows += {(host, slot, _fingerprint(text), body) for slot, text, heading in found if not heading}
        if rows:
            types = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["host", "slot", "text", "body"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, urls, pages, outlines, constants = (column.to_pylist() for column in batch.columns)
        texts = [
            "\n\n".join(text for slot, text, _ in blocks(page or "", _shape_from(json.loads(outline))) if slot not in (constant or ()))
            for page, outline, constant in zip(pages, outlines, constants)
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def induce_wrappers(pages: DataFrame, min_pages: int = 3, min_share: float = 0.5) -> DataFrame:
    """(host, outline, template) from all ``pages``, given as host and html.

    ``outline`` is the host's most frequent block structure and ``template`` the slots that
    hold the same text on at least ``min_pages`` pages that differ elsewhere, and on
    ``min_share`` of all pages: a quotation that some articles share is no template. A heading
    is never template: similar pages share it because they share a subject.
    """
    counted = pages.select("host", "html").mapInArrow(_outlines, "host string, outline string").groupBy("host", "outline").count()
    references = stored(
        counted.groupBy("host").agg(F.max_by("outline", F.struct("count", "outline")).alias("outline"), F.sum("count").alias("pages")),
        "page-outlines",
    )
    slotted = pages.join(references, "host").select("host", "html", "outline")
    texts = slotted.mapInArrow(_slot_texts, "host string, slot string, text bigint, body bigint")
    constant = (
        texts.groupBy("host", "slot")
        .agg(
            F.count("*").alias("n"),
            *[f(c).alias(f"{f.__name__}_{c}") for c in ("text", "body") for f in (F.min, F.max)],
        )
        .filter((F.col("n") >= min_pages) & (F.col("min_text") == F.col("max_text")) & (F.col("min_body") != F.col("max_body")))
        .join(references.select("host", "pages"), "host")
        .filter(F.col("n") >= min_share * F.col("pages"))
    )
    template = constant.groupBy("host").agg(F.sort_array(F.collect_set("slot")).alias("template"))
    return stored(references.drop("pages").join(template, "host", "left"), "page-wrappers")


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page: its main text, blocks parted by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and whatever is
    template on the page's host are left out. Pages without html or without main text have an
    empty text. Pages without a url are taken as one host, and repeated rows are read one by one.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
        host.alias("host"),
    )
    wrapped = hosted.join(induce_wrappers(hosted), "host").select("page_id", "url", "html", "outline", "template")
    return wrapped.mapInArrow(_contents, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return main_texts(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
