"""Main text of web pages through wrappers inferred for each host.

A wrapper is a regular expression without unions over the element structure that a
host's pages share. It starts as one page's structure and is aligned with the next:
runs that repeat become one repeated group, elements that only some pages have
become optional, and differing strings become text slots. The wrapper tells where
most pages of the host keep most of their text; that part is extracted from every
page, without the menus, notices, forms, adverts and comments inside it. Phrases that
nearly all pages of a host have at the same place belong to the wrapper, not to a slot,
and are left out too.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import with_results
from reelhouse.llm.page_tree import text_of
from reelhouse.llm.words import slices
from reelhouse.sources.staging import Staging

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
MOST_SHAPES = 200
LONGEST_GROUP = 4
#: So many different pages of a host show which strings belong to its wrapper: those in this share of them.
FEWEST_PAGES = 10
SHARED_PERCENT = 90
#: Shorter strings, such as the headings that all recipes have, recur in articles themselves.
PHRASE_WORDS = 4
#: Elements and class words that never hold main text.
SKIPPED_TAGS = frozenset("head nav aside footer form button dialog menu".split())
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: In an article's ids these may be the subject of a section.
SUBJECTS = frozenset("login promoted related reply search share sharing signup social subscribe toolbar widget".split())
#: Words that say which part of a menu, notice or the like an element is.
PARTS = frozenset(
    "0 area author bar block body bottom box button buttons container content entry form global group inner item items left link links list main "
    "meta page policy posts primary right secondary section site slot text thread title top unit widget wrap wrapper".split()
)
PAGE = frozenset(("html", "body"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: These introduce a page, unless they lie in its article.
OPENING = frozenset(("header", "masthead"))
MAIN = frozenset(("article", "main"))
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd figure tr td th".split())
SPLIT = re.compile(r"[^a-z0-9]+")


def is_notice(name: str) -> bool:
    """Whether a whole class or #id, such as `comment-list`, names a menu, notice, advert or the like, not a subject."""
    words = set(SPLIT.split(name)) - {""}
    known = SKIPPED_WORDS - SUBJECTS if name.startswith("#") else SKIPPED_WORDS
    return bool(words & known) and words <= known | PARTS


def is_skipped(path: tuple[str, ...], holders: Set[tuple[str, ...]] = frozenset()) -> bool:
    """Whether an element of the path is a menu, notice, form, advert, comment or the like.

    Only a whole class or id says so: `sidebar` does, `no-sidebar` or `comments-open` tell
    how the page looks. Those of the page itself and of `holders`, which an article lies
    in, say nothing, nor do ids of headings, which are made from their text.
    """
    in_main = in_article = False
    for k, label in enumerate(path, 1):
        tag, *names = label.split(".")
        if tag in PAGE or path[:k] in holders:
            names = []
        elif tag in HEADINGS:
            names = [n for n in names if not n.startswith("#")]
        words = set(SPLIT.split(" ".join(names)))
        if tag in SKIPPED_TAGS or any(map(is_notice, names)) or not in_main and (tag in OPENING or words & OPENING):
            return True
        in_article |= tag in MAIN
        in_main |= in_article or bool(words & MAIN)
    return False


def article_holders(paths: Iterable[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The elements around the articles of a page."""
    return {path[:k] for path in paths if path and path[-1].partition(".")[0] in MAIN for k in range(len(path))}


@dataclass
class Node:
    """One element of a wrapper: in how many pages it occurs and holds most of the text, and its place in the expression."""

    label: str
    pages: int = 1
    heavy: int = 0
    repeated: bool = False
    optional: bool = False
    children: list[Node] = field(default_factory=list)

    def packed(self) -> list:
        return [self.label, self.pages, self.heavy, self.repeated, self.optional, [c.packed() for c in self.children]]

    @staticmethod
    def unpacked(value: list) -> Node:
        return Node(*value[:5], [Node.unpacked(c) for c in value[5]])

    def times(self, pages: int) -> Node:
        return Node(self.label, self.pages * pages, self.heavy * pages, self.repeated, self.optional, [c.times(pages) for c in self.children])


def joined(a: Node, b: Node, same_page: bool = False) -> Node:
    """The expression that matches what either matches."""
    pages = max(a.pages, b.pages) if same_page else a.pages + b.pages
    heavy = max(a.heavy, b.heavy) if same_page else a.heavy + b.heavy
    return Node(a.label, pages, heavy, a.repeated or b.repeated or same_page, a.optional or b.optional, aligned(a.children, b.children, same_page))


def aligned(a: list[Node], b: list[Node], same_page: bool = False) -> list[Node]:
    """Both sequences as one: elements in their longest common subsequence are joined, the others become optional."""
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = a[i].label == b[j].label
            common[i][j] = common[i + 1][j + 1] + 1 if same else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].label == b[j].label:
            out.append(joined(a[i], b[j], same_page))
            i, j = i + 1, j + 1
            continue
        from_a = j == len(b) or i < len(a) and common[i + 1][j] >= common[i][j + 1]
        left = a[i] if from_a else b[j]
        out.append(Node(left.label, left.pages, left.heavy, left.repeated, True, left.children))
        i, j = i + from_a, j + (not from_a)
    return folded(out)


def folded(nodes: list[Node]) -> list[Node]:
    """Adjacent repeats of up to LONGEST_GROUP elements become one repeated group."""
    for width in range(1, LONGEST_GROUP + 1):
        out: list[Node] = []
        for node in nodes:
            out.append(node)
            tail, before = out[-width:], out[-2 * width : -width]
            if len(before) == width and all(x.label == y.label for x, y in zip(before, tail, strict=True)):
                out[-2 * width :] = [joined(x, y, same_page=True) for x, y in zip(before, tail, strict=True)]
        nodes = out
    return nodes


Token = tuple[tuple[str, ...], str, bool]


def blocks_of(tokens: Iterable[Token]) -> Iterator[tuple[tuple[str, ...], str]]:
    """The place and text of every block with text, its white space turned into single spaces."""
    block: list[str] = []
    at: tuple[str, ...] = ()
    for path, text, _ in [*tokens, ((), "", False)]:
        if text:
            block.append(text)
            at = path
        else:
            if words := "".join(block).split():
                yield at, " ".join(words)
            block = []


def string_id(path: tuple[str, ...], text: str) -> int:
    """A fingerprint of a string at its place."""
    return int.from_bytes(hashlib.blake2b("\n".join((*path, text)).encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def structure(tokens: Iterable[Token]) -> Node:
    """One page's own expression; elements with over half of its plain text count as heavy."""
    chars: dict[tuple[str, ...], int] = defaultdict(int)
    order: dict[tuple[str, ...], None] = {}
    for path, text, linked in tokens:
        if path not in order:
            order.update((path[: k + 1], None) for k in range(len(path)) if path[: k + 1] not in order)
        if not linked and text and not text.isspace():
            for k in range(len(path) + 1):
                chars[path[:k]] += len(text)
    holders = article_holders(order)
    skipped = {path: is_skipped(path, holders) for path in order}
    plain = chars[()] - sum(n for path, n in chars.items() if path and skipped[path] and not (path[:-1] and skipped[path[:-1]]))
    root = Node("", heavy=1)
    nodes = {(): root}
    for path in order:
        if path[:-1] in nodes and not skipped[path]:
            nodes[path] = Node(path[-1], heavy=int(2 * chars[path] > plain))
            nodes[path[:-1]].children.append(nodes[path])
    for path in sorted(nodes, key=len, reverse=True):
        nodes[path].children = folded(nodes[path].children)
    return root


def main_path(wrapper: Node) -> tuple[str, ...]:
    """Where the wrapper's pages keep their text: the article if it has one, else the innermost part that is heavy in most pages."""
    path: tuple[str, ...] = ()
    queue = [((), wrapper)]
    while queue:
        at, node = queue.pop(0)
        if node.label.partition(".")[0] in MAIN and 2 * node.pages >= wrapper.pages:
            return at
        queue += [((*at, c.label), c) for c in node.children]
    node = wrapper
    while True:
        inner = [c for c in node.children if 2 * c.heavy > wrapper.pages and c.label.partition(".")[0] not in LEAVES]
        if not inner:
            return path
        node = max(inner, key=lambda c: c.heavy)
        path = (*path, node.label)


def main_text(html: str | None, where: tuple[str, ...] | None = None, shared: Set[int] = frozenset()) -> str:
    """The text under `where`, blocks joined by a space; a page without such a part is read by its own structure.

    `shared` are the strings of the host's wrapper. They are left out unless they make up
    over half of the text, as where a host's pages are versions of one article.
    """
    tokens = list(text_of(html or ""))
    holders = article_holders(dict.fromkeys(path for path, _, _ in tokens))
    blocks = list(blocks_of(tokens))
    skipped = {path: is_skipped(path, holders) for path, _ in blocks}

    def collected(part: tuple[str, ...]) -> str:
        found = [(path, text) for path, text in blocks if path[: len(part)] == part and not skipped[path]]
        whole = " ".join(text for _, text in found)
        own = " ".join(text for path, text in found if string_id(path, text) not in shared) if shared else whole
        return own if 2 * len(own) >= len(whole) else whole

    found = collected(where) if where is not None else ""
    return found or collected(main_path(structure(tokens)))


def read_structures(pages: DataFrame) -> DataFrame:
    """(host, shape, strings) of every page: its own expression as JSON and the fingerprints of its phrases."""

    def compute(texts: pa.Array):
        shapes, strings = [], []
        for html in texts.to_pylist():
            tokens = list(text_of(html or ""))
            shapes.append(json.dumps(structure(tokens).packed()))
            strings.append(sorted({string_id(path, text) for path, text in blocks_of(tokens) if text.count(" ") + 1 >= PHRASE_WORDS}))
        return [shapes, pa.array(strings, pa.list_(pa.int64()))]

    return with_results(pages, ["host"], "shape string, strings array<long>", compute, "html")


def shared_strings(read: DataFrame) -> DataFrame:
    """(host, shared): the phrases that nearly all different pages of a host have at the same place."""
    different = read.where("size(strings) > 0").select("host", "strings").distinct()
    pages = different.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= FEWEST_PAGES)
    counts = different.select("host", F.explode("strings").alias("string")).groupBy("host", "string").agg(F.count("*").alias("n"))
    common = counts.where(100 * F.col("n") >= SHARED_PERCENT * FEWEST_PAGES).join(pages, "host")
    return common.where(100 * F.col("n") >= SHARED_PERCENT * F.col("pages")).groupBy("host").agg(F.collect_list("string").alias("shared"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, main, shared): the path of the main part of every host's pages, as JSON, and its wrapper's strings.

    Pages with the same structure are counted, not aligned again. While a host has
    more than MOST_SHAPES structures, groups of about that many are aligned into one
    wrapper each, so no task gets all structures of a large host.
    """
    staging = Staging(pages.sparkSession, "shapes")
    shapes = staging.write(read_structures(pages), "pages")

    def align(group: pd.DataFrame) -> Node:
        wrapper = None
        for shape, n in sorted(zip(group["shape"], group["n"], strict=True), key=lambda x: (-x[1], x[0])):
            node = Node.unpacked(json.loads(shape)).times(n)
            wrapper = joined(wrapper, node) if wrapper else node
        return wrapper

    def part(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"].iloc[:1], "shape": [json.dumps(align(group).packed())], "n": [1]})

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"].iloc[:1], "main": [json.dumps(main_path(align(group)))]})

    counted, step = staging.round(shapes.groupBy("host", "shape").agg(F.count("*").alias("n")), 0), 0
    while (most := counted.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > MOST_SHAPES:
        step += 1
        group = F.pmod(F.xxhash64("shape"), F.lit(-(-most // MOST_SHAPES)))
        counted = staging.round(counted.groupBy("host", group).applyInPandas(part, "host string, shape string, n long"), step)
    return counted.groupBy("host").applyInPandas(whole, "host string, main string").join(shared_strings(shapes), "host", "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; an empty or null page has an empty text.

    Pages without a host in their url share one wrapper. Spark sends the wrappers to
    all tasks if they are few, and shuffles the pages by host otherwise.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.coalesce(F.regexp_extract("url", HOST, 1), F.lit(""))).alias("host"))
    wrappers = Staging(pages.sparkSession, "wrappers").write(infer_wrappers(hosted), "main")

    def run(batches):
        for batch in batches:
            for rows in slices(batch, "html"):
                where = [tuple(json.loads(m)) if m else None for m in rows.column("main").to_pylist()]
                shared = [frozenset(s or ()) for s in rows.column("shared").to_pylist()]
                texts = [main_text(*page) for page in zip(rows.column("html").to_pylist(), where, shared, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    schema = pages.select("page_id", "url", F.lit("").cast("string").alias("text")).schema
    return hosted.join(wrappers, "host", "left").select("page_id", "url", "html", "main", "shared").mapInArrow(run, schema)
