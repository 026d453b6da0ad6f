"""Extracting the main text of web pages.

Pages of one host share a template. Their trees of block elements are aligned by simple tree matching (the largest set
of pairs that keeps parents and order) with one page of the host, the same for all; nodes whose text is the same on nearly
all pages belong to the template, the others are slots. Menus, headers, footers, sidebars, notices, adverts, forms and
comments vary too, but give themselves away by element, role or class; inside an `article` or `main` element only by a
whole class name. Where a page has such an element, only that holds content.
"""

from __future__ import annotations

import os
import pickle
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.tables import read
from seagrid.session import checkpoint_root

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<""", re.S | re.I)
BLOCKS = frozenset("html body div section article main p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr "
                   "td th caption blockquote pre nav header footer aside form fieldset figure figcaption address details "
                   "summary hr menu dialog button head".split())
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}}
OTHER = frozenset("nav footer aside form menu dialog button head".split())
MARK = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav\w*|breadcrumbs?|cookies?|consent|notice|alert|popup|"
        r"modal|newsletter|subscribe|comments?|replies|disqus|share|social|related|footer|header|complementary|contentinfo|search)")
MARKS = re.compile(rf"(?:^|[\s_-]){MARK}(?:$|[\s_-])", re.I)    # a part of a name tells, outside articles
WHOLE_MARKS = re.compile(rf"(?:^|\s){MARK}(?:$|\s)", re.I)  # inside, "share" tells, but "share-price" may be content
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PAGES = 5     # different pages that must agree before a text counts as template
SAME = 0.9    # share of a slot's texts that must be the same one


@dataclass
class Node:
    tag: str
    aside: bool = False      # in a part that is not content
    article: bool = False    # in an article or main element
    texts: list[str] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """Tree of block elements, and the page's blocks of text in order, each with its element."""
    root = Node("html")
    stack, blocks, open_ = [root], [], []

    def close() -> None:
        text = " ".join(unescape("".join(open_)).split())
        open_.clear()
        if text:
            stack[-1].texts.append(text)
            blocks.append((stack[-1], text))

    for token in TOKEN.finditer(page):
        raw, tag = token[0], (token[3] or "").lower()
        if tag == "br":
            open_.append(" ")
        elif tag in BLOCKS:
            close()
            if token[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            while len(stack) > 1 and tag in ENDED_BY.get(stack[-1].tag, ()):
                stack.pop()
            up = stack[-1]
            article = up.article or tag in ("article", "main")
            names = " ".join(x.strip("\"'") for x in NAMES.findall(token[4]))
            aside = up.aside or tag in OTHER or tag == "header" and not article or bool(
                tag not in ("html", "body", "article", "main") and (WHOLE_MARKS if up.article else MARKS).search(names))
            node = Node(tag, aside, article)
            up.children.append(node)
            if tag != "hr":
                stack.append(node)
        elif not tag and (raw[0] != "<" or raw == "<"):
            open_.append(raw)
    close()
    return root, blocks


def shape(node: Node) -> tuple:
    """Tag and children's shapes; a row of equal children counts once."""
    children: list[tuple] = []
    for child in map(shape, node.children):
        if not children or children[-1] != child:
            children.append(child)
    return node.tag, tuple(children)


@lru_cache(maxsize=100_000)
def match(a: tuple, b: tuple) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Size of the largest matching of two shapes, and the pairs of their children in it."""
    if a[0] != b[0]:
        return 0, ()
    rows, columns = a[1], b[1]
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, x in enumerate(rows):
        for j, y in enumerate(columns):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + match(x, y)[0])
    pairs, i, j = [], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1] + 1, tuple(reversed(pairs))


def slots(node: Node, own: tuple, model: tuple, path: tuple = ()) -> Iterator[tuple[tuple, Node]]:
    """Nodes of a page with the path of the model's node that each is aligned with."""
    yield path, node
    partner = dict(match(own, model)[1])
    number, last = -1, None
    for child in node.children:
        if (now := shape(child)) != last:
            number, last = number + 1, now
        if number in partner:
            yield from slots(child, now, model[1][partner[number]], (*path, partner[number]))


def places(root: Node, model: bytes | None) -> dict[int, str]:
    """For each node that is aligned with the host's model: its id, and its place in the model with a hash of its text."""
    if model is None:
        return {}
    try:
        aligned = list(slots(root, shape(root), _load(model)))
    except RecursionError:  # nested too deeply to be compared
        return {}
    return {id(n): ".".join(map(str, path)) + " " + _digest("\n".join(n.texts))
            for path, n in aligned if n.texts and not n.aside}


@lru_cache(maxsize=1000)
def _load(model: bytes) -> tuple:
    return pickle.loads(model)


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def main_text(blocks: list[tuple[Node, str]], fixed: set[int]) -> str:
    """Content blocks of a page, joined by newlines."""
    kept = [(n, t) for n, t in blocks if not n.aside]
    inside = [(n, t) for n, t in kept if n.article]
    return "\n".join(t for n, t in inside or kept if id(n) not in fixed)


def _stored(found: DataFrame) -> DataFrame:
    """A table with one row for each host, written down: Spark then knows its size and sends it to all tasks if it is small."""
    spark = found.sparkSession
    path = os.path.join(checkpoint_root(spark), f"hosts-{uuid.uuid4()}")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def models(pages: DataFrame) -> DataFrame:
    """Shape of one page of each host (host, model): the one whose text has the smallest hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page in batch.column("html").to_pylist():
                try:
                    found.append(pickle.dumps(shape(parse(page)[0])))
                except RecursionError:
                    found.append(None)
            yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "model": pa.array(found, pa.binary())})

    hashed = pages.where("html is not null").select("host", "html", F.xxhash64("html").alias("hash"))
    first = hashed.groupBy("host").agg(F.min("hash").alias("hash"), F.count("*").alias("n")).where(F.col("n") >= PAGES)
    chosen = hashed.join(_stored(first.select("host", "hash")), ["host", "hash"]).select("host", "html")
    return chosen.mapInArrow(run, "host string, model binary").groupBy("host").agg(F.min("model").alias("model"))


def templates(pages: DataFrame) -> DataFrame:
    """Places and texts of each host's template (host, fixed), from all its pages (host, html, model).

    Copies of a page count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for page, model in zip(batch.column("html").to_pylist(), batch.column("model").to_pylist()):
                root, blocks = parse(page)
                keys.append(_digest("\n".join(t for _, t in blocks)))
                found.append(sorted(set(places(root, model).values())))
            yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "page": pa.array(keys, pa.string()),
                                              "found": pa.array(found, pa.list_(pa.string()))})

    texts = pages.where("html is not null and model is not null").select("host", "html", "model").mapInArrow(
        run, "host string, page string, found array<string>").dropDuplicates(["host", "page"])
    counts = texts.select("host", F.explode("found").alias("text")).groupBy("host", "text").agg(F.count("*").alias("n"))
    best = counts.groupBy("host", F.substring_index("text", " ", 1).alias("place")).agg(
        F.sum("n").alias("total"), F.max(F.struct("n", "text")).alias("most"))
    return best.where((F.col("most.n") >= PAGES) & (F.col("most.n") >= SAME * F.col("total"))).groupBy("host").agg(
        F.collect_list("most.text").alias("fixed"))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text and n_chars. Null html gives an empty text.

    A host's template is learnt from all its pages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, model, fixed in zip(*(batch.column(c).to_pylist() for c in ("html", "model", "fixed"))):
                root, blocks = parse(page or "")
                known = set(fixed or ())
                texts.append(main_text(blocks, {n for n, place in places(root, model).items() if place in known}
                                       if known else set()))
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64())})

    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/:?#]*)", 1), F.lit("")).alias("host")
    hosted = pages.select("page_id", "url", "html", host)
    known = hosted.join(_stored(models(hosted)), "host", "left")
    return known.join(_stored(templates(known)), "host", "left").select("page_id", "url", "html", "model", "fixed").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract(read(spark, folder, "pages"))
