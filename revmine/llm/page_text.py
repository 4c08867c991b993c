"""Extracts the main text of web pages.

Elements that name their purpose are taken at their word: text in an article or
main element is content; menus, footers, adverts and the like are not. For all
other text the site decides. The pages of a host are merged into one style tree,
whose nodes are the paths of elements. A node's importance is the entropy of the
texts in its branch (content) and of the sequences of elements under it
(presentation): a notice that is the same on every page tells nothing, and its
whole branch is removed; what differs from page to page stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.corpus import read
from revmine.session import materialize

#: The importance (0 to 1) that some node of a branch needs for the branch to stay.
LEAST_IMPORTANCE = 0.3
#: Weight that a branch's texts keep for each sequence of elements found at its top: the more sequences, the more they tell.
CONTENT_WEIGHT = 0.9
#: Elements nested deeper count as part of the one at this depth.
DEPTH = 100
#: Characters of dull branches, over all hosts, up to which every task gets them all and no page is shuffled.
BROADCAST_CHARS = 10_000_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|annotation)\b(?>[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg|object|select|annotation|canvas|audio|video)\b(?>[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)/?>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CAMEL = re.compile(r"([a-z])([A-Z])")

#: Elements that only mark up text inside a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr "
                    "math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle mspace".split())
_EMPTY = frozenset("area base col embed hr img input link meta param source track wbr br".split())
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tfoot tr td th caption figure figcaption hr article main center".split())
_NOISE = frozenset("nav header footer aside form button menu dialog fieldset head".split())
#: Words in class, id or role that name something other than the main text.
_NOISE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices notification popup promo promotion related replies respond search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
#: First words of a name that tell what its element has around it, and last words that only tell its form or place.
_HAS, _FORM = frozenset("has have with without no not is".split()), frozenset(
    "area bar block body bottom box col column container content group holder inner item items left link links list main outer panel region right row section top wrap wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An open element of the key's kind ends where one of these begins.
_ENDS = {"p": _TEXT - {"td", "th", "tr"} | {"div", "section"} | _NOISE, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

CONTENT, OPEN = 1, 0
#: Separates the elements of a path, and stands for the text right in an element.
_STEP, _OWN_TEXT = "\n", "#"


def names_noise(names: str) -> bool:
    """Whether a class, id or role names something other than the main text.

    The last word of a name says what it is: ``share-price`` is a price, ``cookie-banner`` a banner. Words for form or place at
    its end don't count, as in ``comment-list``, and ``has-sidebar`` tells of a neighbour.
    """
    for name in names.split():
        parts = [w for w in re.split(r"[^a-z]+", _CAMEL.sub(r"\1 \2", name).lower()) if w]
        while len(parts) > 1 and parts[-1] in _FORM:
            parts.pop()
        if parts and parts[-1] in _NOISE_NAMES and parts[0] not in _HAS:
            return True
    return False


def blocks(page: str) -> list[tuple[int, str, str]]:
    """A page's text blocks in order: CONTENT or OPEN (for the site to decide), path of elements (if OPEN), text.

    Text that its elements mark as something else is left out. A name doesn't remove an element that holds the only article.
    """
    return parse(page)[0]


def parse(page: str) -> tuple[list[tuple[int, str, str]], list[tuple[str, str]]]:
    """A page's ``blocks``, and the path and child elements of each element that the site decides on."""
    found, nodes, hidden = _blocks(page, True)
    if hidden and not any(b[0] == CONTENT for b in found):
        found, nodes, _ = _blocks(page, False)
    if all(b[0] == CONTENT for b in found):
        return [(CONTENT, "", text) for _, _, text in found], []
    paths, depths, children = [""], [0], [[]]
    for above, label, name, verdict in nodes[1:]:
        deep = depths[above] >= DEPTH
        paths.append(paths[above] if deep else f"{paths[above]}{_STEP}{label}" if above else label)
        depths.append(depths[above] + 1)
        children.append([] if verdict == OPEN and not deep else None)
        if children[above] is not None:
            children[above].append(name)
    return ([(verdict, f"{paths[node]}{_STEP}{_OWN_TEXT}" if verdict == OPEN else "", text) for verdict, node, text in found],
            [(path, " ".join(names)) for path, names in zip(paths[1:], children[1:]) if names is not None])


def _blocks(page: str, trusted: bool) -> tuple[list[tuple[int, int, str]], list[tuple[int, str, str, int | None]], bool]:
    """The blocks with their elements' numbers, the elements, and whether an article lies in one that is left out.

    Names around articles count only if ``trusted``.
    """
    out: list[tuple[int, int, str, bool]] = []
    # number of the element around it, label, element, verdict
    nodes: list[tuple[int, str, str, int | None]] = [(0, "", "", OPEN)]
    # element, its number, verdict (None: noise, else CONTENT or OPEN), whether in an article, text before it if it stands within a block
    stack: list[tuple[str, int, int | None, bool, list[str] | None]] = []
    parts: list[str] = []
    hidden = False

    def flush() -> None:
        verdict = stack[-1][2] if stack else OPEN
        if parts and verdict is not None:
            text = " ".join("".join(parts).split())
            if text:
                out.append((verdict, stack[-1][1] if stack else 0, text, bool(stack) and stack[-1][3]))
        parts.clear()

    def close(i: int) -> None:
        while len(stack) > i:
            before = stack.pop()[4]
            if before is not None:
                parts[:] = before
                if len(stack) > i:
                    flush()

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(html.unescape(page[at:m.start()]))
        at = m.end()
        name = m[3]
        if not name:
            continue
        name = name.lower()
        names = ""
        if m[4] and not m[2] and "=" in m[4]:
            names = " ".join(" ".join(x.strip("\"'") for x in _NAMES.findall(m[4])).split())
        above, inside = stack[-1][2:4] if stack else (OPEN, False)
        noisy = bool(names) and (trusted or inside) and names_noise(names)
        if name in _INLINE:
            if m[2]:
                near = [i for i in range(max(0, len(stack) - 3), len(stack)) if stack[i][0] == name]
                if near:
                    close(near[-1])
            elif name == "br":
                parts.append(" ")
            elif noisy and name not in _EMPTY:
                stack.append((name, stack[-1][1] if stack else 0, None, inside, parts[:]))
                parts.clear()
            continue
        flush()
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    close(i)
                    break
            continue
        if name in _EMPTY:
            continue
        while stack and name in _ENDS.get(stack[-1][0], ()):
            stack.pop()
        above, inside = stack[-1][2:4] if stack else (OPEN, False)
        own = name in ("article", "main")
        hidden |= own and above is None
        if inside and name in _HEADINGS and stack[-1][0] == "header" and not noisy:
            verdict = CONTENT  # the article's own headline
        elif above is None or name in _NOISE or noisy and (inside or name not in ("body", "html", "article", "main")):
            verdict = None
        elif own or inside and name in _TEXT:
            verdict = CONTENT
        else:
            verdict = OPEN
        nodes.append((stack[-1][1] if stack else 0, f"{name}.{names}" if names else name, name, verdict))
        stack.append((name, len(nodes) - 1, verdict, inside or own, None))
    parts.append(html.unescape(page[at:]))
    flush()
    close(0)
    # what stands outside the article is not part of it
    article = any(b[0] == CONTENT for b in out)
    return [b[:3] for b in out if b[3] or not article], nodes, hidden


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))


def _branches(path: str) -> Column:
    """The paths of a node and of all nodes above it."""
    steps = F.split(path, _STEP)
    return F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), _STEP))


def _shown(pages: DataFrame) -> DataFrame:
    """(host, page, path, is_text, value): the different texts and element sequences of each page's nodes. Equal pages are one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, page in enumerate(batch.column("html").to_pylist()):
                found, elements = parse(page or "")
                rows += [(i, path, True, text) for verdict, path, text in found if verdict == OPEN]
                rows += [(i, path, False, names) for path, names in elements]
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(at), batch.column("page").take(at), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.bool_()), pa.array([r[3] for r in rows], pa.string())], ["host", "page", "path", "is_text", "value"])

    seen = pages.select(_host().alias("host"), F.xxhash64("html").alias("page"), "html").mapInArrow(
        scan, "host string, page long, path string, is_text boolean, value string").withColumn("value", F.xxhash64("value"))
    # a text belongs to every branch that it is in, a sequence to its own node
    return seen.withColumn("path", F.explode(F.when(F.col("is_text"), _branches("path")).otherwise(F.array("path")))).distinct()


def _entropy(of: Column) -> Column:
    """0 if all pages show the same, 1 if no two do; ``n`` pages show each value."""
    total = F.sum(F.when(of, F.col("n")))
    return F.when(total > 1, 1 - F.sum(F.when(of, F.col("n") * F.log("n"))) / (total * F.log(total))).otherwise(0.0)


def dull_branches(pages: DataFrame) -> DataFrame:
    """(host, paths): the branches of each host's style tree in which no node is important enough.

    A node that only one page has tells nothing by itself, so it goes or stays with the branch it is in.
    """
    counts = _shown(pages).groupBy("host", "path", "is_text", "value").agg(F.count(F.lit(1)).alias("n"), F.min("page").alias("first"), F.max("page").alias("last"))
    texts, sequences = F.col("is_text"), ~F.col("is_text")
    nodes = counts.groupBy("host", "path").agg(
        _entropy(texts).alias("content"), _entropy(sequences).alias("presentation"), F.count_if(sequences).alias("different"),
        (F.min("first") < F.max("last")).alias("compared"))
    weight = F.pow(F.lit(CONTENT_WEIGHT), F.col("different"))
    importance = F.when(F.col("compared"), weight * F.col("content") + (1 - weight) * F.col("presentation"))
    branches = nodes.select("host", F.explode(_branches("path")).alias("path"), importance.alias("importance")).groupBy("host", "path").agg(F.max("importance").alias("most"))
    return branches.where(F.col("most") < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_list("path").alias("paths"))


def _kept(page: str, dull: set[str]) -> str:
    """The text of a page without its dull branches. If nothing were left, the page repeats another one and keeps its text."""
    found = blocks(page)
    if not dull:
        return "\n".join(b[2] for b in found)
    kept = [text for verdict, path, text in found if verdict == CONTENT or dull.isdisjoint(accumulate(path.split(_STEP), lambda a, b: f"{a}{_STEP}{b}"))]
    return "\n".join(kept or [b[2] for b in found])


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and ``text``, its blocks joined by line feeds.

    Character references are decoded and white space inside a block is one space. A null page, or one
    without content, has an empty text. Pages without a host share one tree; repeated pages give a row
    each but count once in it. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_kept(page or "", set(dull or ())) for page, dull in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    dull = materialize(dull_branches(pages).withColumnRenamed("host", "_host"))
    chars = dull.agg(F.sum(F.length("_host") + F.length(F.array_join("paths", _STEP)))).first()[0] or 0
    if chars <= BROADCAST_CHARS:
        dull = F.broadcast(dull)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html", _host().alias("_host")).join(dull, "_host", "left").select(
        "page_id", "url", "html", "paths").mapInArrow(extract, "page_id long, url string, text string")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
