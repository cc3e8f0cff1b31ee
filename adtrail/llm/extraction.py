"""Extract the main text of web pages with the help of a site style tree.

The pages of a host are merged by the structure of their elements.  A branch whose layout
and content are the same on most pages is template; one that differs from page to page is
content; standing in an article or main element speaks for a branch too.  Branches of low
importance are removed from each page, as are those whose tag or class says that they are
menus, notices, adverts, forms, comments and the like.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm import hashing
from adtrail.llm.tables import sized
from adtrail.session import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?"
    # Only a quote after '=' opens a quoted value; one that never closes is part of the value.
    r"(?:</\1\s*>|$)|<(/?)([a-z][\w:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*))*+)(?:>|\Z)|"
    r"<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s/>=]++)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
# An id of one page alone holds a number or a whole title, a class of one page a long number.
_OWN_ID = re.compile(r"\d|(?:[^_-]+[_-]+){3}")
_OWN_CLASS = re.compile(r"\d{3}")
_INLINE = frozenset("a abbr b big br cite code del em font i img ins kbd label mark q s small "
                    "span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BESIDE = frozenset("nav footer aside form button select dialog head menu".split())
# Classes, ids and roles that mark a branch as something beside the article.
_BESIDE_NAME = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|"
                r"newsletter|subscribe|popup|modal|sidebar|menu|nav\w*|breadcrumbs?|"
                r"footer|comments?|disqus|related|share|social|widget|complementary|contentinfo)")
_BESIDE_NAMES = re.compile(rf"(?<!\S){_BESIDE_NAME}(?:[_-]+{_BESIDE_NAME})*(?!\S)", re.I)
# Weight of what a branch says against how it is laid out, and the least importance kept.
CONTENT_WEIGHT = 0.8
# What an article or main element adds to the importance of the branches in it.
ARTICLE_WEIGHT = 0.25
LEAST_IMPORTANCE = 0.35


def _names(attributes: str) -> tuple[str, str]:
    """An element's classes, id and role, and those of them that other pages can share."""
    names, shared = [], []
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            own = _OWN_ID if name == "id" else _OWN_CLASS
            found = "".join(values).split()
            names += found
            shared += [x for x in found if not own.search(x)]
    return " ".join(names), " ".join(shared)


def read_blocks(page: str) -> list[tuple[str, bool, str]]:
    """The page's text blocks in order: branch, whether it is in an article, text.

    Blocks of elements named as something beside the article are left out, unless the
    element is or holds the article: then its name only tells how the page is laid out.
    """
    blocks: list[tuple[str, bool, str, tuple[int, ...]]] = []
    # Tag, branch, in an article, left out, numbers of the named elements around.
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = []
    pieces: list[str] = []
    outside = ("", False, False, ())
    branch, inside, beside, named = outside
    n_named, holders = 0, set()

    def close_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text and not beside:
                blocks.append((branch, inside, text, named))
            pieces.clear()

    for token in _TOKEN.finditer(page):
        text = token[5]
        if text is not None:
            pieces.append(text)
            continue
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        close_block()
        if token[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in _VOID and not token[4].endswith("/"):
            # A new paragraph or list item ends the open one.
            if stack and stack[-1][0] in ("p", "li", "td", "tr", "dd", "dt") and (
                    stack[-1][0] in (tag, "p")):
                stack.pop()
            branch, inside, beside, named = stack[-1][1:] if stack else outside
            names, shared = _names(token[4])
            beside = beside or tag in _BESIDE or (tag == "header" and not inside)
            if tag in ("article", "main") and not inside:
                holders.update(named)
                inside = True
            elif names and tag != "body" and _BESIDE_NAMES.search(names):
                n_named += 1
                named = (*named, n_named)
            if not re.fullmatch("p|li|h[1-6]|html|body", tag):
                branch = f"{branch}>{tag}.{shared}" if shared else f"{branch}>{tag}"
            stack.append((tag, branch, inside, beside, named))
        branch, inside, beside, named = stack[-1][1:] if stack else outside
    close_block()
    return [block[:3] for block in blocks if holders.issuperset(block[3])]


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def low_branches(pages: DataFrame) -> DataFrame:
    """Branches of low importance in each host's style tree: (host, branches).

    ``pages`` has host and html.  For every branch, the entropy of its layouts over the
    host's pages and the spread of each of its texts are computed from counts; a text on
    one page alone tells most, one on all pages nothing.  Pages with the same blocks count
    once, so copies don't make an article look like template.  Hosts with a single page have
    no statistics and no row.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each page's branches: number of texts, then the hash of each distinct text."""
        for part in hashing.chunks(batches, "html", 16 << 20):
            rows = []
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                branches: dict[tuple[str, bool], list[int]] = {}
                for branch, inside, text in read_blocks(page or ""):
                    branches.setdefault((branch, inside), []).append(_number(text))
                number = _number(repr(branches))
                rows += [(host, number, *branch, [len(texts), *set(texts)])
                         for branch, texts in branches.items()]
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.int64())))],
                names=["host", "page", "branch", "inside", "features"])

    counted = (pages.select("host", "html").where("host IS NOT NULL").mapInArrow(
        features, "host string, page long, branch string, inside boolean, features array<long>")
        .dropDuplicates(["host", "page", "branch", "inside"])
        .select("host", "branch", "inside", F.posexplode("features").alias("nth", "feature"))
        .groupBy("host", "branch", "inside", (F.col("nth") == 0).alias("layout"), "feature")
        .agg(F.count("*").alias("n")))
    branches = counted.groupBy("host", "branch", "inside").agg(
        F.sum(F.when(F.col("layout"), F.col("n"))).alias("pages"),
        F.sum(F.when(F.col("layout"), F.col("n") * F.log("n"))).alias("layouts"),
        F.avg(F.when(~F.col("layout"), F.log("n"))).alias("spread")).where("pages > 1")
    log_pages = F.log("pages")
    layout = 1 - F.col("layouts") / F.col("pages") / log_pages
    content = 1 - F.col("spread") / log_pages
    importance = ((1 - CONTENT_WEIGHT) * layout + CONTENT_WEIGHT * content
                  + F.when(F.col("inside"), ARTICLE_WEIGHT).otherwise(0.0))
    return branches.groupBy("host").agg(
        F.collect_set(F.when(importance < LEAST_IMPORTANCE, F.col("branch"))).alias("branches"))


def main_blocks(blocks: list[tuple[str, bool, str]], low: list[str] | None) -> list[str]:
    """Texts of a page's important blocks; ``low`` is None for a host without statistics.

    Where the style tree tells no block of the page from another, an article or main
    element decides if it holds most of the text.
    """
    kept = [text for branch, _, text in blocks if branch not in low] if low is not None else []
    if kept:
        return kept
    texts = [text for _, _, text in blocks]
    article = [text for _, inside, text in blocks if inside]
    return article if 2 * sum(map(len, article)) > sum(map(len, texts)) else texts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``pages`` (page_id, url, html) with the main text of each: text and n_chars.

    A page gives the blocks of all its important branches.  Character references are decoded,
    white space within a block becomes one space, and blocks are joined by a line feed.  A null or empty page, or one
    without main text, gives an empty text; a null url only means no host statistics.
    """
    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    low = materialize(low_branches(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.chunks(batches, "html", 16 << 20):
            texts = []
            for page, low in zip(part.column("html").to_pylist(), part.column("branches").to_pylist()):
                texts.append("\n".join(main_blocks(read_blocks(page or ""), low)))
            yield pa.record_batch([part.column("page_id"), part.column("url"),
                                   pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    width = "64 + aggregate(branches, 0L, (n, branch) -> n + 16 + octet_length(branch))"
    return pages.join(sized(low, width), "host", "left").select(
        "page_id", "url", "html", "branches").mapInArrow(
            extract, "page_id long, url string, text string, n_chars long")
