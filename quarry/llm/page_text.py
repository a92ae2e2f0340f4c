"""The main text of web pages, from container paths that the pages of a host agree on.

Every page scores its containers by the text they hold outside links and away from
menus, notices and the like, and votes for the path of the best one, widened to the
article or parent that holds more text beside it.  A path names
tags with their classes; digits in class names are left out, so numbered variants
fall together.  Spark counts the votes of each host, and every page is then read
again under its host's winning path.  A page that has no such container uses its
own best one.  Blocks that stand word for word on most pages of a host, such as a
sidebar without a telling name, are left out.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.llm.words import text_slices

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|math)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
#: Quotes count only after an equals sign, as in browsers; elsewhere they are part of a name.
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")

#: Tags that separate blocks of text; of these, containers may hold the main text.
CONTAINERS = frozenset("body div main article section td center blockquote".split())
BLOCKS = CONTAINERS | frozenset(
    "html head title p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption pre figure figcaption "
    "nav header footer aside form fieldset address details summary dialog menu button label hr br option".split())
_VOID = frozenset("br hr img input meta link base area col embed source track wbr param".split())
#: Opening one of these ends an open one of the same row.
_SIBLINGS = {tag: row for row in (("p",), ("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for tag in row}
_ENDS_PARAGRAPH = BLOCKS - {"br", "button", "label", "option"}

#: Parts of a page that are never main text, by tag, and by words in class, id or role.
SKIPPED_TAGS = frozenset("head title nav footer aside form menu button dialog label".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside menu nav "
    "navbar navigation breadcrumb breadcrumbs footer masthead topbar toolbar cookie cookies consent notice notices gdpr "
    "popup modal overlay comment comments disqus replies respond share sharing social related recommended newsletter "
    "subscribe signup login search pagination pager widget skip complementary contentinfo disclaimer copyright "
    "alert tags hidden".split())
#: Words that may stand beside those in an id; ids with other words name what a section is about.
_NEUTRAL = frozenset("area bar block box col column container content inner left list main outer right section top wrap wrapper".split())
#: Of the names, those that also hide a part of a line.
_SKIPPED_INLINE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion skip hidden".split())
_INLINE = frozenset("a abbr b big cite em font i ins mark q s small span strong sub sup u".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A block is furniture if so many different pages of its host have it, and at least half of them.
LEAST_REPEATS = 3
#: The path of a whole page, which is a container if it has no other.
ROOT = "."
#: How much more the text of these containers counts.
_FAVOURED = {"article": 1.5, "main": 1.3}


@dataclass
class _Node:
    tag: str
    path: str
    parent: int
    skipped: bool
    in_article: bool = False
    chars: float = 0


def _names(attributes: str) -> dict[str, str]:
    """Class, id and role; of repeated attributes the first counts."""
    found: dict[str, str] = {}
    for name, x, y, z in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role"):
            found.setdefault(name, (x or y or z).lower())
    return found


def _words(value: str) -> set[str]:
    return set(re.split(r"[^a-z]+", value)) - {""}


def _is_skipped(tag: str, names: dict[str, str], in_article: bool) -> bool:
    if tag in SKIPPED_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    if _words(names.get("class", "")) & SKIPPED_NAMES or _words(names.get("role", "")) & SKIPPED_NAMES:
        return True
    own = _words(names.get("id", "")) if tag not in _HEADINGS else set()
    return bool(own & SKIPPED_NAMES) and own <= SKIPPED_NAMES | _NEUTRAL


def parse(page: str) -> tuple[list[_Node], list[tuple[int, str, bool]]]:
    """The block elements of a page, and its text as (element, text, whether it is a link) in order.

    An empty text stands for the border of a block.
    """
    nodes = [_Node("", ROOT, -1, False)]
    texts: list[tuple[int, str, bool]] = []
    at, upto, link = 0, 0, False
    opened: Counter[str] = Counter()

    def close(node: int) -> int:
        """End ``node`` and all that is open inside it."""
        inner = at
        while inner != nodes[node].parent:
            opened[nodes[inner].tag] -= 1
            inner = nodes[inner].parent
        return inner

    def open_node(tag: str, path: str, skipped: bool, in_article: bool) -> int:
        opened[tag] += 1
        nodes.append(_Node(tag, path, at, skipped, in_article))
        return len(nodes) - 1

    for found in _MARKUP.finditer(page):
        if found.start() > upto:
            if nodes[at].tag == "head" and not page[upto:found.start()].isspace():
                at = close(at)  # text ends an open head
            texts.append((at, html.unescape(page[upto:found.start()]), link))
        upto = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            link = not found["end"]
        if tag in _INLINE:
            # Only skipped parts of a line are elements, and what has the same tag inside them.
            if found["end"]:
                at = close(at) if nodes[at].tag == tag else at
            elif nodes[at].tag == tag or found["attributes"] and _words(_names(found["attributes"]).get("class", "")) & _SKIPPED_INLINE:
                at = open_node(tag, nodes[at].path, True, nodes[at].in_article)
            continue
        if tag not in BLOCKS:
            continue
        texts.append((at, "", False))
        if found["end"]:
            if opened[tag]:
                node = at
                while nodes[node].tag != tag:
                    node = nodes[node].parent
                at, link = close(node), False
            continue
        if nodes[at].tag == "head" and tag != "title":
            at = close(at)
        if tag in _VOID:
            continue
        if tag in _ENDS_PARAGRAPH and nodes[at].tag == "p":
            at = close(at)
        if nodes[at].tag in _SIBLINGS.get(tag, ()):
            at = close(at)
        names = _names(found["attributes"] or "")
        path = nodes[at].path
        if tag in CONTAINERS:
            step = ".".join([tag, *sorted(set(re.sub(r"[0-9]+", "", names.get("class", "")).split()))])
            # A digest, so that paths of deeply nested elements stay short.
            path = f"{tag}-{_digest(f'{path}/{step}'):016x}"
        at = open_node(tag, path, nodes[at].skipped or _is_skipped(tag, names, nodes[at].in_article),
                       nodes[at].in_article or tag in _FAVOURED)
    if upto < len(page):
        if nodes[at].tag == "head":
            at = close(at)
        texts.append((at, html.unescape(page[upto:]), link))
    return nodes, texts


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()) >> 1


def _summed(nodes: list[_Node], own: list) -> list:
    """For each element the sum over itself and all inside it; elements come after what encloses them."""
    for k in range(len(nodes) - 1, 0, -1):
        own[nodes[k].parent] += own[k]
    return own


def blocks(nodes: list[_Node], texts: list[tuple[int, str, bool]]) -> list[int]:
    """A digest of the text of every element, 0 if it has none; equal texts have equal ones on all pages."""
    own = [0] * len(nodes)
    for node, text, _ in texts:
        if text := text.strip():
            own[node] += _digest(text)
    return [total & (1 << 62) - 1 for total in _summed(nodes, own)]


def _container(nodes: list[_Node], node: int) -> int:
    while node and nodes[node].tag not in CONTAINERS:
        node = nodes[node].parent
    return node


def _widened(nodes: list[_Node], path: str, sizes: dict[str, float]) -> str:
    """The path of the article or main part around a container; without one, that of the parent with the most text."""
    at = next(k for k, node in enumerate(nodes) if node.path == path and node.tag in CONTAINERS)
    above = []
    while at:
        above.append(nodes[at].path)
        if nodes[at].tag in _FAVOURED:
            return nodes[at].path
        at = _container(nodes, nodes[at].parent)
    above.append(ROOT)
    return max(above, key=lambda p: sizes.get(p, 0))


def best_path(nodes: list[_Node], texts: list[tuple[int, str, bool]]) -> str:
    """The path of the main text: the container with the most text, and what encloses it and more text.

    What a container holds counts half for its parent when they compete.
    """
    own = [0.0] * len(nodes)
    for node, text, link in texts:
        if text and not nodes[node].skipped:
            size = len(text.strip()) * (-0.5 if link and nodes[node].tag != "h1" else 1)
            own[node] += size
            at, share = _container(nodes, node), 1.0
            while at and share > 0.2:
                nodes[at].chars += size * share * _FAVOURED.get(nodes[at].tag, 1)
                at, share = _container(nodes, nodes[at].parent), share / 2
    sizes: dict[str, float] = {}
    for node, size in zip(nodes, _summed(nodes, own)):
        if node.tag in CONTAINERS or node.path == ROOT and node.parent < 0:
            sizes[node.path] = sizes.get(node.path, 0) + size
    totals: dict[str, float] = {}
    for node in nodes[1:]:
        if node.tag in CONTAINERS and node.chars > 0:
            totals[node.path] = totals.get(node.path, 0) + node.chars
    return _widened(nodes, max(totals, key=totals.__getitem__), sizes) if totals else ROOT if sizes.get(ROOT, 0) > 0 else ""


def text_at(nodes: list[_Node], texts: list[tuple[int, str, bool]], path: str, furniture: frozenset[int] = frozenset()) -> str:
    """The text of all containers with this path, without skipped parts and furniture; blocks are joined by one space."""
    repeated = [d in furniture for d in blocks(nodes, texts)] if furniture else [False] * len(nodes)
    inside, left_out = [False] * len(nodes), [False] * len(nodes)
    for k, node in enumerate(nodes):
        left_out[k] = node.skipped or k > 0 and left_out[node.parent] or repeated[k] and _may_repeat(node)
        inside[k] = not left_out[k] and ((inside[node.parent] if k else path == ROOT) or node.tag in CONTAINERS and node.path == path)
    return " ".join("".join(text or " " for node, text, _ in texts if inside[node] or not text).split())


def _may_repeat(node: _Node) -> bool:
    return node.tag in CONTAINERS and node.tag not in ("body", "main", "article") and not node.in_article


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_slices(batch.column(1)):
            paths, whole, parts = [], [], []
            for page in batch.column(1).slice(start, end - start).to_pylist():
                nodes, texts = parse(page or "")
                digests = blocks(nodes, texts)
                paths.append(best_path(nodes, texts))
                whole.append(digests[0])
                parts.append(sorted({d for node, d in zip(nodes, digests) if d and not node.skipped and _may_repeat(node)}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), pa.array(paths, pa.string()), pa.array(whole, pa.int64()),
                 pa.array(parts, pa.list_(pa.int64()))], ["host", "path", "page", "blocks"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_slices(batch.column(1)):
            rows, pages, paths, repeated = (c.slice(start, end - start) for c in batch.columns)
            found = []
            for page, path, listed in zip(pages.to_pylist(), paths.to_pylist(), repeated.to_pylist()):
                nodes, texts = parse(page or "")
                furniture = frozenset(listed or ())
                text = text_at(nodes, texts, path, furniture) if path else ""
                own = "" if text else best_path(nodes, texts)
                found.append(text or text_at(nodes, texts, own, furniture) or text_at(nodes, texts, own))
            yield pa.RecordBatch.from_arrays([rows, pa.array(found, pa.string())], ["row", "text"])


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def host_layouts(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """What the pages of each host agree on, as ``host, path, furniture``.

    ``path`` is the container path with the most votes; ties go to the smaller one.
    ``furniture`` lists digests of blocks on at least half of the host's pages.  Copies
    of a page count as one page there, so that an article copied many times stays.
    """
    votes = stored(pages.select(host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
                   .mapInArrow(_vote, "host string, path string, page long, blocks array<long>"), "page_votes")
    paths = (votes.where("path != ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
             .groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path")).alias("best")).select("host", "best.path"))
    different = votes.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    repeated = (votes.select("host", "page", F.explode("blocks").alias("block")).distinct()
                .groupBy("host", "block").agg(F.count(F.lit(1)).alias("on")).where(F.col("on") >= LEAST_REPEATS)
                .join(different, "host").where("2 * on >= pages").groupBy("host").agg(F.collect_list("block").alias("furniture")))
    return paths.join(repeated, "host", "left")


def page_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               html_column: str = "html") -> DataFrame:
    """Extract the main text of every page from its whole source.

    Returns one row per row of ``pages``: id, url and ``text``.  Character references
    are decoded, white space inside a block becomes one space, and blocks are joined
    by one space.  A null or empty page, and one without main text, has an empty text.
    Pages without a host vote together.
    """
    paths = stored(host_layouts(pages, url_column, html_column), "host_layouts")
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_column, url_column)}
    rows = (pages.select(F.struct(F.col(id_column).alias("id"), F.col(url_column).alias("url")).alias("row"),
                         F.col(html_column).alias("html"), host_of(F.col(url_column)).alias("host"))
            .join(paths, "host", "left").select("row", "html", "path", "furniture"))
    return (rows.mapInArrow(_extract, f"row struct<id:{kinds[id_column]}, url:{kinds[url_column]}>, text string")
            .select(F.col("row.id").alias(id_column), F.col("row.url").alias(url_column), "text"))
