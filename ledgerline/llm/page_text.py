"""The main text of web pages, found by what the pages of a host have in common.

Every page scores its containers by their running text.  The scores are added up per host under each
container's path of tags and classes, without digits, and the host's best path tells where the main
text of all its pages stands.  Headlines and further parts of the article may stand around that
container; they are told from the site's own texts, which are the same on every page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|/?[a-z][^>]*+(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements whose content is never markup.
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold other blocks and make up a path.
_CONTAINERS = frozenset("html body main article section div table tbody tr td ul ol dl blockquote figure".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NOISE_ELEMENTS = frozenset("head nav header footer aside form button select svg menu dialog".split())
_BLOCKS = _CONTAINERS | _NOISE_ELEMENTS | _HEADINGS | frozenset(
    "p li dt dd pre hr address figcaption th caption thead tfoot details summary fieldset legend hgroup center".split()
)
#: Words in a class, id or role that mark menus, notices, adverts, reader comments and the like.
_NOISE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu modal "
    "nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar social sponsored subscribe widget".split()
)
#: Words that say where such an element stands or what it consists of; any other word names something else, as in related-work.
_PLAIN_WORDS = frozenset(
    "area article aside bar block bottom box button buttons category container content entry first form global inline inner items item large last "
    "left link links list main mobile module outer page panel post posts primary right secondary section site slot small sticky text top unit wrap wrapper".split()
)
#: Names that tell what an element has beside or below it, such as has-sidebar or comments-open, not what it is.
_STATE = re.compile(r"(?:has|with|without|no)[-_]\S*|\S*[-_](?:open|closed)")
#: Characters of a block that is running text wherever it stands.
RUNNING_CHARS = 80


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int
    heading: bool = False

    @property
    def worth(self) -> int:
        return max(len(self.text) - 2 * self.linked, 0)


def _names(attributes: str) -> list[str]:
    return " ".join("".join(m) for m in _NAMED.findall(attributes)).lower().split()


def _named_noise(names: list[str], in_article: bool = False) -> bool:
    """Whether a name consists of words for noise, with or without plain ones."""
    words = _NOISE_WORDS - {"header"} if in_article else _NOISE_WORDS
    parts = [set(re.split(r"[^a-z]+", name)) - {""} for name in names if not _STATE.fullmatch(name)]
    return any(not words.isdisjoint(own) and own <= words | _PLAIN_WORDS for own in parts)


def _step(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """An element's part of a path, and whether it is noise.

    The page, its main part and its articles are no noise whatever their names; only an article inside
    another one can be, as readers' comments are.  An article's own header holds its headline.
    """
    names = _names(attributes)
    noise = tag in _NOISE_ELEMENTS and not (in_article and tag == "header")
    if tag not in ("html", "body", "main") and (tag != "article" or in_article):
        noise = noise or _named_noise(names, in_article)
    return ".".join([tag, *sorted({re.sub(r"[0-9>]+", "", name) for name in names} - {""})]), noise


def blocks(html: str) -> list[Block]:
    """The blocks of text in page order, without noise; open or missing end tags do no harm."""
    found: list[Block] = []
    stack: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    linked = in_link = at = 0
    heading = False
    # A paragraph or a part of a line that is noise, and how many elements of its name are open.
    hidden, depth = "", 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(tuple(step for _, step, _ in stack), text, linked, heading))
        parts.clear()
        linked = 0

    while at < len(html):
        mark = _TAG.search(html, at)
        piece = html[at : mark.start() if mark else len(html)]
        if piece and not hidden and not any(noise for *_, noise in stack):
            parts.append(piece)
            linked += len(piece) * (in_link > 0)
        if not mark:
            break
        at, tag = mark.end(), (mark[2] or "").lower()
        if hidden and tag == hidden and tag not in _BLOCKS:
            depth += -1 if mark[1] else 1
            hidden = hidden if depth else ""
        elif tag in _BLOCKS:
            hidden = ""
        if not hidden and not mark[1] and mark[3] and tag not in _CONTAINERS | _VOID | _RAW | _NOISE_ELEMENTS and _named_noise(_names(mark[3]), True):
            hidden, depth = tag, 1
        if tag == "a":
            in_link = 0 if mark[1] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in _RAW and not mark[1]:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        elif tag in _BLOCKS:
            end_block()
            heading = tag in _HEADINGS and not mark[1]
            if mark[1]:
                place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if place is not None:
                    del stack[place:]
            elif tag in _CONTAINERS or tag in _NOISE_ELEMENTS:
                stack.append((tag, *_step(tag, mark[3] or "", any(open_tag == "article" for open_tag, *_ in stack))))
    end_block()
    return found


def container_scores(found: list[Block]) -> dict[str, int]:
    """Thousandths of the page's running text that each container holds; a container farther out counts half."""
    scores: dict[tuple[str, ...], float] = {}
    for block in found:
        for out in range(len(block.path)):
            path = block.path[: len(block.path) - out]
            scores[path] = scores.get(path, 0) + block.worth / 2**out
    total = sum(b.worth for b in found)
    return {">".join(path): int(1000 * score / total) for path, score in scores.items()} if total else {}


def container_digests(found: list[Block]) -> dict[str, int]:
    """A number for the text in each container; equal texts have equal numbers."""
    digests: dict[tuple[str, ...], int] = {}
    for block in found:
        own = crc32(block.text.encode("utf-8", "surrogatepass"))
        for end in range(1, len(block.path) + 1):
            digests[block.path[:end]] = (digests.get(block.path[:end], 0) * 1_000_003 + own) % (1 << 61)
    return {">".join(path): digest for path, digest in digests.items()}


def _around(found: list[Block], main: tuple[str, ...], fixed: frozenset[str]) -> set[tuple[str, ...]]:
    """The containers around ``main`` that hold more of its article, each as the path where it leaves that of ``main``.

    Inside an article, or beside ``main`` in a container below the page's body, this is all that is not mostly links, and so is text that
    stands in no container of its own; elsewhere it takes a heading or running text.
    """
    beside = main[:-1] if len(main) > 1 and main[-2].split(".")[0] not in ("html", "body", "main") else None
    parts: dict[tuple[str, ...], list[Block]] = {}
    for block in found:
        parts.setdefault(_leaves(block.path, main), []).append(block)

    def belongs(path: tuple[str, ...], own: list[Block]) -> bool:
        on_the_way = path == main[: len(path)]
        if sum(len(b.text) - 2 * b.linked for b in own) <= 0 or ">".join(path) in fixed or not on_the_way and _named_noise(path[-1].split("."), True):
            return False
        shared = path if on_the_way else path[:-1]
        return on_the_way or shared == beside or any(step.split(".")[0] == "article" for step in shared) or any(b.heading or b.worth >= RUNNING_CHARS for b in own)

    return {path for path, own in parts.items() if belongs(path, own)}


def _leaves(path: tuple[str, ...], main: tuple[str, ...]) -> tuple[str, ...]:
    """``path`` up to its first step that is not on the way to ``main``."""
    same = next((i for i, (x, y) in enumerate(zip(path, main)) if x != y), min(len(path), len(main)))
    return path[: same + 1]


def main_text(html: str | None, host_path: str | None, fixed: list[str] | None = None) -> str:
    """The article in and around the host's winning path, or the page's own best container if the page lacks it.

    ``fixed`` are the containers that hold the same text on all pages of the host.
    """
    found = blocks(html or "")
    paths = [">".join(b.path) + ">" for b in found]
    if not host_path or not any(p.startswith(host_path + ">") for p in paths):
        own = container_scores(found)
        host_path = max(own, key=lambda p: (own[p], p)) if own else None
    if host_path is None:
        return "\n\n".join(b.text for b in found)
    main = tuple(host_path.split(">"))
    outside = [b for b in found if b.path[: len(main)] != main]
    # On a host whose pages are all alike, equal texts tell nothing.
    around = _around(outside, main, frozenset(() if host_path in (fixed or ()) else fixed or ()))
    return "\n\n".join(b.text for b in found if b.path[: len(main)] == main or _leaves(b.path, main) in around)


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path, fixed) from all pages (host, html) of a host.

    ``path`` is the container path that holds most running text, ``fixed`` are those with the same text on several pages and no other.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                found = blocks(html or "")
                digests = container_digests(found)
                rows += [(host, path, score, digests[path]) for path, score in container_scores(found).items()]
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "path", "score", "digest"])

    votes = pages.select("host", F.col("html").cast("string")).mapInArrow(vote, "host string, path string, score long, digest long")
    totals = votes.groupBy("host", "path").agg(
        F.sum("score").alias("score"), ((F.count("*") > 1) & (F.min("digest") == F.max("digest"))).alias("same")
    )
    return totals.groupBy("host").agg(
        F.max_by("path", F.struct("score", "path")).alias("path"), F.collect_list(F.when(F.col("same"), F.col("path"))).alias("fixed")
    )


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, ...) with ``text``, the main text; columns text, host, path and fixed are replaced or left out.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by an empty line.  A null or empty page has an empty text.  Pages without a url vote together.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    named = pages.drop("text", "path", "fixed").withColumn("host", host)
    paths = stored(host_paths(named), "host_paths")

    @F.arrow_udf("string")
    def extract(html: pa.Array, path: pa.Array, fixed: pa.Array) -> pa.Array:
        return pa.array(list(map(main_text, html.to_pylist(), path.to_pylist(), fixed.to_pylist())), pa.string())

    return named.join(paths, "host", "left").withColumn("text", extract(F.col("html").cast("string"), "path", "fixed")).drop("host", "path", "fixed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = with_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
