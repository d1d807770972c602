"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  Each page's tree of block elements is aligned with a
reference page of its host by simple tree matching; the text of every aligned node is counted
over all pages of the host.  What most pages say at a node is part of the template, nodes whose
text varies are slots for content.  Menus, adverts and other blocks that their markup names as
such are never content, though their text may vary.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import hinted, pieces, texts_of, with_columns

#: A text is part of the template if about so many pages of a host that differ elsewhere say it at one node,
#: and at least this share of all its pages.
AGREEING_PAGES = 8
AGREEING_SHARE = 0.5
#: Elements nested deeper than this count as one node when pages are aligned.
DEPTH = 100

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("iframe math noembed noframes noscript object script select style svg template textarea title".split())
#: Elements, and words in an element's class, id or role, that mark blocks beside the article.
ASIDE_TAGS = set("aside button dialog footer form head menu nav".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies discussion disqus footer masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promotion related respond search share sharing sidebar skip social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: A start tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
ENDS |= {"td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)

# A tag that another one interrupts is no tag.  Possessive parts never search again, so time grows with length.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>]++)*+)>", re.DOTALL
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

Path = tuple[str, ...]
Block = tuple[Path, bool, bool, str]


def page_blocks(source: str) -> list[Block]:
    """The text blocks of a page: element path, beside the article or not, inside it or not, text.

    Path steps are tag names with class and id words, without digits.
    """
    open_tags: list[tuple[str, str, bool, bool]] = []
    blocks: list[Block] = []
    words: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            _, _, beside, inside = open_tags[-1] if open_tags else ("", "", False, False)
            blocks.append((tuple(t[1] for t in open_tags[:DEPTH]), beside, inside, text))

    def close(tags: set[str]) -> None:
        if open_tags and open_tags[-1][0] in tags:
            open_tags.pop()

    at = 0
    while found := _MARKUP.search(source, at):
        words.append(source[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        flush()
        if found[1]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in ENDS_P:
            close({"p"})
        close(ENDS.get(tag, set()))
        if tag in VOID:
            continue
        names = re.findall(r"[a-z]+", " ".join(map("".join, _NAMES.findall(found[3]))).lower())
        _, _, beside, inside = open_tags[-1] if open_tags else ("", "", False, False)
        article = tag in ("article", "main")
        beside = beside or tag in ASIDE_TAGS or (tag == "header" and not inside)
        beside = beside or (tag not in ("html", "body") and not article and bool(ASIDE_WORDS.intersection(names)))
        open_tags.append((tag, ".".join([tag, *names]), beside, inside or article))
    words.append(source[at:])
    flush()
    return blocks


def skeleton(blocks: list[Block]) -> str:
    """The distinct element paths of a page in page order, one to a line."""
    return "\n".join(dict.fromkeys(">".join(b[0]) for b in blocks))


def _tree(paths: str) -> dict:
    root: dict = {}
    for path in paths.split("\n"):
        node = root
        for step in path.split(">"):
            node = node.setdefault(step, {})
    return root


def _match(one: dict, other: dict, path: str, to: str) -> tuple[int, list[tuple[str, str]]]:
    """Simple tree matching: the largest set of pairs of equal nodes that keeps parents and order."""
    left, right = list(one), list(other)
    row: list[tuple[int, list]] = [(0, [])] * (len(right) + 1)
    for a in left:
        new = [(0, [])]
        for j, b in enumerate(right):
            best = max(row[j + 1], new[j], key=lambda x: x[0])
            if a == b:
                size, pairs = _match(one[a], other[b], f"{path}>{a}", f"{to}>{b}")
                if row[j][0] + size + 1 > best[0]:
                    best = row[j][0] + size + 1, [*row[j][1], (f"{path}>{a}", f"{to}>{b}"), *pairs]
            new.append(best)
        row = new
    return row[-1]


@lru_cache(maxsize=4096)
def align(page: str, reference: str) -> dict[str, str]:
    """Map the paths of one skeleton to those of another, for the nodes that match."""
    if page == reference:
        return {path: path for path in page.split("\n")}
    return {a[1:]: b[1:] for a, b in _match(_tree(page), _tree(reference), "", "")[1]}


def _candidates(blocks: list[Block]) -> list[tuple[str, str]]:
    """Path and text of the blocks that may be content: those in the article if there is one."""
    inside = any(b[2] and not b[1] for b in blocks)
    return [(">".join(path), text) for path, beside, within, text in blocks if not beside and (within or not inside)]


def _slots(source: str, reference: str) -> list[tuple[str, str]]:
    """Content candidates as (node of the reference, text); nodes that it lacks start with ``+``."""
    blocks = page_blocks(source)
    to = align(skeleton(blocks), reference)
    return [(to.get(path, f"+{path}"), text) for path, text in _candidates(blocks)]


def _by_slot(source: str, reference: str) -> tuple[list[tuple[str, str]], dict[str, int]]:
    """The content candidates, and for each node a hash of it and of all that the page says there."""
    found = _slots(source, reference)
    texts: dict[str, list[str]] = {}
    for slot, text in found:
        texts.setdefault(slot, [slot]).append(text)
    return found, {slot: xxhash.xxh3_64_intdigest("\n".join(said)) >> 1 for slot, said in texts.items()}


def _unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def extract_pages(pages: DataFrame, agreeing: int = AGREEING_PAGES, share: float = AGREEING_SHARE) -> DataFrame:
    """Append ``text`` and ``n_chars`` (its code points) to pages with ``page_id``, ``url`` and ``html``.

    Blocks come in page order, one to a line.  What a page says at a node is dropped as template text if
    at least ``share`` of the host's pages say just that there, about ``agreeing`` or more of which differ
    elsewhere; so copies of one page don't empty each other, and odd pages don't hide the template.
    NULL or empty pages give an empty text; pages without a host share one template; repeated rows give
    equal texts.  Long pages are read whole, in time that grows with their length.  Input columns named
    like the new ones are replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    at, wrapper, constant = (_unused(pages, name) for name in ("_host", "_reference", "_fixed"))
    hosted = pages.withColumn(at, host)
    sources = hosted.select(F.col(at).alias("_host"), "page_id", "html")

    def skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            found = [skeleton(page_blocks(t)) for t in texts_of(piece, "html")]
            yield pa.RecordBatch.from_arrays([piece.column("_host"), pa.array(found)], names=["_host", "_reference"])

    first = hinted(sources.groupBy("_host").agg(F.min("page_id").alias("page_id")))
    references = (
        sources.join(first, ["_host", "page_id"])
        .select("_host", "html")
        .mapInArrow(skeletons, "_host string, _reference string")
        .groupBy("_host")
        .agg(F.min("_reference").alias("_reference"))
    )
    references = hinted(references)

    def said(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            rows = []
            hosts, refs = piece.column("_host").to_pylist(), texts_of(piece, "_reference")
            for host, source, ref in zip(hosts, texts_of(piece, "html"), refs):
                hashes = _by_slot(source, ref)[1].values()
                total = sum(hashes)
                rows += [(host, h, 1 << (total - h) % 2**61 % 63) for h in hashes]
            columns = list(zip(*rows)) or [[]] * 3
            kinds = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["_host", "said", "rest"])

    # The rest of each page sets one of 63 bits, so the bits count how many different pages agree, up to about 60.
    fixed = (
        sources.select("_host", "html")
        .join(references, "_host")
        .mapInArrow(said, "_host string, said long, rest long")
        .groupBy("_host", "said")
        .agg(F.count("*").alias("agree"), F.bit_count(F.expr("bit_or(rest)")).alias("rests"))
        .where(F.col("rests") >= min(agreeing, 40))
        .join(sources.groupBy("_host").agg(F.count("*").alias("pages")), "_host")
        .where(F.col("agree") >= share * F.col("pages"))
        .groupBy("_host")
        .agg(F.collect_list("said").alias("_fixed"))
    )
    wrappers = hinted(references.join(fixed, "_host", "left")).toDF(at, wrapper, constant)

    def extract(piece: pa.RecordBatch) -> list:
        texts = []
        rows = zip(texts_of(piece, "html"), texts_of(piece, wrapper), piece.column(constant).to_pylist())
        for source, ref, template in rows:
            found, hashes = _by_slot(source, ref)
            shared = set(template or ())
            dropped = {slot for slot, h in hashes.items() if h in shared}
            texts.append("\n".join(text for slot, text in found if slot not in dropped))
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    joined = hosted.join(wrappers, at, "left")
    new = {"text": T.StringType(), "n_chars": T.LongType()}
    return with_columns(joined, new, extract, "html").drop(at, wrapper, constant)
