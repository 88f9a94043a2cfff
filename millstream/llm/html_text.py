"""Main text of web pages: furniture by its markup, and site templates by subtrees that recur on a host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.shared import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.I | re.S)
#: Elements that start a block of text; text runs on through all others.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section "
             "summary table tbody tfoot thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, roles and words of a class or id that are never main text.
FURNITURE = set("nav footer aside form button dialog menu search datalist object audio video canvas map".split())
ROLES = re.compile(r"role\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert|menu)", re.I)
NAMED = re.compile(r"(?:class|id)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
WORDS = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
            "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
            "popup promo related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Names that tell what an element has beside it, not what it is.
LAYOUT = re.compile("(?:has|with|without|no)[-_]")
#: Elements whose copies on other pages make them a template. A single paragraph or heading isn't one.
CONTAINERS = BLOCKS - set("article body html main hr li tr tbody thead tfoot dt dd "
                          "p h1 h2 h3 h4 h5 h6 blockquote pre figcaption caption".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


def is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether markup alone tells that an element holds no main text. An article's own header does."""
    if tag in FURNITURE or tag == "header" and not in_main:
        return True
    if tag in ("body", "html", "article", "main") and "comment" not in attributes or not attributes:
        return False
    if ROLES.search(attributes):
        return True
    names = (name for m in NAMED.finditer(attributes) for name in m[1].strip("\"'").lower().split())
    words = {w for name in names if not LAYOUT.match(name) for w in re.split(r"[^a-z]+", name)}
    return not words.isdisjoint(WORDS - {"header", "masthead"} if in_main else WORDS)


def text_blocks(html: str) -> list[tuple[str, list[int]]]:
    """The blocks of a page's main text, each with the hashes of the subtrees that could be site templates.

    If the page has an article or main element with text, only its blocks count.
    """
    blocks: list[tuple[str, list[int], bool]] = []
    stack: list[list] = []  # tag, furniture, in main, start in the page, first block
    run: list[str] = []
    at = 0

    def end_block() -> None:
        if text := " ".join(unescape("".join(run)).split()):
            blocks.append((text, [], bool(stack) and stack[-1][2]))
        run.clear()

    def close(depth: int, end: int) -> None:
        end_block()
        while len(stack) > depth:
            tag, furniture, _, start, first = stack.pop()
            if tag in CONTAINERS and not furniture and first < len(blocks):
                bare = re.sub(r"(<[\w:-]+)[^>]*>|\s+", r"\1 ", html[start:end])
                for _, within, _ in blocks[first:]:
                    within.append(xxhash.xxh64_intdigest(bare) - (1 << 63))

    for m in TOKEN.finditer(html):
        skipped = bool(stack) and stack[-1][1]
        if not skipped and m.start() > at:
            run.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in VOID:
            if tag in ("hr",):
                end_block()
            elif tag == "br":
                run.append(" ")
            continue
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                if tag in BLOCKS or skipped:
                    close(depth, m.end())
                else:
                    del stack[depth]
                if tag in ("td", "th"):
                    run.append(" ")
            continue
        closes = CLOSES.get(tag) or ({"p"} if tag in BLOCKS else ())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in closes:
                close(k, m.start())
                break
            if stack[k][0] in BLOCKS:
                break
        if tag in BLOCKS:
            end_block()
        _, furniture, in_main, *_ = stack[-1] if stack else ("", False, False)
        furniture = furniture or is_furniture(tag, m[4], in_main)
        stack.append([tag, furniture, in_main or tag in ("article", "main"), m.start(), len(blocks)])
        if furniture and tag not in BLOCKS:
            run.append(" ")
    if not (stack and stack[-1][1]):
        run.append(html[at:])
    close(0, len(html))
    main = any(in_main for *_, in_main in blocks)
    return [(text, within) for text, within, in_main in blocks if in_main or not main]


def main_text(pages: DataFrame, least_pages: int = 5, share: float = 0.1) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages(page_id, url, html)``.

    A subtree that stands on at least ``share`` of a host's pages, and on ``least_pages``, is
    its template and goes; copies of one page count once, so copied articles stay. The rest is joined block
    by block with line breaks. Null and empty pages give an empty text; rows that repeat a
    page_id are pages of their own; a null url is a host of its own. Only pages that hold
    candidates for templates are shuffled with their text.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.string()), pa.list_(pa.list_(pa.int64())), pa.int64()
        for batch in batches:
            found = [text_blocks(h or "") for h in batch.column("html").to_pylist()]
            columns = ([t for t, _ in f] for f in found), ([w for _, w in f] for f in found), \
                (xxhash.xxh64_intdigest("\n".join(t for t, _ in f)) - (1 << 63) for f in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                ["page_id", "url", "blocks", "within", "copy"])

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    parsed = rows.mapInArrow(parse, "page_id bigint, url string, blocks array<string>, within array<array<bigint>>, copy bigint")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    parsed = stored(parsed.withColumn("row", F.monotonically_increasing_id()).withColumn("host", host), "pages")
    subtrees = F.array_distinct(F.flatten("within"))
    held = parsed.where(F.size(subtrees) > 0)
    spots = held.select("row", "host", "copy", F.explode(subtrees).alias("subtree"))
    sizes = parsed.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    templates = (spots.select("host", "subtree", "copy").distinct().groupBy("host", "subtree").count()
                 .where(F.col("count") >= least_pages).join(sizes, "host")
                 .where(F.col("count") >= share * F.col("pages")).select("host", "subtree"))
    gone = spots.join(templates, ["host", "subtree"]).groupBy("row").agg(F.collect_list("subtree").alias("gone"))
    kept = F.transform(F.filter(F.arrays_zip("blocks", "within"), lambda b: ~F.arrays_overlap(b["within"], "gone")), lambda b: b["blocks"])
    cleaned = held.join(gone, "row", "left").withColumn("blocks", F.when(F.col("gone").isNull(), F.col("blocks")).otherwise(kept))
    whole = parsed.where(F.size(subtrees) == 0).select("page_id", "url", "blocks").unionByName(cleaned.select("page_id", "url", "blocks"))
    return whole.select("page_id", "url", F.array_join("blocks", "\n").alias("text"))
