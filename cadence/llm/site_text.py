"""Main text of web pages, with a style tree that the pages of a site share.

Pages of one host are built from the same templates. Their elements are merged into
one tree by tag and class. Where a branch looks and reads the same on page after page,
its entropy over the pages is low and it is furniture; where every page differs it is
content.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.workspace import Workspace, sent_if_small

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
FURNITURE = set(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
#: Words of class, id and role that name furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|"
    r"sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Elements that end an open one of the same kind.
ENDS_OPEN = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

PARSED = (
    "page_id long, url string, host string, blocks array<struct<path string, main boolean, text string>>, "
    "nodes array<struct<path string, times int, content long>>"
)


class PageParser(HTMLParser):
    """Text blocks of a page in order, each with the path of its element and whether an article holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []  # tag, tag with class, furniture, in an article
        self.blocks: list[tuple[str, bool, str]] = []
        self.text: list[str] = []
        self.at = ("", False)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((*self.at, text))
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self._end_block()
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        if self.open and tag in ENDS_OPEN.get(self.open[-1][0], ()):
            self.open.pop()
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        above_out, above_main = self.open[-1][2:] if self.open else (False, False)
        main = above_main or tag in ("article", "main")
        # Classes of the whole page, such as "no-sidebar", name what it has and not what it is.
        named = tag not in ("html", "body") and bool(names and FURNITURE_NAMES.search(names))
        out = tag in FURNITURE or (tag == "header" and not above_main) or named
        if tag in ("article", "main") and not above_main and not out:
            above_out = False  # an advert that was never closed does not swallow the article
        style = tag + "".join("." + n for n in names.split()[:2])
        self.open.append((tag, style, out or above_out, main))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        if not self.text:
            inner = [s for t, s, *_ in self.open if t in BLOCK]
            self.at = (">".join(inner[-6:]), bool(self.open) and self.open[-1][3])
        self.text.append(data)

    def finish(self) -> list[tuple[str, bool, str]]:
        self.close()
        self._end_block()
        return self.blocks


def parse_pages(pages: DataFrame) -> DataFrame:
    """Blocks of every page, and per element path how often it occurs and a hash of what it says."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, nodes = [], []
            for html in batch.column("html"):
                parser = PageParser()
                parser.feed(html.as_py() or "")
                found = parser.finish()
                said: dict[str, list[str]] = {}
                for path, _, text in found:
                    said.setdefault(path, []).append(text)
                blocks.append([{"path": p, "main": m, "text": t} for p, m, t in found])
                nodes.append([{"path": p, "times": len(t), "content": zlib.crc32("\n".join(t).encode("utf-8", "replace"))} for p, t in said.items()])
            text, flag = pa.string(), pa.bool_()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"), batch.column("url"), batch.column("host"),
                    pa.array(blocks, pa.list_(pa.struct([("path", text), ("main", flag), ("text", text)]))),
                    pa.array(nodes, pa.list_(pa.struct([("path", text), ("times", pa.int32()), ("content", pa.int64())]))),
                ],
                names=["page_id", "url", "host", "blocks", "nodes"],
            )

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    return pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html").mapInArrow(parse, PARSED)


def branch_importance(parsed: DataFrame) -> DataFrame:
    """``importance`` from 0 to 1 of each branch (host, path) of the sites' style trees.

    The larger of two entropies over the pages that have the branch, each divided by
    its greatest value: of what the branch says, and of how often its element occurs.
    """
    nodes = parsed.select("host", F.inline("nodes"))

    def entropy(column: str) -> DataFrame:
        counted = nodes.groupBy("host", "path", column).agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n")
        spread = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
        return counted.groupBy("host", "path").agg(
            F.when(total > 1, spread / F.log(total)).otherwise(1.0).alias(column), total.alias("n_pages")
        )

    both = entropy("content").join(entropy("times").drop("n_pages"), ["host", "path"])
    return both.select("host", "path", "n_pages", F.greatest("content", "times").alias("importance"))


def extract_text(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (page_id, url, html).

    Elements that name themselves furniture (menus, page headers, footers, sidebars,
    notices, adverts, forms, comments, scripts, styles) are left out; classes of ``html``
    and ``body`` are not looked at. Of a page with an article only the article is read.
    Then branches of the site's style tree that are less important than
    ``least_importance`` go, inside articles too, if at least ``least_pages`` pages have
    them. Blocks follow in page order, one a line,
    with white space inside a block as single spaces. Null or empty pages give an empty
    text; a null URL belongs to a site without a name; repeated rows are each returned.
    """
    space = Workspace(pages.sparkSession, "site-text")
    parsed = space.store(parse_pages(pages), "parsed")
    low = (
        branch_importance(parsed)
        .where((F.col("importance") < least_importance) & (F.col("n_pages") >= least_pages))
        .groupBy("host")
        .agg(F.collect_list("path").alias("low"))
    )
    # A row for each site with such branches; sent to the pages, whose texts then stay where they are.
    low = sent_if_small(space.store(low, "low"))
    article = F.filter("blocks", lambda b: b["main"])
    read = F.when(F.size(article) > 0, article).otherwise(F.col("blocks"))
    important = F.filter(read, lambda b: ~F.coalesce(F.array_contains("low", b["path"]), F.lit(False)))
    text = F.transform(important, lambda b: b["text"])
    return space.finish(
        parsed.join(low, "host", "left").select("page_id", "url", F.array_join(text, "\n").alias("text"))
    )
