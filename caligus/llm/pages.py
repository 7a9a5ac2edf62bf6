"""Main text of web pages, with site style trees.

Every page is cut into blocks of text, each with its branch: the named elements around it. The
pages of one host are merged by branch. A branch whose markup and content hardly vary from page
to page is a template, and its blocks are removed; its importance is measured by entropy.
Elements that say what they are (navigation, adverts, ...) need no statistics, but a name or a form
tag is only evidence: wrappers of the main content or of most of the page's text stay.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.llm.words import chunks
from caligus.session import cut_lineage

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp "
                   "rt s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style noscript template iframe object svg canvas audio video button select textarea "
                   "nav header footer aside menu dialog".split())
MAIN = frozenset(["article", "main"])
UNSEEN_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert".split())
UNSEEN_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation "
                         "menu breadcrumb breadcrumbs sidebar header masthead footer comment comments disqus notice notices "
                         "cookie cookies consent gdpr newsletter subscribe signup login popup modal share sharing social "
                         "related recommended widget pagination pager toolbar skip".split())
#: An open element of the first kind is closed by a start tag of the second.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option"}}
_NAMES = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Longer names of branches are replaced by a digest.
LONGEST_BRANCH = 300
#: Share of a host's pages from which on a text can't tell them apart.
NEARLY_ALL = 0.95
BLOCKS = "array<struct<branch:string,main:boolean,text:string>>"
PAGE_SCHEMA = f"page_id long, url string, blocks {BLOCKS}, packed binary"


class Blocks(HTMLParser):
    """Collects (branch, inside main content, text) for each block of visible text.

    Elements that may be no content are numbered; ``around`` has the number of the doubtful element
    around each of them, and every piece of text knows the innermost one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, str, int]] = []  # tag, unseen, main, branch, doubtful element around
        self.solid: list[str] = []  # open elements that aren't inline
        self.number: Counter[str] = Counter()  # open elements of each name
        self.found: list[tuple[str, bool, list[tuple[int, str]]]] = []
        self.text: list[tuple[int, str]] = []
        self.around: list[int] = []

    def flush(self) -> None:
        if any(not text.isspace() for _, text in self.text):
            _, _, main, branch, _ = self.open[-1] if self.open else ("", False, False, "", -1)
            self.found.append((branch, main, self.text))
        self.text = []

    def blocks(self) -> list[dict]:
        """What was found, without the doubtful elements that hold neither most of the text nor most of the main content.

        If nothing would be left, they all stay.
        """
        sizes = [[0] * (len(self.around) + 1) for _ in range(2)]  # of all text and of main content; the last is the page's
        for _, main, parts in self.found:
            for inner, text in parts:
                n = len(text) - text.count(" ")
                for of in sizes[: 1 + main]:
                    of[inner] += n
        for of in sizes:
            for i in range(len(self.around) - 1, -1, -1):  # from the inside out
                of[self.around[i]] += of[i]
        gone = [False] * (len(self.around) + 1)
        for i, outer in enumerate(self.around):
            gone[i] = gone[outer] or all(2 * of[i] <= of[-1] for of in sizes)
        for out in (gone, [False] * len(gone)):
            texts = (" ".join("".join(t for inner, t in parts if not out[inner]).split()) for _, _, parts in self.found)
            kept = [{"branch": branch, "main": main, "text": text} for (branch, main, _), text in zip(self.found, texts) if text]
            if kept:
                return kept
        return []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """An unknown declaration ends at the next ``>``, or with the page."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append((-1, " "))
        if tag not in INLINE:
            self.flush()
            last = self.solid[-1] if self.solid else ""
            if self.number["p"] and (tag == "p" or tag not in VOID - {"hr"}):
                self.leave("p")
            if last in CLOSED_BY and tag in CLOSED_BY[last]:
                self.leave(last)
        if tag in VOID:
            return
        _, unseen, main, branch, around = self.open[-1] if self.open else ("", False, False, "", -1)
        given = dict(attrs)
        label = f"{given.get('class') or ''} {given.get('id') or ''}"
        names = set(_NAMES.findall(_CAMEL.sub(" ", label).lower())) if label != " " else set()
        role = given.get("role") or ""
        own_main = tag in MAIN or role == "main"
        unseen = unseen or tag in UNSEEN and not (tag == "header" and main) or "hidden" in given
        telling = names & UNSEEN_NAMES - ({"header"} if main else set())  # the header of an article has its title
        if not unseen and (tag == "form" or role in UNSEEN_ROLES or telling and not own_main and tag not in ("html", "body")):
            self.around.append(around)
            around = len(self.around) - 1
        if own_main:
            main, branch = True, ""
        elif tag not in INLINE and (names or tag in ("div", "section")):
            branch = f"{branch}/{tag}.{'.'.join(sorted(names))}"
            if len(branch) > LONGEST_BRANCH:
                branch = "/" + blake2b(branch.encode("utf-8", "replace"), digest_size=16).hexdigest()
        self.open.append((tag, unseen, main, branch, around))
        self.number[tag] += 1
        if tag not in INLINE:
            self.solid.append(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost element of that name and all within it."""
        while self.number[tag]:
            closed = self.open.pop()[0]
            self.number[closed] -= 1
            if closed not in INLINE:
                self.solid.pop()
            if closed == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append((self.open[-1][4] if self.open else -1, data))


def blocks_of(html: str | None) -> list[dict]:
    """The blocks of one page in page order."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks()


def page_blocks(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, blocks, packed) for each page; ``packed`` has the texts of the blocks, compressed."""
    kind = pa.list_(pa.struct([("branch", pa.string()), ("main", pa.bool_()), ("text", pa.string())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            blocks = [blocks_of(html) for html in part.column("html").to_pylist()]
            packed = pa.array([pack([b["text"] for b in page]) for page in blocks], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(blocks, kind), packed],
                                             ["page_id", "url", "blocks", "packed"])

    return pages.select("page_id", "url", "html").mapInArrow(run, PAGE_SCHEMA)


def pack(texts: list[str]) -> bytes:
    """The texts of a page's blocks, which have no line breaks, compressed."""
    return zlib.compress("\n".join(texts).encode("utf-8"))


def join_kept(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text) from (page_id, url, packed, kept), where ``kept`` has the places of the blocks that stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "packed"):
            texts = []
            for packed, kept in zip(part.column("packed").to_pylist(), part.column("kept").to_pylist()):
                blocks = zlib.decompress(packed).decode("utf-8").split("\n")
                texts.append("\n".join(blocks[i] for i in kept))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "packed", "kept").mapInArrow(run, "page_id long, url string, text string")


def distinct_pages(blocks: DataFrame) -> DataFrame:
    """Rows (host, page, branch, content): the blocks of the pages of each host, copies and near copies of a page once.

    ``blocks`` has the host, a hash of the page and (size, content, branch) of each block, where content is a hash of its text.
    Pages are near copies if they have the same longest block, leaving out those that nearly all pages
    of the host have; of such a group one page counts.
    """
    pages = blocks.where("size(blocks) > 0").select("host", "page", "blocks").dropDuplicates(["host", "page"])
    contents = pages.select("host", F.explode(F.array_distinct(F.transform("blocks", lambda b: b.content))).alias("content"))
    contents = contents.groupBy("host", "content").agg(F.count("*").alias("n"))
    number = pages.groupBy("host").agg(F.count("*").alias("pages"))
    common = contents.join(number, "host").where(F.col("n") > NEARLY_ALL * F.col("pages")).groupBy("host").agg(
        F.collect_list("content").alias("common"))  # hardly more than a page has blocks
    own = F.expr("array_max(filter(blocks, b -> not array_contains(coalesce(common, array()), b.content)))")
    pages = pages.join(common, "host", "left").withColumn("group", F.coalesce(own["content"], F.lit(0)))
    return pages.groupBy("host", F.col("group").alias("page")).agg(F.min_by("blocks", "page").alias("blocks")).select(
        "host", "page", F.explode("blocks").alias("b")).select("host", "page", "b.branch", "b.content")


def branch_importance(seen: DataFrame, damping: float = 0.9) -> DataFrame:
    """Rows (host, branch, importance, pages): 0 for the same on all pages of a host, 1 for no repetition.

    A branch has one style for each number of blocks it was seen with. Presentation counts as the
    entropy of its styles, content as one less the mean entropy of its blocks over pages; the more
    styles there are, the more presentation weighs.
    """
    seen = seen.where("branch <> ''")
    pages = seen.groupBy("host", "branch", "page").agg(F.count("*").alias("style"))
    styles = pages.groupBy("host", "branch", "style").agg(F.count("*").alias("n"))
    styles = styles.groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.count("*").alias("styles"), F.expr("sum(n * ln(n))").alias("nln"))
    contents = seen.distinct().groupBy("host", "branch", "content").agg(F.count("*").alias("n"))
    contents = contents.groupBy("host", "branch").agg(F.expr("sum(n * ln(n)) / sum(n)").alias("shared"))
    weight = F.pow(F.lit(damping), F.col("styles"))
    look = F.expr("(ln(pages) - nln / pages) / ln(pages)")
    mixed = (1 - weight) * look + weight * (1 - F.expr("shared / ln(pages)"))
    return styles.join(contents, ["host", "branch"]).select(
        "host", "branch", "pages", F.when(F.col("pages") > 1, mixed).otherwise(1.0).alias("importance"))


def main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Rows (page_id, url, text, n_chars), one for each row of ``pages`` (page_id, url, html).

    If a page marks its main content, the text comes from there, else from all that is visible.
    Blocks in branches less important than ``threshold`` for the host are removed if other pages have the same
    text, unless nothing would be left. White space within a block becomes one space, and blocks are joined by a
    newline. Null or empty html gives an empty text; pages without a url count as one host. Malformed
    markup is read as browsers do, more or less, and never ends the job.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)), F.lit(""))
    short = F.transform("blocks", lambda b: F.struct(F.length(b.text).alias("size"), F.xxhash64(b.text).alias("content"), b.branch.alias("branch")))
    places = "transform(blocks, (b, i) -> if(b.main, i, -1))"
    shown = F.expr(f"if(exists(blocks, b -> b.main), filter({places}, i -> i >= 0), transform(blocks, (b, i) -> i))")
    # texts are stored and joined in compressed form only, as they are nearly all there is to move
    blocks = page_blocks(pages).select(F.monotonically_increasing_id().alias("row"), "page_id", "url", host.alias("host"), "packed",
                                       F.xxhash64("blocks").alias("page"), shown.alias("shown"), short.alias("blocks"))
    blocks = cut_lineage(blocks, "page-blocks")
    seen = cut_lineage(distinct_pages(blocks), "distinct-page-blocks")
    templates = branch_importance(seen).where(F.col("importance") < threshold).select("host", "branch")
    repeated = seen.join(templates, ["host", "branch"], "left_semi").select(F.xxhash64("host", "branch", "content").alias("block"), "page")
    repeated = cut_lineage(repeated.distinct().groupBy("block").agg(F.count("*").alias("n")).where("n > 1").select("block"), "page-templates")
    placed = blocks.select("row", "host", F.posexplode("blocks").alias("at", "b")).select(
        "row", "at", F.xxhash64("host", "b.branch", "b.content").alias("block"))
    removed = placed.join(repeated, "block").groupBy("row").agg(F.collect_set("at").alias("removed"))
    kept = F.expr("filter(shown, i -> not array_contains(coalesce(removed, array()), i))")
    joined = blocks.select("row", "page_id", "url", "packed", "shown").join(removed, "row", "left").withColumn("kept", kept)
    return join_kept(joined.withColumn("kept", F.expr("if(size(kept) > 0, kept, shown)"))).withColumn("n_chars", F.length("text").cast("long"))
