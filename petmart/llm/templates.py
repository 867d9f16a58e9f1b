"""Main text of web pages, found by deducing the template that pages of a host share.

Pages of one host come from a few templates. What belongs to a template occurs
equally often in the same pages, so the tokens of a host, its elements and blocks
of text, fall into equivalence classes by their occurrence vectors. An element is
part of the template if its opening and closing tags occur equally often in most
of its pages; such elements nest by their path. A text is part of it if most pages with the element
around it repeat the text there, or if its class holds an element, as on a host
with several kinds of pages. Template text is dropped wherever it stands. What is
left are slots that each page fills. Slots inside menus, adverts and the like are
dropped, as are slots that are mostly links over the whole host, and the rest is
the page's text.

Occurrence vectors are never gathered: an exclusive-or of one hash for each page
and count stands for the vector, whatever the number of pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.llm.tasks import slices, stored, text_bytes, without

# A quote only counts right after an equals sign. Whatever a page leaves open reaches to its end, so no part of it is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# elements that lay out a page and so can belong to a template
LAYOUT = set("html head title body nav header footer aside main article section div form ul ol dl table menu dialog figure"
             " fieldset".split())
# elements inside a line of text; any other tag ends a block
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
             " strike strong sub sup time tt u var wbr".split())
# names of elements, and words of class, id or role, that mark something other than the main text
ASIDE = set("ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs button comment comments consent cookie"
            " cookies dialog disqus footer form head login menu menus modal nav navbar navigation newsletter notice notices pager"
            " pagination popup promo promoted recommended related replies select share sharing sidebar signup social sponsor"
            " sponsored subscribe toolbar widget".split())
HEADERS = {"header", "masthead"}  # only outside the main element, where they don't hold its title
MAIN = {"article", "main"}
MAX_LINK_SHARE = 0.6
MAX_DEPTH = 512  # browsers don't nest elements deeper either
BALANCED_SHARE = 0.5  # of the pages with an element, those that close it themselves each time
# a text is template only if about so many different pages have it; fewer may just quote each other
LEAST_PAGES = 8
# and if it is on this share of the pages with the element around it, or on the smaller one together with an element
REPEATED_SHARE = 0.5
CLASS_SHARE = 0.1
ROLES = "host string, skip array<string>, main array<string>"


def element(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role; words with digits tend to be unique and are left out."""
    words = {w for found in NAMED.findall(attributes) for value in found for w in re.split(r"[\s_-]+", value.lower()) if w.isalpha()}
    return ".".join([name, *sorted(words)])


def walk(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """(kind, path, text, in a link) for each event of a page.

    Kinds: ``open`` and ``close`` of a layout element, ``text``, and ``break``
    where a block of text ends. ``path`` names the layout elements around it. An
    element that only an outer one closes has an ``end`` in place of ``close``, but
    one that the end of the page cuts off has a ``close``. Elements more than
    MAX_DEPTH deep have no events; their text belongs to the one around them.
    """
    stack: list[tuple[str, str]] = []
    path, at, links, deeper = "", 0, 0, 0
    for tag in TOKEN.finditer(page):
        if tag.start() > at:
            yield "text", path, page[at:tag.start()], links > 0
        at = tag.end()
        closing, name = tag[2], (tag[3] or "").lower()
        if name == "a":
            links = 0 if closing else 1
        if name == "br":
            yield "text", path, "\n", links > 0
        if not name or name in INLINE:
            continue
        yield "break", path, "", False
        if name not in LAYOUT:
            continue
        if deeper or not closing and len(stack) == MAX_DEPTH:
            deeper += -1 if closing else 1
        elif not closing:
            stack.append((name, path))
            path = f"{path}/{element(name, tag[4])}"
            yield "open", path, "", False
        elif any(name == n for n, _ in stack):
            while stack[-1][0] != name:
                yield "end", path, "", False
                path = stack.pop()[1]
            yield "close", path, "", False
            path = stack.pop()[1]
    if at < len(page):
        yield "text", path, page[at:], links > 0
    yield "break", path, "", False
    while stack:
        yield "close", path, "", False
        path = stack.pop()[1]


def deduce_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The tokens of each host: ``host, path, block, class_id, pages, seen, text_chars, link_chars, is_template``.

    A token is a layout element, or a text that several pages have at ``path``;
    ``block`` is the text's ``block_id``, and NULL for an element. The path of a
    whole page is empty. ``class_id`` is equal for tokens that occur equally often
    in the same pages. ``seen`` has a bit set for each different page, of 63, so
    copies of one page count once.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["host", "path", "block", "class_id", "seen", "balanced", "pages", "text_chars", "link_chars"]
        types = [pa.string()] * 2 + [pa.int64()] * 7
        for batch in slices(batches):
            found: dict[tuple[str, str, int | None], list[int]] = {}
            for host, key, source, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "source")),
                                               text_bytes(batch.column("html"))):
                opened, closed, texts, linked, parts = Counter({("", None): 1}), Counter({("", None): 1}), Counter(), Counter(), []
                for kind, path, text, in_link in walk((page or b"").decode("utf-8", "replace")):
                    if kind == "text":
                        parts.append(text)
                        texts[path, None] += (size := len(text.strip()))
                        linked[path, None] += size * in_link
                    elif kind == "break":
                        if block := joined(parts):
                            opened[path, block_id(path, block)] += 1
                        parts = []
                    elif kind != "end":
                        (opened if kind == "open" else closed)[path, None] += 1
                for token, count in opened.items():
                    row = found.setdefault((host, *token), [0] * 6)
                    row[0] ^= _occurrence(key, count)
                    row[1] |= 1 << source % 63
                    row[2:] = row[2] + (closed[token] == count), row[3] + 1, row[4] + texts[token], row[5] + linked[token]
            rows = [(*k, *v) for k, v in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 9, types)], names=names)

    keys = [F.xxhash64(F.col(url_col), F.col(html_col)).alias("page"), F.xxhash64(F.col(html_col)).alias("source")]
    counted = pages.select(host_of(F.col(url_col)).alias("host"), *keys, F.col(html_col).alias("html")).mapInArrow(
        run, "host string, path string, block long, class_id long, seen long, balanced long, pages long, text_chars long, link_chars long")
    is_element, often = F.col("block").isNull(), F.bit_count("seen") >= LEAST_PAGES
    tokens = stored(counted.groupBy("host", "path", "block")
                    .agg(F.bit_xor("class_id").alias("class_id"), F.bit_or("seen").alias("seen"),
                         *[F.sum(c).alias(c) for c in ("balanced", "pages", "text_chars", "link_chars")])
                    .where(is_element | often), "tokens")
    balanced = F.col("balanced") >= BALANCED_SHARE * F.col("pages")
    elements = tokens.where(is_element).withColumn("is_template", balanced).drop("balanced")
    around = elements.select("host", "path", F.col("pages").alias("around"))
    # repeated rows cancel out in class_id, so the other two take part in comparing classes
    same_class = ["host", "class_id", "pages", "seen"]
    classes = elements.where(often & F.col("is_template")).select(*same_class).distinct().withColumn("with_element", F.lit(True))
    share = F.col("pages") / F.col("around")
    texts = (tokens.where(~is_element).drop("balanced").join(around, ["host", "path"]).join(classes, same_class, "left")
             .withColumn("is_template", (share >= REPEATED_SHARE) | (F.col("with_element").isNotNull() & (share >= CLASS_SHARE))))
    return elements.unionByName(texts.select(*elements.columns))


def joined(parts: list[str]) -> str:
    """One block of text from its pieces of page source."""
    return " ".join(html.unescape("".join(parts)).split())


def block_id(path: str, block: str) -> int:
    """A signed hash of a text and the elements around it."""
    return xxhash.xxh64_intdigest(f"{path}\n{block}".encode("utf-8", "replace")) - (1 << 63)


def _occurrence(page: int, count: int) -> int:
    return xxhash.xxh64_intdigest(f"{page}:{count}") - (1 << 63)


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty for a NULL or a URL without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/?#]*)", 1))


def slot_roles(templates: DataFrame) -> DataFrame:
    """For each host, the template elements whose slots are skipped, those that hold the main text, and the template's texts."""
    own = F.array_distinct(F.split(F.element_at(F.split("path", "/"), -1), r"\."))
    around = F.split(F.regexp_replace("path", r"/[^/]*$", ""), r"[/.]")
    in_main = F.arrays_overlap(around, _words(MAIN))
    is_main = F.arrays_overlap(own, _words(MAIN)) & ~in_main
    links = (F.col("link_chars") > MAX_LINK_SHARE * F.col("text_chars")) & ~in_main
    skip = F.arrays_overlap(own, _words(ASIDE)) | (F.arrays_overlap(own, _words(HEADERS)) & ~in_main) | links
    is_element = F.col("block").isNull()
    return (templates.where("is_template").groupBy("host")
            .agg(F.collect_set(F.when(is_element & skip & ~is_main, F.col("path"))).alias("skip"),
                 F.collect_set(F.when(is_element & is_main, F.col("path"))).alias("main"),
                 F.collect_set("block").alias("texts")))


def _words(words: set[str]):
    return F.array(*map(F.lit, sorted(words)))


def main_text(page: str, skip: set[str], main: set[str], texts: set[int]) -> str:
    """Text blocks of the slots that are left, one per line; only of the main elements if the page has any.

    ``texts`` has the ``block_id`` of each text that belongs to the template. A
    skipped element that the page never closes reaches to the end of the outer one.
    Outside the main element that may be the rest of the page, so its text stays.
    """
    parts, mains = [], 0
    slots = [Slot()]  # the page, and the skipped elements that are open
    for kind, path, text, _ in walk(page):
        if kind == "text":
            parts.append(text)
        elif kind == "break":
            if (block := joined(parts)) and not (texts and block_id(path, block) in texts):
                slots[-1].everything.append(block)
                if mains:
                    slots[-1].inside.append(block)
            parts = []
        elif kind == "open":
            if path in skip:
                slots.append(Slot())
            elif path in main:
                mains += 1
                slots[-1].has_main = True
        elif path in skip:
            slot = slots.pop()
            if kind == "end" and not mains:
                slots[-1].take(slot)
        elif path in main:
            mains -= 1
    return "\n".join(slots[0].inside if slots[0].has_main else slots[0].everything)


class Slot:
    """Text blocks of a part of a page: all of them, and those inside a main element."""

    def __init__(self):
        self.everything, self.inside, self.has_main = [], [], False

    def take(self, other: Slot) -> None:
        self.everything += other.everything
        self.inside += other.inside
        self.has_main |= other.has_main


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the page source.

    A tag that the page's end cuts off is no text. A NULL page is empty and has an empty text. Pages without a host in their URL
    share one template. Repeated rows each get their text. An input column
    ``text`` is replaced.
    """
    roles = stored(slot_roles(deduce_templates(pages, url_col, html_col)), "templates")
    names = without(pages.columns, html_col, "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles_of = zip(*(batch.column(c).to_pylist() for c in ("_skip", "_main", "_texts")))
            texts = [main_text((page or b"").decode("utf-8", "replace"), *(set(r or ()) for r in own_roles))
                     for page, own_roles in zip(text_bytes(batch.column("_html")), roles_of)]
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in names} | {"text": pa.array(texts, pa.string())})

    own = pages.withColumn("_host", host_of(F.col(url_col)))
    known = own.join(roles.select(*[F.col(c).alias(f"_{c}") for c in ("host", "skip", "main", "texts")]), "_host", "left")
    sources = known.select(*names, F.col(html_col).alias("_html"), "_skip", "_main", "_texts")
    return sources.mapInArrow(run, sources.select(*names, F.lit("").alias("text")).schema)
