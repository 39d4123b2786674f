"""Main text of web pages, with the help of the template that pages of one host
share."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import stored
from sensorium.session import ship_package
from sensorium.sources.tables import read_table

# Comments, declarations and tags; quoted attribute values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Their content is text up to their own end tag.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "xmp", "noembed", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
          "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that end when another one of their kind begins.
ENDED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "menu", "dl", "table"}
# What isn't part of an article: by tag, by ARIA role, and by words of class or id.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object", "audio", "video"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "alertdialog", "dialog", "menu", "menubar"}
ASIDE_WORDS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "adsense", "banner", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "masthead", "topbar",
    "footer", "sidebar", "aside", "widget", "related", "recommended", "trending", "teaser",
    "notice", "notification", "cookie", "cookies", "consent", "gdpr", "popup", "modal", "overlay", "disclaimer",
    "newsletter", "subscribe", "subscription", "signup", "login", "search", "share", "sharing", "social",
    "comment", "comments", "commentlist", "disqus", "respond", "reply", "replies",
}
# Within an article, one class name made of nothing but these means an advert, links
# to other pages or readers' comments; it needs a word of the first set.
INSERT_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "adsense", "sponsored", "promo", "related", "recommended",
                "newsletter", "comment", "comments", "commentlist", "disqus", "replies"}
INSERT_PARTS = {"area", "article", "articles", "banner", "block", "box", "container", "content", "form", "inline", "item", "items",
                "links", "list", "post", "posts", "section", "slot", "stories", "thread", "unit", "widget", "wrap", "wrapper"}
MAX_NAMED_DEPTH = 256
MAIN_TAGS, MAIN_WORDS = {"article", "main"}, {"articlebody"}
# Their ids are mostly made from the heading's words, so they name a subject.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A host's template is worked out from this many pages on; a part of it is said
# to be the same everywhere if this share of the pages agree.
MIN_PAGES = 5
TEMPLATE_SHARE = 0.9


def _words(names: str | None) -> set[str]:
    return set(re.findall(r"[a-z]+", names.lower())) if names else set()


def _is_insert(classes: str) -> bool:
    found = map(_words, classes.split())
    return any(name & INSERT_WORDS and not name - INSERT_WORDS - INSERT_PARTS for name in found)


class _Element:
    """`aside` says that an element isn't part of an article. Within the main part,
    no word of an id and no part of a class name decides that: the tag, the ARIA
    role, a whole class name or a second word of the class has to say so.

    `role` is the way to the element by tags and classes. Elements nested deeper
    than MAX_NAMED_DEPTH share the role of the one at that depth, which bounds the
    memory for pages with thousands of unclosed tags."""

    __slots__ = ("above", "role", "tag", "aside", "main", "inside", "depth")

    def __init__(self, above: _Element | None, tag: str, attributes: str):
        self.above, self.tag = above, tag
        found = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = f"{found.get('class', '')} {found.get('id', '') if tag not in HEADINGS else ''}".lower()
        words = _words(names) if names != " " else set()
        self.inside = above is not None and (above.inside or above.main)
        self.depth = above.depth + 1 if above else 0
        if self.depth > MAX_NAMED_DEPTH:
            self.role = above.role
        else:
            self.role = f"{above.role if above else ''}/{tag}" + ("." + re.sub(r"\d+", "0", names.strip()) if words else "")
        comment = tag == "article" and _words(found.get("class")) & {"comment", "comments", "reply"}
        self.main = not comment and (tag in MAIN_TAGS or found.get("role") == "main" or found.get("itemprop", "").lower() in MAIN_WORDS)
        if self.inside:
            classes = found.get("class", "")
            named = len(_words(classes) & ASIDE_WORDS) > 1 or tag not in HEADINGS and _is_insert(classes)
        else:
            named = bool(words & ASIDE_WORDS) or "header" in words
        self.aside = not self.main and tag not in ("html", "body") and (
            tag in ASIDE_TAGS or found.get("role") in ASIDE_ROLES or bool(comment) or named
            or tag == "header" and not self.within("article"))

    def within(self, tag: str) -> bool:
        at = self.above
        while at and at.tag != tag:
            at = at.above
        return at is not None


def page_blocks(html: str) -> list[tuple[_Element, str]]:
    """Blocks of text in page order, each with the element it stands in. White
    space is one space within a block; character references are decoded."""
    blocks: list[tuple[_Element, str]] = []
    at, pieces, place = _Element(None, "", ""), [], 0

    def end_block() -> None:
        if pieces and (text := " ".join(unescape("".join(pieces)).split())):
            blocks.append((at, text))
        pieces.clear()

    while m := MARKUP.search(html, place):
        pieces.append(html[place:m.start()])
        place = m.end()
        closing, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in BLOCKS:
            end_block()
        if closing:
            up = at
            while up.above and up.tag != tag:
                up = up.above
            if up.above:
                if tag not in BLOCKS and up is not at:
                    end_block()
                at = up.above
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, place)
            place = end.end() if end else len(html)
        elif tag not in EMPTY:
            if enders := ENDED_BY_NEXT.get(tag):
                up = at
                while up.above and up.tag not in enders and up.tag not in LISTS and not up.main:
                    up = up.above
                if up.tag in enders:
                    at = up.above
            own = _Element(at, tag, attributes)
            if own.main:
                # A form around the article is layout.
                up = at
                while up:
                    up.aside = up.aside and up.tag != "form"
                    up = up.above
            if own.aside != at.aside or own.main:
                end_block()
            at = own
    pieces.append(html[place:])
    end_block()
    return blocks


def _ancestors(element: _Element | None) -> Iterator[_Element]:
    while element:
        yield element
        element = element.above


def _elements(blocks: list[tuple[_Element, str]]) -> dict[str, tuple[int, int]]:
    """By role: how many elements have it, and a hash of the text in them. What is
    set aside by its own markup never comes out and is left out here."""
    seen: dict[str, set[int]] = defaultdict(set)
    texts: dict[str, xxhash.xxh64] = defaultdict(xxhash.xxh64)
    for element, text in blocks:
        above = list(_ancestors(element))
        if not any(e.aside for e in above):
            for e in above:
                seen[e.role].add(id(e))
                texts[e.role].update(text + "\n")
    return {role: (len(own), texts[role].intdigest() >> 1) for role, own in seen.items()}


def main_text(html: str, template: dict[str, int] | None = None) -> str:
    """Blocks of the article, joined by blank lines. Text that the host's `template`
    (hashes of texts by role of element) has in the same place is left out, in
    articles too, unless all of the article is the same on the host's pages. Of the
    rest, the page's marked article or main part is taken, or else everything but
    elements for other purposes."""
    found: dict[str, list[str]] = defaultdict(list)
    blocks = page_blocks(html)
    shared = {role for role, (_, text) in _elements(blocks).items() if template.get(role) == text} if template else set()
    for element, text in blocks:
        above = list(_ancestors(element))
        if any(e.aside for e in above):
            continue
        kind = "article" if any(e.main and e.tag != "main" for e in above) else "main" if any(e.main for e in above) else "rest"
        if any(e.main and e.role in shared for e in above) or not any(e.role in shared for e in above):
            found[kind].append(text)
    return "\n\n".join(found["article"] or found["main"] or found["rest"])


def _page_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page, with all of its elements."""
    element = pa.struct([("role", pa.string()), ("n", pa.int64()), ("text", pa.int64())])
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("elements", pa.list_(element))])
    for batch in batches:
        rows = [{"host": host, "page": xxhash.xxh64_intdigest(html or "") >> 1,
                 "elements": [{"role": role, "n": n, "text": text} for role, (n, text) in _elements(page_blocks(html or "")).items()]}
                for host, html in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed): elements that carry the same text on the host's pages, by role
    and hash of the text.

    `pages` has host and html. Elements that occur equally often on every page of
    a host form an equivalence class; the sums of hashes of (page, count) stand
    for their occurrence vectors. Classes on nearly all pages are valid. Of these,
    the class that comes once a page is the template's frame, and others belong
    to it if their elements lie within its own. Slots between the template's
    elements hold a page's own text, unless nearly all pages agree on it. Copies
    of a page count once.
    """
    rows = pages.select("host", "html").where("host != ''").mapInArrow(
        _page_elements, "host string, page long, elements array<struct<role:string,n:long,text:long>>")
    once = rows.dropDuplicates(["host", "page"]).select("host", "page", F.inline("elements"))
    texts = once.groupBy("host", "role", "text").agg(F.count("*").alias("pages"), F.max("n").alias("n"), F.sum(
        F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector"))
    elements = texts.groupBy("host", "role").agg(F.sum("pages").alias("pages"), F.max("pages").alias("same"), F.max_by("text", "pages").alias("text"),
                                                 F.max("n").alias("n"), F.sum("vector").alias("vector"))
    hosts = elements.groupBy("host").agg(F.max("pages").alias("all_pages"))
    valid = elements.join(hosts, "host").where((F.col("all_pages") >= MIN_PAGES) & (F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages")))
    classes = valid.groupBy("host", "vector").agg(F.max("n").alias("n"), F.collect_list(F.struct("role", "pages", "same", "text")).alias("members"))
    frame = F.flatten(F.collect_list(F.when(F.col("n") == 1, F.col("members"))))
    nested = classes.groupBy("host").agg(frame.alias("frame"), F.flatten(F.collect_list("members")).alias("members"))
    inside = F.filter("members", lambda m: F.exists("frame", lambda f: F.startswith(m["role"], f["role"])))
    fixed = F.filter(inside, lambda m: m["same"] >= TEMPLATE_SHARE * m["pages"])
    return nested.select("host", F.transform(fixed, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("fixed")).where(F.size("fixed") > 0)


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """`pages` with main_text, the text of each page's article (empty if none).

    Null html is empty, a page without a host is read without a template, and
    repeated rows stay. A column named main_text is replaced.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    templates = stored(host_templates(pages.select(host.alias("host"), F.col(html).alias("html"))), "page_templates").withColumnRenamed("host", "_host")

    @F.arrow_udf("string")
    def text_of(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages_html, fixed in columns:
            yield pa.array([main_text(h or "", {e["role"]: e["text"] for e in f or ()}) for h, f in zip(pages_html.to_pylist(), fixed.to_pylist())], pa.string())

    joined = pages.join(templates.withColumnRenamed("fixed", "_fixed"), host == F.col("_host"), "left")
    return joined.withColumn("main_text", text_of(html, "_fixed")).drop("_host", "_fixed")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    found = extract_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
