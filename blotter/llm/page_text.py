"""Main text of web pages, from containers that the pages of a host agree on.

Each page scores its containers by the text they hold outside links, with a
bonus for article-like elements, and votes for the path of its best one, or of
a container around it that adds text such as a heading and not mostly links.  A
path names the tags and classes from the top down, with numbers generalised,
so pages of one template share it.  Spark counts the votes per host, and every
page is read again with the winning path of its host; where that holds less than
half of the text in the page's own best container, the latter is used.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
styles, hidden parts and reader comments are left out everywhere.  Where only a class name or id says so, the
container stays if the article is in it, as in class="layout with-sidebar".  Null, empty
and text-free pages give an empty text.  Pages without a readable host use
their own best container.  Repeated rows are treated alike; extra columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.files import read_table

#: Comments, elements whose content is no text, tags, and declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|title|svg|iframe|object|select|math|canvas|audio|video)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][\w:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
#: Elements that hold others and make up a path.
CONTAINERS = set("html head body main article section div aside nav header footer form table tbody tr td ul ol dl "
                 "figure fieldset details dialog menu center blockquote".split())
#: Elements that end the line before them and after them.
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd th pre hr address figcaption caption summary legend option".split())
#: Open elements of the same table that a start tag ends, as their own end tags may be left out.
ENDS = {"td": {"td"}, "tr": {"td", "tr"}, "tbody": {"td", "tr", "tbody"}}
#: Containers that lie deeper count as part of the one around them.
DEEPEST = 256
BOILERPLATE_TAGS = set("head nav aside footer form menu dialog".split())
BOILERPLATE_ROLES = re.compile(r"""\brole\s*=\s*["']?(navigation|banner|contentinfo|complementary|search|dialog|alert)\b""", re.I)
#: Parts of class names and ids that mark text around the article.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|commentlist|disqus|respond|sidebar|menu|nav|navbar|"
    r"navigation|breadcrumbs?|footer|masthead|cookies?|consent|notices?|alert|newsletter|subscribe|signup|social|share|"
    r"sharing|related|popup|modal|widget)(?:$|[\s_-])", re.I)
#: Those whose parts can be longer than the article.
LONG_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|respond|cookies?|consent|popup|modal|newsletter|subscribe|signup)"
                        r"(?:$|[\s_-])", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
NAMES = re.compile(r"""(?:^|\s)(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ARTICLE_NAMES = re.compile(r"article|content|post|entry|story|body-?text", re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def is_boilerplate(tag: str, attributes: str, inside: list[str]) -> bool:
    """Whether an element holds something other than the article, whatever its name."""
    if tag in BOILERPLATE_TAGS:
        return True
    if tag == "header":  # an article may have its own heading part
        return not {"article", "main"} & {part.partition(".")[0] for part in inside}
    if tag in ("html", "body"):
        return False
    return bool(attributes and (BOILERPLATE_ROLES.search(attributes) or HIDDEN.search(attributes)))


class Doubt:
    """A container with a name of boilerplate, `depth` containers deep, that may hold the article all the same."""

    def __init__(self, depth: int, names: str) -> None:
        self.depth = depth
        self.long = bool(LONG_NAMES.search(names))
        # "ad" names an advert, "with-ad" need not.
        self.plain = any(BOILERPLATE_NAMES.fullmatch(name) for name in names.split())
        self.has_main = self.has_heading = False
        self.held = self.held_in_articles = 0

    def holds_article(self, total: int, in_articles: int) -> bool:
        """Whether the article is in here, given the text of the page and of its article elements, without links."""
        if self.has_main or self.long:
            return self.has_main or self.has_heading
        return 2 * self.held_in_articles > in_articles or 2 * self.held > total and (self.has_heading or not self.plain)


def page_blocks(html: str) -> list[tuple[str, str, int]]:
    """Path of its container, text and number of characters in links of each block outside boilerplate."""
    found = list(doubtful_blocks(html))
    total = in_articles = 0
    for path, text, linked, doubts in found:
        if any(doubt.long and not doubt.holds_article(0, 0) for doubt in doubts):
            continue
        size = max(0, len(text) - linked)
        in_article = size if "/article" in f"/{path}" else 0
        total, in_articles = total + size, in_articles + in_article
        for doubt in doubts:
            doubt.held += size
            doubt.held_in_articles += in_article
    return [(path, text, linked) for path, text, linked, doubts in found
            if all(doubt.holds_article(total, in_articles) for doubt in doubts)]


def doubtful_blocks(html: str) -> Iterator[tuple[str, str, int, tuple[Doubt, ...]]]:
    """The blocks outside certain boilerplate, each with the containers around it that have a name of boilerplate."""
    doubts: tuple[Doubt, ...] = ()
    stack: list[str] = []
    skipped = 0  # containers of the stack from here on are boilerplate, counted from 1
    parts: list[str] = []
    linked, in_link, at, deeper = 0, False, 0, 0

    def block() -> Iterator[tuple[str, str, int, tuple[Doubt, ...]]]:
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                yield "/".join(stack), text, linked, doubts
            parts.clear()
        linked = 0

    # A tag that the page breaks off in ends there, so no search for its end runs twice.
    for found in MARKUP.finditer(html + ">"):
        if not skipped and found.start() > at:
            part = html[at:found.start()]
            parts.append(unescape(part) if "&" in part else part)
            linked += in_link and len(part)
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        if not skipped:
            yield from block()
            for doubt in doubts:
                doubt.has_main |= tag == "main"
                doubt.has_heading |= tag == "h1"
        if tag not in CONTAINERS:
            continue
        if deeper or len(stack) == DEEPEST and not found[2]:
            deeper += -1 if found[2] else 1
            continue
        if found[2]:
            open_at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].partition(".")[0] == tag), None)
            if open_at is not None:
                del stack[open_at:]
        else:
            if tag == "body":  # ends a head that was left open
                stack = [part for part in stack if part == "html"]
                skipped = 0
            elif tag in ENDS:
                tags = [part.partition(".")[0] for part in stack]
                table = len(tags) - tags[::-1].index("table") if "table" in tags else 0
                del stack[next((k for k in range(table, len(tags)) if tags[k] in ENDS[tag]), len(tags)):]
                skipped = 0 if skipped > len(stack) else skipped
                doubts = tuple(doubt for doubt in doubts if doubt.depth <= len(stack))
            attributes = found[4]
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)} if attributes else {}
            label = (names.get("class") or names.get("id") or "").split()
            named = " ".join(names.values())
            skip = not skipped and is_boilerplate(tag, attributes, stack)
            stack.append(tag + "." + re.sub(r"\d+", "#", label[0]).replace("/", "_") if label else tag)
            if skip:
                skipped = len(stack)
            elif not skipped and named and tag not in ("html", "body", "article", "main") and BOILERPLATE_NAMES.search(named):
                doubts += Doubt(len(stack), named),
        if skipped > len(stack):
            skipped = 0
        while doubts and doubts[-1].depth > len(stack):
            doubts = doubts[:-1]
    if not skipped and at < len(html):
        parts.append(unescape(html[at:]))
    yield from block()


def best_path(blocks: list[tuple[str, str, int]]) -> str | None:
    """The path of the containers that most likely hold the article."""
    held: dict[str, int] = {}
    links: dict[str, int] = {}
    for path, text, linked in blocks:
        steps = path.split("/")
        for depth in range(1, len(steps) + 1):
            part = "/".join(steps[:depth])
            held[part] = held.get(part, 0) + max(0, len(text) - linked)
            links[part] = links.get(part, 0) + linked

    def score(path: str) -> tuple[float, str]:
        tag, _, name = path.rpartition("/")[2].partition(".")
        likely = 3 if tag == "article" else 2.5 if tag == "main" else 2 if ARTICLE_NAMES.search(name) else 1
        return held[path] * likely * (1 + 0.1 * path.count("/")), path

    best = outer = max(held, key=score, default=None)
    # What is around an article element is not part of it, and the body holds the whole page.
    while outer and outer.rpartition("/")[2].partition(".")[0] not in ("article", "main"):
        outer = outer.rpartition("/")[0]
        if outer.rpartition("/")[2].partition(".")[0] in ("", "html", "body") or outer not in held:
            break
        if held[outer] - held[best] > links[outer] - links[best]:
            best = outer
    return best


def text_size(blocks: list[tuple[str, str, int]], path: str) -> int:
    """Characters outside links inside containers of one path."""
    return sum(max(0, len(text) - linked) for at, text, linked in blocks if at == path or at.startswith(path + "/"))


def text_below(blocks: list[tuple[str, str, int]], path: str) -> str:
    """The blocks inside containers of one path, a line each."""
    return "\n".join(text for at, text, _ in blocks if at == path or at.startswith(path + "/"))


def host_paths(pages: DataFrame) -> DataFrame:
    """The container path with most votes per host (columns host and path)."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(page_blocks(html.as_py() or "")) for html in batch["html"]]
            yield pa.record_batch([batch["host"], pa.array(paths, pa.string())], names=["host", "path"])

    cast = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(votes, "host string, path string")
    return cast.where("path IS NOT NULL").groupBy("host", "path").count().groupBy("host").agg(
        F.max_by("path", F.struct("count", "path")).alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of pages with page_id, url and html."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch["html"], batch["path"]):
                blocks = page_blocks(html.as_py() or "")
                own, shared = best_path(blocks), path.as_py()
                if None not in (own, shared) and own != shared and 2 * text_size(blocks, shared) >= text_size(blocks, own):
                    own = shared
                texts.append("" if own is None else text_below(blocks, own))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    pages = pages.select("page_id", "url", F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit("")).alias("host"), "html")
    return pages.join(host_paths(pages), "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
