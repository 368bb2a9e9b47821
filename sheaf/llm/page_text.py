"""Main text of web pages by deducing each host's template.

Pages of one host come from one template. What belongs to it occurs equally often on the same pages,
so tokens are grouped by their occurrence vector over the host's pages. Tokens are elements, by path,
class, id and role, and the contents that they have. An element and a content in one class always
come together: that element is part of the template, like a notice that stands on every page. An element
whose content changes is a slot. Classes nest as elements do: a page's own text is what no
element of the template holds. A class must be on most pages of its host.

Menus, adverts, comments and the like whose text differs from page to page are told by their markup. A page
with an ``article`` or ``main`` element has its text there. A form that holds more than half of a
page's text is taken for its frame.

Vectors are hashes combined over pages, so a host may have any number of them. Equal pages count
once. A host with fewer than ``MIN_PAGES`` different pages has no template to deduce. Null and empty
pages have no text. Elements nested deeper than ``MAX_DEPTH`` count as part of those around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.url_filter import url_parts
from sheaf.operators.joins import join_bounded
from sheaf.session import ensure_checkpoint_dir

MIN_PAGES = 3
MIN_PAGE_SHARE = 0.8  # of the host's pages that a valid class must be on
MAX_DEPTH = 200

# A tag ends at its first ``>`` outside quotes, and a ``<`` outside quotes starts another, so that tags
# which never close are read once.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is text up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "svg", "canvas", "object", "head"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|sidebar|footer|comments?|respond|cookies?|consent"
    r"|notices?|alert|share|social|related|newsletter|subscribe|popup|modal|breadcrumbs?|search)(?:$|[\s_-])",
    re.I,
)
PAGE_PARTS = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}  # never template by themselves
SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """A piece of text, its elements' path, and the marked elements and forms around it, by where they begin."""

    path: str
    text: str
    around: tuple[int, ...]


def parse(page: str | None) -> tuple[list[Block], dict[str, int], dict[int, str]]:
    """Text blocks outside menus and the like, how often each path occurs, and the names of marked elements."""
    page = page or ""
    blocks: list[Block] = []
    seen: dict[str, int] = {}
    marked: dict[int, str] = {}
    forms: set[int] = set()
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # tag, path, aside, around
    text: list[str] = []
    where, around = "", ()

    def flush() -> None:
        joined = SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            blocks.append(Block(where, joined, around))
        text.clear()

    def put(piece: str) -> None:
        nonlocal where, around
        if piece and not stack[-1][2]:
            if not text:
                where, around = stack[-1][1], stack[-1][3]
            text.append(piece)

    at = 0
    while m := TOKEN.search(page, at):
        put(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag == "br":
            put(" ")
        if tag not in INLINE:
            flush()
        if m[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID or len(stack) >= MAX_DEPTH:
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, and a new item the one before
            k = len(stack) - 1
            while stack[k][0] in INLINE:
                k -= 1
            if stack[k][0] == "p" or tag == "li" == stack[k][0]:
                del stack[k:]
        names = " ".join("".join(n) for n in NAMES.findall(m[3]))
        inside = stack[-1]
        path = f"{inside[1]}/{tag}"
        banner = tag == "header" and not re.search("/(article|main)(/|$)", inside[1])
        aside = inside[2] or tag in ASIDE or banner or (tag not in ("html", "body", "article", "main") and bool(ASIDE_NAMES.search(names)))
        own = inside[3]
        if tag == "form":
            forms.add(at)
            own += (at,)
        elif names and tag not in INLINE and tag not in PAGE_PARTS:
            marked[at] = f"{path} {names}"
            own += (at,)
        stack.append((tag, path, aside, own))
        if tag not in INLINE:
            seen[path] = seen.get(path, 0) + 1
    put(page[at:])
    flush()
    size = dict.fromkeys(forms, 0)
    for block in blocks:
        for k in forms.intersection(block.around):
            size[k] += len(block.text)
    fields = {k for k, n in size.items() if 2 * n <= sum(len(b.text) for b in blocks)} if forms else set()
    return [b for b in blocks if fields.isdisjoint(b.around)], seen, marked


def _name(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def contents(blocks: list[Block], marked: dict[int, str]) -> dict[int, int]:
    """For each marked element with text, a name for it together with all its text."""
    texts: dict[int, list[str]] = {}
    for block in blocks:
        for k in block.around:
            if k in marked:
                texts.setdefault(k, []).append(block.text)
    return {k: _name(marked[k], *own) for k, own in texts.items()}


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, its marked elements and their contents with how often they occur."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            blocks, _, marked = parse(page.as_py())
            own = _name(page.as_py() or "")
            held = Counter((_name(marked[k]), name) for k, name in contents(blocks, marked).items())
            elements = Counter(map(_name, marked.values()))
            # A token without a name is on every page.
            rows += [(host, own, None, None, 1), *((host, own, e, None, n) for e, n in elements.items())]
            rows += [(host, own, e, c, n) for (e, c), n in held.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "page", "element", "content", "n"]
        )


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` for pages ``host, html``: the contents, by name, that belong to the host's template."""
    found = pages.mapInArrow(_tokens, "host string, page long, element long, content long, n long").distinct()
    vectors = found.groupBy("host", "element", "content").agg(
        F.count("*").alias("pages"), F.expr("bit_xor(xxhash64(page, n))").alias("vector")
    )
    several = vectors.where(F.col("pages") >= MIN_PAGES).checkpoint()
    sizes = several.where("element is null").select("host", F.col("pages").alias("all_pages"))
    common = several.join(sizes, "host").where(F.col("pages") >= MIN_PAGE_SHARE * F.col("all_pages"))
    elements = common.where("element is not null and content is null").select("host", "element", "vector")
    together = common.where("content is not null").join(elements, ["host", "element", "vector"])
    return together.groupBy("host").agg(F.collect_set("content").alias("template"))


def main_text(page: str | None, template: set[int]) -> str:
    """The page's own blocks, inside its article or main element if it has one."""
    blocks, seen, marked = parse(page)
    slot = next((p for tag in ("article", "main") for p in seen if p.endswith("/" + tag)), "")
    gone = {k for k, name in contents(blocks, marked).items() if name in template} if template else set()
    inside = [b for b in blocks if b.path == slot or b.path.startswith(slot + "/")]
    return "\n\n".join(b.text for b in inside if gone.isdisjoint(b.around))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(p.as_py(), set(t.as_py() or ())) for p, t in zip(batch.column("html"), batch.column("template"), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    ensure_checkpoint_dir(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    templates = host_templates(hosted.select("host", "html")).checkpoint()
    return join_bounded(hosted, templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _texts, "page_id long, url string, text string"
    ).withColumn("n_chars", F.char_length("text").cast("long"))
