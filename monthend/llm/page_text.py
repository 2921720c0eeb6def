"""Main text of web pages through wrappers: union-free regular expressions inferred for each host.

A page is read as a stream of slots, one for each block of text, named by the elements around it. Repeats are folded
(`p p p` is `p+`, `dt dd dt dd` is `(dt dd)+`). The streams of a host are aligned one after another: slots that all
have stay required, slots that some lack become optional, repeated on one side makes repeated. The result, with how
much text and link text each slot held over all pages of the host and whether it was ever the same, says which slots are
the article.

Pages of equal structure count as one stream, and the streams of a host are merged in small groups and the results
merged again, so a host with most of all pages needs no large task.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.words import with_columns

#: Elements whose content is no text of the page.
_RAW = "script|style|noscript|template|iframe|svg|object|textarea|title"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)?|[^>=])*+)>|<(?=/?[a-z])[^>]*(?:>|\Z)|[^<]+|<", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE = frozenset("nav header footer aside form button select menu dialog".split())
_MAIN = {"main": 1, "article": 2}
_HEADING = re.compile(r"(?:^|[^a-z])h[1-6]$")
_LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
#: Words in class, id or role that mark menus, sidebars, notices and adverts. `has-sidebar` or `no-sidebar` tell of the
#: page's layout and mark nothing.
_WORD = r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:%s)(?:$|[\s_-])"
_MARKED = re.compile(_WORD % (
    r"nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|side|aside|widget|ads?|advert|adverts|advertisement|banner|sponsor|sponsored|promo"
    r"|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|contentinfo|complementary|search"), re.I)
#: The same for what readers or other pages say, often in article elements of its own.
_OTHERS = re.compile(_WORD % r"comments?|respond|replies|discussion|disqus|share|sharing|social|related|recommended", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

#: A form that holds one of these stands round the page.
_IN_PAGE_FORM = re.compile(r"<(?:(article|main|h1|nav|header|footer)|/form)\b", re.I)
#: How surely an element is furniture: by a word that may also name a container of the whole page, as menu or comments, or as hidden.
_MAYBE, _SURE, _UNSEEN = 1, 2, 3
_OUTSIDE = ("", 0, 0, False)
#: On fewer pages, equal texts may be chance.
TEMPLATE_PAGES = 3


class Slot(NamedTuple):
    """A block of text: its name, the text, and how many of its characters stand in links."""

    name: str
    text: str
    linked: int


def read_slots(page: str) -> list[Slot]:
    """The blocks of text of a page in order. Names carry `!` inside page furniture, `*` inside a main or article element, `*+` inside the latter, and `~` beside one.

    Where all articles of a page stand inside furniture, this was a container of the page, and they are no part of it.
    """
    slots: list[Slot] = []
    stack: list[tuple[str, int, int, bool]] = []  # element, furniture, article, article that ended furniture
    pieces: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            top = stack[-1] if stack else _OUTSIDE
            path = ">".join(x[0] for x in stack[-3:] if x[0] not in ("html", "body"))
            slots.append(Slot("!" * (top[1] > 0) + "?" * (top[3] and not top[1]) + ("", "*", "*+")[top[2]] + path, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    link = None  # how many elements are open around the link; it ends with the last of them
    for token in _TOKEN.finditer(page):
        name = (token[3] or "").lower()
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                pieces.append(token[0])
                linked += len(token[0]) if link is not None else 0
            continue
        closing = bool(token[2])
        if name == "a":
            link = len(stack) if not closing and _LINK.search(token[4]) else None
        marked = 0 if closing else _marks(token[4])
        if name in _INLINE and not marked:
            if name in ("br", "img", "wbr"):
                pieces.append(" ")
            elif closing and any(x[0] == name for x in stack[-1:]):
                flush()
                stack.pop()
            continue
        flush()
        if closing:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if at is not None:
                del stack[at:]
                link = link if link is not None and link <= at else None
        elif name not in _VOID:
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == name:
                stack.pop()
                link = link if link is not None and link <= len(stack) else None
            _, furniture, article, ended = stack[-1] if stack else _OUTSIDE
            if name == "form":
                inside = _IN_PAGE_FORM.search(page, token.end())
                furniture = max(furniture, marked, 0 if inside and inside[1] else _MAYBE)
            elif name in _BOILERPLATE:
                furniture = max(furniture, marked, _SURE)
            elif name in _MAIN:
                if 0 < furniture < (_UNSEEN if name == "main" else _SURE) and not article:
                    furniture, ended = 0, True
            elif name not in ("html", "body"):
                furniture = max(furniture, marked)
            stack.append((name, furniture, max(article, _MAIN.get(name, 0)), ended))
    flush()
    mark = "!" if any(x.name.startswith("*") for x in slots) else ""
    slots = [x._replace(name=mark + x.name[1:]) if x.name.startswith("?") else x for x in slots]
    if any(x.name.startswith("*") for x in slots):
        slots = [x if x.name.startswith(("!", "*")) else x._replace(name="~" + x.name) for x in slots]
    return slots


@lru_cache(10_000)
def _marks(attributes: str) -> int:
    names = " ".join("".join(x) for x in _NAMES.findall(attributes))
    return _UNSEEN if _HIDDEN.search(attributes) else _SURE if _OTHERS.search(names) else _MAYBE if _MARKED.search(names) else 0


def fold(names: list[str]) -> list[tuple[str, bool, list[int]]]:
    """The stream with repeats of up to three slots folded: (name, repeated, places in `names`)."""
    out: list[tuple[str, bool, list[int]]] = []
    at = 0
    while at < len(names):
        for width in (1, 2, 3):
            end = at + width
            while names[end : end + width] == names[at : at + width]:
                end += width
            if end > at + width:
                out += [(names[at + k], True, list(range(at + k, end, width))) for k in range(width)]
                break
        else:
            end = at + 1
            out.append((names[at], False, [at]))
        at = end
    return out


class Node(NamedTuple):
    """One slot of a wrapper; chars, linked and pages are summed over all pages, low and high are the range of its texts' hashes."""

    name: str
    repeated: bool
    optional: bool
    chars: int
    linked: int
    pages: int
    low: int
    high: int


def _both(x: Node, y: Node) -> Node:
    return Node(x.name, x.repeated or y.repeated, x.optional or y.optional, x.chars + y.chars, x.linked + y.linked, x.pages + y.pages, min(x.low, y.low), max(x.high, y.high))


def align(left: list[Node], right: list[Node]) -> list[Node]:
    """The regular expression that covers both."""
    out: list[Node] = []
    for kind, a, b, c, d in SequenceMatcher(None, [x.name for x in left], [x.name for x in right], False).get_opcodes():
        if kind == "equal":
            out += map(_both, left[a:b], right[c:d])
        else:
            out += [x._replace(optional=True) for x in left[a:b] + right[c:d]]
    return out


def article_slots(wrapper: list[Node]) -> list[bool]:
    """Which slots hold the article: text that is mostly no links and no part of the host's template.

    Text is template if it is the same on all pages, but those without article elements (or with) may lack it, while
    other text that they all have differs. Headings of an article never are, as `Method` may stand in all of them. Links
    belong to an article if it has more other text, and to a title unless all pages share it. What stands beside article
    elements counts only if these hold no such text.
    """
    kinds = [x.name[0] if x.name[:1] in ("!", "*", "~") else "" for x in wrapper]
    most = {kind: max(x.pages for x, k in zip(wrapper, kinds, strict=True) if k == kind) for kind in set(kinds)}
    common = [x.pages == most[kind] >= TEMPLATE_PAGES for x, kind in zip(wrapper, kinds, strict=True)]
    differ = {kind for x, kind, every in zip(wrapper, kinds, common, strict=True) if every and x.low != x.high}
    links = [2 * x.linked > x.chars for x in wrapper]
    title = [x.name.endswith("h1") or kind == "*" and bool(_HEADING.search(x.name)) for x, kind in zip(wrapper, kinds, strict=True)]
    template = [every and kind in differ and x.low == x.high and not (head and not link) for x, kind, every, head, link in zip(wrapper, kinds, common, title, links, strict=True)]
    own = [x for x, same in zip(wrapper, template, strict=True) if x.name.startswith("*+") and not same]
    prose = 2 * sum(x.linked for x in own) <= sum(x.chars for x in own)
    part = [not link or x.name.endswith("h1") or x.name.startswith("*+") and prose for x, link in zip(wrapper, links, strict=True)]
    text = [kind != "!" and fits and not same for kind, fits, same in zip(kinds, part, template, strict=True)]
    tagged = any(keep and x.name.startswith("*") for x, keep in zip(wrapper, text, strict=True))
    return [keep and not (tagged and x.name.startswith("~")) for x, keep in zip(wrapper, text, strict=True)]


def _merge(groups: DataFrame, width: int) -> DataFrame:
    """The wrappers of each host merged in `width` groups."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Node] = []
        for k, text in enumerate(rows.sort_values("wrapper").wrapper):
            other = [Node(*x) for x in json.loads(text)]
            wrapper = align(wrapper, other) if k else other
        return pd.DataFrame({"host": [rows.host.iloc[0]], "wrapper": [json.dumps(wrapper)]})

    dealt = groups.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(width)))
    return dealt.groupBy("host", "part").applyInPandas(run, "host string, wrapper string")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all pages of (host, html)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                slots = read_slots(page or "")
                folded = fold([x.name for x in slots])
                structure = json.dumps([(name, repeated) for name, repeated, _ in folded])
                for k, (_, _, places) in enumerate(folded):
                    texts = [slots[i].text for i in places]
                    rows.append((host, structure, k, sum(map(len, texts)), sum(slots[i].linked for i in places), xxhash.xxh3_64_intdigest("\n".join(texts).encode("utf-8", "replace")) >> 1))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["host", "structure", "slot", "chars", "linked", "text"])

    slots = pages.select("host", "html").mapInArrow(run, "host string, structure string, slot int, chars long, linked long, text long")
    measures = [("chars", F.sum, "chars"), ("linked", F.sum, "linked"), ("pages", F.count, "text"), ("low", F.min, "text"), ("high", F.max, "text")]
    sums = slots.groupBy("host", "structure", "slot").agg(*(f(c).alias(name) for name, f, c in measures))
    # As many rows in a group as the structure has slots.
    streams = sums.groupBy("host", "structure").agg(F.sort_array(F.collect_list(F.struct("slot", *(x[0] for x in measures)))).alias("sizes"))
    names = F.from_json("structure", "array<array<string>>")
    node = lambda x, size: F.concat(F.lit("["), F.to_json(F.array(x[0])).substr(F.lit(2), F.length(F.to_json(F.array(x[0]))) - 2), F.lit(","), x[1], F.lit(",false,"), F.concat_ws(",", *(size[x[0]].cast("string") for x in measures)), F.lit("]"))
    first = streams.select("host", F.concat(F.lit("["), F.array_join(F.zip_with(names, "sizes", node), ","), F.lit("]")).alias("wrapper"))
    return _merge(_merge(_merge(first, 4096), 64), 1)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`pages` with `text`, the article of the page: its blocks joined by line breaks, white space inside them folded.

    A page without a host forms a group with all such pages. A null or empty page has an empty text. Repeated pages
    are read alike. An existing column `text` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    keyed = pages.withColumn("_host", host)
    wrappers = infer_wrappers(keyed.select(F.col("_host").alias("host"), F.col(html_col).alias("html")))
    joined = keyed.join(wrappers.select(F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper")), "_host", "left")

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = zip(batch.column(html_col).to_pylist(), batch.column("_wrapper").to_pylist(), strict=True)
        return {"text": pa.array([page_article(page or "", wrapper or "[]") for page, wrapper in rows], pa.string())}

    return with_columns(joined, {"text": "string"}, compute).drop("_host", "_wrapper")


def page_article(page: str, wrapper: str) -> str:
    slots = read_slots(page)
    folded = fold([x.name for x in slots])
    kept = _kept(wrapper, tuple(name for name, _, _ in folded))
    places = sorted(i for (_, _, places), keep in zip(folded, kept, strict=True) if keep for i in places)
    return "\n".join(slots[i].text for i in places)


@lru_cache(4096)
def _kept(wrapper: str, names: tuple[str, ...]) -> list[bool]:
    """For each slot of a page, whether the wrapper's slot that it aligns with is article; if none does, any of its name."""
    nodes = [Node(*x) for x in json.loads(wrapper)]
    article = article_slots(nodes)
    named = {x.name for x, keep in zip(nodes, article, strict=True) if keep}
    kept = [name in named for name in names]
    for a, b, size in SequenceMatcher(None, [x.name for x in nodes], names, False).get_matching_blocks():
        kept[b : b + size] = article[a : a + size]
    return kept


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
