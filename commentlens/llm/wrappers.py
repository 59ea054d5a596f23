"""Main text of web pages through wrappers inferred per host.

The pages of a host come from few templates. A wrapper describes them as a union-free
regular expression over tags and text slots: the token streams of pages are aligned
one after the other; where they differ, a group becomes repeated if it continues the
group before it, and optional otherwise, and differing texts become a slot. Tasks
align the pages that they hold, and the few wrappers of a host are aligned again.

A slot knows how much text the pages had there. The element that holds most of it,
outside menus, adverts and the like, is the host's main element, and its text is
taken from every page. Groups whose text is the same across the host don't count in
that choice; they are left out only where a page's whole body is its main element.
Numbers in ids and long ones in classes don't count, and pages of a host may name their article
or main element differently: its path keeps the names that they share.
"""

from __future__ import annotations

import hashlib
import html as html_text
import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.sources import tables

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
                   r"<(/?)([A-Za-z][A-Za-z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.S | re.I)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: What numbers a page in classes, whose short numbers tell elements apart, and in ids.
NUMBER = re.compile(r"[0-9]{3,}"), re.compile(r"[0-9]+")
#: Elements that end a block of text.
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())
#: Elements that can be the main one, and those that never belong to its text.
HOLDERS = frozenset("article body div main section table tbody td tr".split())
ASIDE = frozenset("aside button dialog footer form head menu nav select".split())
#: Parts of class names and ids of what surrounds or interrupts the main text.
ASIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
                        "header masthead menu nav navbar navigation newsletter notice notices popup promo related replies share sharing sidebar "
                        "social sponsor sponsored subscribe toolbar widget".split())
#: What else a class name can hold that is all about such a part; inside an article, other words make it a name of the article's own.
FRAME_NAMES = ASIDE_NAMES | frozenset("area bar block bottom box button buttons container content form icons inline inner item items left "
                                      "link links list post posts right section site slot story stories top unit wrap wrapper".split())
#: A child element is the main one if it holds so much of its parent's text.
MAIN_SHARE = 0.6
#: A group's text belongs to the host if so many pages have it, and at least this share of all.
FIXED_PAGES, FIXED_SHARE = 3, 0.5
#: Hosts whose wrappers a task keeps before it passes them on.
HOSTS = 5000
#: Tasks whose wrappers of one host are aligned together, before those of all tasks are.
TOGETHER = 64


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, text): kind is ``open``, ``close`` or ``text``; the name of an element includes its class and id."""
    for m in TOKEN.finditer(page):
        if m[3]:
            tag = m[3].lower()
            named = "." + ".".join(sorted(" ".join(NUMBER[k.lower() == "id"].sub("0", a or b or c) for k, a, b, c in NAMED.findall(m[4])).lower().split())) if not m[2] and "=" in m[4] else "."
            yield ("close" if m[2] else "open"), tag, named.rstrip(".")
        elif m[0][0] != "<" or m[0] == "<":
            yield "text", "", m[0]


def is_aside(tag: str, names: str, in_main: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_main:
        return True
    if tag not in BLOCKS and tag != "span":
        return False
    named = ({part for part in re.split(r"[^a-z]+", name) if part} for name in names.split("."))
    return any(not ASIDE_NAMES.isdisjoint(parts) and (not in_main or parts <= FRAME_NAMES) for parts in named)


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], bool, str]]:
    """(path, aside, text) of each block of text; the path names the open elements that can be the main one."""
    path: list[tuple[str, str]] = []  # of holders and of what stands aside
    aside, parts = [], []

    def block():
        text = " ".join(html_text.unescape("".join(parts)).split())
        parts.clear()
        return [(tuple(tag + names for tag, names in path if tag in HOLDERS), bool(aside), text)] if text else []

    for kind, tag, text in tokens(page):
        if kind == "text":
            parts.append(text)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS or tag in ASIDE:
            yield from block()
        away = kind == "open" and is_aside(tag, text, any(t in ("article", "main") for t, _ in path))
        if kind == "open" and (tag in HOLDERS or away):
            if away and not (tag in BLOCKS or tag in ASIDE):
                yield from block()
            path.append((tag, text))
            if away:
                aside.append(len(path))
        elif kind == "close" and (tag in HOLDERS or aside) and any(t == tag for t, _ in path):
            if tag not in BLOCKS and tag not in ASIDE:
                yield from block()
            while path.pop()[0] != tag:
                pass
            while aside and aside[-1] > len(path):
                aside.pop()
    yield from block()


# A wrapper is a list of [path, text or None for a slot, characters, repeated, number of pages without it].

def brief(text: str) -> str:
    """The text itself, or a digest in place of a long one."""
    return text if len(text) < 80 else hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).hexdigest()


def tags(path: str) -> str:
    """The path without ids and classes."""
    return "/".join(x.split(".")[0] for x in path.split("/"))


def groups(found: list[tuple[tuple[str, ...], bool, str]]) -> Iterator[tuple[str, list[str]]]:
    """(path, texts) of neighbouring blocks of one element."""
    for path, run in groupby(found, key=lambda x: x[0]):
        yield "/".join(path), [text for _, _, text in run]


def stream(page: str) -> list:
    """The page as a wrapper: neighbouring texts of one element are a repeated group."""
    return [[path, brief("\n".join(texts)), sum(map(len, texts)), len(texts) > 1, 0]
            for path, texts in groups([x for x in blocks(page) if not x[1]])]


def _shared_names(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """Both lists of paths, where article and main elements keep only the names that occur in both."""
    named = [{x for path in side for x in path.split("/") if x.startswith(("article.", "main."))} for side in (a, b)]
    if named[0] == named[1]:
        return a, b
    known = [{(x.split(".")[0], name) for x in side for name in x.split(".")[1:]} for side in named]
    both = known[0] & known[1]
    short = {x: ".".join([x.split(".")[0], *(name for name in x.split(".")[1:] if (x.split(".")[0], name) in both)]) for x in named[0] | named[1]}
    return tuple(["/".join(short.get(x, x) for x in path.split("/")) for path in side] for side in (a, b))


def align(a: list, b: list, pages: tuple[int, int] = (1, 1)) -> list:
    """The wrapper of all pages that either wrapper describes; ``pages`` says how many each does."""
    out: list = []

    def add(item: list) -> None:
        if out and out[-1][0] == item[0]:  # goes on with the group before: repeated
            out[-1] = [item[0], None, out[-1][2] + item[2], True, min(out[-1][4], item[4])]
        else:
            out.append(item)

    left, right = [x[0] for x in a], [x[0] for x in b]
    if left == right:
        steps = [("equal", 0, len(a), 0, len(b))]
    else:
        if a and b:
            left, right = _shared_names(left, right)
        steps = SequenceMatcher(None, left, right, autojunk=False).get_opcodes()
    for step, i, j, k, m in steps:
        if step == "equal":
            for name, x, y in zip(left[i:j], a[i:j], b[k:m]):
                add([name, x[1] if x[1] == y[1] else None, x[2] + y[2], x[3] or y[3], x[4] + y[4]])
        else:
            for name, x in zip(left[i:j], a[i:j]):
                add([name, *x[1:4], x[4] + pages[1]])
            for name, y in zip(right[k:m], b[k:m]):
                add([name, *y[1:4], y[4] + pages[0]])
    return out


def split_fixed(wrapper: list, pages: int) -> tuple[list, list]:
    """The groups that differ between the host's pages, and those that say the same; all count as different if none does."""
    fixed = [x for x in wrapper if x[1] is not None and pages - x[4] >= max(FIXED_PAGES, FIXED_SHARE * pages)]
    if all(x[1] is not None for x in wrapper):
        fixed = []
    return [x for x in wrapper if x not in fixed], fixed


def main_element(wrapper: list) -> str:
    """The path of the element with most of the text; an article or main element wins."""
    sizes: dict[tuple[str, ...], int] = {}
    for name, _, size, _, _ in wrapper:
        path = tuple(name.split("/"))
        for k in range(len(path) + 1):
            sizes[path[:k]] = sizes.get(path[:k], 0) + size
    best = {tag: max((p for p in sizes if p and p[-1].split(".")[0] == tag and tag not in (x.split(".")[0] for x in p[:-1])),
                     key=sizes.get, default=None) for tag in ("article", "main")}
    at = best["article"] or best["main"] or ()
    while not (best["article"] or best["main"]):
        inner = max((p for p in sizes if len(p) == len(at) + 1 and p[:len(at)] == at), key=sizes.get, default=None)
        if inner is None or sizes[inner] < MAIN_SHARE * sizes[at]:
            break
        at = inner
    return "/".join(at)


def main_text(page: str | None, main: str | None, fixed: Collection[str] = ()) -> str:
    """The text of a page's main element, or of the whole page if it hasn't got that element.

    If the page names the element differently, it is the one with most text among those
    in the same place. ``fixed`` texts are left out of a page without an element of
    its own for the main text, unless it has no others.
    """
    found = [x for x in blocks(page or "") if not x[1]]
    at = tuple((main or "").split("/")) if main else ()
    inside = [x for x in found if x[0][:len(at)] == at]
    if not inside:
        sizes: dict[tuple[str, ...], int] = {}
        for path, _, text in found:
            if tags("/".join(path[:len(at)])) == tags(main):
                sizes[path[:len(at)]] = sizes.get(path[:len(at)], 0) + len(text)
        own = max(sizes, key=sizes.get, default=())
        at, inside = own, [x for x in found if x[0][:len(own)] == own]
    if any(not x.startswith("body") for x in at):  # an article is kept whole
        fixed = ()
    kept = [text for path, texts in groups(inside) if f"{tags(path)}\n{brief(chr(10).join(texts))}" not in fixed for text in texts] if fixed else []
    return "\n".join(kept or [text for _, _, text in inside])


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#:]*)", 1))


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()

    def rows(known: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array([json.dumps(w) for w, _ in known.values()], pa.string()),
                                           pa.array([n for _, n in known.values()], pa.int64()), pa.array([task] * len(known), pa.int64())], ["host", "wrapper", "pages", "task"])

    known: dict[str, tuple[list, int]] = {}
    for batch in batches:
        for name, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            if own := stream(page.as_py() or ""):
                wrapper, n = known.get(name, ([], 0))
                known[name] = (align(wrapper, own, (n, 1)) if n else own), n + 1
            if len(known) >= HOSTS:
                yield rows(known)
                known = {}
    if known:
        yield rows(known)


def _aligned(table: pa.Table) -> tuple[list, int]:
    wrapper, pages = [], 0
    for text, n in zip(table.column("wrapper").to_pylist(), table.column("pages").to_pylist()):
        wrapper, pages = (align(wrapper, json.loads(text), (pages, n)) if pages else json.loads(text)), pages + n
    return wrapper, pages


def _join_some(table: pa.Table) -> pa.Table:
    wrapper, pages = _aligned(table)
    return pa.table({"host": table.column("host")[:1], "wrapper": [json.dumps(wrapper)], "pages": [pages], "task": table.column("task")[:1]})


def _join_wrappers(table: pa.Table) -> pa.Table:
    wrapper, pages = _aligned(table)
    own, fixed = split_fixed(wrapper, pages)
    return pa.table({"host": table.column("host")[:1], "wrapper": [json.dumps(wrapper)], "main": [main_element(own)],
                     "fixed": pa.array([sorted({f"{tags(path)}\n{text}" for path, text, *_ in fixed})], pa.list_(pa.string()))})


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, wrapper, main, fixed): each host's wrapper as JSON, its main element's path, and place and text of what its pages repeat."""
    row = "host string, wrapper string, pages long, task long"
    found = pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).mapInArrow(_infer, row)
    return (found.groupBy("host", F.floor(F.col("task") / TOGETHER)).applyInArrow(lambda _, table: _join_some(table), row)
            .groupBy("host").applyInArrow(_join_wrappers, "host string, wrapper string, main string, fixed array<string>"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = [main_text(page.as_py(), main.as_py(), fixed.as_py() or ()) for page, main, fixed in zip(*(batch.column(k) for k in (2, 3, 4)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(text, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(``id_col``, ``url_col``, text) of every page; blocks of text are lines.

    References are decoded and white space in a block becomes one space. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out, and so is what a host repeats on pages that have no element
    for their main text. A null or empty page has an empty text; pages without host
    form one group, and rows that repeat a page each get its text. Long pages are read whole. Markup that is cut off or not closed is read as far as it goes.
    Other columns are ignored.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host(F.col(url_col)).alias("host"))
    wrappers = infer_wrappers(pages, url_col, html_col).select("host", "main", "fixed")
    return (source.join(wrappers, "host", "left").select("id", "url", "html", "main", "fixed")
            .mapInArrow(_extract, f"id {source.dtypes[0][1]}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col}))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(tables.read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
