"""Extract the main text of web pages with wrappers inferred from pages of the same host.

A page is a stream of opened and closed elements and text slots. Streams of one host are
aligned one after another: what differs becomes optional, what follows itself becomes a
repeated group. The result, a regular expression without alternatives, describes all
pages of the host. A text that is the same on all of them belongs to the template, like a
notice or a slogan; the slots whose text differs are told apart: article or surroundings.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|noscript|template|textarea|svg|iframe|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)|\b(hidden)\b", re.I)
#: Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
#: Elements that end an open paragraph or item of their kind.
CLOSES = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}
SURROUNDINGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog"}
_ABOUT = re.compile(
    r"(?:^|[-_. ])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|disclaimer|footer|hidden|login|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo|related(?![-_ ]work)|replies|search|share|sharing|sidebar|social|sponsored|sponsor|subscribe|tags|toc|toolbar|widget)(?:$|[-_. ])")
#: Fewer differing pages don't show which texts belong to a host's template.
TEMPLATE_PAGES = 4
#: Path down to a main element that doesn't stand in a menu, a footer or the like.
_MAIN = re.compile(r"(?:(?!(?:head|nav|footer|aside|menu|dialog)[./])[^/]+/)*?(?:(?:article|main)(?:\.[^/]*)?|[^/]*\.main)(?=/|$)")


def page_blocks(page: str) -> Iterator[tuple[str, str, bool]]:
    """Text blocks of a page in order: path of open elements, text, and whether it is all link text."""
    stack: list[str] = []
    parts: list[str] = []
    link, linked, plain = 0, 0, 0
    for token in _TOKEN.finditer(page):
        if token["text"]:
            parts.append(html.unescape(token["text"]))
            if not token["text"].isspace():
                linked, plain = (linked + 1, plain) if link else (linked, plain + 1)
            continue
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                link = 0 if token["end"] else 1
            if name == "br":
                parts.append(" ")
            continue
        text = " ".join("".join(parts).split())
        if text:
            yield "/".join(stack), text, linked > 0 and not plain
        parts, linked, plain, link = [], 0, 0, 0
        if name in VOID:
            continue
        if token["end"]:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at].split(".")[0] == name:
                    del stack[at:]
                    break
            continue
        while stack and (top := stack[-1].split(".")[0]) and (top == "p" or re.fullmatch(r"h[1-6]", top) or top == CLOSES.get(name) or top == name == "li"):
            stack.pop()
        # Classes of the whole page tell its layout, not what a text is for.
        about = "" if name in ("html", "body") else _named(token["rest"])
        stack.append(f"{name}.{about}" if about else name)
    text = " ".join("".join(parts).split())
    if text:
        yield "/".join(stack), text, linked > 0 and not plain


def _named(attributes: str) -> str:
    """Classes, id and role of an element; digits don't tell elements apart."""
    if not attributes or "=" not in attributes and "hidden" not in attributes.lower():
        return ""
    found = " ".join((m[1] or m[2]).strip("\"'") for m in _NAMES.finditer(attributes)).lower()
    return re.sub(r"\d+", "0", found).replace("/", "_").replace(".", "_")


def fold(stream: list) -> list:
    """Turn every run of equal neighbours, one to four long, into a repeated group."""
    for width in range(1, 5):
        out, at = [], 0
        while at < len(stream):
            group, end = stream[at : at + width], at + width
            while len(group) == width and stream[end : end + width] == group:
                end += width
            if end > at + width:
                out.append(["+", *group] if group[0] != "+" else group)
                at = end
            else:
                out.append(stream[at])
                at += 1
        stream = out
    return stream


def _repeat_like(stream: list, other: list) -> list:
    """Write as a repeated group what the other stream repeats."""
    for group in (x[1:] for x in other if isinstance(x, list) and x[0] == "+"):
        at = 0
        while at < len(stream):
            if stream[at : at + len(group)] == group:
                stream = [*stream[:at], ["+", *group], *stream[at + len(group) :]]
            at += 1
    return stream


def align(a: list, b: list) -> list:
    """The smallest expression found that describes both streams: mismatches become optional."""
    a, b = _repeat_like(a, b), _repeat_like(b, a)
    bare = lambda x: json.dumps(x[1:] if isinstance(x, list) and x[0] == "?" and len(x) == 2 else [x])
    left, right = [bare(x) for x in a], [bare(x) for x in b]
    out = []
    for _, a0, a1, b0, b1 in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if left[a0:a1] == right[b0:b1]:
            out += [x if isinstance(x, list) and x[0] == "?" else y for x, y in zip(a[a0:a1], b[b0:b1], strict=True)]
        else:
            out += [x if isinstance(x, list) and x[0] == "?" else ["?", x] for x in a[a0:a1] + b[b0:b1]]
    return fold(out)


def slots(wrapper: list) -> Iterator[str]:
    for x in wrapper:
        if isinstance(x, list):
            yield from slots(x[1:])
        elif x not in ("+", "?"):
            yield x


@lru_cache(100_000)
def _aside(path: str, names: bool = True) -> bool:
    """Whether one of these elements is for something else than the article, by its kind or its ``names``."""
    parts = [x.partition(".") for x in path.split("/")]
    return any(n in SURROUNDINGS and (names or n != "form") or names and _ABOUT.search(about) for n, _, about in parts)


def article_blocks(found: list[tuple[str, str, bool]]) -> list[str]:
    """Texts of a page's article, from all its blocks.

    The article is what the page's main elements hold, without inner elements for something
    else. Names around a main element exclude it only if another one is longer. A page
    without main elements keeps all that is neither a menu nor named for something else; if
    nothing is left, the names are those of the layout and don't count. There, a block of
    links alone is a menu, unless it is a paragraph.
    """
    mains = [m[0] if (m := _MAIN.match(path)) else None for path, _, _ in found]
    size: dict[str | None, int] = {}
    plain = []
    for (path, text, link), main in zip(found, mains, strict=True):
        if main:
            size[main] = size.get(main, 0) + len(text)
        elif (not link or path.rpartition("/")[2].partition(".")[0] == "p") and "header" not in re.split(r"[/.]", path):
            plain.append((path, text))
    outside = [text for path, text in plain if not _aside(path)]
    longest = max(size, key=size.__getitem__, default=None)
    kept = {m for m in size if m == longest or not _aside(m)}
    # Comments can be articles too, below one that isn't marked as such.
    if kept and (kept != {longest} or not _aside(longest) or size[longest] >= sum(map(len, outside))):
        return [text for (path, text, _), main in zip(found, mains, strict=True) if main in kept and not _aside(path[len(main) + 1 :])]
    return outside or [text for path, text in plain if not _aside(path, names=False)]


def _fixed_key(path: str, text: str) -> str:
    return hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def _structure(page: str) -> tuple[str, list[str]]:
    """Wrapper of a single page, and keys of the texts in its slots."""
    found = list(page_blocks(page))
    return json.dumps(fold([path + "@" * link for path, _, link in found])), sorted({_fixed_key(path, text) for path, text, _ in found})


def _merge(rows: Iterable[tuple[str, str, Iterable[str], int]]) -> pd.DataFrame:
    """One row a host from rows of host, wrapper, keys of fixed texts and number of pages."""
    found: dict[str, list] = {}
    seen: dict[str, set[str]] = {}
    fixed: dict[str, set[str]] = {}
    pages: dict[str, int] = {}
    for host, wrapper, texts, n in rows:
        fixed[host] = fixed[host].intersection(texts) if host in fixed else set(texts)
        pages[host] = pages.get(host, 0) + n
        if wrapper in seen.setdefault(host, set()):
            continue
        seen[host].add(wrapper)
        own = json.loads(wrapper)
        found[host] = align(found[host], own) if host in found else own
    return pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()], "fixed": [sorted(fixed[h]) for h in found], "pages": [pages[h] for h in found]})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host, from all of its pages (host, html).

    ``fixed`` holds keys of the texts that stand in the same place on every page of the host,
    and ``pages`` how many pages show that; a task counts equal pages once. Each task aligns
    what it has of a host; those few wrappers are aligned in two steps, so that no task gets
    all rows of a large host. Pages without text change nothing; hosts without text have no
    wrapper.
    """

    def of_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[tuple[str, int]] = set()
            rows = []
            for host, page in zip(batch["host"], batch["html"].fillna(""), strict=True):
                wrapper, texts = _structure(page)
                if texts and (same := (host, hash(tuple(texts)))) not in seen:
                    seen.add(same)
                    rows.append((host, wrapper, texts, 1))
            if rows:
                yield _merge(rows)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        return _merge(rows.sort_values("wrapper")[["host", "wrapper", "fixed", "pages"]].itertuples(index=False))

    kind = "host string, wrapper string, fixed array<string>, pages long"
    parts = pages.select("host", "html").mapInPandas(of_part, kind)
    some = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(32)).alias("salt")).applyInPandas(merged, kind)
    return some.groupBy("host").applyInPandas(merged, kind)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of every row of ``pages`` (url, html).

    White space within a block becomes one space and blocks are joined by a line end. Texts
    that stand on every page of a host are left out if it has ``TEMPLATE_PAGES`` differing
    pages, unless they are over four fifths of a page's article. Null or empty html gives an empty text. A page
    without url belongs to the host "", whose pages share no template. All rows and other
    columns stay; a column named ``text`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.drop("text")
    page = F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page")
    kept = F.udf(lambda w: sorted(set(slots(json.loads(w)))), "array<string>")
    template = F.when((F.col("pages") >= TEMPLATE_PAGES) & (F.col("host") != ""), F.col("fixed"))
    fields = infer_wrappers(pages.select(host.alias("host"), "html")).select("host", kept("wrapper").alias("slots"), template.alias("fixed"))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            rows = batch.column("page")
            for page, own, fixed in zip(rows.field("html").to_pylist(), batch.column("slots").to_pylist(), batch.column("fixed").to_pylist(), strict=True):
                own, fixed = set(own or ()), set(fixed or ())
                found = [(path, text, link) for path, text, link in page_blocks(page or "") if path + "@" * link in own]
                whole = article = article_blocks(found)
                if fixed:
                    article = article_blocks([block for block in found if _fixed_key(*block[:2]) not in fixed])
                # Pages that share nearly everything are versions of one article.
                texts.append("\n".join(article if 5 * sum(map(len, article)) >= sum(map(len, whole)) else whole))
            yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(texts, pa.string())], names=[*names, "text"])

    names = pages.columns
    joined = pages.select(host.alias("host"), page).join(fields, "host", "left").select("page", "slots", "fixed")
    return joined.mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))
