"""Main text of web pages, by deducing the template that pages of one host share.

Every structural element of a page is a token, told apart by its path.  Tokens
that occur once on nearly every page, and so have the same occurrence vector,
make up the host's template, nested as their paths are.  Template elements
whose text never changes are furniture; the others are slots.  The article's
slot is the one that holds most of what the host's pages say.  Hosts without a
template are read by the tags and names of elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir
from shelfwise.llm.rows import per_text

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_STRUCTURE = frozenset("article aside body div dl figure footer form header main nav ol section table ul".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
#: Elements that never belong to an article's text.
_FURNITURE = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg "
                       "template textarea title".split())
#: The same by their class, id or role, if that says nothing else: "social-share-left", but not "share-price".
_FURNITURE_WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|menu|modal|nav|"
                    r"navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)")
#: Words for an element's place, form or parts, which may stand beside those.
_PLACE_WORDS = (r"(?:area|articles?|bar|block|body|bottom|box|btn|buttons?|container|content|entry|form|global|group|header|icons?|inline|inner|items?|left|"
                r"links?|list|main|outer|page|panel|posts?|primary|right|secondary|section|signup|site|slot|sticky|stories|thread|top|unit|wrap|wrapper|\d+)")
_FURNITURE_NAMES = re.compile(rf"(?:^|\s)(?:{_PLACE_WORDS}[_-]+)*{_FURNITURE_WORDS}(?:[_-]+(?:{_PLACE_WORDS}|{_FURNITURE_WORDS}))*(?:$|\s)", re.IGNORECASE)
#: What readers or other articles say, which may itself be marked up as articles.
_OTHERS_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies)(?:$|[\s_-])", re.IGNORECASE)
#: A template needs pages that say so many different things, and its tokens this share of the pages.
_LEAST_PAGES, _SHARE = 5, 0.9
#: Elements on fewer of a host's pages say nothing about its slots.
_LEAST_SHARE = 0.1
#: Shares of a page's text are whole numbers, so that their sums don't depend on the order.
_WHOLE = 10_000


class _Element:
    __slots__ = ("tag", "path", "at", "above", "furniture", "hidden", "others", "article", "linked", "size", "links", "parts")

    def __init__(self, tag: str, path: str, at: int, above: int, furniture: bool = False, hidden: bool = False,
                 others: bool = False, article: bool = False, linked: bool = False) -> None:
        self.tag, self.path, self.furniture, self.article = tag, path, furniture, article
        #: Places of the element and of the one around it in the page's list; references would make a cycle.
        self.at, self.above = at, above
        #: Inside an element that never holds an article; inside one for readers' or other articles' words.
        self.hidden, self.others = hidden, others
        self.linked = linked
        #: Characters of text, without those of hidden elements, and how many of them are in links.
        self.size = self.links = 0
        #: Strings, elements, and None where a block begins or ends.
        self.parts: list = []


class _Page(HTMLParser):
    """A forgiving tree of a page; character references are decoded, scripts and comments dropped."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("", "", 0, 0)
        self.open = [self.root]
        self.elements = [self.root]
        self.feed(html)
        self.close()
        for element in reversed(self.elements[1:]):
            self.elements[element.above].size += element.size
            self.elements[element.above].links += element.links
        self._keep_wrappers()

    def _keep_wrappers(self) -> None:
        """Elements that are or hold the article are no furniture, whatever their names."""
        kept = [e for e in self.elements if e.furniture and not e.hidden and e.size > (0.9 if e.others else 0.5) * self.root.size]
        for is_main in (True, False):
            found = [e for e in self.elements if e.article and not e.hidden and not e.others and (e.tag != "article") == is_main]
            kept += [max(found, key=lambda e: e.size)] if found else []
        for element in kept:
            while element.at:
                element.furniture = False
                element = self.elements[element.above]

    def said(self) -> list[int]:
        """A hash of what each element says, made from those of the elements in it; 0 if it says nothing."""
        hashes = [0] * len(self.elements)
        for element in reversed(self.elements):
            texts = []
            for part in element.parts:
                if isinstance(part, str):
                    texts += [w.encode("utf-8", "replace") for w in [" ".join(part.split())] if w]
                elif part and hashes[part.at]:
                    texts.append(hashes[part.at].to_bytes(8))
            hashes[element.at] = xxhash.xxh64_intdigest(b"\0".join(texts)) >> 1 if texts else 0
        return hashes

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "p" or tag == "li":
            self._end(tag, _STRUCTURE)
        above = self.open[-1]
        if tag in _VOID:
            if tag not in _INLINE:
                above.parts.append(None)
            return
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        names = " ".join(named.values()).replace("/", "|")
        article = tag in ("article", "main") or named.get("role") == "main"
        hidden = above.hidden or tag in _FURNITURE and tag != "form"
        furniture = tag in _FURNITURE or tag == "header" and not any(e.article for e in self.open) or (
            bool(names) and tag not in ("html", "body", "main") and bool(_FURNITURE_NAMES.search(names)))
        others = above.others or furniture and bool(_OTHERS_NAMES.search(names))
        path = f"{above.path}/{tag}{'.' + names if names else ''}" if tag in _STRUCTURE else above.path
        element = _Element(tag, path, len(self.elements), above.at, furniture, hidden, others, article, above.linked or tag == "a")
        above.parts.append(element)
        self.open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _VOID:
            self._end(tag, frozenset())

    def _end(self, tag: str, barrier: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in barrier:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].parts.append(data)
            if not self.open[-1].hidden:
                self.open[-1].size += len(data.strip())
                self.open[-1].links += len(data.strip()) * self.open[-1].linked


def _walk(top: _Element, skip) -> tuple[list[_Element], str]:
    """Elements below ``top`` in page order and their text; subtrees for which ``skip`` holds are left out."""
    elements, text, todo = [], [], [top]
    while todo:
        part = todo.pop()
        if part is None:
            text.append(" ")
        elif isinstance(part, str):
            text.append(part)
        elif part is top or not skip(part):
            elements.append(part)
            edge = [] if part.tag in _INLINE else [None]
            todo += [*edge, *reversed(part.parts), *edge]
    return elements, " ".join("".join(text).split())


_TOKEN = {"path": pa.string(), "said": pa.int64(), "times": pa.int32(), "text": pa.int64(), "links": pa.int64(), "headline": pa.int64()}


def _tokens(html: str | None) -> list[dict]:
    """The page and its structural elements: each path with each hash of what is said there (0: nothing).

    A path's first row has how often it occurs on the page, its shares of the
    page's text outside and inside links, and a hash of its headline; its other rows have 0.
    """
    page = _Page(html or "")
    said, found, first = page.said(), {}, {}
    whole = max(page.root.size, 1)
    for element in page.elements:
        if element.tag in _STRUCTURE or element is page.root:
            row = found.setdefault((element.path, said[element.at]), dict.fromkeys(_TOKEN, 0) | {"path": element.path, "said": said[element.at]})
            row = first.setdefault(element.path, row)
            row["times"] += 1
            row["text"] += (element.size - element.links) * _WHOLE // whole
            row["links"] += element.links * _WHOLE // whole
        elif element.tag == "h1" and not element.hidden and element.path in first:
            first[element.path]["headline"] = said[element.at]
    return list(found.values())


def _outermost(paths: Iterable[str], inside: str) -> list[str]:
    found: list[str] = []
    for path in sorted((p for p in paths if p.startswith(inside + "/")), key=lambda p: p.split("/")):
        if not found or not path.startswith(found[-1] + "/"):
            found.append(path)
    return found


def _tag(path: str) -> str:
    return path.rsplit("/", 1)[-1].split(".")[0]


def article_slot(parts: list[dict], pages: int, furniture: set[str]) -> dict:
    """Where a host's pages have their article: paths of its slot, of a headline outside it, and of slots in it to leave out.

    ``parts`` has for each path on how many pages it occurs, on how many just
    once, its summed shares of their text, and whether its headline changes.
    From the page inwards, the slot with most text is taken as long as what
    lies beside it is little.  Lists of links (menus) and of repeated elements
    (readers' comments) don't count beside it and are left out, unless they
    are most of the text.  The slot is empty if the article is the whole page.
    """
    known = {p["path"]: p for p in parts}
    fixed = furniture & known.keys()
    text = {path: p["text"] - sum(known[f]["text"] for f in _outermost(fixed, path)) for path, p in known.items()}
    slots = [path for path, p in known.items() if path and path not in fixed and p["once"] >= _SHARE * p["pages"]]
    repeated = [path for path, p in known.items() if p["once"] < p["pages"] / 2]
    lists = {path for path in slots if known[path]["links"] > text[path] or 2 * sum(text[r] for r in _outermost(repeated, path)) > text[path]}
    #: A headline in a header belongs to what is around the header.
    headlines = {path: path.rsplit("/", 1)[0] if _tag(path) == "header" else path for path, p in known.items() if p["headline"]}

    def aside(path: str, around: str) -> bool:
        return path in lists and 2 * text[path] <= text[around]

    at = ""
    while _tag(at) != "article" and (_tag(at) in ("", "body") or at not in headlines.values()):
        near = _outermost(slots, at)
        story = [path for path in near if not aside(path, at)]
        best = max(story, key=lambda path: text[path], default=None)
        if best is None or known[best]["pages"] < _SHARE * pages:
            break
        beside = max([text[at] - sum(text[path] for path in near), *(text[path] for path in story if path != best)])
        # A list may be the comments on a short article: it must be nearly all there is.
        if text[best] <= (10 if best in lists else 2) * beside:
            break
        at = best
    outside = [path for path in headlines if not f"{path}/".startswith(f"{at}/")]
    return {"article": "" if _tag(at) == "body" else at,
            "headline": outside[0] if len(outside) == len(headlines) == 1 else None,
            "aside": [path for path in slots if path.startswith(f"{at}/") and aside(path, at)]}


def main_text(html: str | None, template: dict | None = None) -> str:
    """The article's text: blocks in page order joined by a space, white space collapsed.

    ``template`` is a row of ``templates``: the article is read from its slot.
    Without one, or on a page that lacks the slot, it is read from the article
    or main elements, or else from the body.  A null or empty page gives an
    empty text.
    """
    if not html:
        return ""
    page = _Page(html)
    slot, headline, aside, furniture = "", None, frozenset(), frozenset()
    if template:
        slot, headline, aside = template["article"], template["headline"], frozenset(template["aside"])
        furniture = frozenset((e["path"], e["said"]) for e in template["furniture"])
    said = page.said() if furniture else []

    def skip(e: _Element) -> bool:
        return e.furniture and not (slot and e.tag == "header") or e.tag in _STRUCTURE and (
            e.path in aside or bool(said) and (e.path, said[e.at]) in furniture)

    def read(is_top, passed) -> str:
        tops: list[_Element] = []
        todo = [page.root]
        while todo:
            part = todo.pop()
            if isinstance(part, _Element) and not passed(part):
                if is_top(part):
                    tops.append(part)
                else:
                    todo += reversed(part.parts)
        return " ".join(filter(None, (_walk(top, skip)[1] for top in tops)))

    if slot and any(e.path == slot and e.tag in _STRUCTURE for e in page.elements):
        text = read(lambda e: e.path == slot and e.tag in _STRUCTURE or e.tag == "h1" and e.path == headline, lambda e: False)
        if text:
            return text
    return read(lambda e: e.article, skip) or _walk(page.root, skip)[1]


def host(url: Column) -> Column:
    """Lower-cased host of a URL; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


_TEMPLATE = "struct<article: string, headline: string, aside: array<string>>"


def templates(pages: DataFrame) -> DataFrame:
    """One row per host with a template: host, article, headline, aside (see ``article_slot``) and furniture.

    furniture is an array of element paths and hashes of what they say.
    ``pages`` has url and html.  Pages are reduced to sums per host, path and
    text, so a host with most of the pages costs no more than others.
    """
    def start():
        kind = pa.list_(pa.struct(list(_TOKEN.items())))
        return lambda html: pa.array([_tokens(h) for h in html.to_pylist()], kind)

    def choose(parts: pa.Array, all_pages: pa.Array, furniture: pa.Array) -> pa.Array:
        kind = pa.struct([("article", pa.string()), ("headline", pa.string()), ("aside", pa.list_(pa.string()))])
        return pa.array([article_slot(p, n, {e["path"] for e in f or ()})
                         for p, n, f in zip(parts.to_pylist(), all_pages.to_pylist(), furniture.to_pylist())], kind)

    choose.__annotations__ = {"parts": pa.Array, "all_pages": pa.Array, "furniture": pa.Array, "return": pa.Array}
    tokens = per_text(start, "array<struct<path: string, said: bigint, times: int, text: bigint, links: bigint, headline: bigint>>")
    checkpoint_dir(pages.sparkSession)
    each = pages.select(host(F.col("url")).alias("host"), tokens(F.col("html")).alias("tokens")).where(
        F.col("host").isNotNull()).select("host", F.inline("tokens"))
    headline = F.nullif("headline", F.lit(0))
    # Read three times below: kept, so that pages are parsed once.
    texts = each.groupBy("host", "path", "said").agg(
        F.count("*").alias("on"), F.count_if(F.col("times") > 0).alias("pages"), F.count_if(F.col("times") == 1).alias("once"),
        F.sum("text").alias("text"), F.sum("links").alias("links"), F.min(headline).alias("low"), F.max(headline).alias("high")).checkpoint()
    whole = texts.where("path = ''").groupBy("host").agg(F.sum("on").alias("all_pages"), F.count("*").alias("texts")).where(
        F.col("texts") >= _LEAST_PAGES).drop("texts")
    paths = texts.groupBy("host", "path").agg(
        *(F.sum(c).alias(c) for c in ("pages", "once", "text", "links")),
        F.coalesce(F.min("low") < F.max("high"), F.lit(False)).alias("headline")).join(whole, "host").where(
        F.col("pages") >= _LEAST_SHARE * F.col("all_pages"))
    # What says the same everywhere and is most of the text is no furniture, but an article with many copies.
    furniture = texts.where((F.col("said") != 0) & (F.col("on") >= _SHARE * _LEAST_PAGES)).select("host", "path", "said", "on").join(
        paths, ["host", "path"]).where(
        (F.col("on") == F.col("pages")) & (F.col("pages") >= _SHARE * F.col("all_pages"))
        & ((F.col("once") < F.col("pages")) | (F.col("text") <= _WHOLE / 2 * F.col("pages")))).groupBy("host").agg(F.collect_list(F.struct("path", "said", "once", "pages")).alias("furniture"))
    parts = paths.groupBy("host").agg(
        F.first("all_pages").alias("all_pages"), F.collect_list(F.struct("path", "pages", "once", "text", "links", "headline")).alias("parts"))
    alone = F.filter("furniture", lambda e: e.once == e.pages)
    return parts.join(furniture, "host", "left").select(
        "host", F.arrow_udf(choose, _TEMPLATE)("parts", "all_pages", alone).alias("slot"),
        F.coalesce(F.transform("furniture", lambda e: F.struct(e.path.alias("path"), e.said.alias("said"))), F.array()).alias("furniture")
    ).select("host", "slot.*", "furniture")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text. Other columns are ignored.

    Pages without a host, or of a host with few pages, are read by their
    elements alone.  Repeated rows stay repeated.
    """
    def run(html: pa.Array, template: pa.Array) -> pa.Array:
        return pa.array([main_text(h, t) for h, t in zip(html.to_pylist(), template.to_pylist())], pa.string())

    run.__annotations__ = {"html": pa.Array, "template": pa.Array, "return": pa.Array}
    known = templates(pages)
    known = known.select("host", F.struct(*known.columns[1:]).alias("template"))
    own = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    return own.join(known, "host", "left").select("page_id", "url", F.arrow_udf(run, "string")("html", "template").alias("text"))
