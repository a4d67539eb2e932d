"""Extracts the main text of web pages with templates deduced per host.

Pages of one host are filled into a few templates. What belongs to a template
(an element at its place in the page, or a line of text there) occurs equally
often on each page, so it shares one vector of occurrences with the rest of
its template: an equivalence class. A class counts if it has both elements and
lines and spans several pages with different texts. Classes nest like the
elements on a page: a line is part of the template where an element of its own
class is open around it. The text between are the slots. Slots in menus,
notices, forms and the like are left out, the others make up the main text.

A vector is never built: its pages add up to a fingerprint, which Spark
aggregates. Each page then gets the part of the template that it shows, so
neither a host with a third of all pages nor one with many templates is more
work for any task.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeml.llm.common import saved, slices, with_places

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(script|style|noscript|template|textarea|iframe|svg)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
    | <[!?][^>]*+> | <(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>| <(/?)([a-z][^\s/>]*+)([^>]*+)>""", re.I | re.S | re.X)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: An opening tag of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are never side matter because of their class, id or role.
WHOLE = {"article", "main", "html", "body"}
#: Elements that hold no part of an article. An article's own header does: its title.
SIDE_TAGS = set("nav header footer aside menu head title button select dialog script style".split())
#: A class, id or role tells of side matter if it is made of these words, and of words for parts of a page beside them.
SIDE_WORDS = set("ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer "
                 "header menu nav navbar navigation newsletter notice notices pagination popup promo related replies respond search "
                 "share sharing sidebar social sponsored subscribe toolbar widget".split())
PART_WORDS = set("area bar block bottom box buttons column container form global inner item items left link links list page posts "
                 "primary right row secondary section signup site slot top unit wrap wrapper".split())


class Element(NamedTuple):
    """An open element. ``place`` is a hash of the names from the page's root to it."""
    tag: str
    place: int
    side: bool  # side matter by its tag
    named: bool  # by its class, id or role
    main: bool
    article: bool


class Block(NamedTuple):
    """A piece of text. ``token`` is a hash of it and its place, ``prose`` counts its characters outside links."""
    text: str
    inside: Element
    token: int
    prose: int
    framed: bool  # part of the template


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def tells_side(names: str, article: bool) -> bool:
    """Whether a class, id or role tells of side matter: ``comment-list`` does, ``share-price`` and ``has-sidebar`` don't."""
    for name in names.split():
        words = set(re.findall("[a-z]+", name))
        side = words & SIDE_WORDS - ({"header"} if article else set())
        if side and words <= side | PART_WORDS:
            return True
    return False


@lru_cache(10_000)
def opened(tag: str, attributes: str, parent: Element, first: bool) -> Element:
    """What holds the page's first article is no side matter because of a name. Later ones may be comments or teasers."""
    names = " ".join(x for m in NAMED.findall(attributes) for x in m if x).lower() if attributes else ""
    named = tag == "form" or bool(names) and tag not in WHOLE and tells_side(names, parent.article)
    return Element(tag, digest(f"{parent.place}/{tag}.{names}"), parent.side or tag in SIDE_TAGS and not (tag == "header" and parent.article),
                   named or parent.named and not (first and tag in ("article", "main")), parent.main or tag == "main", parent.article or tag == "article")


def read(page: str | None, template: Mapping[int, int]) -> tuple[list[Block], Counter]:
    """The page's text blocks in order, and how often an element is at each place.

    Inline elements don't end a block; white space in it becomes one space.
    The template maps places and tokens to their classes.
    """
    stack, tags, classes = [Element("", 0, False, False, False, False)], Counter(), Counter()
    found: list[Block] = []
    places: Counter = Counter()
    text, at, prose, link, first = [], 0, 0, False, True
    page = page or ""

    def close(depth: int) -> None:
        for e in stack[depth:]:
            tags[e.tag] -= 1
            classes[template.get(e.place)] -= 1
        del stack[depth:]

    def end_block() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            token = digest(f"{stack[-1].place}\n{line}")
            found.append(Block(line, stack[-1], token, prose, token in template and classes[template[token]] > 0))

    for m in MARKUP.finditer(page):
        text.append(page[at:m.start()])
        prose += 0 if link else len(text[-1].strip())
        at = m.end()
        tag, end = (m[3] or m[6] or "").lower(), m[2] or m[5]
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            link = not end
        if not tag or tag in INLINE:
            continue
        end_block()
        prose, link = 0, False
        if end:
            if tags[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if stack[-1].tag == "p" or stack[-1].tag in CLOSES.get(tag, ()):
            close(len(stack) - 1)
        if tag not in VOID:
            stack.append(opened(tag, m[4] or m[7], stack[-1], first))
            first = first and tag != "article"  # in a main element the article itself may follow
            tags[tag] += 1
            places[stack[-1].place] += 1
            classes[template.get(stack[-1].place)] += 1
    text.append(page[at:])
    prose += 0 if link else len(text[-1].strip())
    end_block()
    return found, places


def without_side_matter(blocks: list[Block]) -> list[Block]:
    """If names mark all that is left, they stand on an element that holds the article."""
    kept = [b for b in blocks if not b.inside.side]
    return [b for b in kept if not b.inside.named] or kept


def main_of(page: str | None, template: Mapping[int, int]) -> str:
    """The text in the slots of the template, without side matter.

    If most of it lies in main or article elements, only that counts; if less
    lies in article elements, they are teasers beside the story. A page that
    is nothing but template keeps it.
    """
    kept = without_side_matter(read(page, template)[0])
    kept = [b for b in kept if not b.framed] or kept
    for element in ("main", "article"):
        parts: dict[bool, list[Block]] = {True: [], False: []}
        for b in kept:
            parts[getattr(b.inside, element)].append(b)
        within, beside = (sum(b.prose for b in parts[x]) for x in (True, False))
        if parts[True] and within >= beside:
            kept = parts[True]
        elif element == "article":
            kept = parts[False]
    return "\n".join(b.text for b in kept)


SEEN = "host string, in_file bigint, at_row bigint, story bigint, token bigint, element boolean, n int"


def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page the places of its elements and its lines of text, side matter aside. ``story`` is a hash of all its text."""
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32())
    for batch in (s for b in batches for s in slices(b, "html")):
        rows = []
        for host, in_file, at_row, page in zip(*(batch.column(c).to_pylist() for c in ("host", "in_file", "at_row", "html"))):
            blocks, places = read(page, {})
            kept = without_side_matter(blocks)
            own = (host, in_file, at_row, digest("\n".join(b.text for b in kept)))
            rows += [(*own, place, True, n) for place, n in places.items()]
            rows += [(*own, token, False, n) for token, n in Counter(b.token for b in kept).items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)],
                                         [c.split()[0] for c in SEEN.split(", ")])


def templates(seen: DataFrame, least: int) -> DataFrame:
    """Per host the tokens of classes with elements and lines that span ``least`` different texts or more, and their class."""
    vectors = (seen.select("host", "token", "element", "story", "n").distinct().groupBy("host", "token", "element")
               .agg(F.count("*").alias("pages"), F.expr("bit_xor(xxhash64(story, n))").alias("class")).where(F.col("pages") >= least))
    alike = Window.partitionBy("host", "pages", "class")  # all on one page, so few
    mixed = vectors.withColumn("elements", F.max("element").over(alike)).withColumn("lines", ~F.min("element").over(alike))
    return mixed.where("elements and lines").select("host", "token", "class")


def extract_main_text(pages: DataFrame, least: int = 5) -> DataFrame:
    """The main text of each page (page_id, url, html), blocks joined by line feeds.

    A template's classes span ``least`` pages of their host or more; pages
    with the same text count once. Pages without a host have no template. A
    NULL or empty page, or one without an article's text, gives an empty text.

    Returns per row page_id, url and text.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/:?#]+)", 1), F.lit(""))
    pages = with_places(pages.select("page_id", "url", "html"))
    seen = saved(pages.select(host.alias("host"), "in_file", "at_row", "html").where("host is not null").mapInArrow(tokens, SEEN), "tokens")
    shown = (seen.join(saved(templates(seen, least), "templates"), ["host", "token"]).groupBy("in_file", "at_row")
             .agg(F.collect_list("token").alias("tokens"), F.collect_list("class").alias("classes")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "html")):
            text = [main_of(page, dict(zip(own or (), classes or ())))
                    for page, own, classes in zip(*(batch.column(c).to_pylist() for c in ("html", "tokens", "classes")))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(text, pa.string())], ["page_id", "url", "text"])

    joined = pages.join(shown, ["in_file", "at_row"], "left").select("page_id", "url", "html", "tokens", "classes")
    kind = joined.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string")
