"""Main text of web pages: the contiguous part of a page with the highest total score.

Words score positive and tags negative, so the best part is long on prose
and short on markup; one linear scan finds it.  The weights come from pages
that label their own content with an ``article`` or ``main`` element: how
many words and tags of each kind of surrounding stand inside it and
outside.  Text in a surrounding that is mostly outside, such as a menu or an
advert, scores like a tag, and is left out where the best part contains it.

Names such as "sidebar" mark a surrounding as outside where no page has told
otherwise.  They don't count where they surround the page's own article or
most of its words, as on ``<body class="no-sidebar">``.
"""

from __future__ import annotations

import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping
from html import unescape
from math import log
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import map_counts, map_rows

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>?"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)>"""
    r"|(?P<text>[^<]++|<)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that stay inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements whose name says what their content is.
SECTIONS = frozenset("article aside button dialog fieldset footer form head header main menu nav select title".split())
#: Elements that hold others and may carry a telling class, id or role.
HOLDERS = SECTIONS | frozenset("body div dl ol section table ul".split())
#: Words in class, id and role names that mark content as not the page's own.
ASIDE = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "consent disqus footer form login menu modal nav navbar navigation newsletter notice notification "
                  "pagination popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget reply replies respond responses".split())
#: The name of a ``header`` element inside an article or ``main``; it holds the title and not the site's own header.
TITLE_HEADER = "header of an article"
_ASIDE_TAGS = SECTIONS - {"article", "main"}
_CONTENT_TAGS = ("article", "main")

#: Most names whose weights are sent to every task; pages are joined with the weights of their rarer ones.
MOST_NAMES = 10_000
_WORD, _TAG = 5.0, 1.0
_LEAST_TAG = 0.05


class Piece(NamedTuple):
    """A tag (``text`` is None) or a run of text, with its number of words and the names of everything around it.

    ``part`` numbers the outermost ``article`` around it, or else the
    outermost ``main``, which has a negative number; 0 stands for neither.
    """

    tag: str
    text: str | None
    words: int
    around: tuple[str, ...]
    part: int


def pieces(html: str) -> Iterator[Piece]:
    """Tags and texts in order; scripts, styles and comments are skipped, unclosed elements end with their holder."""
    stack: list[tuple[str, tuple[str, ...], int]] = []
    around: tuple[str, ...] = ()
    part = parts = 0
    for match in _TOKEN.finditer(html):
        text = match["text"]
        if text is not None:
            yield Piece("", text, len(text.split()), around, part)
            continue
        if match["tag"] is None:
            continue
        tag = match["tag"].lower()
        if tag in HOLDERS:
            if not match["close"]:
                stack.append((tag, around, part))
                around += _names(TITLE_HEADER if tag == "header" and part else tag, match["rest"])
                if tag == "article" and part <= 0 or tag == "main" and not part:
                    parts += 1
                    part = parts if tag == "article" else -parts
            elif any(tag == open_tag for open_tag, *_ in stack):
                while True:
                    open_tag, around, part = stack.pop()
                    if open_tag == tag:
                        break
        yield Piece(tag, None, 0, around, part)


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = [tag] if tag in SECTIONS or tag == TITLE_HEADER else []
    for values in _NAMES.findall(attributes) if attributes else ():
        found += ["." + name for name in "".join(values).lower().split()]
    return tuple(found)


def is_aside(name: str) -> bool:
    """Whether a name alone marks what it surrounds as not the page's own content."""
    return name in _ASIDE_TAGS if name[0] != "." else not ASIDE.isdisjoint(re.split(r"[^a-z]+", name))


def _holders(found: list[Piece]) -> tuple[set[str], set[str]]:
    """Names around all of the page's own article, and names around most of its words.

    The article is the longest one, or else the longest ``main``; a page
    without either has no names of the first kind, and all its words count.
    """
    words: Counter = Counter()
    parts: Counter = Counter()
    for piece in found:
        if piece.words:
            words[piece.part, piece.around] += piece.words
            parts[piece.part] += piece.words
    own = max(parts, key=lambda part: ((part > 0) - (part == 0), parts[part]), default=0)
    total = parts[own]
    held: Counter = Counter()
    for (part, around), n in words.items():
        if part == own:
            for name in set(around):
                held[name] += n
    return {name for name, n in held.items() if own and n == total}, {name for name, n in held.items() if 2 * n > total}


def _label_counts(html: str) -> Iterator[tuple[str, int, int]]:
    """Words by surrounding and tags by name, inside and outside the content of a page that labels it."""
    found = list(pieces(html))
    if not any(p.tag in _CONTENT_TAGS for p in found):
        return
    whole, most = _holders(found)

    def aside(name: str) -> bool:
        return name not in most and is_aside(name)

    for piece in found:
        inside = any(name in _CONTENT_TAGS for name in piece.around) and not any(map(aside, piece.around))
        if piece.text is None:
            yield f"<{piece.tag}>", int(inside), int(not inside)
        elif n := piece.words:
            # What stands in an advert or a form tells about that, not about the article around it.
            first = next((i for i, name in enumerate(piece.around) if aside(name)), 0)
            for name in set(piece.around[first:]):
                if inside or name not in whole:  # what is around the article as well tells nothing about the rest
                    yield name, n * inside, n * (not inside)


def name_counts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``(name, yes, no)``: words or tags inside and outside labelled content, per surrounding and per ``<tag>``."""
    return map_counts(pages.where(F.col(html).isNotNull()).select(html), lambda: _label_counts)


def log_odds(rows) -> dict[str, float]:
    """Weights of names from their counts: the log odds of standing inside the labelled content."""
    return {r["name"]: log((r["yes"] + 0.5) / (r["no"] + 0.5)) for r in rows}


def _page_names(html: str) -> set[str]:
    found = list(pieces(html))
    return {f"<{p.tag}>" for p in found if p.text is None}.union(*{p.around for p in found})


def _word_weight(around: tuple[str, ...], weights: Mapping[str, float], whole: set[str], most: set[str]) -> float:
    """The lowest weight of any surrounding; words in no telling one are content.

    Learned weights go before what a name says by itself.
    """
    own = (weights[name] if name in weights else -_WORD if name not in most and is_aside(name) else _WORD
           for name in around if name not in whole)
    return max(-_WORD, min(_WORD, min(own, default=_WORD)))


def main_text(html: str, weights: Mapping[str, float]) -> str:
    """The text blocks of the best-scoring part, with single spaces inside and a blank line between them."""
    found = list(pieces(html))
    whole, most = _holders(found)
    best = total = 0.0
    begin = first = last = 0
    keep = []
    known: dict[tuple[str, ...], float] = {}
    for at, piece in enumerate(found):
        if piece.text is None:
            score = -min(_TAG, max(_LEAST_TAG, -weights.get(f"<{piece.tag}>", 0.0)))
            keep.append(True)
        else:
            weight = known.get(piece.around)
            if weight is None:
                weight = known[piece.around] = _word_weight(piece.around, weights, whole, most)
            score = weight * piece.words if weight > 0 else -_TAG
            keep.append(weight > 0)
        if total <= 0:
            total, begin = 0.0, at
        total += score
        if total > best:
            best, first, last = total, begin, at + 1
    blocks, line = [], []
    for piece, kept in zip(found[first:last], keep[first:last]):
        if piece.text is not None:
            if kept:
                line.append(unescape(piece.text))
        elif piece.tag == "br":
            line.append(" ")
        elif piece.tag not in INLINE:
            blocks.append(line)
            line = []
    texts = (" ".join("".join(b).split()) for b in [*blocks, line])
    return "\n\n".join(t for t in texts if t)


def page_texts(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(key, text)`` per row of ``pages``, with weights learned from the labelled ones among them.

    A null or empty page, or one without words of its own, has the empty text.
    """
    counts = cut_lineage(name_counts(pages, html))
    top = counts.orderBy((F.col("yes") + F.col("no")).desc(), "name").limit(MOST_NAMES + 1).collect()
    shared = pages.sparkSession.sparkContext.broadcast(log_odds(top[:MOST_NAMES]))
    schema = f"`{key}` {pages.schema[key].dataType.simpleString()}, text string"
    bodies = pages.select(key, F.coalesce(html, F.lit("")).alias("_html"))
    if len(top) <= MOST_NAMES:
        return map_rows(bodies, schema, lambda: lambda page, body: [(page, main_text(body, shared.value))])
    # Pages with the same source have the same names, so its digest is the key.
    bodies = bodies.withColumn("_source", F.sha2("_html", 256))
    used = map_rows(bodies.select("_source", "_html"), "_source string, name string", lambda: lambda source, body: [
        (source, name) for name in _page_names(body) if name not in shared.value])
    rare = used.distinct().join(counts, "name").groupBy("_source").agg(
        F.collect_list(F.struct("name", "yes", "no")).alias("_rare"))
    return map_rows(bodies.join(rare, "_source", "left").select(key, "_html", "_rare"), schema,
                    lambda: lambda page, body, own: [
                        (page, main_text(body, ChainMap(log_odds(own), shared.value) if own else shared.value))])
