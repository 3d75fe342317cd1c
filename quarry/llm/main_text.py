"""Main text of web pages by the distribution of text over their lines.

Markup is stripped to lines, one per text block. Text lengths summed over sliding
windows of lines rise where the article begins and fall where it ends; the lines
between the two points are the article. Elements that never hold article text
(menus, forms, adverts, comments and the like) give no lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from statistics import median
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load_table

# Lines summed in one window, and the share of a full window at which text surges or dives.
WINDOW = 3
EDGE_SHARE = 0.1
# Lines from this length on are paragraphs; a full window holds paragraphs of median length.
PARAGRAPH_CHARS = 80

TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([a-z][^\s/>]*))", re.I)
UNQUOTED = re.compile(r"[^'\">]*")
# Elements whose content is not markup.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in "script style noscript template svg textarea title".split()}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body button div dl fieldset figure footer form header html iframe main menu nav ol "
                       "section select table td ul".split())
ARTICLES = frozenset(("article", "main"))
# Elements without article text, by tag and by words in class, id or role.
OTHER_TAGS = frozenset("aside button footer form iframe menu nav select".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Containers of these names have article elements of their own, such as one for each comment.
LISTS = frozenset("comment comments disqus promo related replies responses".split())


class Tag(NamedTuple):
    """A piece of markup: a tag, or a comment, declaration or raw element without a name."""

    start: int
    end: int
    closing: bool = False
    name: str = ""
    attributes: str = ""


def _tag_end(html: str, at: int) -> int:
    """Where the tag whose attributes begin at ``at`` ends; quoted values may hold ``>``. -1 if it never ends."""
    while (at := UNQUOTED.match(html, at).end()) < len(html) and html[at] != ">":
        if (at := html.find(html[at], at + 1) + 1) == 0:
            return -1
    return at + 1 if at < len(html) else -1


def find_tags(html: str) -> Iterator[Tag]:
    """All markup of a page in one forward pass.

    After a tag that quotes keep open to the end of the page, quotes count as
    text; after the last ``>``, everything does. So no part is read again and again.
    """
    at, quotes = 0, True
    while found := TAG.search(html, at):
        name = (found[3] or "").lower()
        if found[1]:
            at = html.find("-->", found.end()) + 3
            at = len(html) if at < 3 else at
        else:
            at = _tag_end(html, found.end()) if quotes and name else -1
            if at < 0:
                quotes = quotes and not name
                at = html.find(">", found.end()) + 1
            if not at:
                return
        if name in RAW and not found[2]:
            close = RAW[name].search(html, at)
            at, name = close.end() if close else len(html), ""
        yield Tag(found.start(), at, bool(found[2]), name, html[found.end():at - 1] if name else "")


def _names(attributes: str) -> tuple[set[str], set[str]]:
    """Words in class, id and role: whole ones, and those between hyphens and the like."""
    values = [value.strip("\"'").lower() for value in NAMES.findall(attributes)]
    return {w for v in values for w in v.split()}, {w for v in values for w in re.split(r"[^a-z]+", v)}


def _skipped_containers(html: str, tokens: list[Tag]) -> set[int]:
    """Places in ``tokens`` of the containers without article text.

    A container whose tag or name says so may still be the frame of the whole
    page, like ``has-sidebar``. It stays if it holds the main element or all
    article elements, or if only a part of its name is a listed word and it
    holds most of the text.
    """
    open_tags: list[tuple[str, int, bool, bool, int, int, int]] = []
    skipped: dict[int, tuple[bool, bool, int, int, int]] = {}
    size = mains = articles = inside = at = 0

    def close() -> str:
        nonlocal inside
        tag, place, listed, weak, *before = open_tags.pop()
        inside -= tag in ARTICLES
        if place >= 0:
            skipped[place] = (listed, weak, size - before[0], mains - before[1], articles - before[2])
        return tag

    for place, token in enumerate(tokens):
        size += len(html[at:token.start].strip())
        at = token.end
        tag = token.name
        if tag not in CONTAINERS:
            continue
        if token.closing:
            if any(entry[0] == tag for entry in open_tags):
                while close() != tag:
                    pass
        elif not token.attributes.endswith("/"):
            whole, parts = _names(token.attributes)
            named = tag not in ("html", "body", "article", "main") and not parts.isdisjoint(OTHER_NAMES)
            other = tag in OTHER_TAGS or (tag == "header" and not inside)
            weak = not (other and tag != "form") and whole.isdisjoint(OTHER_NAMES)
            open_tags.append((tag, place if named or other else -1, other or not parts.isdisjoint(LISTS), weak, size, mains, articles))
            mains += tag == "main"
            articles += tag == "article"
            inside += tag in ARTICLES
    size += len(html[at:].strip())
    while open_tags:
        close()
    return {place for place, (listed, weak, held, held_mains, held_articles) in skipped.items()
            if not (held_mains or (held_articles and held_articles == articles and not listed) or (weak and 2 * held > size))}


def text_lines(html: str) -> list[tuple[str, int]]:
    """(text, article) of each block with text; ``article`` numbers the article element around it, 0 for none."""
    lines: list[tuple[str, int]] = []
    open_tags: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    skipped, article, articles, at = False, 0, 0, 0

    def end_line() -> None:
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            lines.append((text, article))
        parts.clear()

    tokens = list(find_tags(html))
    others = _skipped_containers(html, tokens)
    for place, token in enumerate(tokens):
        if not skipped:
            parts.append(html[at:token.start])
        at = token.end
        tag = token.name
        if not tag or tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_line()
        if tag not in CONTAINERS:
            continue
        if token.closing:
            if any(name == tag for name, _, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
                _, skipped, article = open_tags[-1] if open_tags else ("", False, 0)
        elif not token.attributes.endswith("/"):
            skipped = skipped or place in others
            if tag in ARTICLES and not article:
                articles += 1
                article = articles
            open_tags.append((tag, skipped, article))
    if not skipped:
        parts.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The lines between the surge and the dive around the fullest window, joined by blank lines.

    The points move on over thin lines if the full ones behind them outweigh
    them. Where the fullest window lies in an article element, they move out to
    the edges of all such elements, so that short paragraphs and further
    articles stay.
    """
    lines = text_lines(html or "")
    if not lines:
        return ""
    sizes = [len(text) for text, _ in lines]
    sums = [sum(sizes[max(0, i - WINDOW // 2):i + WINDOW // 2 + 1]) for i in range(len(lines))]
    peak = max(range(len(lines)), key=lambda i: (lines[i][1] > 0, sums[i]))
    if lines[peak][1]:
        return "\n\n".join(text for text, article in lines if article)
    full = WINDOW * median([size for size in sizes if size >= PARAGRAPH_CHARS] or sizes)
    least = EDGE_SHARE * min(sums[peak], full)

    def edge(places: range) -> int:
        last, balance = peak, 0.0
        for i in places:
            balance += sizes[i] if sums[i] >= least else -least
            if sums[i] >= least and balance >= 0:
                last, balance = i, 0.0
        return last

    surge, dive = edge(range(peak - 1, -1, -1)), edge(range(peak + 1, len(lines)))
    return "\n\n".join(text for text, _ in lines[surge:dive + 1])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["row", "text", "n_chars"])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(row, text, n_chars) per page: its other columns as a struct, the article, and the article's length.

    A page without an article, an empty or a null page gives an empty text.
    """
    rows = pages.select(F.struct(*[F.col(c) for c in pages.columns if c != html_col]).alias("row"), F.col(html_col).alias("html"))
    return rows.mapInArrow(_extracted, f"row {rows.schema['row'].dataType.simpleString()}, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page in ``pages``."""
    return extract_main_text(load_table(spark, root, "pages").select("page_id", "url", "html")).select("row.*", "text", "n_chars")
