"""Main text of web pages, by two passes of block rules.

The first pass judges each block by its length, its share of stop words and its
share of linked text: good, bad or undecided.  In the second, undecided blocks
take the label of the nearest decided ones.  Parts that a page itself marks as
something else (menus, forms, adverts and so on) never count, and where a page
marks its article, only blocks inside it can be part of the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by can for from had has have he her his i in into is it its not of on or our she
    so that the their them there these they this to was we were which who will with you your
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qui que
    sa se ses son sont sur un une vous
    aber als am auch auf aus bei bin das dem den der des die ein eine einen einer es für hat ich im ist mit nach nicht
    noch oder sich sie sind über um und von war wie wir zu zum zur
    al como con del el ella era es esta fue ha las lo los más me mi muy no nos para pero por se si sin sobre su sus una
    y ya""".split()
)
LONG_WORDS, LEAST_STOP_SHARE, MOST_LINKED = 12, 0.2, 0.5

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|[^<]+|<""", re.S)
_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead
    title tr ul""".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg object select xmp".split())
_LEFT_OUT = frozenset("aside button dialog footer form head menu nav".split())
#: Words in a part's class, id or role that say it isn't the article.
_NOTICES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that only say which piece of a page a class name means, as in ``comment-list``.
_PIECES = frozenset(
    """area bar block body bottom box button buttons container content form group header inner item items left link links
    list main page post right row section site text title top wrap wrapper""".split()
)
#: The commonest particles of Chinese and Japanese, which are written without spaces.
_PARTICLES = frozenset("的是了不在有我他这和就也都のはをにがでとた")
_UNSPACED = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
LONG_UNSPACED, LEAST_PARTICLES = 20, 0.05
_MARK = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)


@dataclass
class Block:
    text: str
    linked: int
    article: bool
    left_out: bool


def _is_left_out(name: str, rest: str, in_article: bool) -> bool:
    if name in _LEFT_OUT or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "article", "main") or not rest:
        return False
    names = (re.split(r"[^a-z0-9]+", n) for m in _MARK.findall(rest) for n in m.lower().strip("\"'").split())
    return any(_NOTICES.intersection(n) and _NOTICES.union(_PIECES).issuperset(filter(None, n)) for n in names) or bool(_HIDDEN.search(rest))


def blocks(page: str) -> list[Block]:
    """Cut a page into its blocks of text, in order, with character references decoded and white space joined."""
    found: list[Block] = []
    open_parts: list[tuple[str, bool, bool]] = [("", False, False)]  # name, in an article, left out
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            found.append(Block(joined, linked, *open_parts[-1][1:]))
        text.clear()
        linked = 0

    while match := _TOKEN.match(page, at):
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            if match[0][0] != "<" or match[0] == "<":
                piece = html.unescape(match[0])
                text.append(piece)
                linked += len(piece.strip()) if in_link else 0
            continue
        if name == "br":
            text.append(" ")
        elif name == "a":
            in_link = not match[1]
        if name in _RAW and not match[1]:
            end = re.compile(rf"</{re.escape(name)}[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in _BLOCKS and not (match[3] and not match[1] and _is_left_out(name, match[3], True)) and all(name != p[0] for p in open_parts):
            continue
        close()
        if match[1]:
            depth = next((i for i in range(len(open_parts) - 1, 0, -1) if open_parts[i][0] == name), None)
            if depth:
                del open_parts[depth:]
            in_link = False if name in _BLOCKS else in_link
        elif name not in _EMPTY:
            if name in _BLOCKS and open_parts[-1][0] == "p" or name == "li" and open_parts[-1][0] == "li":
                open_parts.pop()
            _, article, left_out = open_parts[-1]
            open_parts.append((name, article or name in ("article", "main"), left_out or _is_left_out(name, match[3], article)))
    close()
    return found


def _judge(block: Block) -> bool | None:
    """Whether a block is text by its links, length and stop words; None if that leaves it open."""
    words = re.findall(r"[^\W\d_]+", block.text.lower())
    if block.linked > MOST_LINKED * len(block.text) and not block.article:
        return False
    unspaced = _UNSPACED.findall(block.text)
    if len(unspaced) >= LONG_UNSPACED and sum(c in _PARTICLES for c in unspaced) >= LEAST_PARTICLES * len(unspaced):
        return True
    stops = sum(w in STOP_WORDS for w in words)
    return True if len(words) >= LONG_WORDS and stops >= LEAST_STOP_SHARE * len(words) else None


def main_text(page: str | None) -> str:
    """The blocks of a page's article, joined by an empty line; '' if there are none."""
    every = blocks(page or "")
    marked = any(b.article for b in every)
    chosen = [b for b in every if not b.left_out and (b.article or not marked)]
    first = [_judge(b) for b in chosen]
    if marked and True not in first:
        first = [None] * len(chosen)  # the page's own mark is all there is to go by
    labels = list(first)
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(first):
        last = (i, label) if label is not None else last
        before.append(last)
    last = None
    for i in range(len(first) - 1, -1, -1):
        last = (i, first[i]) if first[i] is not None else last
        if first[i] is None:
            near = [(abs(i - place), not label) for place, label in filter(None, (before[i], last))]
            labels[i] = not min(near)[1] if near else marked
    return "\n\n".join(b.text for b, label in zip(chosen, labels) if label)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to (page_id, url, html) and drop the html; other columns are ignored.

    A null or empty page, or one without an article, gets an empty text.
    Broken markup is read as far as it goes; repeated rows give repeated results.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = pa.array([main_text(page) for page in part.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), part.column(1), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters for the whole ``pages`` table."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
