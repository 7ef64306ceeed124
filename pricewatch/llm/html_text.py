"""Extract the main text of web pages by a maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive and tags negative; the
contiguous stretch with the highest sum is the content region (Pasternack and Roth, "Extracting
Article Text from the Web with Maximum Subsequence Segmentation", 2009).  The scores are
learnt from pages whose author marked the article, and hold for pages that lack such marks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 2000
"""Marked pages that the scores are learnt from."""

# Elements whose content is never article text.
HIDDEN = frozenset("script style noscript template svg math iframe object select textarea button form nav aside footer head title".split())
# Elements that start a new line of text.
BLOCKS = frozenset(
    "address article blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id or role attributes that mark menus, notices, adverts and reader comments.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "menu nav navbar navigation newsletter notice popup promo related reply replies share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
MARKED = ("article", "main")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


class Piece:
    """A tag, or a run of text between two tags."""

    __slots__ = ("tag", "text", "words", "hidden", "block", "marked", "depth", "parent")

    def __init__(self, tag: str, text: str, hidden: bool, block: bool, marked: bool, around: list[str]):
        self.depth, self.parent = len(around), around[-1] if around else ""
        self.tag, self.text, self.hidden, self.block, self.marked = tag, text, hidden, block, marked
        self.words = len(text.split())


def _is_aside(name: str, attributes: str, marked: bool) -> bool:
    if name in HIDDEN or (name == "header" and not marked):
        return True
    if name in ("html", "body", *MARKED) or "=" not in attributes:
        return False
    values = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", values.lower()))


def pieces(html: str) -> list[Piece]:
    """Cut a page into tags and text; text inside menus, forms and the like is marked hidden."""
    found: list[Piece] = []
    open_tags: list[str] = []
    hidden_at: int | None = None
    marked = 0
    last = 0

    def add_text(text: str) -> None:
        if text:
            found.append(Piece("", text, hidden_at is not None, False, marked > 0, open_tags))

    for match in _TOKEN.finditer(html):
        add_text(html[last : match.start()])
        last = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        around = open_tags[:-1] if match[2] and open_tags else open_tags[:]
        if match[2]:
            if name in open_tags:
                while True:
                    closed = open_tags.pop()
                    marked -= closed in MARKED
                    if hidden_at is not None and len(open_tags) <= hidden_at:
                        hidden_at = None
                    if closed == name:
                        break
        elif name not in VOID and not match[4].endswith("/"):
            if hidden_at is None and _is_aside(name, match[4], marked > 0):
                hidden_at = len(open_tags)
            open_tags.append(name)
            marked += name in MARKED
        found.append(Piece(("/" if match[2] else "") + name, "", hidden_at is not None, name in BLOCKS, marked > 0, around))
    add_text(html[last:])
    return found


def learn_scores(pages: Iterable[str]) -> dict[str, float]:
    """Scores of tags, relative to one article word at 1, from pages with a marked article.

    A tag scores by how much more often it stands outside articles than inside, per word there.
    """
    inside, outside = Counter(), Counter()
    for html in pages:
        for piece in pieces(html):
            where = inside if piece.marked else outside
            where[piece.tag.lstrip("/") or "words"] += piece.words if not piece.tag else 1
    scores: dict[str, float] = {"words": 1.0}
    for tag in set(inside) | set(outside) - {"words"}:
        within = (inside[tag] + 0.5) / (inside["words"] + 1)
        beyond = (outside[tag] + 0.5) / (outside["words"] + 1)
        scores[tag] = -min(10.0, max(0.1, beyond / (within + beyond) * 4))
    return scores | {"words": 1.0}


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The text of the best contiguous region, one line per block."""
    sequence = pieces(html or "")
    penalty = defaultdict(lambda: -2.0, scores)
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for at, piece in enumerate(sequence):
        if piece.tag:
            total += 0.0 if piece.hidden else penalty[piece.tag.lstrip("/")]
        elif not piece.hidden:
            total += piece.words * penalty["words"]
        if total > best:
            best, best_range = total, (start, at + 1)
        if total <= 0:
            total, start = 0.0, at + 1
    return _joined(sequence, *_whole(sequence, *best_range))


def _whole(sequence: list[Piece], first: int, end: int) -> tuple[int, int]:
    """Widen a region to all of its element, since short first and last lines score too little.

    The element is the marked article, or the innermost one around the region below the body.
    """
    if any(piece.marked for piece in sequence[first:end]):
        while first > 0 and sequence[first - 1].marked:
            first -= 1
        while end < len(sequence) and sequence[end].marked:
            end += 1
        while first < end and not sequence[first].marked:
            first += 1
        while end > first and not sequence[end - 1].marked:
            end -= 1
    elif first < end:
        top = min(sequence[first:end], key=lambda piece: piece.depth)
        if top.parent not in ("", "html", "body"):
            while first > 0 and sequence[first - 1].depth >= top.depth:
                first -= 1
            while end < len(sequence) and sequence[end].depth >= top.depth:
                end += 1
    return first, end


def _joined(sequence: list[Piece], first: int, end: int) -> str:
    lines, line = [], []
    for piece in sequence[first:end]:
        if piece.block:
            lines.append("".join(line))
            line = []
        elif not piece.tag and not piece.hidden:
            line.append(piece.text)
    lines.append("".join(line))
    clean = (_SPACE.sub(" ", unescape(text)).strip() for text in lines)
    return "\n".join(text for text in clean if text)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract every page's main text: ``(id_col, url_col, text, n_chars)``, one row per input row.

    Scores are learnt from at most ``MAX_LABELLED`` pages with an article or main element.  Null
    and empty pages, and pages without text, have an empty text.
    """
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]"))
    sample = marked.select(html_col, F.xxhash64(html_col).alias("order")).orderBy("order").limit(MAX_LABELLED)
    scores = learn_scores(row[0] for row in sample.collect())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), scores) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [id_col, url_col, "text", "n_chars"],
            )

    kinds = {field.name: field.dataType.simpleString() for field in pages.schema}
    schema = f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_chars long"
    return pages.select(id_col, url_col, html_col).mapInArrow(extract, schema)
