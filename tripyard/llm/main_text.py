"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text.  The first pass decides the clear cases
from stop-word density, length and link density; the second gives the
remaining blocks the label of the nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT_CHARS = 70
MOST_LINKED = 0.5
LEAST_STOP_WORDS = 0.15

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
    this to was we were which with you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist
    mit nach nicht oder sich sie sind so um und von war wie zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il je la le les leur mais ne nous ou par pas plus pour qu que
    qui sa se ses son sont sur un une vous
    al como con de del el en es esta este ha la las lo los más no o para pero por que se ser sin sobre son su sus un una
    y ya
    """.split()
)

#: A tag ends at its bracket or, if that is missing, before the next tag, so that no tag makes the search read far ahead.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^"'<>])*+)(?:>|(?=<))|<[!?/][^<>]*+(?:>|(?=<))""", re.S
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never text of the page.
RAW = frozenset("script style title textarea template noscript iframe svg math object".split())
#: Elements that hold page furniture and never article text.
FURNITURE = frozenset("nav footer aside button select dialog menu head".split())
CONTAINERS = FURNITURE | frozenset(
    "form body html article main header section div ul ol dl table figure details fieldset center "
    "li dt dd tr td th blockquote address figcaption".split()
)
#: Elements that need no end tag, with those they close by beginning.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}
}
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 thead tbody tfoot caption pre hr summary legend option label".split()
)
CONTROLS = frozenset("legend option label".split())
#: Parts of class names, ids and roles that mark adverts, reader comments and the like.
FURNITURE_NAMES = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|popup|comments?|commentlist|disqus|repl(?:y|ies)|respond|"
    r"related|recommended|newsletter|subscribe)"
)
#: Parts that mark menus, notices and side columns, but also stand on frames around a whole page.
FRAME_NAMES = re.compile(
    r"(?:banner|notices?|alerts?|modal|overlay|sidebar|menu|nav|navbar|navigation|breadcrumbs?|shar(?:e|ing)|social|signup|"
    r"login|search|footer|pagination|pager|toolbar|widget|complementary|contentinfo|form|dialog)"
)


@dataclass
class Block:
    text: str
    linked: int
    article: int
    furniture: bool
    frames: int
    good: bool | None = None


def _marked(attributes: str, names: re.Pattern) -> bool:
    """Whether a class name, id or role has a part among ``names``."""
    for match in ATTRIBUTE.finditer(attributes):
        for name in (match[2] or match[3] or match[4] or "").lower().split():
            parts = re.split(r"[-_:]+", name)
            if parts[0] not in ("has", "no", "with", "without") and any(map(names.fullmatch, parts)):
                return True
    return False


def blocks(page: str) -> list[Block]:
    """Text blocks of ``page`` in order, with character references decoded and white space folded.

    ``frames`` counts the forms and elements with a name of a menu or side
    column around a block or around its article.
    """
    found: list[Block] = []
    # Open containers: name, article they belong to (0 for none), furniture or not, frames around them.
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    pieces: list[str] = []
    linked = articles = 0
    in_link = own_furniture = False

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                _, article, furniture, frames = stack[-1]
                found.append(Block(text, linked, article, furniture or own_furniture, frames))
            pieces.clear()
        linked = 0

    at = 0
    while match := TOKEN.search(page, at):
        if match.start() > at:
            pieces.append(page[at : match.start()])
            linked += (match.start() - at) * in_link
        at = match.end()
        if match[2] is None:
            continue
        name, closing = match[2].lower(), bool(match[1])
        if name in RAW:
            if not closing and not match[3].endswith("/"):
                end = re.compile(f"</{re.escape(name)}[^<>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            flush()
            in_link = own_furniture = False
            marked = not closing and (_marked(match[3], FURNITURE_NAMES) or name in CONTROLS)
            framed = not closing and (_marked(match[3], FRAME_NAMES) or name == "form")
            if name not in CONTAINERS:
                own_furniture = marked or framed
            elif closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
            elif not match[3].endswith("/"):
                if name == "body":
                    stack = [entry for entry in stack if entry[0] != "head"]
                while stack[-1][0] in CLOSES.get(name, ()):
                    stack.pop()
                _, article, furniture, frames = stack[-1]
                if name in ("html", "body", "article", "main"):
                    marked = marked and name == "article"
                    framed = False
                if name in ("article", "main") and not article:
                    articles += 1
                    article = articles
                furniture = furniture or marked or name in FURNITURE or (name == "header" and not article)
                # Inside an article these names mark no frame around it.
                furniture = furniture or (framed and article > 0)
                stack.append((name, article, furniture, frames + framed))
    pieces.append(page[at:])
    linked += (len(page) - at) * in_link
    flush()
    return found


def _stop_words(text: str) -> float:
    """The share of known stop words among the words of ``text``."""
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()*#$%&|") in STOP_WORDS for word in words) / len(words)


def _first_pass(found: list[Block]) -> None:
    """Mark blocks as text or not, and leave those undecided that do not tell by themselves.

    Long blocks are told apart by their stop words.  If they hold too few
    together, the language is not among the known ones, and every long block
    is text, unless most of it stands in article elements anyway.
    """
    long: list[tuple[Block, float]] = []
    for block in found:
        if block.furniture:
            block.good = False
        elif block.linked > MOST_LINKED * len(block.text):
            block.good = None if block.article else False
        elif len(block.text) >= SHORT_CHARS:
            long.append((block, _stop_words(block.text)))
    share = sum(len(block.text) * stops for block, stops in long)
    length, inside = (sum(len(block.text) for block, _ in long if block.article or every) for every in (True, False))
    known = 2 * inside > length or share >= LEAST_STOP_WORDS * length
    for block, stops in long:
        if stops >= LEAST_STOP_WORDS or not known:
            block.good = True
        elif not block.article:
            block.good = False


def _nearest_decided(found: list[Block], order: range) -> list[int | None]:
    """For each block, the last decided one before it in ``order`` within the same article.

    Page furniture is known from its markup and says nothing about its
    neighbours.
    """
    seen: dict[int, int] = {}
    nearest: list[int | None] = [None] * len(found)
    for i in order:
        nearest[i] = seen.get(found[i].article)
        if found[i].good is not None and not found[i].furniture:
            seen[found[i].article] = i
    return nearest


def _second_pass(found: list[Block]) -> None:
    """Undecided blocks take the label of the nearest decided one.

    A block inside an article element looks only at its own article.  With
    no decided neighbour, or with two equally near ones that differ, it is
    text if it stands in an article or if the page has none.
    """
    before = _nearest_decided(found, range(len(found)))
    after = _nearest_decided(found, range(len(found) - 1, -1, -1))
    some_article = any(block.article for block in found)
    first = [block.good for block in found]
    for i, block in enumerate(found):
        if first[i] is None:
            near = [(abs(i - j), first[j]) for j in (before[i], after[i]) if j is not None]
            least = min(near, default=(0, None))[0]
            labels = {label for distance, label in near if distance == least}
            block.good = labels.pop() if len(labels) == 1 else bool(block.article) or not some_article


def main_text(page: str | None) -> str:
    """The article of ``page``: its text blocks joined by an empty line.

    Menus, side columns and forms are left out, but one of them may also be
    the frame of the whole page.  Blocks within more frames than the
    outermost article, or than the outermost text, are therefore dropped.
    """
    found = blocks(page or "")
    open_ = [block for block in found if not block.furniture]
    for frames in sorted({block.frames for block in open_ if block.article} or {block.frames for block in open_}):
        kept = [replace(block, furniture=block.furniture or block.frames > frames) for block in found]
        _first_pass(kept)
        _second_pass(kept)
        if text := "\n\n".join(block.text for block in kept if block.good):
            return text
    return ""


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    ``html`` is read whole.  A null or empty page, and one without an
    article, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            lengths = pa.array([len(text) for text in texts], pa.int64())
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": lengths}
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
