"""Main text of web pages, from flat text blocks.

A page is read as a sequence of text blocks between block-level tags.  Each
block is described by its own and its neighbours' word counts and link
densities and by the kind of container around it, and a decision tree says
whether it belongs to the article.  The tree is trained on EXAMPLES, a small
labelled table of such descriptions.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import slices
from marginflow.llm.learning import fit_tree, predict_tree

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place")

#: Places of a block: inside an article, inside page furniture, or neither.
ARTICLE, OPEN, FURNITURE = 0.0, 1.0, 2.0

#: Invented blocks in the order of FEATURES, then whether the block is main text.
EXAMPLES = (
    # Paragraphs, headings, list items and one-word lines of an article.
    (9, 0.0, 0, 0.0, 80, 0.0, ARTICLE, 1),
    (80, 0.0, 9, 0.0, 45, 0.0, ARTICLE, 1),
    (45, 0.1, 80, 0.0, 3, 0.0, ARTICLE, 1),
    (3, 0.0, 45, 0.1, 60, 0.0, ARTICLE, 1),
    (1, 0.0, 60, 0.0, 0, 0.0, ARTICLE, 1),
    (2, 0.0, 6, 1.0, 1, 0.0, ARTICLE, 1),
    (5, 1.0, 30, 0.0, 25, 0.0, ARTICLE, 1),
    (300, 0.0, 12, 0.0, 4, 1.0, ARTICLE, 1),
    (2, 0.0, 1, 1.0, 2, 1.0, ARTICLE, 1),
    (3, 1.0, 2, 1.0, 4, 1.0, ARTICLE, 1),
    (1, 1.0, 40, 0.0, 1, 1.0, ARTICLE, 1),
    # Text without an article element around it.
    (70, 0.0, 8, 0.0, 50, 0.0, OPEN, 1),
    (50, 0.1, 70, 0.0, 65, 0.0, OPEN, 1),
    (8, 0.0, 2, 1.0, 70, 0.0, OPEN, 1),
    (4, 0.0, 55, 0.0, 40, 0.0, OPEN, 1),
    (18, 0.0, 0, 0.0, 0, 0.0, OPEN, 1),
    (120, 0.2, 1, 1.0, 3, 1.0, OPEN, 1),
    (14, 0.0, 1, 0.0, 1, 0.0, OPEN, 1),
    (9, 0.0, 3, 0.0, 0, 0.0, OPEN, 1),
    # Headings, list items and short paragraphs beside such text.
    (1, 0.0, 60, 0.0, 80, 0.0, OPEN, 1),
    (2, 0.0, 1, 1.0, 70, 0.0, OPEN, 1),
    (1, 0.0, 0, 0.0, 90, 0.0, OPEN, 1),
    (2, 0.0, 40, 0.0, 3, 0.0, OPEN, 1),
    (3, 0.0, 2, 0.0, 2, 0.0, OPEN, 1),
    (2, 0.0, 3, 0.0, 50, 0.0, OPEN, 1),
    (3, 0.0, 70, 0.0, 0, 0.0, OPEN, 1),
    (2, 0.0, 65, 0.0, 1, 1.0, OPEN, 1),
    # Sentences between or before loose links.
    (5, 0.0, 2, 1.0, 1, 1.0, OPEN, 1),
    (12, 0.0, 3, 0.0, 2, 1.0, OPEN, 1),
    (30, 0.0, 1, 1.0, 1, 1.0, OPEN, 1),
    (45, 0.1, 2, 0.0, 3, 1.0, OPEN, 1),
    (60, 0.0, 1, 1.0, 2, 1.0, OPEN, 1),
    # Loose links between other links.
    (1, 1.0, 1, 1.0, 1, 1.0, OPEN, 0),
    (2, 1.0, 0, 0.0, 1, 1.0, OPEN, 0),
    (3, 1.0, 2, 1.0, 60, 0.0, OPEN, 0),
    (6, 0.9, 5, 1.0, 4, 1.0, OPEN, 0),
    (12, 0.8, 70, 0.0, 9, 1.0, OPEN, 0),
    (25, 0.9, 3, 1.0, 2, 1.0, OPEN, 0),
    # Separators and labels between loose links.
    (1, 0.0, 1, 1.0, 1, 1.0, OPEN, 0),
    (2, 0.0, 2, 1.0, 3, 1.0, OPEN, 0),
    (3, 0.0, 1, 1.0, 1, 1.0, OPEN, 0),
    # Menus, notices, adverts, comments and footers, of any length.
    (1, 1.0, 1, 1.0, 1, 1.0, FURNITURE, 0),
    (4, 0.0, 1, 1.0, 80, 0.0, FURNITURE, 0),
    (30, 0.0, 1, 1.0, 9, 0.0, FURNITURE, 0),
    (90, 0.0, 40, 0.0, 60, 0.0, FURNITURE, 0),
    (150, 0.1, 90, 0.0, 2, 0.0, FURNITURE, 0),
    (3, 0.0, 75, 0.0, 0, 0.0, FURNITURE, 0),
    (12, 0.5, 200, 0.0, 5, 1.0, FURNITURE, 0),
    (60, 0.0, 0, 0.0, 8, 0.0, FURNITURE, 0),
)

#: Elements whose content is no text of the page.
_SKIPPED = "noscript|template|iframe|svg|head|title|textarea|select|button|object|canvas"
_UNREAD = r"<!--.*?(?:-->|$)|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)"
_TAG = re.compile(rf"{_UNREAD}|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_SKIPPED_TAG = re.compile(rf"{_UNREAD}|<(/?)({_SKIPPED}|body)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", re.S | re.I)
_SKIPPED_NAMES = frozenset(_SKIPPED.split("|"))
#: Elements that run on within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements that can hold blocks, and so decide where a block stands.
_CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form header html li main menu nav ol section table ul".split())
_FURNITURE_TAGS = frozenset("aside dialog footer header menu nav fieldset".split())
_NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_COMMENTS = r"comments?|commentlist|disqus|repl(?:y|ies)|respond"
_FURNITURE_WORDS = (
    rf"(?:{_COMMENTS}|ads?|advert\w*|adsense|banner|breadcrumbs?|byline-links|complementary|consent|cookies?"
    r"|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|recommended|related"
    r"|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
)
_BESIDE = r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|article|entry|blog|user|reader)"
_PART = r"(?:list|section|area|wrapper|container|box|bar|block|slot|unit|links|buttons|icons|items?|form|inner|content|body|thread|posts|articles|\d+)"
#: Whole class and id names of page furniture, such as "site-footer"; "has-sidebar" names what surrounds one.
_FURNITURE_NAME = re.compile(rf"(?:{_BESIDE}[-_]+)*{_FURNITURE_WORDS}(?:[-_]+(?:{_FURNITURE_WORDS}|{_BESIDE}|{_PART}))*")
_COMMENTS_NAME = re.compile(rf"(?:{_BESIDE}[-_]+)*(?:{_COMMENTS})(?:[-_]+\w+)*|discussion")
_FORM_END = re.compile(r"</form\b", re.I)
_FIELD = re.compile(r"<(?:input\b(?![^>]*\btype\s*=\s*[\"']?hidden)|select\b|textarea\b|button\b)", re.I)
_ARTICLE_TAG = re.compile(r"<(?:article|main)\b", re.I)
#: A form with more words for each of its fields is a wrapper around text.
_WORDS_PER_FIELD = 15


def _wraps_text(form: str) -> bool:
    """Whether a form holds a page's text rather than fields and their labels."""
    if _ARTICLE_TAG.search(form):
        return True
    parts, at = [], 0
    for start, end in sorted(_skipped(form).items()):
        parts.append(form[at:start])
        at = max(at, end)
    return len(_TAG.sub(" ", " ".join([*parts, form[at:]])).split()) >= _WORDS_PER_FIELD * (len(_FIELD.findall(form)) + 1)


def _skipped(page: str) -> dict[int, int]:
    """Start and end of every skipped element that has an end tag; a head also ends at the body."""
    ends: dict[int, int] = {}
    open_: dict[str, list[int]] = {name: [] for name in _SKIPPED_NAMES}
    for tag in _SKIPPED_TAG.finditer(page):
        name = (tag[3] or "").lower()
        if name == "body":
            if not tag[2] and open_["head"]:
                ends[open_["head"].pop()] = tag.start()
        elif name and tag[2]:
            if open_[name]:
                ends[open_[name].pop()] = tag.end()
        elif name and not (name == "svg" and tag[0].endswith("/>")):
            open_[name].append(tag.start())
    return ends


def text_blocks(page: str) -> list[tuple[str, float, float]]:
    """Text, link density and place of every block that has text."""
    blocks: list[tuple[str, float, float]] = []
    stack: list[tuple[str, float, bool]] = []
    parts: list[str] = []
    linked = in_link = 0
    place = OPEN
    form_end = 0
    article_seen = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, min(1.0, linked / len(text)), place))
        parts.clear()
        linked = 0

    skipped = _skipped(page)
    at = 0
    while tag := _TAG.search(page, at):
        text = page[at : tag.start()]
        at = tag.end()
        if text:
            parts.append(text)
            if in_link:
                linked += len(text.strip())
        name = (tag[3] or "").lower()
        ends = bool(tag[2])
        if name in _SKIPPED_NAMES and not ends:
            at = skipped.get(tag.start(), at)
        if not name or name in _SKIPPED_NAMES:
            continue
        if name == "a":
            in_link = 0 if ends else 1
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        in_link = 0
        if name not in _CONTAINERS:
            continue
        if ends:
            open_ = [i for i, (n, *_) in enumerate(stack) if n == name]
            if open_:
                del stack[open_[-1] :]
        else:
            _, inside, wrapper = stack[-1] if stack else ("", OPEN, True)
            names = {n for value in _NAMED.findall(tag[4]) for n in value.strip("\"'").lower().split()}
            if inside == ARTICLE or name == "section":
                # Chapters of a text, and the part that carries its title.
                names = {n for n in names if n != "discussion" and not n.endswith("header")}
            comments = any(map(_COMMENTS_NAME.fullmatch, names))
            if name == "main" or (name == "article" and not comments and (inside != FURNITURE or wrapper)):
                inside, wrapper, article_seen = ARTICLE, True, True
            elif name not in ("html", "body") and (inside != FURNITURE or wrapper):
                # A header or list inside an article usually carries its title or points.
                own = name in _FURNITURE_TAGS and not (name == "header" and inside == ARTICLE)
                if name == "form" and tag.end() >= form_end:
                    end = _FORM_END.search(page, at)
                    form_end = end.start() if end else len(page)
                    own = not _wraps_text(page[at:form_end])
                if own or comments or any(map(_FURNITURE_NAME.fullmatch, names)):
                    # What stands around the page's first article wraps it, whatever its name.
                    inside, wrapper = FURNITURE, not (own or comments or article_seen)
            stack.append((name, inside, wrapper))
        place = stack[-1][1] if stack else OPEN
    parts.append(page[at:])
    close()
    return blocks


def train_block_tree():
    """The decision tree of EXAMPLES."""
    table = np.array(EXAMPLES, float)
    return fit_tree(table[:, :-1], table[:, -1], depth=6, least=1)


def main_text(page: str, tree) -> str:
    """The article's blocks in page order, joined by an empty line."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    own = np.array([(len(text.split()), links) for text, links, _ in blocks], float)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    places = np.array([[place] for _, _, place in blocks])
    keep = predict_tree(tree, np.hstack([own, around[:-2], around[2:], places])) >= 0.5
    return "\n\n".join(text for (text, _, _), kept in zip(blocks, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out.  Character references are decoded and white space
    within a block becomes one space.  A null or empty page, or one without
    main text, gives an empty text.
    """
    tree = train_block_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(page or "", tree) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
