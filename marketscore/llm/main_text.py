"""Main text of web pages: flat text blocks judged by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b[^>]*>.*?(?:(?P<ended></(?P=raw)\s*>)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^<>]*>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: A tag or comment that the page breaks off in.
_CUT_OFF = re.compile(r"<(?:!--|/?[a-z])", re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[^\W_]+")

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements whose end tags matter: what they hold shares their role.
CONTAINERS = frozenset("article aside blockquote body button dialog div fieldset figure footer form header main menu nav ol section table td ul".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
#: Boilerplate that may also stand around a whole page.
WRAPPER_TAGS = frozenset("fieldset form".split())
#: Parts of class, id and role names that mark what surrounds an article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie "
    "cookies copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination pager popup promo recommended related respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe tags toolbar widget".split()
)
#: Those among them that also name a wrapper around a whole page, by what it holds.
WRAPPER_NAMES = frozenset("banner footer form header login masthead menu nav navbar navigation search toolbar".split())
#: With these, a sidebar's name stands for the layout of a page.
LAYOUT_NAMES = frozenset("content layout main page site".split())
#: A name that starts so ("has-sidebar") tells what is around an element, not what it is.
_MODIFIER = re.compile(r"(?:has|with|without|no)[-_]", re.IGNORECASE)

#: A form around more than this share of a page's words, menus and the like left out, is a wrapper and no form to fill in.
PAGE_WIDE_SHARE = 0.8

#: WRAPPED is boilerplate in which an article may still begin.
WRAPPED, OUTSIDE, NEUTRAL, INSIDE = -2, -1, 0, 1


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    role: int


def text_blocks(page: str) -> Iterator[Block]:
    """The page's runs of text between block-level tags, in order, without empty ones.

    ``role`` says whether an enclosing element marks boilerplate (which wins) or an article.
    An article inside a form or a wrapper named for the page's layout is an article still,
    and so is the text of a page-wide form. A paragraph or heading can mark itself as boilerplate.
    """
    blocks = list(_blocks(page))
    held = {role: sum(block.words for block in blocks if block.role == role) for role in (WRAPPED, NEUTRAL, INSIDE)}
    page_wide = not held[INSIDE] and held[WRAPPED] > PAGE_WIDE_SHARE * (held[WRAPPED] + held[NEUTRAL])
    for block in blocks:
        if block.role == WRAPPED:
            block.role = NEUTRAL if page_wide else OUTSIDE
        yield block


def _blocks(page: str) -> Iterator[Block]:
    """The blocks, with those of forms and layout wrappers still marked as wrapped."""
    stack: list[tuple[str, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    in_link = marked = False
    at = 0
    # Nothing behind the last ">" can be a whole tag.
    last = page.rfind(">") + 1

    def role() -> int:
        return stack[-1][1] if stack else NEUTRAL

    def finish() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(_WORDS.findall(text))
            links = len(_WORDS.findall(html.unescape(" ".join(linked)))) if linked else 0
            yield Block(text, words, min(1.0, links / words) if words else float(bool(linked)), OUTSIDE if marked else role())
        parts.clear()
        linked.clear()

    for match in _MARKUP.finditer(page, 0, last):
        if match.start() > at:
            parts.append(page[at : match.start()])
            if in_link:
                linked.append(parts[-1])
        at = match.end()
        if match["tag"] is None:
            if match["raw"]:
                parts.append(" ")
            if (match["raw"] and not match["ended"]) or (match[0].startswith("<!--") and not match[0].endswith("-->")):
                at = len(page)
            continue
        tag, closing = match["tag"].lower(), bool(match["close"])
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            continue
        yield from finish()
        marked = False
        if tag not in CONTAINERS:
            marked = not closing and bool(_names(match["attributes"]) & (BOILERPLATE_NAMES - WRAPPER_NAMES))
            continue
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    in_link = False
                    break
        elif not match["attributes"].endswith("/"):
            stack.append((tag, _role(tag, match["attributes"], role())))
    parts.append(_CUT_OFF.split(page[at:], maxsplit=1)[0])
    yield from finish()


def _names(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    return {
        word.lower()
        for found in _NAMES.findall(attributes)
        for name in "".join(found).split()
        if not _MODIFIER.match(name)
        for word in re.split(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])", name)
    }


def _role(tag: str, attributes: str, around: int) -> int:
    names = _names(attributes)
    if around == OUTSIDE or tag in BOILERPLATE_TAGS:
        return OUTSIDE
    # The header of an article belongs to it.
    marks = names & (BOILERPLATE_NAMES - {"header"} if around == INSIDE else BOILERPLATE_NAMES)
    if tag != "body" and marks and not (tag in CONTENT_TAGS and around in (NEUTRAL, WRAPPED) and "comment" not in names):
        wrappers = WRAPPER_NAMES | {"sidebar"} if names & LAYOUT_NAMES else WRAPPER_NAMES
        return WRAPPED if marks <= wrappers else OUTSIDE
    if tag in WRAPPER_TAGS:
        return WRAPPED
    if tag == "header":
        return INSIDE if around == INSIDE else OUTSIDE
    return INSIDE if tag in CONTENT_TAGS else around


FEATURES = ("role", "words", "link_density", "previous_words", "previous_link_density", "next_words", "next_link_density")

#: Blocks labelled by hand (1: main text), with the features above.
LABELLED_BLOCKS = [
    # In an article: headings, paragraphs of any length, and lists of links to other pages.
    (1, 9, 0.0, 0, 0.0, 60, 0.0, 1), (1, 60, 0.0, 9, 0.0, 45, 0.1, 1), (1, 2, 0.0, 60, 0.0, 40, 0.0, 1),
    (1, 1, 0.0, 1, 0.0, 0, 0.0, 1), (1, 25, 0.4, 50, 0.0, 3, 0.0, 1), (1, 120, 0.05, 2, 0.0, 90, 0.0, 1),
    (1, 14, 0.2, 30, 0.0, 30, 0.0, 1), (1, 1, 0.0, 0, 0.0, 0, 0.0, 1), (1, 6, 0.5, 40, 0.0, 35, 0.0, 1),
    (1, 3, 1.0, 50, 0.0, 35, 0.0, 1), (1, 8, 1.0, 12, 0.0, 40, 0.1, 1), (1, 2, 1.0, 30, 0.2, 0, 0.0, 1),
    (1, 5, 1.0, 6, 1.0, 7, 1.0, 0), (1, 7, 1.0, 5, 1.0, 4, 1.0, 0), (1, 4, 1.0, 4, 1.0, 6, 1.0, 0),
    (1, 5, 0.0, 80, 0.0, 2, 1.0, 1), (1, 2, 0.0, 3, 0.0, 1, 1.0, 1), (1, 40, 0.0, 1, 1.0, 2, 1.0, 1),
    (1, 1, 0.0, 1, 1.0, 1, 1.0, 1), (1, 12, 0.1, 2, 1.0, 4, 0.9, 1), (1, 7, 0.0, 9, 0.8, 3, 1.0, 1),
    # In menus, sidebars, footers, forms, notices, adverts and comments.
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 2, 1.0, 1, 1.0, 2, 1.0, 0), (-1, 12, 0.0, 1, 1.0, 9, 0.0, 0),
    (-1, 40, 0.0, 3, 0.0, 35, 0.0, 0), (-1, 80, 0.0, 12, 0.0, 60, 0.0, 0), (-1, 9, 0.1, 70, 0.0, 0, 0.0, 0),
    (-1, 22, 0.0, 50, 0.0, 25, 0.0, 0), (-1, 6, 0.3, 8, 0.5, 2, 1.0, 0), (-1, 150, 0.0, 20, 0.0, 8, 0.0, 0),
    (-1, 60, 0.0, 2, 1.0, 3, 1.0, 0), (-1, 35, 0.1, 1, 1.0, 2, 1.0, 0), (-1, 90, 0.2, 5, 0.9, 1, 1.0, 0),
    (-1, 5, 0.0, 60, 0.0, 80, 0.0, 0), (-1, 2, 0.0, 90, 0.0, 40, 0.0, 0), (-1, 1, 0.0, 1, 0.0, 1, 0.0, 0),
    (-1, 30, 0.0, 2, 1.0, 1, 1.0, 0), (-1, 18, 0.0, 1, 0.0, 2, 1.0, 0), (-1, 200, 0.0, 3, 0.0, 4, 1.0, 0),
    # Without a marked container: long text is content, also short text beside it; links and lone scraps are not.
    (0, 70, 0.0, 8, 0.0, 55, 0.0, 1), (0, 45, 0.1, 60, 0.0, 3, 1.0, 1), (0, 30, 0.0, 2, 1.0, 40, 0.0, 1),
    (0, 8, 0.0, 2, 1.0, 60, 0.0, 1), (0, 5, 0.0, 40, 0.0, 50, 0.0, 1), (0, 18, 0.1, 50, 0.0, 2, 1.0, 1),
    (0, 25, 0.0, 0, 0.0, 0, 0.0, 1), (0, 3, 0.0, 45, 0.0, 30, 0.0, 1), (0, 16, 0.0, 20, 0.0, 18, 0.0, 1),
    (0, 2, 1.0, 1, 1.0, 3, 1.0, 0), (0, 1, 1.0, 0, 0.0, 2, 1.0, 0), (0, 12, 0.9, 2, 1.0, 10, 0.8, 0),
    (0, 4, 0.0, 2, 1.0, 3, 1.0, 0), (0, 30, 0.8, 20, 0.7, 40, 0.9, 0), (0, 6, 0.0, 3, 1.0, 0, 0.0, 0),
    (0, 5, 0.0, 4, 0.2, 2, 1.0, 0), (0, 3, 1.0, 50, 0.0, 4, 1.0, 0), (0, 9, 0.6, 5, 0.5, 3, 1.0, 0),
]


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree (feature, limit, tree up to the limit, tree above it) that splits by Gini impurity."""
    share = labels.mean()
    if share in (0.0, 1.0):
        return bool(share)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            best = min(best, (round(impurity, 9), feature, limit))
    if best[0] == np.inf:
        return bool(share >= 0.5)
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return feature, float(limit), grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def is_main(tree: tuple | bool, features: tuple) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The page's main text: the blocks that the tree accepts, joined by spaces."""
    blocks = list(text_blocks(page or ""))
    edge = Block("", 0, 0.0, NEUTRAL)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        features = (
            block.role, block.words, block.link_density, before.words, before.link_density, after.words, after.link_density
        )
        if is_main(tree, features):
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, labelled_blocks=None, html_column: str = "html") -> DataFrame:
    """Add ``text`` (the article of each page) and ``n_chars`` (its code points) to pages.

    A page is cut into flat blocks of text. A decision tree, trained on
    ``labelled_blocks`` (by default ``LABELLED_BLOCKS``), keeps or drops each by its length
    and link density, those of its neighbours, and what its container is marked as.
    Character references are decoded and white space within a block becomes one space.
    A null or empty page, or one without an article, has an empty text.
    """
    table = np.array(labelled_blocks or LABELLED_BLOCKS, float)
    tree = grow_tree(table[:, :-1], table[:, -1])

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, tree), na_action=None)

    return pages.withColumn("text", extract(html_column)).withColumn("n_chars", F.length("text").cast("long"))
