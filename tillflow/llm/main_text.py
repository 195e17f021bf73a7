"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", 2013).

An article's paragraphs share one tag path and contain long, punctuated text, while menus and teasers have little
text per node. Text length and punctuation counts are aggregated per path, smoothed over neighbouring blocks so that
headings and lists inside the article share its weight, combined into one score and thresholded against the top score.
Each page is processed independently, so the job needs no shuffle.
"""

import math
import re
from collections import Counter
from functools import partial
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import map_texts

THRESHOLD = 0.15
SMOOTHING_RADIUS = 2
# Smoothing weight of a neighbour when the block is outside that neighbour's container.
OUTSIDE_WEIGHT = 0.1

# HTML element categories: void, inline, not rendered as text, and boilerplate.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small span strike strong "
    "sub sup time tt u var".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select textarea".split()
)
# Keywords in a class, id or role that mark an element as non-article content.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert comment comments complementary consent cookie cookies dialog modal newsletter "
    "notice popup promo related replies share social sponsor sponsored subscribe".split()
)
# Forms and layout keywords also indicate boilerplate, but such elements often wrap the whole page.
FORM_MARKER = "<form>"
LAYOUT_WORDS = frozenset(
    "banner breadcrumb breadcrumbs contentinfo footer header masthead menu nav navbar navigation pagination "
    "sidebar".split()
)
BOILERPLATE_WORDS = ASIDE_WORDS | LAYOUT_WORDS | {FORM_MARKER}
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}
PUNCTUATION = ".,;:!?…。、，；：！？،؟।"

# Unclosed markup extends to the end of the page, as in a browser. No alternative can fail once its prefix matches,
# so parsing takes linear time even on adversarial input, unlike the standard library's parser.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|textarea|title)(?=[\s>])(?![^<>]*/>).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)\s*(?:=\s*("[^"]*|'[^']*|\S*)["']?)?""")
# Truncate to eight digits: that already exceeds any code point, and thousands would hit the int conversion limit.
NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An open element. ``block`` is the stack index of the innermost block, which may be the element itself.

    ``lifted`` marks an article recovered from a boilerplate wrapper. ``aside`` marks hidden or non-article content,
    from which articles are not recovered.
    """

    tag: str
    path: int
    block: int
    serial: int
    excluded: bool
    linked: bool
    aside: bool = False
    lifted: bool = False


class Block(NamedTuple):
    """A text block. ``serial`` is its element's index in document order, and ``container`` is its parent block's."""

    text: str
    link_share: float
    path: int
    serial: int
    container: int
    lifted: bool


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "")
    return tag in HIDDEN_TAGS or "hidden" in attributes or "display:none" in style


def _extract_element_keywords(tag: str, attributes: dict[str, str]) -> list[str]:
    keywords = [FORM_MARKER] if tag == "form" else []
    if not attributes or tag in ("html", "body", "main"):
        return keywords
    attribute_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    )
    # Classes such as "has-sidebar" and "tag-social" describe a layout or a topic, not the element.
    return keywords + re.findall(
        r"[a-z]+", re.sub(r"\b(?:has|with|no|tag|category)[-_]\S+", "", attribute_text)
    )


class Page:
    """An HTML page parsed into visible text blocks with tag-path ids. Unclosed and unmatched tags are tolerated.

    Only the boilerplate keywords in ``exclude_keywords`` cause an element to be excluded.
    """

    def __init__(self, html: str, exclude_keywords: frozenset[str] = BOILERPLATE_WORDS):
        self.blocks: list[Block] = []
        self.last_inside: dict[int, int] = {}
        self._heeded = exclude_keywords
        self._stack = [Element("", 0, 0, 0, False, False)]
        self._open: Counter[str] = Counter()
        self._paths: dict[tuple[int, str, str], int] = {}
        self._pieces: list[str] = []
        self._link_chars = self._serial = 0
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        for markup in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag and not markup["end"]:
                pairs = ATTRIBUTE_PATTERN.findall(markup["attributes"].lower())
                self._start(tag, {name: value.lstrip("\"'") for name, value in pairs})
            if tag and (markup["end"] or markup["attributes"].endswith("/")):
                self._end(tag)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._end_block()
            return
        is_block = tag not in INLINE_TAGS and tag not in HIDDEN_TAGS
        if is_block:
            self._end_block()
            while self._stack[self._stack[-1].block].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
        _, path, block, _, excluded, linked, aside, lifted = self._stack[-1]
        if is_block:
            path_key = (
                path,
                tag,
                re.sub(r"\d+", "", attributes.get("class") or attributes.get("id", "")),
            )
            path = self._paths.setdefault(path_key, len(self._paths) + 1)
            block = len(self._stack)
        self._serial += 1
        self._open[tag] += 1
        if tag == "main":
            excluded = aside = lifted = False
        elif tag == "article" and excluded and not aside:
            excluded, lifted = False, True
        keywords = self._heeded.intersection(_extract_element_keywords(tag, attributes))
        aside = (
            aside
            or tag == "aside"
            or _is_hidden(tag, attributes)
            or not keywords.isdisjoint(ASIDE_WORDS)
        )
        excluded = excluded or aside or tag in BOILERPLATE_TAGS or bool(keywords)
        linked = linked or "href" in attributes
        self._stack.append(
            Element(tag, path, block, self._serial, excluded, linked, aside, lifted)
        )

    def _end(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            self._pop()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].excluded:
            self._pieces.append(unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw_text)))
            self._link_chars += len(self._pieces[-1]) if self._stack[-1].linked else 0

    def _pop(self) -> None:
        if self._stack[-1].block == len(self._stack) - 1:
            self._end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self.last_inside[element.serial] = self._serial

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[self._stack[-1].block]
            container = self._stack[self._stack[max(element.block - 1, 0)].block]
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element.path,
                    element.serial,
                    container.serial,
                    element.lifted,
                )
            )
        self._pieces, self._link_chars = [], 0


def _path_features(
    blocks: list[Block], paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's non-link length and punctuation count (total and per block), and its non-link text ratio."""
    sizes = np.array([len(block.text) for block in blocks])
    punct_counts = np.array(
        [sum(map(block.text.count, PUNCTUATION)) for block in blocks]
    )
    non_link = 1 - np.array([block.link_share for block in blocks])
    # Add one to the punctuation count, so that a page without punctuation is still ranked by length.
    length = np.bincount(paths, sizes * non_link)
    punctuation = np.bincount(paths, punct_counts * non_link) + 1
    block_counts = np.bincount(paths)
    features = np.column_stack(
        [length, length / block_counts, punctuation, punctuation / block_counts]
    )
    return features, length / np.bincount(paths, sizes)


def _smooth_features(
    features: np.ndarray, blocks: list[Block], page: Page
) -> np.ndarray:
    """Apply Gaussian smoothing over nearby blocks, down-weighting a neighbour's contribution outside its container."""
    serials, starts = np.array([(block.serial, block.container) for block in blocks]).T
    ends = np.array(
        [page.last_inside.get(block.container, math.inf) for block in blocks]
    )
    offsets = np.arange(-SMOOTHING_RADIUS, SMOOTHING_RADIUS + 1)
    indices = np.arange(len(features))[:, None] + offsets
    neighbours = indices.clip(0, len(features) - 1)
    kernel = np.exp(-0.5 * (offsets / SMOOTHING_RADIUS) ** 2) * (indices == neighbours)
    in_container = (starts[neighbours] <= serials[:, None]) & (
        serials[:, None] <= ends[neighbours]
    )
    weights = (
        kernel
        * np.where(in_container, 1.0, OUTSIDE_WEIGHT)
        / kernel.sum(axis=1, keepdims=True)
    )
    return np.einsum("bn,bnf->bf", weights, features[neighbours])


def _score_blocks(blocks: list[Block], page: Page) -> np.ndarray:
    """Return the score of each block's tag path."""
    paths = np.unique([block.path for block in blocks], return_inverse=True)[1]
    features, non_link_ratio = _path_features(blocks, paths)
    geometric_mean = _smooth_features(features[paths], blocks, page).prod(axis=1) ** (
        1 / features.shape[1]
    )
    scores = np.zeros(len(features))
    np.maximum.at(scores, paths, geometric_mean * non_link_ratio[paths])
    return scores[paths]


def _select_content(page: Page, threshold: float) -> str:
    if not page.blocks:
        return ""
    blocks, scores = page.blocks, _score_blocks(page.blocks, page)
    # Drop articles nested in boilerplate as teasers if the top-scoring path is elsewhere.
    if any(block.lifted for block in blocks) and not blocks[scores.argmax()].lifted:
        blocks = [block for block in blocks if not block.lifted]
        scores = _score_blocks(blocks, page)
    return "\n\n".join(
        block.text
        for block, is_content in zip(blocks, scores > threshold * scores.max())
        if is_content
    )


def _extract_page_text(html: str, threshold: float) -> str:
    for exclude_keywords in (BOILERPLATE_WORDS, ASIDE_WORDS, frozenset()):
        if text := _select_content(Page(html, exclude_keywords), threshold):
            return text
    return ""


def _extract_batch_texts(pages: pa.Array, threshold: float) -> pa.Array:
    return pa.array(
        [_extract_page_text(html, threshold) for html in pages.to_pylist()], pa.string()
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``, the article extracted from each row's full ``html``, and ``n_chars``, its length in code points.

    A path is kept if it scores above ``threshold`` times the page's top score, so tied paths are kept or dropped
    together. Elements marked as menus, adverts, comments or other boilerplate are excluded, but a ``main`` or the
    top-scoring ``article`` is still recovered from such a wrapper. If no content remains, forms and elements excluded
    by keyword are scored too. Character references are decoded, whitespace in a block is collapsed to one space, and
    blocks are separated by a blank line.

    Null and empty pages, and pages with only links and tags such as ``footer``, give an empty string. Duplicate rows
    are preserved, empty input gives empty output, and other columns pass through, except that existing ``text`` and
    ``n_chars`` columns are overwritten.
    """
    extracted = pages.withColumn(
        "text",
        map_texts(partial(_extract_batch_texts, threshold=threshold), "string", "html"),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
