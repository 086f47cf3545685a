"""Extract the main text of web pages using tag-path ratios (Wu et al. 2013, 2016). Requires no shuffle.

Blocks with the same tag path from the root tend to have the same role, and article paths contain long,
punctuated text. For each page:

1. *Aggregate* non-link character, punctuation and block counts per path.
2. *Fuse* the text and punctuation features, both totals and per-block ratios, into one score.
3. *Smooth* scores over the tree: a path's score propagates to paths in the same container and decays with each
   level beyond it. This retains an article's headings, lists and short lines.
4. *Threshold* the paths relative to the top score, and return the blocks of those that pass.

Semantic hints such as ``nav``, ``article`` or a class like ``cookie-notice`` also affect the score. A class only
acts as a weight, so sufficiently high ratios override it. Text spread over many similar containers after an article
body with a heading is treated as a comment thread, regardless of its class or id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quirelab.functions.batches import Columns, replace_schema_column
from quirelab.llm.html_blocks import ASIDE_WORDS, HEADING_TAGS, Element, Page
from quirelab.llm.tables import named
from quirelab.llm.texts import map_slices, to_utf8_bytes

# Tags that mark boilerplate rather than article content.
_ASIDE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
# Tags, and words in a class, id or role, that mark the article.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Prose punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = ".,;:!?…،؛؟।、。，！？；："
_SENTENCE_ENDS = ".!?…؟।。！？"
# Tags used for page layout rather than text structure.
_CONTAINER_TAGS = frozenset("article center div html main td".split())
# Content elements that are often wrapped in their own ``div`` purely for styling.
_WRAPPED_TAGS = frozenset("blockquote figure h2 h3 h4 h5 h6 pre table".split())
# Link-box keywords that are also common words, so they can appear in ids generated from headings.
_LINK_BOX_WORDS = frozenset("menu navigation related share sharing social".split())

_ARTICLE_WEIGHT = 4.0
_ASIDE_WEIGHT = 0.1
_DECAY = 0.3
_MIN_THREAD_REPLIES = 3
# Minimum length and maximum link density for text to count as prose.
_MIN_PROSE_CHARS = 100
_MAX_PROSE_LINK_DENSITY = 0.1


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), threshold: float = 0.5
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` extracted from each page's full ``html``.

    A path is content if its smoothed score is at least ``threshold`` times the top score. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined in page order with a blank line.
    Each input row produces one output row, so empty input returns no rows. Null, empty or boilerplate-only pages
    produce an empty string. A ``text`` column in ``keep`` is replaced by the result; other columns are ignored.
    """
    html_df = pages.select(
        *map(named, keep), to_utf8_bytes("html").alias("_html")
    ).drop("text")

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html.decode(errors="replace"), threshold)
            for html in batch["_html"].to_pylist()
        ]
        return [*batch.columns[:-1], pa.array(texts, pa.string())]

    return map_slices(
        html_df,
        lambda: extract_batch,
        replace_schema_column(html_df, "_html", "text string"),
        "_html",
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Return the content blocks of a single page, joined by blank lines."""
    page = Page(html)
    if not page.blocks:
        return ""
    element_ids = np.array([block.element for block in page.blocks])
    sizes = np.array([len(block.text) for block in page.blocks])
    non_link_chars = sizes - [block.linked for block in page.blocks]
    punct_counts = (
        np.array([sum(map(block.text.count, _PUNCTUATION)) for block in page.blocks])
        * non_link_chars
        / sizes
    )
    own_text_chars, own_total_chars = (
        np.bincount(element_ids, feature, len(page.elements)).tolist()
        for feature in (non_link_chars, sizes)
    )
    is_sentence = (non_link_chars >= _MIN_PROSE_CHARS) | [
        block.text[-1] in _SENTENCE_ENDS for block in page.blocks
    ]
    elements = _mark_threads_as_asides(
        _reclassify_elements(page.elements, own_text_chars, own_total_chars),
        own_text_chars,
    )

    # If the top path is inside article elements with aside keywords, strip those keywords and rescore.
    while True:
        tree = _ElementTree(
            elements, own_text_chars, set(element_ids[is_sentence].tolist())
        )
        _, first_blocks, path_ids = np.unique(
            np.array(tree.paths)[element_ids], return_index=True, return_inverse=True
        )
        features = (
            None,
            non_link_chars,
            punct_counts,
            sizes,
            np.array(tree.weights)[element_ids],
        )
        n_blocks, text_chars, punctuation, total_chars, weight = (
            np.bincount(path_ids, feature) for feature in features
        )
        text_ratio = text_chars / n_blocks
        punctuation_ratio = punctuation / n_blocks
        tags = [
            page.elements[element_id].tag for element_id in element_ids[first_blocks]
        ]
        is_title = np.array([tag == "h1" for tag in tags])
        has_aside_hint = np.array(tree.named_aside)[element_ids[first_blocks]]
        eligible = (weight > 0) & ((2 * text_chars > total_chars) | is_title)
        scores = (
            np.sqrt(text_chars * text_ratio)
            * ((punctuation + 1) * (punctuation_ratio + 1)) ** 0.25
        )
        scores *= eligible * weight / n_blocks
        # Length alone must not override an aside keyword, or a long enough comment section would always rank first.
        aside_penalty = (
            _ASIDE_WEIGHT
            * (weight > n_blocks)
            * (text_chars >= _MIN_PROSE_CHARS)
            * np.minimum(4 / n_blocks, 1) ** 0.75
        )
        adjusted_scores = (
            scores
            * np.where(has_aside_hint, aside_penalty, 1)
            * [tag not in HEADING_TAGS for tag in tags]
        )
        if not adjusted_scores.any() or not has_aside_hint[adjusted_scores.argmax()]:
            break
        for index in _iter_self_and_ancestors(
            elements, element_ids[first_blocks[adjusted_scores.argmax()]]
        ):
            words = tuple(
                word for word in elements[index].words if word not in ASIDE_WORDS
            )
            elements[index] = elements[index]._replace(words=words)
    eligible = eligible & ~has_aside_hint
    scores = scores * ~has_aside_hint
    if not scores.any():
        return ""

    last_blocks = np.zeros_like(first_blocks)
    np.maximum.at(last_blocks, path_ids, np.arange(len(element_ids)))
    containers = list(
        map(tree.container, element_ids[first_blocks], element_ids[last_blocks])
    )
    propagated = tree.spread(containers, scores)
    # A page's only title is often one level outside its body. Short text placed directly in a div or header rarely
    # belongs to another container's content.
    is_bare_text = np.array(
        [
            page.elements[element_id].tag in ("div", "header")
            for element_id in element_ids[first_blocks]
        ]
    )
    is_bare_text &= 2 * text_ratio < text_ratio[scores.argmax()]
    affinity = np.where(
        is_title & (is_title.sum() == 1), 1 / _DECAY, np.where(is_bare_text, _DECAY, 1)
    )
    inherited = (
        np.where(element_ids == containers[scores.argmax()], 1, affinity[path_ids])
        * propagated[element_ids]
    )
    smoothed = np.maximum(scores, np.bincount(path_ids, inherited) / n_blocks)
    content_mask = (eligible & (smoothed >= threshold * scores.max()))[path_ids] & (
        np.array(tree.weights)[element_ids] > 0
    )
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _totals(elements: list[Element], values: Iterable[float]) -> list[float]:
    """Return subtree sums: each element's value plus the values of all its descendants."""
    totals = list(values)
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _reclassify_elements(
    elements: list[Element], own_text_chars: list[float], own_total_chars: list[float]
) -> list[Element]:
    """Return the elements with tags and keywords corrected where their content implies a different role.

    A ``div`` wrapping a single heading, table or similar becomes a ``section``. A top-level section with no heading
    becomes a ``div`` if a sibling section has the title. Prose under a heading is not a link box, regardless of its id.
    """
    text_chars = _totals(elements, own_text_chars)
    total_chars = _totals(elements, own_total_chars)
    heading_counts = _totals(
        elements, (element.tag in HEADING_TAGS for element in elements)
    )
    title_counts = _totals(elements, (element.tag == "h1" for element in elements))
    has_title_section = any(
        n and element[:2] == (0, "section")
        for element, n in zip(elements, title_counts)
    )
    reclassified = elements.copy()
    is_text_element = [element.tag in _WRAPPED_TAGS for element in elements]
    for index in range(len(elements) - 1, 0, -1):
        parent, tag, words, only_id = elements[index]
        if (
            is_text_element[index]
            and elements[parent].tag == "div"
            and total_chars[index] == total_chars[parent]
        ):
            is_text_element[parent] = (
                elements[parent].parent != 0 and not title_counts[parent]
            )
        if tag == "div" and is_text_element[index]:
            reclassified[index] = Element(parent, "section", words)
        elif (
            tag == "section"
            and parent == 0
            and has_title_section
            and not heading_counts[index]
        ):
            reclassified[index] = Element(parent, "div", words)
        elif tag == "section" and only_id and heading_counts[index]:
            if text_chars[index] >= max(
                _MIN_PROSE_CHARS, (1 - _MAX_PROSE_LINK_DENSITY) * total_chars[index]
            ):
                reclassified[index] = Element(
                    parent,
                    tag,
                    tuple(word for word in words if word not in _LINK_BOX_WORDS),
                )
    return reclassified


def _iter_self_and_ancestors(elements: list[Element], index: int) -> Iterator[int]:
    """Yield the indexes of an element and its ancestors, excluding the root."""
    while index:
        yield index
        index = elements[index].parent


def _mark_threads_as_asides(
    elements: list[Element], own_text_chars: list[float]
) -> list[Element]:
    """Return the elements with comment threads retagged as ``aside``.

    The article body is the first element outside any aside that has a heading and prose paragraphs. A thread follows
    the body and consists of either nested articles or several similar containers that are not part of the body.
    """
    text_chars = _totals(elements, own_text_chars)
    heading_counts = _totals(
        elements, (element.tag in ("h1", "h2", "h3") for element in elements)
    )
    sibling_groups = defaultdict(list)
    in_aside = [False]
    in_article = [False]
    for index, (parent, tag, words, _) in enumerate(elements[1:], 1):
        in_aside.append(
            in_aside[parent]
            or tag in _ASIDE_TAGS
            or tag == "header"
            or not ASIDE_WORDS.isdisjoint(words)
        )
        in_article.append(in_article[parent] or tag == "article")
        if text_chars[index] and not in_aside[index]:
            sibling_groups[parent, tag, words[:1]].append(index)
    body_candidates = (
        (parent, members[-1])
        for (parent, tag, _), members in sibling_groups.items()
        if tag == "p"
        and heading_counts[parent]
        and len(members) > 1
        and sum(text_chars[i] for i in members) >= _MIN_PROSE_CHARS
    )
    body, body_end = next(body_candidates, (0, len(elements)))
    body_and_ancestors = {0, *_iter_self_and_ancestors(elements, body)}
    marked = elements.copy()
    # Stop at the next title or article, since anything after it belongs to that article.
    boundaries = (
        i
        for i in range(body_end, len(elements))
        if elements[i].tag in ("h1", "main", "article")
    )
    search_end = next(
        (
            i
            for i in boundaries
            if not in_article[elements[i].parent] and heading_counts[i]
        ),
        len(elements),
    )
    for (parent, tag, words), siblings in sibling_groups.items():
        is_body_part = (
            parent == body
            or (words and words == elements[body].words[:1])
            or any(heading_counts[i] for i in siblings)
        )
        is_repeated = (
            tag in ("article", "div")
            and len(siblings) >= _MIN_THREAD_REPLIES
            and not is_body_part
        )
        if body_end < siblings[0] < search_end and (
            is_repeated or tag == "article" and in_article[parent]
        ):
            for index in (
                siblings
                if parent in body_and_ancestors
                or 2 * sum(text_chars[i] for i in siblings) < text_chars[parent]
                else [parent]
            ):
                marked[index] = elements[index]._replace(tag="aside")
    return marked


class _ElementTree:
    """A page's elements in parent-first order, each with a path id, tag weight and ``named_aside`` flag."""

    def __init__(
        self,
        elements: list[Element],
        own_text_chars: list[float],
        sentence_elements: Collection[int],
    ):
        self._elements = elements
        self.named_aside = [False]
        is_title = [element.tag in ("h1", "main") for element in elements]
        is_title[self._article_heading()] = True
        text_chars = _totals(elements, own_text_chars)
        title_counts = _totals(elements, is_title)
        heading_counts = _totals(
            elements, (element.tag in HEADING_TAGS for element in elements)
        )
        title_containers = {
            self.container(index, index)
            for index, element in enumerate(elements)
            if element.tag == "h1"
        }

        self.paths = [0]
        self.weights = [1.0]
        self._decays = [1.0]
        in_article = [False]
        path_ids = {}
        for index, (parent, tag, words, _) in enumerate(elements[1:], 1):
            # Top-level containers, and title containers without keywords, get paths distinct from similar siblings.
            region = (
                index
                if tag in _CONTAINER_TAGS
                and (parent == 0 or (index in title_containers and not words))
                else 0
            )
            self.paths.append(
                path_ids.setdefault(
                    (self.paths[parent], tag, words, region), len(path_ids) + 1
                )
            )
            is_aside = tag in _ASIDE_TAGS
            is_lead = (
                tag in HEADING_TAGS or title_counts[index] or index in sentence_elements
            )
            is_aside |= (
                tag == "header"
                and not in_article[parent]
                and (parent == 0 or not title_counts[index])
            )
            is_aside |= elements[parent].tag == "header" and not is_lead
            # An element wrapping the title and most of the text is not an aside, e.g. a form around the whole page.
            is_wrapper = (
                title_counts[index]
                and 2 * text_chars[index] > text_chars[0]
                and tag != "header"
            )
            is_article_tag = tag in ("article", "main")
            has_heading = index in title_containers or (
                tag == "main" and heading_counts[index] > 0
            )
            n_hints = (
                (is_article_tag and not in_article[parent])
                + has_heading
                + (is_article_tag and has_heading)
            )
            weight = min(
                self.weights[parent] * _ARTICLE_WEIGHT**n_hints, _ARTICLE_WEIGHT**6
            )
            self.weights.append(0.0 if is_aside and not is_wrapper else weight)
            self.named_aside.append(
                self.named_aside[parent]
                or not (is_wrapper or ASIDE_WORDS.isdisjoint(words))
            )
            self._decays.append(
                _DECAY if tag in _CONTAINER_TAGS and not in_article[parent] else 1.0
            )
            in_article.append(in_article[parent] or tag == "article")

    def _article_heading(self) -> int:
        """Return the index of the first ``h1`` in an article container, falling back to ``h2``, then to 0."""
        headings = (
            (element.tag, index) for index, element in enumerate(self._elements)
        )
        for _, index in sorted(
            heading for heading in headings if heading[0] in ("h1", "h2")
        ):
            _, tag, words, _ = self._elements[self.container(index, index)]
            if tag == "article" or (
                _ARTICLE_WORDS.intersection([tag, *words])
                and ASIDE_WORDS.isdisjoint(words)
            ):
                return index
        return 0

    def container(self, first: int, last: int) -> int:
        """Return the lowest common ancestor that is a container, which may be one of the two elements."""
        while first != last:
            first, last = min(first, last), self._elements[max(first, last)].parent
        while self._elements[first].tag not in _CONTAINER_TAGS:
            first = self._elements[first].parent
        return first

    def spread(self, containers: Iterable[int], scores: np.ndarray) -> np.ndarray:
        """Propagate scores through the tree, decaying at container boundaries, and return each element's maximum."""
        max_scores = [0.0] * len(self._elements)
        for container, score in zip(containers, scores.tolist()):
            max_scores[container] = max(max_scores[container], score)
        for index in range(len(max_scores) - 1, 0, -1):
            parent = self._elements[index].parent
            max_scores[parent] = max(
                max_scores[parent], max_scores[index] * self._decays[index]
            )
        for index, (parent, tag, *_) in enumerate(self._elements):
            # Table cells belong to the surrounding text, so they inherit its score without decay.
            max_scores[index] = max(
                max_scores[index],
                max_scores[parent] * (1.0 if tag == "td" else self._decays[index]),
            )
        return np.array(max_scores)
