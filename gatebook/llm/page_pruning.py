"""Extract a page's article text using node importance scores from the site's style tree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

from gatebook.llm.page_outline import HEADING_TAGS, Element, Outline

# The more styles a node has, the less its children contribute to its importance.
_ATTENUATION = 0.9
# Text repeated on every page keeps a small weight, to handle sites that contain only duplicates.
_MIN_CONTENT_IMPORTANCE = 0.05
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Without a class or id, these tags are body text and are kept or dropped with their parent.
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt li p pre tbody td th thead tr".split()
)


class StyleTreeNode(NamedTuple):
    """Variability of a node's layout and text across a site's pages, from 0 (constant) to 1."""

    n_styles: int = 0
    presentation: float = 1.0
    content: float = 1.0


def extract_article_text(
    outline: Outline, tree: Mapping[int, StyleTreeNode], threshold: float
) -> str:
    """Return the text blocks of the page's main branch, one per line, with noisy branches pruned.

    A branch is noise if its peak importance is below ``threshold`` times the mean importance of
    the main branch's text. Nodes missing from ``tree`` are unique to this page and get full
    importance. Blocks that are leaves of ``tree`` are site boilerplate and are removed, even within
    body text. If no body text would remain, they are kept, since the page is then an article that
    the site publishes under multiple titles.
    """
    elements = _remove_boilerplate(outline.elements)
    scores = {element: _content_importance(element, tree) for element in elements}
    n_chars = _branch_totals(elements, lambda element: element.own_chars)
    weights = _branch_totals(
        elements, lambda element: element.own_chars * scores[element]
    )
    peaks = _peak_importance(elements, scores, n_chars, tree)

    main = _find_main_branch(elements, weights)
    min_importance = threshold * weights[main] / max(n_chars[main], 1)
    content_elements = {main}
    for element in elements:
        is_flow = element.label in _FLOW_TAGS or element.tag == "h1"
        if element.parent in content_elements and (
            is_flow or peaks[element] >= min_importance
        ):
            content_elements.add(element)
    blocks = [
        (element, text)
        for element, text in outline.blocks
        if element in content_elements
    ]
    unique_blocks = [
        (element, text) for element, text in blocks if element.leaf(text) not in tree
    ]
    has_body = any(element.tag not in HEADING_TAGS for element, _ in unique_blocks)
    return "\n".join([text for _, text in (unique_blocks if has_body else blocks)])


def _content_importance(element: Element, tree: Mapping[int, StyleTreeNode]) -> float:
    if not element.own_chars:
        return 0.0
    non_link_ratio = max(1 - element.link_chars / element.own_chars, 0)
    return (
        max(tree.get(element.path, StyleTreeNode()).content, _MIN_CONTENT_IMPORTANCE)
        * non_link_ratio
    )


def _branch_totals(
    elements: list[Element], value_fn: Callable[[Element], float]
) -> Counter:
    totals = Counter({element: value_fn(element) for element in elements})
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _peak_importance(
    elements: list[Element],
    scores: dict[Element, float],
    n_chars: Counter,
    tree: Mapping[int, StyleTreeNode],
) -> Counter:
    """Return the maximum composite importance in each branch.

    An element's composite importance blends its presentation importance with the length-weighted
    importance of its text and children.
    """
    weighted_sums = Counter(
        {element: element.own_chars * scores[element] for element in elements}
    )
    peaks = Counter(scores)
    for element in reversed(elements):
        composite = weighted_sums[element] / max(n_chars[element], 1)
        if element.children:
            node = tree.get(element.path, StyleTreeNode())
            content_weight = _ATTENUATION**node.n_styles
            composite = (
                1 - content_weight
            ) * node.presentation + content_weight * composite
        peaks[element] = max(peaks[element], composite)
        weighted_sums[element.parent] += composite * n_chars[element]
        peaks[element.parent] = max(peaks[element.parent], peaks[element])
    return peaks


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Drop branches whose markup identifies them as boilerplate.

    Entropy cannot detect rotating ads, user comments or any boilerplate on a single-page site.
    Boilerplate keywords are ignored on whole-page wrappers such as ``<div class="has-sidebar">``.
    """
    n_chars = _branch_totals(elements, lambda element: element.own_chars)
    n_main_markers = _branch_totals(
        elements, lambda e: e.tag == "h1" or e.is_marked_main
    )
    page_chars = n_chars[elements[0]]
    in_content = {elements[0]: False}
    for element in elements[1:]:
        if element.parent not in in_content or element.tag in _BOILERPLATE_TAGS:
            continue
        is_content = (
            in_content[element.parent]
            or element.is_marked_main
            or element.tag == "article"
        )
        is_page_header = not is_content and "header" in element.label.split(".")
        wraps_page = (
            element.children
            and n_main_markers[element]
            and 2 * n_chars[element] > page_chars
        )
        if wraps_page or not (
            element.is_marked_furniture or is_page_header or element.tag == "form"
        ):
            in_content[element] = is_content
    return list(in_content)


def _find_main_branch(elements: list[Element], weights: Counter) -> Element:
    """Return the best ``<article>``, falling back to the smallest branch with a title and body.

    An untitled article is skipped as a teaser if the paragraphs beside the page title outweigh it.
    """
    n_titles = _branch_totals(elements, lambda element: element.tag == "h1")
    articles = [element for element in elements if element.tag == "article"]
    if articles:
        best_article = max(
            articles, key=lambda article: (n_titles[article] > 0, weights[article])
        )
        h1_parents = {element.parent for element in elements if element.tag == "h1"}
        sibling_weight = sum(
            weights[e] for e in elements if e.tag == "p" and e.parent in h1_parents
        )
        if n_titles[best_article] or weights[best_article] >= sibling_weight:
            return best_article

    main = next(
        (element for element in elements if element.is_marked_main), elements[0]
    )
    body_counts = _branch_totals(
        elements, lambda e: 0 if e.tag in HEADING_TAGS else e.own_chars > 0
    )
    while candidates := [
        c for c in main.children if c.children and body_counts[c] and weights[c]
    ]:
        best_child = max(
            candidates, key=lambda child: (n_titles[child] > 0, weights[child])
        )
        if n_titles[main]:
            contains_article = (
                n_titles[best_child] and weights[best_child] > 0.15 * weights[main]
            )
        else:
            has_paragraphs = any(
                child.tag == "p" and weights[child] for child in main.children
            )
            contains_article = (
                weights[best_child] > 0.7 * weights[main] and not has_paragraphs
            )
        if not contains_article:
            break
        main = best_child
    return main
