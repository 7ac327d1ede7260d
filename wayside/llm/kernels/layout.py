"""Extract markup, text and position features for each DOM node in a batch of pages."""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

from wayside.llm.kernels.dom import HINT_WORDS, KINDS, Page, parse_pages
from wayside.llm.kernels.words import counts_to_offsets

# Phrases typical of short boilerplate notices and of comment section headings.
NOTICE_PATTERN = re.compile(
    r"©|\b(?:cookies?|copyright|privacy|newsletter|subscribe|sign up|log in|advertisement|sponsored|share this"
    r"|read more|related|posted by|says:|wrote:|reply)"
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|responses|replies|commentaires|kommentare|comentarios)\W*\d*\W*"
)
MAX_NOTICE_LENGTH = 250
HEADING_KINDS = (KINDS["headline"], KINDS["heading"])

# Scaled-up features need smaller weights, so regularised training favours explicit markup over text statistics.
MARKUP_SCALE = 3


@dataclass(frozen=True)
class Forest:
    """The DOM nodes of a batch of pages. Page i spans nodes `bounds[i]:bounds[i + 1]`, starting with its root.

    A neutral node is uninformative: it has no text, or is a container with no hints that wraps all its parent's text.
    """

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    texts: tuple[str, ...]
    is_text: np.ndarray
    is_neutral: np.ndarray
    bounds: np.ndarray


def extract_page_features(html_pages: list[str]) -> Forest:
    pages = parse_pages(html_pages)
    page_sizes = [len(page.nodes) for page in pages]
    bounds = counts_to_offsets(page_sizes)
    local_parents, depths, kinds, hints, selectors, texts, link_lengths = zip(
        *(node for page in pages for node in page.nodes)
    )
    depths, kinds, hints, link_lengths = map(
        np.array, (depths, kinds, hints, link_lengths)
    )
    nodes = np.arange(bounds[-1])
    root = np.repeat(bounds[:-1], page_sizes)
    parents = root + np.maximum(local_parents, 0)
    levels = np.split(depths.argsort(kind="stable"), np.bincount(depths).cumsum()[:-1])
    headline = root + np.repeat([_find_headline(page) for page in pages], page_sizes)
    has_headline = headline > root

    lengths = np.array([len(text) for text in texts])
    is_text = lengths > 0
    non_link_lengths = lengths - link_lengths
    is_sentence, is_notice, is_comments_heading = np.array(
        [_extract_text_flags(text) for text in texts]
    ).T
    is_headline = has_headline & (nodes == headline)
    is_article = kinds == KINDS["article"]
    node_stats = [
        lengths,
        non_link_lengths,
        is_text,
        is_sentence,
        is_notice,
        is_headline,
        is_article,
        is_comments_heading,
    ]
    subtree_totals = np.column_stack(node_stats).astype(float)
    for level in reversed(levels[1:]):
        np.add.at(subtree_totals, parents[level], subtree_totals[level])
    (
        chars,
        non_link_chars,
        blocks,
        sentences,
        notices,
        headlines,
        articles,
        comment_headings,
    ) = subtree_totals.T

    # Count the text directly inside an element or its child paragraphs, which distinguishes an article from a wrapper.
    containers = np.where(
        kinds[parents] == KINDS["paragraph"], parents[parents], parents
    )
    direct_chars = np.bincount(containers, non_link_lengths, len(nodes))
    sibling_keys = list(zip(parents.tolist(), selectors))
    sibling_counts = Counter(sibling_keys)
    is_repeated = (np.array([sibling_counts[key] for key in sibling_keys]) > 1) & (
        blocks > 1
    )
    char_offsets = counts_to_offsets(non_link_lengths)
    relative_position = (char_offsets[nodes] - char_offsets[root]) / (
        non_link_chars[root] + 1
    )
    comments_start = np.full(len(nodes), len(nodes))
    comment_heading_nodes = np.flatnonzero(
        (comment_headings > 0) & (blocks == 1) & np.isin(kinds, HEADING_KINDS)
    )
    np.minimum.at(comments_start, parents[comment_heading_nodes], comment_heading_nodes)

    link_density = (chars - non_link_chars) / np.maximum(chars, 1)
    has_multiple_blocks = blocks > 1
    layout_features = [
        np.minimum(np.log1p(chars / np.maximum(blocks, 1)), 6) / 3 - 1,
        np.minimum(np.log1p(blocks), 3) / 2,
        link_density,
        link_density > 0.8,
        link_density * has_multiple_blocks,
        (link_density == 0) & np.isin(kinds, [KINDS["list"], KINDS["table"]]),
        sentences / np.maximum(blocks, 1),
        notices / np.maximum(blocks, 1),
        non_link_chars / (non_link_chars[root] + 1),
        non_link_chars / (non_link_chars[parents] + 1) * (blocks < blocks[parents]),
        direct_chars
        / (np.repeat(np.maximum.reduceat(direct_chars, bounds[:-1]), page_sizes) + 1),
        blocks == blocks[root],
        headlines > 0,
        (headlines > 0) & (hints > 1),
        (headlines[parents] > 0) & (nodes > headline),
        has_headline & (nodes < headline) & (headlines == 0),
        articles > 0,
        relative_position,
        char_offsets[nodes] + non_link_chars
        >= char_offsets[root] + non_link_chars[root],
        is_repeated,
        np.bincount(parents, is_repeated * chars, len(nodes)) / (chars + 1),
        nodes >= comments_start[parents],
    ]
    markup_features = [
        kinds[:, None] == np.arange(len(KINDS)),
        hints[:, None] >> np.arange(len(HINT_WORDS)) & 1,
    ]
    features = np.column_stack(
        [*(MARKUP_SCALE * flags for flags in markup_features), *layout_features]
    )
    is_neutral = (blocks == 0) | (kinds == KINDS["box"]) & (hints == 0) & (
        blocks == blocks[parents]
    )
    return Forest(parents, levels, features, texts, is_text, is_neutral, bounds)


def _extract_text_flags(text: str) -> tuple[bool, bool, bool]:
    """Return whether a block ends with sentence punctuation, matches a boilerplate notice, and is a comments heading."""
    if not text:
        return False, False, False
    short_text = text.lower() if len(text) <= MAX_NOTICE_LENGTH else ""
    return (
        text[-1] in '.!?"。',
        bool(NOTICE_PATTERN.search(short_text)),
        bool(COMMENTS_HEADING_PATTERN.fullmatch(short_text)),
    )


def _find_headline(page: Page) -> int:
    """Return the node index of the most likely headline, or 0. Prefers headings in the title, then unlinked, then longer ones."""
    best_index, best_rank = 0, ()
    for index, node in enumerate(page.nodes):
        if node.text and (kind := page.nodes[node.parent].kind) in HEADING_KINDS:
            in_title = node.text in page.title and 3 * len(node.text) > len(page.title)
            rank = (in_title, not node.linked_chars, len(node.text))
            if (in_title or kind == KINDS["headline"]) and rank > best_rank:
                best_index, best_rank = index, rank
    return best_index
