"""Extract main text from HTML: score DOM nodes with boosted trees, then decode the best subtree."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from provider_atlas.llm import arrays, dom
from provider_atlas.llm.boosting import Forest, fit_forest
from provider_atlas.llm.frames import sanitize_text
from provider_atlas.llm.page_layouts import generate_example_pages


def fit_extractor(
    examples: Sequence[tuple[str, str]], max_pages: int = 2_000
) -> Forest:
    """Train a main-text node classifier on at most `max_pages` (html, main text) pairs."""
    pages, main_texts = zip(*examples[:max_pages])
    nodes = dom.parse(pages)
    padded_texts = [f" {text} " for text in main_texts]
    is_main = [
        bool(text) and f" {text} " in padded_texts[page]
        for text, page in zip(nodes.text, nodes.page)
    ]
    labels = dom.subtree_sums(nodes, is_main) > 0
    return fit_forest(
        dom.extract_features(nodes),
        labels,
        trees=50,
        depth=5,
        learning_rate=0.3,
        feature_share=0.4,
    )


@cache
def default_extractor() -> Forest:
    """Return a model trained on common page layouts, for crawls without labelled pages."""
    return fit_extractor(generate_example_pages())


def extract_main_text(column: str = "html", forest: Forest | None = None) -> Column:
    """Extract article text, removing boilerplate such as menus, headers, footers, ads and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. The full page is parsed, even if long or malformed. Null
    or empty pages and pages with no article yield an empty string. Rows are handled independently.
    """
    forest = forest or default_extractor()

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        slices = arrays.slices_by_size(pages, arrays.CHUNK_BYTES // 4)
        texts = [
            text
            for batch in slices
            for text in extract_main_text_batch(pages[batch].to_pylist(), forest)
        ]
        return pa.array(texts, pa.string())

    return extract(sanitize_text(column))


def extract_main_text_batch(pages: list[str], forest: Forest) -> list[str]:
    """Extract the main text of each page in a small batch."""
    nodes = dom.parse(pages)
    log_odds = forest.log_odds(dom.extract_features(nodes))
    log_odds[nodes.roles & dom.ROLE_BITS["invisible"] > 0] = -np.inf
    blocks_by_page = [[] for _ in pages]
    for node in np.flatnonzero(
        decode(nodes, log_odds) & (nodes.roles == dom.ROLE_BITS["text"])
    ):
        blocks_by_page[nodes.page[node]].append(nodes.text[node])
    return [" ".join(blocks) for blocks in blocks_by_page]


def decode(nodes: dom.Nodes, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which every selected node's ancestors are also selected.

    A bottom-up pass scores each node as its log odds plus its children's positive scores.
    A top-down pass then prunes every subtree whose root has a non-positive score.
    """
    scores = log_odds.tolist()
    parents = nodes.parent.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    return ~dom.subtree_mask(nodes, np.array(scores) <= 0)
