from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from provider_atlas.llm import dom
from provider_atlas.llm.html_extraction import (
    decode,
    default_extractor,
    extract_main_text,
    extract_main_text_batch,
)
from provider_atlas.llm.page_layouts import generate_example_pages


def test_extraction_is_accurate_on_held_out_pages():
    pages, expected = zip(*generate_example_pages(300, seed=1))
    actual = extract_main_text_batch(list(pages), default_extractor())
    assert (
        np.mean(
            [text == expected_text for text, expected_text in zip(actual, expected)]
        )
        > 0.85
    )
    actual_words, expected_words = (
        set(" ".join(texts).split()) for texts in (actual, expected)
    )
    assert len(actual_words & expected_words) > 0.97 * max(
        len(actual_words), len(expected_words)
    )


def test_decode_selects_highest_scoring_rooted_subtree():
    nodes = dom.parse(["<div><p>a</p><div><p>b<p>c</div></div>d"])
    masks = np.array(list(product([False, True], repeat=len(nodes.text))))
    masks = masks[(masks <= masks[:, nodes.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(1).normal(0.2, 1, (50, len(nodes.text))):
        assert (
            decode(nodes, log_odds).tolist()
            == masks[(masks @ log_odds).argmax()].tolist()
        )


_HTML_FRAGMENTS = (
    '<p> </p> <div </div> <a> </a> <li> <td> </tr> <script> <!-- =" > < & x'.split()
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*_HTML_FRAGMENTS, " ", "<b class=ad>", "</b>"]), max_size=30
    ).map("".join)
)
def test_malformed_html_parses_to_valid_tree(html):
    nodes = dom.parse([html, html])
    assert (nodes.end <= nodes.end[nodes.parent]).all()
    first, second = np.split(dom.extract_features(nodes), 2)
    assert np.isfinite(first).all() and (first == second).all()
