import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from provider_atlas.llm.capture_index import merge_sorted, url_key

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp_ntz"


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://www.Example.org:443/a?y=2&x=1#top") == "org,example)/a?x=1&y=2"
    )
    assert url_key("http://me@blog.example.org:8080") == "org,example,blog:8080)/"
    assert url_key("Not a URL") == "not a url"
