import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from provider_atlas.llm import suffix_arrays
from provider_atlas.llm.substring_dedup import remove_repeated_substrings

_repetitive_texts = st.lists(
    st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 19, b"abcdefghijklmnopqrstuvw"]),
    max_size=25,
).map(b"".join)


@settings(deadline=None, database=None)
@given(_repetitive_texts | st.binary(), st.sampled_from([8, 16, 21, 100]))
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    text = np.frombuffer(data, "uint8")
    suffix_array = suffix_arrays.build_suffix_array(text)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    lcp_array = suffix_arrays.build_lcp_array(text, suffix_array, limit)
    assert lcp_array.tolist() == [min(length, limit) for length in prefix_lengths]


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(10, 30), min_size=1), min_size=1, max_size=9))
def test_finds_first_occurrences_across_sorted_runs(runs):
    strings = [b"%d" % number for run in runs for number in sorted(run)]
    indexes = np.split(
        np.arange(len(strings)), np.cumsum([len(run) for run in runs])[:-1]
    )
    first_occurrences = suffix_arrays.find_first_occurrences(np.array(strings), indexes)
    assert first_occurrences.tolist() == [strings.index(string) for string in strings]


def _brute_force(texts, length):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            deduplicated,
        )
    return results


def _collect_results(deduplicated_df):
    rows = deduplicated_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_bytes, [*map(tuple, row.removed_spans)], row.kept)
        for row in rows
    }
