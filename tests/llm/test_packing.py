import os
import random
from collections import defaultdict
from functools import cache
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from provider_atlas.llm import packing


def _bin_count(lengths, capacity):
    lengths = sorted(lengths, reverse=True)
    bin_loads = defaultdict(int)
    for bin_id, offset, length in sorted(
        zip(*packing.pack_bins(lengths, capacity), lengths)
    ):
        assert offset == bin_loads[bin_id] and offset + length <= capacity
        bin_loads[bin_id] += length
    return len(bin_loads)


@cache
def _min_bins_with_two_items(lengths, capacity):
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    candidate_indexes = [
        i for i, length in enumerate(rest) if first + length <= capacity
    ]
    remainders = [rest[:i] + rest[i + 1 :] for i in candidate_indexes]
    return 1 + min(
        _min_bins_with_two_items(remaining, capacity)
        for remaining in [rest, *remainders]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(11, 22), max_size=10))
def test_large_items_are_paired_optimally(lengths):
    assert _bin_count(lengths, 30) == _min_bins_with_two_items(
        tuple(sorted(lengths)), 30
    )


def test_small_items_use_best_fit():
    assert packing.pack_bins([25, 21, 9, 4, 1], 30) == (
        [0, 1, 1, 0, 0],
        [0, 0, 21, 25, 29],
    )
    rng = random.Random(1)
    lengths = [min(ceil(rng.lognormvariate(6.3, 1)), 4096) for _ in range(20_000)]
    assert _bin_count(lengths, 4096) <= 1.001 * sum(lengths) / 4096 + 1
