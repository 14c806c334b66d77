"""Per-shard suffix array and longest common prefix (LCP) construction, and sorted-run merging."""

import numpy as np

from provider_atlas.llm.arrays import run_start_mask

# Two ranks and a position are packed into one 63-bit sort key.
_INDEX_BITS = 21
MAX_TEXT_BYTES = 2**_INDEX_BITS - 1
_SHORT_PREFIX_BYTES = 16
_KASAI_BLOCK_SIZE = 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in sorted order for a text of at most `MAX_TEXT_BYTES` bytes.

    Uses Larsson-Sadakane prefix doubling. Suffixes are first grouped by a short prefix, and a
    group's rank is its first position in the sort order. Each pass doubles the sorted depth by
    ordering a group's members by the rank of the suffix that starts `depth` bytes later.
    Singleton groups are fully sorted and are skipped in later passes.
    """
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"A shard holds at most {MAX_TEXT_BYTES} bytes")
    keys, depth = _encode_prefixes(text)
    positions = starts = np.arange(len(text), dtype="int32")
    ranks = np.zeros(len(text) + 1, dtype="int32")
    while len(starts):
        keys <<= _INDEX_BITS
        keys |= starts
        keys.sort()
        starts = (keys & MAX_TEXT_BYTES).astype("int32")
        keys >>= _INDEX_BITS
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate((positions + 1) * is_group_start)
        ranks[starts] = group_ranks
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        positions = positions[unsorted]
        starts = starts[unsorted]
        keys = group_ranks[unsorted].astype("int64") << _INDEX_BITS
        keys |= ranks.take(starts + depth, mode="clip")
        depth *= 2
    suffix_array = np.empty(len(text), dtype="int32")
    suffix_array[ranks[:-1] - 1] = np.arange(len(text), dtype="int32")
    return suffix_array


def _encode_prefixes(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's prefix as an integer over the text's alphabet, and the prefix length."""
    alphabet = np.cumsum(np.bincount(text, minlength=256) > 0).astype("uint16")
    base = max(int(alphabet[-1]) + 1, 16)
    depth = int(2 * _INDEX_BITS / np.log2(base))
    symbols = np.append(alphabet[text], np.zeros(depth, dtype="uint16"))
    keys = np.zeros(len(text), dtype="int64")
    for offset in range(depth):
        keys *= base
        keys += symbols[offset : offset + len(text)]
    return keys, depth


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, up to `limit`.

    Pairs that differ within `_SHORT_PREFIX_BYTES` bytes are resolved directly. The rest use Kasai's
    algorithm: in text order, the LCP drops by at most one from one suffix to the next, so comparison
    resumes from there. The scan is vectorized across text blocks and compares eight bytes at a time.
    """
    size = len(text)
    padded = np.append(text, np.zeros(_SHORT_PREFIX_BYTES, dtype="uint8"))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1).copy()
    predecessors = np.append(np.int32(size), suffix_array[:-1])[:size]
    max_lengths = np.minimum(size - np.maximum(suffix_array, predecessors), limit)
    matched = np.zeros(size, dtype="uint8")
    for offset in range(0, _SHORT_PREFIX_BYTES, 8):
        prefix_words = words[offset:].take(suffix_array)
        matched[1:] += _count_common_prefix_bytes(
            prefix_words[1:], prefix_words[:-1]
        ) * (matched[1:] == offset)
    lcp_array = np.minimum(matched, max_lengths)

    ranks = np.flatnonzero(lcp_array == _SHORT_PREFIX_BYTES)
    ranks = ranks[np.argsort(suffix_array[ranks])]
    starts = suffix_array[ranks]
    is_run_start = np.append(
        run_start_mask(starts - np.arange(len(ranks)), starts // _KASAI_BLOCK_SIZE),
        True,
    )
    cursors = np.flatnonzero(is_run_start[:-1])
    lcp = np.full(len(cursors), _SHORT_PREFIX_BYTES)
    while len(cursors):
        rank = ranks[cursors]
        suffix = suffix_array[rank]
        predecessor = predecessors[rank]
        max_length = max_lengths[rank]
        active = np.flatnonzero(lcp < max_length)
        while len(active):
            prefix_len = lcp[active]
            extension = _count_common_prefix_bytes(
                words[suffix[active] + prefix_len],
                words[predecessor[active] + prefix_len],
            )
            lcp[active] = prefix_len + extension
            active = active[
                (extension == 8) & (prefix_len + extension < max_length[active])
            ]
        lcp_array[rank] = lcp = np.minimum(lcp, max_length)
        has_next = ~is_run_start[cursors + 1]
        cursors = cursors[has_next] + 1
        lcp = np.maximum(lcp[has_next] - 1, _SHORT_PREFIX_BYTES)
    return lcp_array


def _count_common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading bytes that two little-endian words have in common."""
    diff_bits = left ^ right
    return np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3


def find_first_occurrences(strings: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
    """Return the index of each string's occurrence in the earliest run that contains it.

    Each run lists the indexes of distinct strings in sorted order. Adjacent runs are merged
    pairwise, using binary search to find each right-run string's insertion point in the left run.
    """
    first_idx = np.arange(len(strings))
    while len(runs) > 1:
        merged = []
        for left, right in zip(runs[::2], runs[1::2]):
            positions = np.searchsorted(strings[left], strings[right])
            candidates = left.take(positions, mode="clip")
            is_duplicate = strings[candidates] == strings[right]
            first_idx[right[is_duplicate]] = candidates[is_duplicate]
            merged.append(
                np.insert(left, positions[~is_duplicate], right[~is_duplicate])
            )
        first_idx = first_idx[first_idx]
        runs = merged + runs[2 * len(merged) :]
    return first_idx
