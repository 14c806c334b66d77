"""Word n-gram sets, MinHash LSH banding, and exact set intersection sizes."""

from math import ceil, log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from provider_atlas.llm import arrays

_MATRIX_BLOCK_COLUMNS = 4096


class Banding(NamedTuple):
    """LSH parameters: two texts are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` at similarity `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            miss_prob = 1 - threshold**rows
            if miss_prob < 1:
                bands = ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1
                if bands * rows <= max_hashes:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def build_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased word n-grams.

    A text shorter than `n` words yields one n-gram of all its words, or none if it has no words.
    """
    words = arrays.Words.of(pc.utf8_lower(texts))
    word_counts = words.words_per_text
    starts = arrays.lengths_to_offsets(word_counts + n)
    padded = np.zeros(starts[-1] + n, dtype="uint64")
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = words.vocabulary_hashes()[
        words.codes
    ]
    ngrams = np.zeros(starts[-1], dtype="uint64")
    for offset in range(n):
        ngrams *= arrays.GOLDEN
        ngrams += padded[offset : offset + len(ngrams)]
    ngrams = arrays.mix64(ngrams)
    ends = starts[:-1] + np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    sorted_ngrams = (
        np.sort(ngrams[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[arrays.run_start_mask(hashes)] for hashes in sorted_ngrams]


def compute_band_hashes(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Return one hash per set and band, seeded differently per band. Sets must be non-empty."""
    starts = arrays.lengths_to_offsets([len(ngrams) for ngrams in sets])[:-1]
    values = np.concatenate(sets).astype("uint32")
    seeds = arrays.mix64(np.arange(1, banding.bands * banding.rows + 1, dtype="uint64"))
    signatures = np.empty((len(seeds), len(sets)), dtype="uint64")
    permuted = np.empty_like(values)
    for row, (mask, multiplier) in enumerate(seeds.view("uint32").reshape(-1, 2)):
        np.bitwise_xor(values, mask, out=permuted)
        permuted *= multiplier | 1
        signatures[row] = np.minimum.reduceat(permuted, starts)
    hashes = seeds[: banding.bands, None]
    for row in signatures.reshape(banding.rows, banding.bands, -1):
        hashes = arrays.mix64(hashes + row)
    return np.ascontiguousarray(hashes.T).view("int64")


def compute_intersection_sizes(
    sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of every `left` set with every `right` set.

    N-grams shared by two or more sets form the columns of a binary incidence matrix, which is built
    and multiplied in column blocks. The entry for a set paired with itself is not meaningful.
    """
    set_idx = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets])
    ngram_codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(ngram_codes) > 1
    shared_mask = is_shared[ngram_codes]
    set_idx = set_idx[shared_mask]
    col_idx = (np.cumsum(is_shared) - 1)[ngram_codes[shared_mask]]
    counts = np.zeros((len(sets[left]), len(sets[right])), dtype="int32")
    num_cols = int(is_shared.sum())
    for start in range(0, num_cols, _MATRIX_BLOCK_COLUMNS):
        incidence = np.zeros(
            (len(sets), min(_MATRIX_BLOCK_COLUMNS, num_cols - start)), dtype="float32"
        )
        in_block = (col_idx >= start) & (col_idx < start + _MATRIX_BLOCK_COLUMNS)
        incidence[set_idx[in_block], col_idx[in_block] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype("int32")
    return counts
