import random

import numpy as np
import pytest

from provider_atlas.llm import minhash
from provider_atlas.llm.jaccard_join import cluster_by_jaccard


def test_lsh_banding_meets_target_recall():
    banding = minhash.Banding.for_recall(0.8, 0.99, 64)
    assert banding == (12, 5) and banding.recall(0.8) >= 0.99 > minhash.Banding(
        11, 5
    ).recall(0.8)
    values = np.random.default_rng(1).integers(0, 2**63, (4_000, 100), dtype="uint64")
    for overlap, tolerance in [(80, 0.005), (40, 0.02)]:
        set_size = (100 + overlap) // 2
        sides = values[:, :set_size], values[:, -set_size:]
        band_hashes = [
            minhash.compute_band_hashes(list(side), banding) for side in sides
        ]
        collision_rate = (band_hashes[0] == band_hashes[1]).any(axis=1).mean()
        assert collision_rate == pytest.approx(
            banding.recall(overlap / 100), abs=tolerance
        )
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.Banding.for_recall(0.1, 0.9999, 8)


def _apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def _ngrams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
