import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from provider_atlas.llm import quality
from provider_atlas.llm.abuse import Lexicon
from provider_atlas.llm.boosting import fit_forest
from provider_atlas.llm.tables import read_table


def _counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return [
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text("aab  \n\n\r\t\x0b\x1c\xa0#<🌿", max_size=40), max_size=5))
def test_text_stats_match_brute_force(texts):
    stats = quality.compute_text_stats(pa.array(texts, pa.string()), Lexicon()).select(
        quality.COUNT_COLUMNS
    )
    assert [list(row.values()) for row in stats.to_pylist()] == [*map(_counts, texts)]


def test_forest_respects_monotonic_constraints():
    rng = np.random.default_rng(1)
    features = rng.random((3_000, 3))
    non_monotonic_signal = (
        np.sin(12 * features[:, 0]) - 2 * features[:, 0] + np.sin(9 * features[:, 1])
    )
    labels = non_monotonic_signal + 2 * features[:, 1] * features[:, 2] > -0.5

    def compute_deltas(forest, feature_index):
        grid = np.repeat(features[:50], 40, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.log_odds(grid).reshape(50, 40))

    unconstrained = fit_forest(features, labels)
    constrained = fit_forest(features, labels, [-1, 1, 0])
    assert (
        (unconstrained.log_odds(features) > 0) == labels
    ).mean() > 0.9 and compute_deltas(unconstrained, 0).max() > 0.1
    assert (
        compute_deltas(constrained, 0).max() < 1e-12
        and compute_deltas(constrained, 0).min() < -0.1
    )
    assert (
        compute_deltas(constrained, 1).min() > -1e-12
        and compute_deltas(constrained, 1).max() > 0.1
    )


def test_predictions_match_labels_on_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs_df, labels_df.where("doc_id % 4 > 0"))
    predictions_df = docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id").select(
        "quality", "toxic", quality.predict_quality(model).alias("verdict")
    )
    eligible_df = predictions_df.where("NOT verdict.base_failed").selectExpr(
        "quality", "toxic", "verdict.kept"
    )
    keep_rates = eligible_df.toPandas().groupby(["quality", "toxic"]).kept.mean()
    assert (
        keep_rates[1, 0] >= 0.98
        and keep_rates[0, 0] <= 0.1
        and keep_rates[1, 1] <= 0.25
    )
