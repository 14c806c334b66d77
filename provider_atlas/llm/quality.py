"""Classify training document quality using two heuristic rules and boosted trees."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from provider_atlas.llm import arrays
from provider_atlas.llm.abuse import Lexicon, learn_lexicon
from provider_atlas.llm.boosting import Forest, fit_forest
from provider_atlas.llm.frames import (
    bounded_sample,
    deduplicate_by_id,
    stage,
    sanitize_text,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Model features and their constraints. Increasing a feature marked -1 never raises the score.
MONOTONE_CONSTRAINTS = {
    "mean_word_length": 0,
    "words_per_line": 0,
    "sentence_end_share": 0,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "top_word_share": -1,
    "upper_case_share": -1,
    "letterless_share": -1,
    "exclamation_share": -1,
    "abusive_words": -1,
    "abusive_forms": -1,
    "abusive_form_share": -1,
}


class QualityModel(NamedTuple):
    """The boosted trees and the lexicon used to compute their abusive-language features."""

    forest: Forest
    abusive: Lexicon


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> QualityModel:
    """Train on at most `max_labelled` documents from `labels` (`doc_id`, `quality`, `toxic`).

    A document is a negative example if its quality is 0, or if it is toxic and matches the lexicon.
    Labels with a null quality or no matching document are ignored, and conflicting labels resolve
    to the worst. Unless both classes are present, the trees reject nothing.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(expr("min(quality) > 0 AS good"), expr("count_if(toxic > 0) > 0 AS toxic"))
    )
    sample = stage(
        deduplicate_by_id(docs.select("doc_id", "text"))
        .join(broadcast(bounded_sample(doc_labels, "doc_id", max_labelled)), "doc_id")
        .withColumn("text", sanitize_text())
    )
    lexicon = learn_lexicon(sample)

    @arrow_udf(", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS))
    def extract_features(texts: pa.Array) -> pa.Array:
        return (
            compute_text_stats(texts, lexicon)
            .select(list(MONOTONE_CONSTRAINTS))
            .to_struct_array()
        )

    examples = (
        sample.select(
            "doc_id", "good", "toxic", extract_features("text").alias("features")
        )
        .select("doc_id", "good", "toxic", "features.*")
        .withColumn(
            "good", expr("good AND NOT (toxic AND abusive_words + abusive_forms > 0)")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    if len(examples["good"].unique()) < 2:
        examples = examples[:0]
    is_good = examples["good"].to_numpy()
    return QualityModel(
        fit_forest(
            _to_feature_matrix(examples), is_good, list(MONOTONE_CONSTRAINTS.values())
        ),
        lexicon,
    )


def predict_quality(model: QualityModel, column: str = "text") -> Column:
    """Return a struct of `COUNT_COLUMNS`, `base_failed`, `kept` and predicted `quality` (0 to 1).

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or over half of its words are in repeated trigrams. Otherwise it is kept if its quality
    is at least 0.5. Each result depends only on the row's full text, so duplicates score the same.
    """
    forest, lexicon = model
    counts_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)

    @arrow_udf(f"{counts_schema}, base_failed boolean, kept boolean, quality double")
    def score_texts(texts: pa.Array) -> pa.Array:
        stats = compute_text_stats(texts, lexicon)
        n_words = stats["n_words"].to_numpy()
        n_repeat_words = stats["n_repeat_words"].to_numpy()
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
        )
        quality = 1 / (1 + np.exp(-forest.log_odds(_to_feature_matrix(stats))))
        predictions = {
            "base_failed": failed,
            "kept": ~failed & (quality >= 0.5),
            "quality": quality,
        }
        columns = {name: stats[name] for name in COUNT_COLUMNS} | predictions
        return pa.record_batch(columns).to_struct_array()

    return score_texts(sanitize_text(column))


def compute_text_stats(texts: pa.Array, lexicon: Lexicon) -> pa.RecordBatch:
    """Compute `COUNT_COLUMNS` and the `MONOTONE_CONSTRAINTS` features. Texts must be non-null."""
    chunks = list(arrays.slices_by_size(texts, arrays.CHUNK_BYTES // 2)) or [slice(0)]
    return pa.concat_batches(
        [_compute_chunk_stats(texts[chunk], lexicon) for chunk in chunks]
    )


def _to_feature_matrix(stats: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([stats[name].to_numpy() for name in MONOTONE_CONSTRAINTS])


def _compute_chunk_stats(texts: pa.Array, lexicon: Lexicon) -> pa.RecordBatch:
    words = arrays.Words.of(texts)
    vocabulary = words.vocabulary
    n_words = words.words_per_text
    # Assign a code to each distinct (document, word) pair.
    doc_word_codes, doc_word_keys = pd.factorize(
        words.text_of_word * len(vocabulary) + words.codes
    )
    doc_idx, vocab_idx = np.divmod(doc_word_keys, max(len(vocabulary), 1))
    term_freqs = np.bincount(doc_word_codes)

    def sum_by_doc(vocab_values: pa.Array) -> np.ndarray:
        weights = vocab_values.to_numpy(zero_copy_only=False)[vocab_idx] * term_freqs
        return np.bincount(doc_idx, weights, len(texts)).astype("int64")

    def mean_per_word(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(n_words, 1)

    word_chars = sum_by_doc(pc.utf8_length(vocabulary))
    n_symbols = pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype("int64")
    n_lines, n_dup_lines = _count_lines(texts)
    repeat_doc_idx = words.text_of_word[_repeated_trigram_mask(doc_word_codes)]
    n_repeat_words = np.bincount(repeat_doc_idx, minlength=len(texts))
    max_term_freqs = np.zeros(len(texts), dtype="int64")
    np.maximum.at(max_term_freqs, doc_idx, term_freqs)
    normalized = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    abusive_forms = sum_by_doc(lexicon.has_stem(normalized))
    return pa.record_batch(
        {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words,
            "mean_word_length": mean_per_word(word_chars),
            "words_per_line": n_words / np.maximum(n_lines, 1),
            "sentence_end_share": mean_per_word(
                sum_by_doc(pc.ends_with(vocabulary, "."))
            ),
            "symbol_share": n_symbols / np.maximum(word_chars, 1),
            "duplicate_line_share": n_dup_lines / np.maximum(n_lines, 1),
            "repeated_word_share": mean_per_word(n_repeat_words),
            "top_word_share": mean_per_word(max_term_freqs),
            "upper_case_share": mean_per_word(sum_by_doc(pc.utf8_is_upper(vocabulary))),
            "letterless_share": mean_per_word(
                n_words - sum_by_doc(pc.match_substring_regex(normalized, r"\pL"))
            ),
            "exclamation_share": mean_per_word(
                sum_by_doc(pc.ends_with(vocabulary, "!"))
            ),
            "abusive_words": sum_by_doc(lexicon.has_word(normalized)).astype("float64"),
            "abusive_forms": abusive_forms.astype("float64"),
            "abusive_form_share": mean_per_word(abusive_forms),
        }
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    doc_idx = lines.value_parent_indices().filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(doc_idx * len(codes) + codes).duplicated()
    return tuple(
        np.bincount(idx, minlength=len(texts))
        for idx in (doc_idx, doc_idx[is_duplicate])
    )


def _repeated_trigram_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once.

    Codes are unique per (document, word), so a trigram spanning two documents never repeats.
    """
    bigrams, _ = pd.factorize(codes[:-1] * len(codes) + codes[1:])
    is_repeated = pd.Index(bigrams[:-1] * len(codes) + codes[2:]).duplicated(keep=False)
    mask = np.zeros(len(codes), dtype=bool)
    for offset in range(3):
        mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask
