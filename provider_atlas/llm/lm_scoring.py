"""Score documents by the cross-entropy difference between a target and a background language model.

Both are word bigram models with Dirichlet smoothing, sharing the full corpus vocabulary of size V:

    P(w | v) = (c(v, w) + prior * P(w)) / (c(v) + prior),    P(w) = (c(w) + 1/2) / (N + V/2)

The same boundary symbol starts and ends each document, so every token is the context of exactly one
other, and the denominator can be attributed to it. A token's loss then depends only on counts keyed
by its own word. A single shuffle by word is enough to count and score the occurrences, and neither
model is pruned or has to fit on one machine.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from provider_atlas import scratch
from provider_atlas.llm import arrays
from provider_atlas.llm.frames import deduplicate_by_id, stage, sanitize_text
from provider_atlas.operators.partitioning import shuffle_partitions

PUNCTUATION = ".,;:()'\""
TOKENS_PER_GROUP = 250_000
TOKENS_PER_TASK = 4_000_000
# Limit on salted keys, applied separately to words and bigrams. Does not affect scores.
MAX_SALTED_KEYS = 500_000
MAX_BROADCAST_TARGETS = 4_000_000

_BOUNDARY_HASH = np.uint64(0)
_HOT_PAIR_CHUNK_THRESHOLD = 8
# Losses are summed as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 2**20
_COUNTS_SCHEMA = "key bigint, is_pair boolean, background bigint, target bigint"
_OCCURRENCES_SCHEMA = (
    "word bigint, lane bigint, pairs array<bigint>, doc_ids array<bigint>, "
    "uses array<int>, in_target array<boolean>"
)


class _Tokens(NamedTuple):
    """A tokenized chunk: each token's `row`, index into `words` (`code`) and bigram hash (`pair`)."""

    words: np.ndarray
    code: np.ndarray
    pair: np.ndarray
    row: np.ndarray
    in_target: np.ndarray


class _CorpusStats(NamedTuple):
    """Statistics shipped to every task: corpus sizes and the global counts of salted keys."""

    vocabulary: int
    tokens: dict[str, int]
    group_size: int
    split_words: pd.DataFrame
    split_pairs: pd.DataFrame


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    prior: float = 500.0,
    passes: int = 2,
    tokens_per_group: int = TOKENS_PER_GROUP,
) -> DataFrame:
    """Score every document. A lower `score` means it is more similar to the target corpus.

    The background model is trained on all of `docs`, and the target model on those whose `doc_id`
    is in `target_ids`. Scoring is leave-one-out: a document's own word and bigram counts are
    excluded. Its duplicates still count, so deduplicate first. Returns `doc_id`, `n_tokens`,
    `target_loss` and `background_loss` in bits per token, and their difference as `score`. Each of
    the `passes` handles one hash partition of the words and releases its shuffle before the next.

    Words are split on whitespace, stripped of surrounding `PUNCTUATION`, and case-sensitive. A null
    or empty text yields only the boundary token. With no target documents the target model is
    uniform. Null ids are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    texts = _flag_target_docs(docs, target_ids)
    totals = _compute_corpus_stats(texts, tokens_per_group)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, ceil(totals.tokens["background"] / passes / TOKENS_PER_TASK)
    )

    def compute_pass_losses(pass_index: int) -> DataFrame:
        list_occurrences = partial(
            _list_occurrences, totals=totals, share=pass_index, shares=passes
        )
        return stage(
            texts.mapInArrow(list_occurrences, _OCCURRENCES_SCHEMA)
            .repartition(num_partitions, "word", "lane")
            .sortWithinPartitions("word", "lane")
            .mapInArrow(
                partial(_compute_token_losses, totals=totals, prior=prior),
                "doc_id bigint, target bigint, background bigint",
            )
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_tokens"),
                *(F.sum(m).alias(m) for m in totals.tokens),
            )
        )

    mean_loss_cols = [
        (F.sum(model) / F.sum("n_tokens") / _FIXED_POINT_SCALE).alias(f"{model}_loss")
        for model in totals.tokens
    ]
    return (
        reduce(DataFrame.union, map(compute_pass_losses, range(passes)))
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), *mean_loss_cols)
        .withColumn("score", col("target_loss") - col("background_loss"))
    )


def _flag_target_docs(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `text` and an `in_target` flag."""
    target_flags = target_ids.select("doc_id", lit(True).alias("in_target")).distinct()
    target_flags, num_targets = scratch.materialize_with_count(stage, target_flags)
    can_broadcast = num_targets <= MAX_BROADCAST_TARGETS
    texts = (
        deduplicate_by_id(docs.select("doc_id", "text"))
        .join(
            target_flags.hint("broadcast" if can_broadcast else "merge"),
            "doc_id",
            "left",
        )
        .select(
            col("doc_id").cast("bigint"), sanitize_text().alias("text"), "in_target"
        )
        .fillna({"in_target": False})
    )
    return texts if can_broadcast else stage(texts)


def _compute_corpus_stats(texts: DataFrame, tokens_per_group: int) -> _CorpusStats:
    """Compute corpus sizes and global counts for the hot words and bigrams that need salting."""

    def sum_by_key(counts: DataFrame) -> DataFrame:
        sums = [F.sum(model).alias(model) for model in ("background", "target")]
        return counts.groupBy("key", "is_pair").agg(*sums)

    def collect_hot_keys(counts: DataFrame) -> pd.DataFrame:
        hot_keys = counts.where(col("background") > group_size).drop("is_pair")
        top_keys = hot_keys.orderBy(desc("background"), "key").limit(MAX_SALTED_KEYS)
        return top_keys.toArrow().to_pandas().set_index("key")

    counts, (vocab_size, target_tokens, background_tokens) = (
        scratch.materialize_with_metrics(
            stage,
            sum_by_key(texts.mapInArrow(_count_words, _COUNTS_SCHEMA)),
            *(
                expr(f"coalesce(sum(if(is_pair, 0, {value_expr})), 0)")
                for value_expr in ("1", "target", "background")
            ),
        )
    )
    balanced_size = background_tokens // (4 * shuffle_partitions(texts.sparkSession))
    group_size = min(tokens_per_group, max(balanced_size, 10_000))
    hot_pairs = collect_hot_keys(counts.where("is_pair"))
    if len(hot_pairs):
        hot_pairs = collect_hot_keys(
            sum_by_key(
                texts.mapInArrow(
                    partial(_count_pairs, keys=hot_pairs.index), _COUNTS_SCHEMA
                )
            )
        )
    token_counts = {"target": target_tokens, "background": background_tokens}
    return _CorpusStats(
        vocab_size,
        token_counts,
        group_size,
        collect_hot_keys(counts.where("NOT is_pair")),
        hot_pairs,
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _Tokens]]:
    for chunk in arrays.rebatch_by_size(batches, "text", 2 * arrays.CHUNK_BYTES):
        tokenized = arrays.Words.of(chunk["text"], strip=PUNCTUATION)
        words = np.append(tokenized.vocabulary_hashes(), _BOUNDARY_HASH)
        code = np.insert(
            tokenized.codes, np.cumsum(tokenized.words_per_text), len(words) - 1
        )
        pair = arrays.mix64(words + arrays.GOLDEN)[np.roll(code, 1)] + words[code]
        row = np.repeat(np.arange(len(chunk)), tokenized.words_per_text + 1)
        in_target = chunk["in_target"].to_numpy(zero_copy_only=False)[row]
        yield chunk, _Tokens(
            words.view("int64"), code, pair.view("int64"), row, in_target
        )


def _build_counts_batch(
    keys: np.ndarray, codes: np.ndarray, in_target: np.ndarray, is_pair: bool
):
    return pa.record_batch(
        {
            "key": keys,
            "is_pair": np.full(len(keys), is_pair),
            "background": np.bincount(codes, minlength=len(keys)),
            "target": np.bincount(codes[in_target], minlength=len(keys)),
        }
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's word counts, plus its frequent bigrams as candidates for an exact count."""
    for _, tokens in _tokenize(batches):
        yield _build_counts_batch(
            tokens.words, tokens.code, tokens.in_target, is_pair=False
        )
        codes, keys = pd.factorize(tokens.pair)
        pair_counts = _build_counts_batch(keys, codes, tokens.in_target, is_pair=True)
        yield pair_counts.filter(
            pc.greater_equal(pair_counts["background"], _HOT_PAIR_CHUNK_THRESHOLD)
        )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], keys: pd.Index
) -> Iterator[pa.RecordBatch]:
    for _, tokens in _tokenize(batches):
        is_candidate = keys.get_indexer(tokens.pair) >= 0
        codes, matched_keys = pd.factorize(tokens.pair[is_candidate])
        yield _build_counts_batch(
            matched_keys, codes, tokens.in_target[is_candidate], is_pair=True
        )


def _list_occurrences(
    batches: Iterator[pa.RecordBatch], totals: _CorpusStats, share: int, shares: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk, word and salt bucket (`lane`), listing its documents and bigrams.

    Hot words are salted by bigram, and hot bigrams also by document. All occurrences of a bigram
    within one document always land in the same bucket.
    """
    for chunk, tokens in _tokenize(batches):
        pass_positions = np.flatnonzero((tokens.words % shares == share)[tokens.code])
        code, pair, row, in_target = (column[pass_positions] for column in tokens[1:])
        doc_id = chunk["doc_id"].to_numpy()[row]
        doc_word_codes, _ = pd.factorize(row * len(tokens.words) + code)
        term_freqs = np.bincount(doc_word_codes).astype("int32")[doc_word_codes]

        global_counts = (
            totals.split_words["background"]
            .reindex(tokens.words, fill_value=1)
            .to_numpy()
        )
        num_buckets = -(-global_counts // totals.group_size)
        is_hot_pair = totals.split_pairs.index.get_indexer(pair) >= 0
        salt = arrays.mix64(doc_id.view("uint64")).view("int64") * is_hot_pair
        bucket = (pair ^ salt) % num_buckets[code]

        order = np.argsort(arrays.lengths_to_offsets(num_buckets)[code] + bucket)
        starts = np.flatnonzero(arrays.run_start_mask(code[order], bucket[order]))
        offsets = np.append(starts, len(order)).astype("int32")
        list_cols = {
            "pairs": pair,
            "doc_ids": doc_id,
            "uses": term_freqs,
            "in_target": in_target,
        }
        yield pa.record_batch(
            {"word": tokens.words[code[order[starts]]], "lane": bucket[order[starts]]}
            | {
                name: pa.ListArray.from_arrays(offsets, values[order])
                for name, values in list_cols.items()
            }
        )


def _compute_token_losses(
    batches: Iterator[pa.RecordBatch], totals: _CorpusStats, prior: float
) -> Iterator[pa.RecordBatch]:
    """Count words and bigrams over complete groups and yield each token's loss under both models."""
    for batch in arrays.rebatch_by_key(batches, ["word", "lane"]):
        pairs, doc_ids, term_freqs, in_target = (
            batch[name].flatten().to_numpy(zero_copy_only=False)
            for name in ("pairs", "doc_ids", "uses", "in_target")
        )
        word_codes, words = pd.factorize(batch["word"].to_numpy())
        word_codes = np.repeat(word_codes, batch["pairs"].value_lengths())
        pair_codes, pairs = pd.factorize(pairs)
        doc_pair_codes, _ = pd.factorize(
            pd.factorize(doc_ids)[0] * len(pairs) + pair_codes
        )
        pair_freqs = np.bincount(doc_pair_codes)[doc_pair_codes]

        losses = {}
        for model, in_model in [
            ("target", in_target),
            ("background", np.ones_like(in_target)),
        ]:
            word_count = (
                _resolve_global_counts(
                    words, word_codes, in_model, totals.split_words[model]
                )
                - term_freqs * in_model
            )
            pair_count = _resolve_global_counts(
                pairs, pair_codes, in_model, totals.split_pairs[model]
            )
            unigram_prob = (word_count + 0.5) / (
                totals.tokens[model] + 0.5 * totals.vocabulary
            )
            inverse_prob = (word_count + prior) / (
                pair_count - pair_freqs * in_model + prior * unigram_prob
            )
            losses[model] = np.rint(np.log2(inverse_prob) * _FIXED_POINT_SCALE).astype(
                "int64"
            )
        yield pa.record_batch({"doc_id": doc_ids, **losses})


def _resolve_global_counts(
    keys: np.ndarray, codes: np.ndarray, in_model: np.ndarray, salted_counts: pd.Series
) -> np.ndarray:
    """Return the corpus count of each token's key: precomputed if salted, otherwise local."""
    local_counts = np.bincount(codes[in_model], minlength=len(keys))
    return np.maximum(
        local_counts, salted_counts.reindex(keys, fill_value=0).to_numpy()
    )[codes]
