"""Fellegi-Sunter model for identifying record pairs that describe the same provider.

A pair's agreement pattern is the set of attributes on which the two records agree. Pairs that
agree on at least a given set are counted by grouping on it, and exact pattern counts follow by
subtraction. The model is therefore fitted to all pairs without materializing any.
It estimates the number of matches per pattern. Chance agreement depends on the frequency of the
shared values and is computed per record in `linkage`.
"""

from dataclasses import dataclass
from itertools import product
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode, xxhash64

from provider_atlas.operators.lookup import Lookup

# Agreement levels per comparison: the attributes that agree at each level and its prior
# m-probability (the assumed fraction of true matches at that level).
COMPARISONS = {
    "main_name": {
        "different": ((), 0.05),
        "same_start": (("name_start",), 0.1),
        "same_end": (("name_end",), 0.1),
        "same_start_and_end": (("name_start", "name_end"), 0.05),
        "same": (("name_start", "name_end", "main_name"), 0.7),
    },
    "other_name": {"different": ((), 0.1), "same": (("other_name",), 0.9)},
    "place": {
        "different": ((), 0.1),
        "same_site": (("site",), 0.2),
        "same_phone": (("phone",), 0.2),
        "same": (("site", "phone"), 0.5),
    },
    "specialty": {"different": ((), 0.25), "same": (("specialty",), 0.75)},
}
PRIOR_PAIRS = 20
PRIOR_MATCHES = 1
MOVED_SHARE = COMPARISONS["place"]["different"][1]
EM_STEPS = 200
RECORDS_PER_TASK = 50_000
# Each pattern is counted within blocks defined by the first of these keys that it contains.
_BLOCKING_KEYS = ["site", "phone", "name_start", "name_end"]

_LEVELS = [list(levels.values()) for levels in COMPARISONS.values()]
_LEVEL_COMBINATIONS = np.array(
    list(product(*(range(len(levels)) for levels in _LEVELS)))
)
PATTERNS = [
    frozenset(
        name for levels, level in zip(_LEVELS, combination) for name in levels[level][0]
    )
    for combination in _LEVEL_COMBINATIONS
]
ATTRIBUTES = sorted(frozenset().union(*PATTERNS))
_IS_SUBSET = np.array([[left <= right for right in PATTERNS] for left in PATTERNS])


def count_patterns(
    records: DataFrame, num_strata: int, records_per_task: int = RECORDS_PER_TASK
) -> np.ndarray:
    """Count record pairs by agreement pattern for each `stratum` in `range(num_strata)`.

    Nulls never match. Only the counts per stratum and pattern are collected to the driver.

    Records are shuffled once per blocking key rather than once per pattern: after partitioning by
    a key, all of its patterns can be aggregated locally. Hot keys with more than
    `records_per_task` records are pre-aggregated in place, and only their counts are shuffled.
    """
    num_partitions = ceil(records.count() / records_per_task)
    num_partitions = max(
        num_partitions, records.sparkSession.sparkContext.defaultParallelism
    )
    totals = []
    remaining_mask = np.ones(len(PATTERNS), bool)
    for blocking_key in _BLOCKING_KEYS:
        pattern_mask = remaining_mask & [
            blocking_key in pattern for pattern in PATTERNS
        ]
        remaining_mask &= ~pattern_mask
        keyed_records = records.dropna(subset=blocking_key)
        hot_keys = (
            keyed_records.groupBy(blocking_key)
            .count()
            .filter(col("count") > records_per_task)
        )
        hot_key_lookup = Lookup.of(hot_keys.select(blocking_key), blocking_key)
        subsets = [
            hot_key_lookup.attach(keyed_records, "anti").repartition(
                num_partitions, blocking_key
            )
        ]
        if hot_key_lookup.size_in_bytes:
            subsets.append(hot_key_lookup.attach(keyed_records, "semi"))
        for subset in subsets:
            totals += _count_agreeing_pairs(
                subset, _LEVEL_COMBINATIONS[pattern_mask], blocking_key
            ).collect()
    totals += _count_agreeing_pairs(
        records, _LEVEL_COMBINATIONS[remaining_mask]
    ).collect()

    cumulative_counts = np.zeros((num_strata, len(PATTERNS)))
    for flat_index, pair_count in totals:
        cumulative_counts.flat[flat_index] += pair_count
    return np.linalg.solve(_IS_SUBSET, cumulative_counts.T).T.clip(min=0)


def _count_agreeing_pairs(
    records: DataFrame, combinations: np.ndarray, *blocking_keys: str
) -> DataFrame:
    """Count pairs that agree on at least the attributes of each level combination, per stratum."""

    def level_hash_sql(attributes: tuple[str, ...]) -> str:
        any_null = " OR ".join(["false", *(f"{name} IS NULL" for name in attributes)])
        return f"if({any_null}, NULL, xxhash64({', '.join(['0', *attributes])}))"

    def hash_levels(levels: list, level_indices: np.ndarray) -> Column:
        hash_exprs = [
            level_hash_sql(level[0]) if i in level_indices else "NULL"
            for i, level in enumerate(levels)
        ]
        return expr(f"array({', '.join(hash_exprs)})")

    columns = {
        f"{name}_levels": hash_levels(*args)
        for name, *args in zip(COMPARISONS, _LEVELS, combinations.T)
    }
    df = records.withColumns(columns)
    df = df.selectExpr(*blocking_keys, "stratum AS cell", "0L AS signature", *columns)
    for column, levels in zip(columns, _LEVELS):
        group_keys = {
            "cell": expr(f"cell * {len(levels)} + pos"),
            "signature": xxhash64("signature", "col"),
        }
        df = df.select("*", posexplode(column)).filter("col IS NOT NULL")
        df = df.withColumns(group_keys).drop(column, "pos", "col")
    return (
        df.groupBy(*blocking_keys, "cell", "signature")
        .count()
        .filter("count > 1")
        .groupBy("cell")
        .agg(expr("sum(count / 2 * (count - 1))"))
    )


def _level_distributions(pairs: np.ndarray, prior_pairs: float) -> list[np.ndarray]:
    """Return each comparison's level distribution for the given pairs, smoothed by the prior."""
    level_counts = [
        np.bincount(level_indices, pairs)
        + prior_pairs * np.array([prior for _, prior in levels])
        for level_indices, levels in zip(_LEVEL_COMBINATIONS.T, _LEVELS)
    ]
    return [counts / counts.sum() for counts in level_counts]


def _expected_pattern_distribution(
    pairs: np.ndarray, pseudocount: float = 0
) -> np.ndarray:
    """Return the expected match count per pattern, assuming independent comparisons."""
    level_probs = _level_distributions(pairs, PRIOR_PAIRS)
    pattern_probs = np.prod(
        [probs[indices] for probs, indices in zip(level_probs, _LEVEL_COMBINATIONS.T)],
        axis=0,
    )
    return (pairs.sum() + pseudocount) * pattern_probs


@dataclass(frozen=True)
class MatchModel:
    """Observed pair counts (`pairs`) and expected match counts (`matches`) per pattern."""

    pairs: np.ndarray
    matches: np.ndarray

    @classmethod
    def fit(cls, pairs: np.ndarray) -> "MatchModel":
        """Fit by expectation maximization, starting from the pairs that agree on name and place.

        Among non-matches, names and specialty may be arbitrarily correlated, as in a chain of
        clinics; only place is assumed independent of the names. Counts alone cannot distinguish
        a relocation from a name collision, so relocations are assumed to be `MOVED_SHARE` of the
        matches, with the same name and specialty agreement rates as the other matches.
        """
        level_indices = dict(zip(COMPARISONS, _LEVEL_COMBINATIONS.T))

        def marginal_sum(values: np.ndarray, *comparisons: str) -> np.ndarray:
            same_level = [
                np.equal.outer(level_indices[name], level_indices[name])
                for name in comparisons
            ]
            return np.all(same_level, axis=0) @ values

        place_agrees = level_indices["place"] > 0
        match_prob = place_agrees * [
            float({"main_name", "other_name"} <= pattern) for pattern in PATTERNS
        ]
        for _ in range(EM_STEPS):
            matches = _expected_pattern_distribution(pairs * match_prob) * place_agrees
            non_matches = pairs * (1 - match_prob) + 1 / len(PATTERNS)
            place_prob = marginal_sum(non_matches, "place", "specialty") / marginal_sum(
                non_matches, "specialty"
            )
            chance_agreements = (
                marginal_sum(non_matches, "main_name", "other_name", "specialty")
                * place_prob
            )
            match_prob = matches / (matches + chance_agreements)
        same_place_matches = (
            _expected_pattern_distribution(pairs * match_prob, PRIOR_MATCHES)
            * place_agrees
        )
        moved_matches = (
            marginal_sum(same_place_matches, "main_name", "other_name", "specialty")
            * ~place_agrees
        )
        return cls(
            pairs, same_place_matches + moved_matches * MOVED_SHARE / (1 - MOVED_SHARE)
        )

    def weights(self) -> list[tuple[str, str, float, float, float]]:
        """Return the m-probability, u-probability and log2(m / u) for each comparison and level."""
        m_distributions = _level_distributions(self.matches, PRIOR_PAIRS)
        u_distributions = _level_distributions(
            (self.pairs - self.matches).clip(min=0), 1
        )
        return [
            (comparison, level, float(m), float(u), float(np.log2(m / u)))
            for (comparison, levels), m_probs, u_probs in zip(
                COMPARISONS.items(), m_distributions, u_distributions
            )
            for level, m, u in zip(levels, m_probs, u_probs)
        ]

    def colleagues_alike(self) -> float:
        """Return the smoothed fraction of same-site pairs that also share a specialty."""
        same_site_pairs, same_specialty_pairs = (
            self.pairs @ _IS_SUBSET[PATTERNS.index(frozenset(attributes))]
            for attributes in (["site"], ["site", "specialty"])
        )
        return float((same_specialty_pairs + 1) / (same_site_pairs + 1))
