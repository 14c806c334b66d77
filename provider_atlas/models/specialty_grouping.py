"""Predict a provider's specialty grouping from its credentials and organization names."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    element_at,
    exp,
    explode,
    isnull,
    lit,
    log,
    map_from_entries,
    min_by,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from provider_atlas import scratch
from provider_atlas.functions.identity import TABLE_LABELS, credential_key
from provider_atlas.functions.text import match_key
from provider_atlas.models.holdout import Evaluation, data_split
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.projection import with_columns_once

LABEL = "taxonomy_grouping"
# Pseudo-count added to each token, distributed across labels according to the class priors.
SMOOTHING = 2.0


def with_split(providers: DataFrame) -> DataFrame:
    """Add `data_split`. Providers without a grouping are `unlabelled`."""
    split = when(isnull(LABEL), "unlabelled").otherwise(data_split())
    return providers.withColumn("data_split", split)


def _words() -> Column:
    """Build the feature tokens: the entity type, plus type-prefixed name words and credential."""
    names = concat_ws(
        " ", "provider_organization_name", "provider_other_organization_name"
    )
    name_tokens = array_distinct(array_remove(F.split(match_key(names), " "), ""))
    credential = concat_ws(":", lit("credential"), credential_key())
    tokens = array_append(name_tokens, credential)
    prefixed_tokens = transform(
        tokens, lambda token: concat_ws(" ", "entity_type", token)
    )
    return array_prepend(prefixed_tokens, F.col("entity_type"))


@dataclass(frozen=True)
class WordCounts:
    """A naive Bayes model stored as a table of `providers` counts per `word` and label.

    Rare words are not pruned, so the table is joined rather than collected to the driver.
    """

    counts: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.counts.write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "WordCounts":
        """Load a saved model."""
        return cls(SparkSession.active().read.parquet(path))


def train(examples: DataFrame) -> WordCounts | None:
    """Fit the model by counting tokens per label. Return None if there is no training data."""
    tokens = examples.select(LABEL, explode(_words()).alias("word"))
    counts = tokens.groupBy("word", LABEL).agg(F.count("*").alias("providers"))
    counts, row_count = scratch.materialize_with_count(scratch.save, counts)
    return WordCounts(counts) if row_count else None


def predict(model: WordCounts | None, providers: DataFrame) -> DataFrame:
    """Add `predicted_grouping` and its probability, `confidence`, to standardized providers.

    The class priors for the provider's entity type are multiplied by each known token's likelihood
    ratio. Smoothing limits the effect of rare tokens. Ties go to the first label in sort order.
    """
    if model is None:
        null_columns = [
            "string(NULL) AS predicted_grouping",
            "double(NULL) AS confidence",
        ]
        return providers.selectExpr("*", *null_columns)
    types = list(TABLE_LABELS.values())
    class_counts = {
        row[:2]: row[2]
        for row in model.counts.filter(F.col("word").isin(types)).collect()
    }
    labels = sorted({label for _, label in class_counts})

    def compute_priors(entity_type: str) -> Column:
        counts = [
            class_counts.get((entity_type, label), 0) + 1 / len(labels)
            for label in labels
        ]
        return lit([count / sum(counts) for count in counts])

    priors = create_map(
        *(col for type_ in types for col in (lit(type_), compute_priors(type_)))
    )

    def log_likelihood_ratio(label: Column, prior: Column) -> Column:
        label_count = coalesce(try_element_at("seen", label), lit(0))
        return log((label_count / prior + SMOOTHING) / (F.col("total") + SMOOTHING))

    token_log_ratios = (
        model.counts.filter(~F.col("word").isin(types))
        .groupBy("word")
        .agg(
            map_from_entries(collect_list(struct(LABEL, "providers"))).alias("seen"),
            F.sum("providers").alias("total"),
        )
        .withColumn("usual", priors[substring_index("word", " ", 1)])
        .select(
            "word", zip_with(lit(labels), "usual", log_likelihood_ratio).alias("shift")
        )
    )
    evidence = (
        Lookup.of(token_log_ratios, "word")
        .attach(providers.select("npi", explode(_words()).alias("word")), "inner")
        .groupBy("npi")
        .agg(
            array(*(F.sum(F.col("shift")[i]) for i in range(len(labels)))).alias(
                "evidence"
            )
        )
    )
    scores = zip_with(
        priors[F.col("entity_type")],
        coalesce("evidence", array_repeat(lit(0.0), len(labels))),
        lambda prior, log_ratio: prior * exp(log_ratio),
    )
    max_score = array_max("odds")
    total_score = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
    label = element_at(lit(labels), array_position("odds", max_score).cast("int"))
    return with_columns_once(
        providers.join(evidence, "npi", "left"), {"odds": scores}
    ).select(
        *providers.columns,
        label.alias("predicted_grouping"),
        (max_score / total_score).alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> Evaluation:
    """Compare test accuracy with a majority-class baseline per entity type and credential."""
    profile = struct("entity_type", "provider_credential").alias("profile")
    is_correct = F.col("predicted_grouping") == F.col(LABEL)
    label_counts = scratch.checkpoint(
        predictions.groupBy("data_split", "entity_type", profile, LABEL).agg(
            F.count("*").alias("rows"), count_if(is_correct).alias("right")
        )
    )

    def fit_baseline(key: str) -> Lookup:
        counts = (
            label_counts.filter("data_split = 'train'")
            .groupBy(key, LABEL)
            .agg(F.sum("rows"))
        )
        majority_label = min_by(LABEL, struct(-F.col("sum(rows)"), LABEL))
        return Lookup.of(
            counts.groupBy(key).agg(majority_label.alias(f"by_{key}")), key
        )

    test_counts = fit_baseline("profile").attach(
        label_counts.filter("data_split = 'test'")
    )
    is_baseline_correct = coalesce("by_profile", "by_entity_type") == F.col(LABEL)
    metrics = (
        fit_baseline("entity_type")
        .attach(test_counts)
        .agg(
            coalesce(F.sum("rows"), lit(0)),
            F.sum("right") / F.sum("rows"),
            F.sum(is_baseline_correct.cast("int") * F.col("rows")) / F.sum("rows"),
        )
    )
    return Evaluation("accuracy", *metrics.first())
