"""Entry points for training and applying the models on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from provider_atlas import scratch
from provider_atlas.cleaning.registry import Registry
from provider_atlas.models import county_clusters, county_supply, specialty_grouping
from provider_atlas.models import deactivation_risk as risk
from provider_atlas.models.holdout import SavedModel
from provider_atlas.models.unusual_records import score_anomalies
from provider_atlas.reports import supply
from provider_atlas.storage.csv_export import publish_csv

log = logging.getLogger(__name__)


def predict_specialty_grouping(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each provider's specialty grouping from credentials and organization names.

    The model is saved at `model_path` with its test accuracy and that of a baseline.
    """
    registry = Registry.at(spark, data_dir)
    enriched = registry.specialty_lookup.attach(registry.standardized())
    providers = specialty_grouping.with_split(enriched)
    model = specialty_grouping.train(providers.filter("data_split = 'train'"))
    output_columns = [
        "npi",
        "data_split",
        "taxonomy_grouping",
        "predicted_grouping",
        "confidence",
    ]
    predictions = specialty_grouping.predict(model, providers)
    predictions = scratch.checkpoint(
        predictions.select(*output_columns, "entity_type", "provider_credential")
    )
    if model:
        saved_model = SavedModel(spark, model_path or scratch.new_path(spark, "model"))
        saved_model.save(model)
        saved_model.report(specialty_grouping.evaluate(predictions))
    return predictions.select(output_columns)


def deactivation_risk(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each provider's deactivation risk to prioritize stale records for review.

    The model is saved at `model_path` with its test score and that of a baseline.
    """
    registry = Registry.at(spark, data_dir)
    enriched = registry.specialty_lookup.attach(registry.standardized())
    providers = scratch.checkpoint(
        risk.build_labelled_examples(enriched, registry.deactivations)
    )
    model = risk.train(providers.filter("data_split = 'train'"))
    output_columns = ["npi", "data_split", "deactivated", "risk"]
    if not model:
        return risk.predict(None, providers).select(output_columns)
    saved_model = SavedModel(spark, model_path or scratch.new_path(spark, "model"))
    saved_model.save(model)
    # Reload the model to drop its training summary, which would serialize the session into every task.
    predictions = risk.predict(saved_model.load(), providers)
    saved_model.report(risk.evaluate(predictions))
    return predictions.select(output_columns)


def county_mix_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 5,
    report_path: str | None = None,
) -> DataFrame:
    """Cluster counties by specialty mix to identify peer groups.

    The clusters' mean profiles are published as CSV at `report_path`.
    """
    clustering = county_clusters.cluster_counties(
        Registry.at(spark, data_dir).clean(), clusters
    )
    report = clustering.mean_profiles.orderBy("cluster_id", "taxonomy_grouping")
    publish_csv(report, report_path or scratch.new_path(spark, "profiles"))
    return clustering.counties


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each provider's credential, specialties, location and update pattern."""
    registry = Registry.at(spark, data_dir)
    updates = registry.standardized(registry.provider_updates)
    return score_anomalies(registry.clean(), updates, registry.taxonomy_codes)
