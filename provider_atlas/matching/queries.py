"""Entry points for running the matching jobs on a directory of input tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from provider_atlas import scratch
from provider_atlas.cleaning.registry import Registry
from provider_atlas.matching import groups, linkage
from provider_atlas.operators.partitioning import repartition_small_input


def practice_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into networks connected by shared sites or phone numbers."""
    return groups.practice_networks(Registry.at(spark, data_dir).standardized())


def network_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the market concentration of practice networks by county and specialty grouping."""
    registry = Registry.at(spark, data_dir)
    return groups.market_shares(
        registry.clean(), groups.practice_networks(registry.standardized())
    )


def duplicate_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individuals likely registered under multiple NPIs, allowing for misspelt last names."""
    return groups.duplicate_individuals(Registry.at(spark, data_dir).standardized())


def similar_organization_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find similar organization names within a ZIP code, which suggest duplicate facilities."""
    exact_threshold = Fraction(threshold).limit_denominator(1_000)
    providers = Registry.at(spark, data_dir).standardized()
    return groups.similar_organization_names(providers, exact_threshold)


def _load_match_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = Registry.at(spark, data_dir)
    providers = repartition_small_input(registry.providers, "npi")
    records = registry.provider_updates.unionByName(providers, allowMissingColumns=True)
    return linkage.extract_match_attributes(registry.standardized(records))


def probabilistic_record_linkage(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Resolve each NPI to a provider entity using learned match weights."""
    with scratch.workspace(spark) as store:
        current, past = linkage.split_versions(
            _load_match_attributes(spark, data_dir), store
        )
        records = linkage.with_value_frequencies(current, past, store)
        models = linkage.train_match_models(records)
        records = linkage.flag_misfiled_versions(records, threshold, store)
        linked = linkage.link_records(records, models, threshold)
        members = scratch.save(linkage.with_groups(records, current, linked))
    return linkage.merge_records(members)


def linkage_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned match weights, in bits, for agreement on name, place and specialty."""
    with scratch.workspace(spark) as store:
        current, past = linkage.split_versions(
            _load_match_attributes(spark, data_dir), store
        )
        models = linkage.train_match_models(
            linkage.with_value_frequencies(current, past, store)
        )
    return linkage.weight_table(spark, models)
