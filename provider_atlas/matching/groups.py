"""Rule-based provider matching and grouping."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    min_by,
    struct,
)

from provider_atlas import scratch
from provider_atlas.cleaning.geography import ZIP
from provider_atlas.functions.identity import (
    is_individual,
    is_organization,
    npi_from_number,
)
from provider_atlas.functions.places import has_site, phone_key, site_key
from provider_atlas.functions.text import is_non_empty, match_key
from provider_atlas.operators.components import group_by_shared_keys
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.similarity import similar_pairs, with_edit_keys


def group_linked_providers(provider_keys: DataFrame) -> DataFrame:
    """Return `npi`, `group_npi` and `group_size` for providers connected by a shared `key`."""
    groups = group_by_shared_keys(
        provider_keys.withColumn("member", col("npi").cast("bigint"))
    )
    return groups.select(
        npi_from_number("member").alias("npi"),
        npi_from_number("first_member").alias("group_npi"),
        "group_size",
    )


def practice_networks(providers: DataFrame) -> DataFrame:
    """Assign each provider to a network: its connected component over shared sites and phones."""
    # Site keys contain a space and phone keys do not, so the two cannot collide.
    keys = explode(array(site_key(), phone_key("provider_phone")))
    networks = group_linked_providers(providers.select("npi", keys.alias("key")))
    return providers.join(networks, "npi", "left").select(
        "npi",
        coalesce("group_npi", "npi").alias("network_npi"),
        coalesce("group_size", lit(1)).alias("network_size"),
    )


def market_shares(clean_providers: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute the network count, top network and concentration per county and specialty grouping.

    Concentration is the Herfindahl-Hirschman Index (HHI): 10,000 times the sum of squared shares.
    Ties for the largest network are broken by the smallest `network_npi`.
    """
    market_cols = ["county_fips", "taxonomy_grouping"]
    network_size = col("count")
    return (
        clean_providers.dropna(subset=market_cols)
        .select("npi", *market_cols)
        .join(networks, "npi")
        .groupBy(*market_cols, "network_npi")
        .count()
        .groupBy(market_cols)
        .agg(
            F.sum(network_size).alias("provider_count"),
            count("*").alias("network_count"),
            min_by("network_npi", struct(-network_size, "network_npi")).alias(
                "top_network_npi"
            ),
            (F.max(network_size) / F.sum(network_size)).alias("top_share"),
            (10_000 * F.sum(network_size**2) / F.sum(network_size) ** 2).alias(
                "concentration_index"
            ),
        )
    )


def duplicate_individuals(providers: DataFrame) -> DataFrame:
    """Group individuals with the same site and first name, linking last names within one edit."""
    has_full_name = is_non_empty("provider_first_name") & is_non_empty(
        "provider_last_name"
    )
    individuals = scratch.checkpoint(
        providers.filter(is_individual() & has_site() & has_full_name).select(
            "npi",
            site_key().alias("site"),
            lower("provider_first_name").alias("first_name"),
            lower("provider_last_name").alias("last_name"),
        )
    )
    blocking_cols = ["site", "first_name"]
    candidate_blocks = (
        individuals.groupBy(blocking_cols)
        .agg(
            F.min(col("npi").cast("bigint")).alias("block_id"),
            count("*").alias("people"),
        )
        .filter("people > 1")
    )
    candidates = Lookup.of(candidate_blocks.drop("people"), *blocking_cols).attach(
        individuals, "inner"
    )
    key = concat_ws(" ", "block_id", "edit_key")
    provider_keys = with_edit_keys(candidates, "last_name").withColumn("key", key)
    return group_linked_providers(provider_keys)


def similar_organization_names(providers: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct organization names within a ZIP code by trigram similarity."""
    names = providers.filter(is_organization()).select(
        col(ZIP).alias("block"), match_key("provider_organization_name").alias("text")
    )
    return similar_pairs(names, threshold).toDF(
        "zip", "name_a", "name_b", "name_similarity"
    )
