"""Tests for reports with no exact SQL specification: graph searches and approximate aggregates."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import product

import pytest

from provider_atlas.queries import QUERIES
from tests import brute_force
from tests.support import assert_rows, run_sql, run_specification


def test_steps_to_specialty(spark, odd_dir):
    county_names = run_sql(odd_dir, "FROM county_names").to_pylist()
    counties = {row["fipscounty"] for row in county_names} - {None}
    county_zip_edges = [
        (row["county"], row["zip"])
        for row in run_sql(odd_dir, "FROM zip_county").to_pylist()
        if row["county"] in counties and row["zip"] is not None
    ]
    county_groupings = {
        (row["county_fips"], row["taxonomy_grouping"])
        for row in run_specification(odd_dir, "clean_table")
        if row["county_fips"] in counties and row["taxonomy_grouping"] is not None
    }
    nearest = brute_force.nearest(county_zip_edges, county_groupings)
    all_keys = product(counties, {grouping for _, grouping in county_groupings})
    expected = [(*key, *nearest.get(key, (None, None))) for key in all_keys]
    assert_rows(QUERIES["steps_to_specialty"](spark, odd_dir), expected)


def test_approx_site_counts_are_within_tolerance_for_every_subtotal(spark, medium_dir):
    sites = defaultdict(list)
    for row in run_specification(medium_dir, "clean_rows"):
        if None not in (row["site"], row["state_name"], row["taxonomy_grouping"]):
            for key in product(
                [row["state_name"], None], [row["taxonomy_grouping"], None]
            ):
                sites[key].append(row["site"])
    estimates = QUERIES["approx_site_counts"](spark, medium_dir).collect()
    assert len(estimates) == len(sites)
    for state, grouping, provider_count, estimate in estimates:
        assert provider_count == len(sites[state, grouping])
        assert estimate == pytest.approx(
            len(set(sites[state, grouping])), rel=0.03, abs=1
        )


def test_record_age_quantiles_have_expected_ranks(spark, medium_dir):
    ages = defaultdict(list)
    for row in run_specification(medium_dir, "clean_rows"):
        if row["last_update_date"]:
            age = date(2025, 4, 13) - row["last_update_date"]
            ages[row["state_name"], row["entity_type"]].append(age.days)
    result = QUERIES["record_age_quantiles"](spark, medium_dir).collect()
    assert len(result) == len(ages)
    for state, entity_type, count, *quantiles in result:
        sorted_ages = sorted(ages[state, entity_type])
        assert count == len(sorted_ages)
        for probability, age in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert age in sorted_ages
            assert (
                bisect_left(sorted_ages, age)
                <= probability * count
                <= bisect_right(sorted_ages, age) + 1
            )
