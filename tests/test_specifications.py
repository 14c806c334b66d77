"""Test that every query expressible in SQL matches its SQL specification."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from provider_atlas.queries import QUERIES
from provider_atlas.specifications import Specifications
from tests.support import assert_matches_sql

SPECIFICATIONS = Specifications()
QUERIES_WITH_SPECIFICATIONS = [name for name in QUERIES if name in SPECIFICATIONS]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons on edge-case data concurrently, as small jobs are mostly idle."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), odd_dir, SPECIFICATIONS.sql(name)
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        names = [item.callspec.params["name"] for item in selected_tests]
        return {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SPECIFICATIONS)
def test_query_matches_sql_on_edge_case_data(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ["providers_per_county", "census_measures"])
def test_query_matches_sql_on_realistic_data(spark, small_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, small_dir), small_dir, SPECIFICATIONS.sql(name)
    )


@pytest.mark.parametrize("name", ["geography_rollup", "weekly_file_audit"])
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, SPECIFICATIONS.sql(name)
    )


@pytest.mark.usefixtures("no_broadcasts", "several_partitions")
@pytest.mark.parametrize(
    "name", ["facility_affiliations", "duplicate_keys", "update_field_changes"]
)
def test_query_matches_sql_with_broadcasts_disabled(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SPECIFICATIONS.sql(name))


def test_timestamps_do_not_depend_on_session_time_zone(spark, setting, odd_dir):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    name = "weekly_file_audit"
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SPECIFICATIONS.sql(name))


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []
