"""Test reports against hand-calculated results for one small scenario.

Providers 1 and 2 start in Alpha county, 3 in Beta, and 4 has neither a ZIP nor a specialty. In the
first week 1 moves to Beta and 5 registers in Alpha. In the second, one file moves 1 to Epsilon and
back to Alpha, and 2 is deactivated on that file's date. Every row in the crosswalk, county names,
updates and notices is duplicated.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from provider_atlas.queries import QUERIES
from tests import samples
from tests.samples import LOOKUPS, notice, npi, provider, update, week
from tests.support import assert_rows

ALPHA = "25025"
BETA = "47037"
GAMMA = "47187"
DELTA = "01001"
EPSILON = "01003"
ZETA = "01005"
DENTIST = {"code1": "T2", "code2": "T1"}
IN_ALPHA = ("ANN LEE", "1 MAIN ST", "02134", ALPHA)
IN_BETA = ("ANN LEE", "1 MAIN ST", "37027", BETA)

EXPECTED = {
    "providers_per_county": [
        (ALPHA, "Alpha", "North", "Individual", "Medicine", "Family", 1),
        (ALPHA, "Alpha", "North", "Individual", "Dental", "Dentist", 1),
        (BETA, "Beta", "South", "Individual", "Dental", "Dentist", 1),
        (None, None, None, "Individual", None, None, 1),
    ],
    # Where populations tie or are null, the three null ratios tie-break on the lower county code.
    "county_strategy_diff": [
        ("37027", "tot_ratio", BETA, GAMMA, Decimal("0.87655")),
        ("44444", "tot_ratio", DELTA, "99001", Decimal("0.9")),
        *(
            ("11111", f"{kind}_ratio", EPSILON, DELTA, None)
            for kind in ("res", "bus", "oth")
        ),
        *(
            ("33333", f"{kind}_ratio", "99001", ZETA, None)
            for kind in ("res", "bus", "oth")
        ),
    ],
    "provider_history": [
        (npi(1), 1, *IN_ALPHA, "T1", None, week(0), False),
        (npi(1), 2, *IN_BETA, "T1", week(0), week(1), False),
        (npi(1), 3, *IN_ALPHA, "T1", week(1), None, True),
        (npi(2), 1, *IN_ALPHA, "T2", None, None, True),
        (npi(3), 1, *IN_BETA, "T2", None, None, True),
        (npi(4), 1, "ANN LEE", "1 MAIN ST", None, None, None, None, None, True),
        (npi(5), 1, *IN_ALPHA, "T1", week(0), None, True),
    ],
    "weekly_county_supply": [
        (week(0), ALPHA, 2, None),
        (week(0), BETA, 2, None),
        (week(1), ALPHA, 2, 0),
        (week(1), BETA, 1, -1),
    ],
    "county_turnover": [
        (ALPHA, 2, 1, 0, 0, 1, 2),
        (BETA, 1, 0, 0, 0, 0, 1),
        (None, 1, 0, 0, 0, 0, 1),
    ],
    "county_move_flows": [
        (ALPHA, BETA, 1, 1, week(0), week(0)),
        (BETA, EPSILON, 1, 1, week(1), week(1)),
        (EPSILON, ALPHA, 1, 1, week(1), week(1)),
    ],
    "active_providers_per_county": [
        (ALPHA, "Individual", "Medicine", 2, 0, 1),
        (ALPHA, "Individual", "Dental", 0, 1, 0),
        (BETA, "Individual", "Dental", 1, 0, 0),
        (None, "Individual", None, 1, 0, 0),
    ],
    "top_specialties_per_county": [
        (ALPHA, 1, "T1", "Family", 1, 0.5),
        (ALPHA, 2, "T2", "Dentist", 1, 0.5),
        (BETA, 1, "T2", "Dentist", 1, 1.0),
    ],
    "specialty_pairs": [("T1", "T2", 2, 3, 2, 1.0)],
    "practice_sites": [
        ("02134", "1 MAIN ST", ALPHA, 2, 2, 0, 2),
        ("37027", "1 MAIN ST", BETA, 1, 1, 0, 1),
    ],
    "crosswalk_release_impact": [
        ("02134", "dropped", ALPHA, None, 2),
        ("37027", "reassigned", BETA, GAMMA, 1),
        ("55555", "added", None, ALPHA, 0),
    ],
    # In the latest census load, Beta has a smaller population than Gamma.
    "stale_population_impact": [("37027", "reassigned", BETA, GAMMA, 1)],
    "county_density": [
        (ALPHA, "Alpha", "North", 800_000, 2, 1 / 40, 1),
        (BETA, "Beta", "South", 700_000, 1, 1 / 70, 1),
        (GAMMA, "Gamma", "South", 250_000, 0, 0.0, 2),
        (DELTA, "Delta", "West", 50_000, 0, 0.0, 1),
        (EPSILON, "Epsilon", "West", 50_000, 0, 0.0, 1),
        (ZETA, "Zeta", "West", None, 0, None, None),
    ],
    "metro_area_supply": [(None, None, 6, 3, 1_850_000, 3 / 185)],
    "geography_rollup": [
        ("county", "North", ALPHA, 2, 2, 0, 2, 1),
        ("county", "South", BETA, 1, 1, 0, 1, 1),
        ("county", None, None, 1, 1, 0, 0, 0),
        ("state", "North", None, 2, 2, 0, 2, 1),
        ("state", "South", None, 1, 1, 0, 1, 1),
        ("state", None, None, 1, 1, 0, 0, 0),
        ("nation", None, None, 4, 4, 0, 2, 2),
    ],
    "ratio_weighted_supply": [
        (ALPHA, "Individual", 2.0, 2, 2),
        (BETA, "Individual", 0.12345, 1, 0),
        (GAMMA, "Individual", 0.87655, 1, 0),
    ],
    "county_strategy_impact": [
        (ALPHA, 2, 2, 0, 0),
        (BETA, 1, 0, 0, 1),
        (GAMMA, 0, 1, 1, 0),
    ],
    "specialty_gaps": [
        (BETA, "Medicine", 700_000, 70 / 185),
        (GAMMA, "Medicine", 250_000, 25 / 185),
        (GAMMA, "Dental", 250_000, 50 / 185),
        *((county, "Medicine", 50_000, 5 / 185) for county in (DELTA, EPSILON)),
        *((county, "Dental", 50_000, 10 / 185) for county in (DELTA, EPSILON)),
    ],
    "specialty_concentration": [
        (ALPHA, "Medicine", 1, 0.5, 1 / 3, 1.5),
        (ALPHA, "Dental", 1, 0.5, 2 / 3, 0.75),
        (BETA, "Dental", 1, 1.0, 2 / 3, 1.5),
    ],
    "specialty_rollup": [
        (1, "Medicine", None, None, 1, 1, 0.25),
        (1, "Dental", None, None, 2, 2, 0.5),
        (1, None, None, None, 1, 0, 0.25),
        (2, "Dental", "Dentist", None, 2, 2, 1.0),
        (3, "Dental", "Dentist", "Children", 2, 2, 1.0),
        *((depth, "Medicine", "Family", None, 1, 1, 1.0) for depth in (2, 3)),
        *((depth, None, None, None, 1, 0, 1.0) for depth in (2, 3)),
    ],
    "frequent_zip_specialties": [
        ("02134", "T1", 1, 3),
        ("02134", "T2", 1, 3),
        ("37027", "T2", 1, 3),
    ],
    "quality_scorecard": [
        ("North", "Individual", 2, 0, 0, 0, 0, 0, 2, 100.0, 100),
        ("South", "Individual", 1, 0, 0, 0, 0, 0, 1, 100.0, 100),
        (None, "Individual", 1, 0, 0, 1, 1, 1, 0, 40.0, 40),
    ],
    "state_mismatches": [(npi(3), "NO", "37027", BETA, "South", False)],
    "infer_county_from_city": [(npi(4), None, 0, 0)],
    # Every crosswalk row is duplicated, so the ratios for each ZIP sum to 2.
    "crosswalk_ratio_audit": [
        ("02134", 2, 1, 0, Decimal(2), 2),
        ("37027", 4, 2, 0, Decimal(2), 1),
        *((digit * 5, 4, 2, 0, Decimal(2), 0) for digit in "1234"),
    ],
    "update_field_changes": [
        (week(0), "provider_postal_code", 0, 0, 1),
        (week(1), "provider_postal_code", 0, 0, 2),
    ],
    "weekly_file_audit": [
        (week(0), True, 4, 2, 0, 0, datetime(2025, 4, 21), datetime(2025, 4, 21)),
        (week(1), True, 8, 4, 1, 0, datetime(2025, 4, 28), datetime(2025, 4, 28)),
    ],
    # Beta and Gamma share a ZIP (combined population 950,000), as do Delta and Epsilon (100,000).
    "catchment_access": [
        (ALPHA, "Medicine", 1, 1, 800_000, 1 / 80),
        (ALPHA, "Dental", 1, 1, 800_000, 1 / 80),
        (BETA, "Medicine", 0, 0, 950_000, 0.0),
        (BETA, "Dental", 1, 1, 950_000, 1 / 95),
        (GAMMA, "Medicine", 0, 0, 950_000, 0.0),
        (GAMMA, "Dental", 0, 1, 950_000, 1 / 95),
        *(
            (county, grouping, 0, 0, 100_000, 0.0)
            for county in (DELTA, EPSILON)
            for grouping in ("Medicine", "Dental")
        ),
    ],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all comparisons concurrently, as small jobs are mostly idle."""
    population_update = {
        "population_id": 7,
        "population": 200_000,
        "created_at": datetime(2025, 1, 1),
    }
    populations = LOOKUPS["county_population"]
    missing_fields = {"postal": None, "code1": None}
    updates = [
        update(1, 0, 1, postal="37027"),
        update(2, 0, 5),
        update(4, 1, 1),
        update(3, 1, 1, postal="11111"),
        update(5, 1, 4, **missing_fields),
        update(6, 1, 3, type=None),
    ]
    data_dir = samples.write_tables(
        tmp_path_factory.mktemp("story"),
        providers=[
            provider(1),
            provider(2, **DENTIST),
            provider(3, postal="37027", **DENTIST),
            provider(4, **missing_fields),
        ],
        provider_updates=updates * 2,
        deactivations=[notice(2, f"{week(1):%m/%d/%Y}"), notice(3, None)] * 2,
        taxonomy_codes=LOOKUPS["taxonomy_codes"],
        zip_county=LOOKUPS["zip_county"] * 2,
        zip_county_next=[
            *LOOKUPS["zip_county"][2:],
            {"zip": "55555", "county": ALPHA},
            {},
        ]
        * 2,
        county_names=LOOKUPS["county_names"] * 2,
        county_population=[*populations, populations[1] | population_update],
    )

    def compare(name):
        assert_rows(QUERIES[name](spark, data_dir), EXPECTED[name])

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_rows(outcomes, name):
    outcomes[name].result()
