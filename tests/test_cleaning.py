"""Test the cleaning rules against hand-computed expected values."""

from decimal import Decimal

import pytest

from provider_atlas.cleaning import queries, validation
from provider_atlas.cleaning.registry import Registry
from provider_atlas.operators.constraints import ConstraintViolation
from provider_atlas.reports.supply import registration_growth
from tests import samples
from tests.samples import npi, provider
from tests.support import get_query_plan

NULL_NAMES = {"first": None, "last": None}
# Each case holds overrides for a valid record, then the expected name, specialty, county and score.
CASES = {
    "flawless": ({}, "ANN LEE", "T1", "25025", 100),
    "full name": (
        {"prefix": " DR. ", "middle": "", "suffix": "JR", "credential": "MD"},
        *("DR. ANN LEE JR MD", "T1", "25025", 100),
    ),
    "long prefix": (
        {"prefix": "ABCDEFGHIJKL"},
        "ABCDEFGHIJ ANN LEE",
        "T1",
        "25025",
        100,
    ),
    "nameless person": (NULL_NAMES, "", "T1", "25025", 80),
    "organization": ({"type": "2", "org": " ACME "}, "ACME", "T1", "25025", 100),
    "alias only": (
        {"type": "2", "other_org": "ALIAS"},
        "Unknown Organization",
        "T1",
        "25025",
        100,
    ),
    "padded type": ({"type": " 01"}, "ANN LEE", "T1", "25025", 100),
    "last slot": (
        {"switch1": "N", "code15": "T2", "switch15": "Y"},
        "ANN LEE",
        "T2",
        "25025",
        100,
    ),
    "two marks": ({"code2": "T2", "switch2": "Y"}, "ANN LEE", "T1", "25025", 100),
    "small mark": (
        {"switch1": "N", "code2": "T2", "switch2": "y"},
        "ANN LEE",
        "T1",
        "25025",
        100,
    ),
    "empty mark": (
        {"code1": None, "code2": "T2", "switch2": "Y"},
        "ANN LEE",
        None,
        "25025",
        80,
    ),
    "fallback": (
        {"code1": None, "switch1": "N", "code3": "T2"},
        "ANN LEE",
        "T2",
        "25025",
        100,
    ),
    "past fallback": (
        {"code1": None, "switch1": "N", "code4": "T2"},
        "ANN LEE",
        None,
        "25025",
        80,
    ),
    "unlisted code": ({"code1": "T9"}, "ANN LEE", "T9", "25025", 100),
    "nine digits": ({"postal": " 37027-1234"}, "ANN LEE", "T1", "47037", 100),
    "short zip": ({"postal": "2134"}, "ANN LEE", "T1", None, 60),
    "unlisted zip": ({"postal": "21341234"}, "ANN LEE", "T1", None, 80),
    "unnamed county": ({"postal": "33333"}, "ANN LEE", "T1", "99001", 80),
    "null city": ({"city": None}, "ANN LEE", "T1", "25025", 80),
    "blank city": ({"city": " "}, "ANN LEE", "T1", "25025", 100),
    "nothing": (
        NULL_NAMES | {"street": None, "postal": None, "code1": None},
        "",
        None,
        None,
        0,
    ),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    records = [
        provider(number, **case[0]) for number, case in enumerate(CASES.values())
    ]
    rows = samples.registry(spark, providers=records).clean().orderBy("npi").collect()
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize("case", CASES)
def test_derives_name_specialty_county_and_score(cleaned, case):
    row = cleaned[case]
    actual = (
        row.entity_name,
        row.primary_taxonomy_code,
        row.county_fips,
        row.data_quality_score,
    )
    assert actual == CASES[case][1:]


def test_best_county_is_ranked_by_population_then_ratio_then_fips(spark):
    best_counties = samples.registry(spark).best_counties.collect()
    assert {
        row.zip: (row.county_fips, row.zip_county_ratio) for row in best_counties
    } == {
        "02134": ("25025", 1),
        "37027": ("47037", Decimal("0.1235")),
        "11111": ("01003", Decimal("0.7")),
        "22222": ("01001", Decimal("0.5")),
        "33333": ("99001", Decimal("0.9")),
        "44444": ("01001", Decimal("0.1")),
    }


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ({"npi": f" {npi(1)}", "type": "A"}, "npi_too_long"),
        ({"npi": "123456789\n"}, "bad_npi"),
        ({"npi": "123456789９"}, "bad_npi"),
        ({"npi": None}, "bad_npi"),
        ({"type": None}, "bad_entity_code"),
        ({"type": "\t1"}, "bad_entity_code"),
        ({"type": "9" * 30}, "entity_code_out_of_range"),
        ({"type": "0" * 30 + "2"}, None),
    ]
    providers_df = samples.create_dataframe(
        spark, "providers", [provider(1, **overrides) for overrides, _ in cases]
    )
    results = validation.validate_records(providers_df).collect()
    assert [row.reason for row in results] == [reason for _, reason in cases]
    assert [row.entity_type_code for row in results if row.accepted] == [2]


def test_strict_mode_raises_only_on_suspected_file_corruption(spark):
    deactivated_df = samples.create_dataframe(
        spark, "providers", [provider(1, type=None)]
    )
    assert validation.get_rejected_records(deactivated_df, strict=True).count() == 1
    with pytest.raises(ConstraintViolation, match="entity_code_out_of_range"):
        validation.get_rejected_records(
            samples.create_dataframe(spark, "providers", [provider(1, type="3")]),
            strict=True,
        )


def test_census_measures_use_custom_column_mapping(spark, odd_dir):
    measures_df = queries.census_measures(
        spark, odd_dir, {"B19013_001E": "income", "NONE": "absent"}
    )
    assert measures_df.columns == ["state_fips", "county_fips", "income", "absent"]
    assert (
        measures_df.dropna(subset="income").count()
        > 0
        == measures_df.dropna(subset="absent").count()
    )


def test_cleaning_avoids_provider_shuffles_and_python_udfs(spark, small_dir):
    plan = get_query_plan(Registry.at(spark, small_dir).clean())
    assert "BroadcastHashJoin" in plan
    assert "partitioning(" not in plan.replace("UnknownPartitioning(", "")
    assert "Python" not in plan


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_query_plan(registration_growth(Registry.at(spark, small_dir).scored()))
    columns = "npi:string,entity_type_code:string,provider_postal_code:string,enumeration_date:date"
    assert f"ReadSchema: struct<{columns}>" in plan
