import random
import re
import string
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from provider_atlas import scratch
from provider_atlas.matching import linkage
from provider_atlas.queries import QUERIES
from tests import brute_force, samples
from tests.samples import npi, provider, update
from tests.support import assert_rows, run_specification


def _expected_groups(rows, is_linked):
    edges = [(a["npi"], b["npi"]) for a, b in combinations(rows, 2) if is_linked(a, b)]
    groups = brute_force.components(edges)
    return {member: (group[0], len(group)) for group in groups for member in group}


def test_practice_networks(spark, odd_dir):
    rows = run_specification(odd_dir, "standard_rows")
    for row in rows:
        digits = re.sub("[^0-9]", "", row["provider_phone"] or "")
        row["phone"] = digits if len(digits) == 10 and len(set(digits)) > 1 else None
    groups = _expected_groups(
        rows, lambda a, b: any(a[k] and a[k] == b[k] for k in ("site", "phone"))
    )
    expected = [(row["npi"], *groups.get(row["npi"], (row["npi"], 1))) for row in rows]
    assert_rows(QUERIES["practice_networks"](spark, odd_dir), expected)


def test_market_shares_use_transitive_links_across_markets(spark, tmp_path):
    records = [
        provider(1, street="A", phone="2025550101"),
        provider(2, street="B", phone="2025550101", code1="T2"),
        provider(3, street="B"),
        *(provider(number, street="C") for number in (4, 5)),
        provider(6, street=None),
        provider(7, postal=None),
        provider(8, code1=None),
    ]
    lookups = samples.LOOKUPS | {"zip_county": samples.LOOKUPS["zip_county"] * 2}
    data_dir = samples.write_tables(tmp_path, providers=records, **lookups)
    assert_rows(
        QUERIES["network_market_shares"](spark, data_dir),
        [
            ("25025", "Medicine", 5, 3, npi(1), 0.4, 3_600.0),
            ("25025", "Dental", 1, 1, npi(1), 1.0, 10_000.0),
        ],
    )


def test_duplicate_individuals(spark, odd_dir):
    individuals = [
        {
            "npi": row["npi"],
            "block": (row["site"], row["provider_first_name"].lower()),
            "last": row["provider_last_name"].lower(),
        }
        for row in run_specification(odd_dir, "standard_rows")
        if row["entity_type_code"] == 1
        and all((row["site"], row["provider_first_name"], row["provider_last_name"]))
    ]
    groups = _expected_groups(
        individuals,
        lambda a, b: a["block"] == b["block"]
        and brute_force.within_one_edit(a["last"], b["last"]),
    )
    assert len(groups) > 10
    expected = [(member, *group) for member, group in groups.items()]
    assert_rows(QUERIES["duplicate_individuals"](spark, odd_dir), expected)


def test_value_frequencies_count_each_npi_once_across_versions(spark):
    """All names are synthetic."""
    providers = [
        provider(1, first="AL", last="MARSH"),
        provider(2, first="BO", last="MARSDEN"),
    ]
    names = [("AL", "MARSDEN"), ("BO", "MARSDEN"), ("BO", "MARSDEN"), ("CY", "STONE")]
    updates = [
        update(i, 0, 1, first=first, last=last) for i, (first, last) in enumerate(names)
    ]
    registry = samples.registry(
        spark, providers=providers, provider_updates=updates * 2
    )
    records = registry.provider_updates.unionByName(
        registry.providers, allowMissingColumns=True
    )
    frequency_keys = [frozenset(["name_start"]), linkage._MAIN_NAME, linkage._FULL_NAME]
    with scratch.workspace(spark) as materialize:
        versions = linkage.split_versions(
            linkage.extract_match_attributes(registry.standardized(records)),
            materialize,
        )
        frequencies_df = linkage.with_value_frequencies(*versions, materialize)
        assert_rows(
            frequencies_df.select(
                "npi",
                "other_name",
                "main_name",
                *map(linkage._FREQUENCY_COLUMNS.get, frequency_keys),
            ),
            [
                (npi(1), "AL", "MARSH", 2, None, None),
                (npi(1), "AL", "MARSDEN", 2, 2, None),
                (npi(1), "BO", "MARSDEN", 2, 2, 2),
                (npi(1), "BO", "MARSDEN", 2, 2, 2),
                (npi(1), "CY", "STONE", None, None, None),
                (npi(2), "BO", "MARSDEN", 2, 2, 2),
            ],
        )


def _scratch_files(spark):
    scratch_dir = Path(urlparse(scratch.get_scratch_dir(spark)).path)
    return {path for path in scratch_dir.rglob("*") if path.is_file()}


def test_workspace_removes_only_its_own_tables_and_restores_settings(spark):
    def get_settings():
        return [spark.conf.get(name) for name in scratch.WORKSPACE_SETTINGS]

    saved_df = scratch.save(spark.range(3))
    original_settings = get_settings()
    files_before = _scratch_files(spark)
    with pytest.raises(InterruptedError), scratch.workspace(spark) as materialize_outer:
        outer_df = materialize_outer(saved_df)
        with scratch.workspace(spark) as materialize_inner:
            inner_files = materialize_inner(outer_df).inputFiles()
        assert inner_files and not any(
            Path(urlparse(file).path).exists() for file in inner_files
        )
        assert outer_df.count() == 3
        raise InterruptedError
    assert _scratch_files(spark) <= files_before and saved_df.count() == 3
    assert get_settings() == original_settings


def test_linkage_retains_bounded_scratch_bytes_per_record(spark, tmp_path):
    """All names and phone numbers are synthetic."""
    rng, records = random.Random(3), []
    for number in range(0, 2_000, 2):
        first, last = (
            "".join(rng.choices(string.ascii_uppercase, k=9)) for _ in range(2)
        )
        location = {"street": f"{number} MAIN ST", "phone": f"20255{number:05d}"}
        records += [
            provider(i, first=first, last=last, **location)
            for i in (number, number + 1)
        ]
    data_dir = samples.write_tables(tmp_path, providers=records)

    files_before = _scratch_files(spark)
    result = QUERIES["probabilistic_record_linkage"](spark, data_dir)
    assert sum(
        path.stat().st_size for path in _scratch_files(spark) - files_before
    ) < 200 * len(records)
    expected = [
        (npi(number), npi(number - number % 2)) for number in range(len(records))
    ]
    assert_rows(result.select("npi", "provider_npi"), expected)


def test_linkage_matches_injected_duplicates_but_not_colleagues_chains_or_large_sites(
    spark, tmp_path
):
    """All names and phone numbers are synthetic."""
    rng = random.Random(2)

    def make_name():
        return "".join(rng.choices(string.ascii_uppercase, k=9))

    def make_location(number):
        return {"street": f"{number} MAIN ST", "phone": f"20255{number:05d}"}

    first_names = [make_name() for _ in range(300)]
    people = [
        {
            "first": rng.choice(first_names),
            "last": make_name(),
            "code1": f"T{rng.randrange(30)}",
        }
        | make_location(rng.randrange(150))
        for _ in range(900)
    ]
    records = [provider(number, **person) for number, person in enumerate(people)]
    for number, person in enumerate(people[:80]):
        typo_index = rng.randrange(9)
        misspelled = person["last"][:typo_index] + person["last"][typo_index + 1 :]
        overrides = rng.choice(
            [{}, {"last": misspelled}, {"phone": None}, {"code1": "OTHER"}]
        )
        records.append(provider(5_000 + number, **person | overrides))
    records += [
        provider(
            7_000 + number,
            type="2",
            org=f"CHAIN{number % 3} PHARMACY",
            **make_location(200 + number),
        )
        for number in range(90)
    ]
    records += [
        provider(
            8_000 + number,
            first=rng.choice(first_names),
            last=make_name(),
            **make_location(500),
        )
        for number in range(1_200)
    ]
    # Duplicates with a high-frequency phone number, shared by 1,000 or 1,001 NPIs in total.
    for start, phone, npi_count in [
        (100, "3035550100", 1_000),
        (120, "3035550200", 1_001),
    ]:
        source_indices = range(start, start + 20)
        records += [
            provider(5_000 + i, **people[i] | {"phone": phone}) for i in source_indices
        ]
        records += [
            provider(
                200 * start + number,
                first=make_name(),
                last=make_name(),
                street=None,
                phone=phone,
            )
            for number in range(npi_count - len(source_indices))
        ]
    # Relocated providers with a rare name, and unrelated providers who share a common name.
    for number in range(20):
        rare = {"first": make_name(), "last": make_name(), "code1": "T3"}
        pair = 2 * number, 2 * number + 1
        records += [
            provider(30_000 + i, **rare, **make_location(600 + i)) for i in pair
        ]
        common = rare | {"first": "JO", "last": "SMITH"}
        records.append(
            provider(31_000 + number, **common, **make_location(700 + number))
        )
    renamed_person = (
        people[0]
        | {"last": "NEWNAME", "last_update_date": samples.week(0)}
        | make_location(999)
    )
    misfiled_updates = [update(i, 0, 899, **people[i]) for i in range(880, 900)]
    updates = [update(1, 0, 0, **renamed_person), *misfiled_updates]
    data_dir = samples.write_tables(
        tmp_path, providers=records, provider_updates=updates
    )

    result = QUERIES["probabilistic_record_linkage"](spark, data_dir)
    rows_by_npi = {row.npi: row for row in result.collect()}
    assert len(rows_by_npi) == len(records)
    matches = {
        (row.provider_npi, row.npi)
        for row in rows_by_npi.values()
        if row.npi != row.provider_npi
    }
    injected_pairs = {(npi(number), npi(5_000 + number)) for number in range(80)}
    frequent_phone_pairs = {
        (npi(number), npi(5_000 + number)) for number in range(100, 140)
    }
    relocated_pairs = {
        (npi(30_000 + number), npi(30_001 + number)) for number in range(0, 40, 2)
    }
    assert frequent_phone_pairs <= matches and relocated_pairs <= matches
    assert (
        len(matches & injected_pairs) >= 76
        and len(matches - injected_pairs - frequent_phone_pairs - relocated_pairs) <= 2
    )
    assert [number for number, row in rows_by_npi.items() if row.misfiled_versions] == [
        npi(899)
    ]
    merged = rows_by_npi[npi(5_000)]
    assert merged.entity_name.endswith("NEWNAME")
    assert (merged.record_count, merged.provider_location_address_1) == (
        2,
        "999 MAIN ST",
    )

    unskewed_dir = samples.write_tables(
        tmp_path / "quiet", providers=records[: 900 + 80 + 90]
    )
    weights = QUERIES["linkage_match_weights"](spark, unskewed_dir)
    for row in weights.filter("entity_type = 'Individual'").collect():
        assert (row.match_weight < 0) == (row.agreement == "different")
