"""Small input tables for tests. All people, organizations and places are fictional."""

import csv
import json
import random
from datetime import date, datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from provider_atlas import schemas
from provider_atlas.cleaning.registry import Registry
from provider_atlas.sources.tables import TABLE_SCHEMAS

COLUMN_ALIASES = {
    "type": "entity_type_code",
    "org": "provider_organization_name",
    "other_org": "provider_other_organization_name",
    "first": "provider_first_name",
    "middle": "provider_middle_name",
    "last": "provider_last_name",
    "prefix": "provider_name_prefix",
    "suffix": "provider_name_suffix",
    "credential": "provider_credential",
    "street": "provider_location_address_1",
    "suite": "provider_location_address_2",
    "city": "provider_city",
    "state": "provider_state",
    "postal": "provider_postal_code",
    "phone": "provider_phone",
    **{f"code{slot}": name for slot, name in schemas.SLOT_CODE.items()},
    **{f"switch{slot}": name for slot, name in schemas.SLOT_SWITCH.items()},
}
FIRST_FILE_DATE = date(2025, 4, 20)
CENSUS_HEADER = ["NAME", "B01001_001E", "state", "county"]
# Synthetic edge cases that exercise quoting and trimming.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    ' "A", B ',
    "a\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "\tÉ🌿\u00a0",
    "#",
]


def npi(number):
    return f"{1_000_000_000 + number}"


def provider(number, **overrides):
    """Build a valid individual provider in Alpha county, with overrides by column name or alias."""
    defaults = {
        "npi": npi(number),
        "type": "1",
        "first": "ANN",
        "last": "LEE",
        "street": "1 MAIN ST",
        "city": "TOWN",
        "state": "NO",
        "postal": "02134",
        "code1": "T1",
        "switch1": "Y",
    }
    return {
        COLUMN_ALIASES.get(name, name): value
        for name, value in (defaults | overrides).items()
    }


def week(offset):
    return FIRST_FILE_DATE + timedelta(weeks=offset)


def update(update_id, file_week, number, **overrides):
    received_at = datetime(2025, 4, 21) + timedelta(weeks=file_week)
    metadata = {
        "update_id": update_id,
        "file_date": week(file_week),
        "received_at": received_at,
    }
    return metadata | provider(number, **overrides)


def notice(
    number, deactivation_date, replacement=None, received_at=datetime(2025, 5, 1)
):
    return {
        "npi": npi(number) if isinstance(number, int) else number,
        "deactivation_date": deactivation_date,
        "replacement_npi": (
            npi(replacement) if isinstance(replacement, int) else replacement
        ),
        "received_at": received_at,
    }


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


LOOKUPS = {
    "taxonomy_codes": _rows(
        "code grouping_name classification specialization",
        ("T1", "Medicine", "Family", None),
        ("T2", "Dental", "Dentist", "Children"),
    ),
    "zip_county": _rows(
        "zip county tot_ratio",
        ("02134", "25025", "1"),
        ("37027", "47037", "0.12345"),
        ("37027", "47187", "0.87655"),
        ("11111", "01001", "0.3"),
        ("11111", "01003", "7E-1"),
        ("22222", "01003", "0.5"),
        ("22222", "01001", "0.5"),
        ("33333", "99001", "0.9"),
        ("33333", "01005", "0.1"),
        ("44444", "99001", "0.9"),
        ("44444", "01001", "0.1"),
    ),
    "county_names": _rows(
        "fipscounty countyname_fips state state_name",
        ("25025", "Alpha", "NO", "North"),
        ("47037", "Beta", "SO", "South"),
        ("47187", "Gamma", "SO", "South"),
        ("01001", "Delta", "WE", "West"),
        ("01003", "Epsilon", "WE", "West"),
        ("01005", "Zeta", "WE", "West"),
    ),
    "county_population": _rows(
        "population_id state_fips county_fips population",
        (1, "25", "025", 800_000),
        (2, "47", "037", 700_000),
        (3, "47", "187", 250_000),
        (4, "01", "001", 50_000),
        (5, "01", "003", 50_000),
        (6, "99", "001", 9_000_000),
    ),
}


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def create_dataframe(spark, name, rows):
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def registry(spark, **tables):
    """Build a Registry from the given tables and the default lookups."""
    return Registry(
        lambda name: create_dataframe(spark, name, (LOOKUPS | tables).get(name, []))
    )


def write_parquet(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write all input tables as Parquet; unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


@cache
def odd_tables(seed=0):
    """Generate tables from small pools of mostly invalid values to cover edge case combinations."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_text(*typical_values):
        return (
            pick(*typical_values) if rng.random() < 0.75 else pick(*EDGE_CASE_STRINGS)
        )

    def maybe_inject(anomaly, default):
        return anomaly if rng.random() < 0.03 else default

    zips = [f"{number:05d}" for number in range(990, 1020)]
    counties = [f"0{state}00{county}" for state in (1, 2, 3) for county in range(1, 6)]
    counties += ["1001", " 01002", "", None]
    business_names = ["Elm Care Center", "ELM CARE CENTRE", "elm-care center 2"]
    codes = [f"T{number}" for number in range(9)]
    ratios = [
        "1",
        "0.5",
        ".5",
        "0.25",
        " 0.75 ",
        "8.5E-05",
        "0.12345",
        "0.99995",
        "0",
        "-1",
        "100",
    ]
    ratios += ["1e9", "0,5", "N/A", "", " ", None]
    census_values = [
        "0",
        "500",
        "9000",
        "9000",
        " 7 ",
        "+70",
        "\u00a081",
        12_345,
        "-666666666",
        "1.5",
    ]
    census_values += ["3000000000", "", "N/A", None]

    def random_provider(number):
        slots = {}
        for slot in rng.sample([1, 1, 2, 3, 4, 15], rng.randrange(5)):
            slots[f"code{slot}"] = pick(
                *codes, *codes[:3], "t1", " T1", "UNLISTED", "", None
            )
            slots[f"switch{slot}"] = pick("Y", "Y", "N", "N", "y", " Y", "", None)
        zip_code = pick(zips[10], zips[10], pick(*zips))
        zip_variants = [f" {zip_code}-1234", zip_code.lstrip("0")]
        malformed_npi = pick(
            f" {npi(number)}", npi(number)[1:], f"{npi(number)[1:]}\n", f"{number:010d}"
        )
        return provider(
            number,
            npi=malformed_npi if rng.random() < 0.06 else npi(number),
            type=pick(
                *"11111122222",
                " 01",
                "2 ",
                pick("3", "0", "A", "1.0", "9" * 12, "", None),
            ),
            org=maybe_inject("LONG " * 50, random_text(*business_names)),
            other_org=random_text(None, "ALIAS"),
            first=random_text("ANN", "ann", " Zoé"),
            middle=random_text(None, "B"),
            last=random_text("LEE", "LEA", "LE", "LEEK", "Ölk", "ÖLK"),
            prefix=random_text(None, "DR.", "PROFESSOR DR."),
            suffix=random_text(None, "JR"),
            credential=random_text(None, "MD", "M.D.", "DDS"),
            street=random_text("1 Main St.", "1 MAIN  ST", "2 OAK RD", "--"),
            suite=random_text(None, "SUITE 2"),
            city=random_text("Town", "TOWN ", "Éville"),
            state=random_text("NO", "no", "North", "SO"),
            postal=pick(*[zip_code] * 6, *zip_variants, random_text("1000123")),
            phone=random_text(
                f"(202) 555-01{rng.randrange(100):02d}", "0000000000", "555", None
            ),
            enumeration_date=pick(
                None, date(2006, 1, 1), date(2010 + number % 9, 12, 31)
            ),
            last_update_date=pick(
                None, date(2026, 1, 1), date(2008 + number % 17, 6, 1)
            ),
            **slots,
        )

    def random_ratio():
        return pick(pick(*ratios[:8]), pick(*ratios))

    def random_timestamp():
        return datetime(2025, 4, 21) + timedelta(
            days=rng.randrange(0, 100, 5), seconds=pick(0, 1)
        )

    def random_census_body():
        header = [
            *CENSUS_HEADER,
            *pick([], *[["B19013_001E", "B25077_001E"]] * 3, ["NAME"]),
        ]
        rng.shuffle(header)
        matrix = [header]
        for code in rng.choices(counties[:15], k=25):
            geography = {"NAME": random_text("A County"), "state": code[:2]}
            geography["county"] = maybe_inject("0001", code[2:])
            row = [geography.get(name, pick(*census_values)) for name in header]
            matrix.append(maybe_inject(row[1:], row))
        return json.dumps(matrix)

    updates = [
        {
            "update_id": 7 * i,
            "file_date": week(pick(0, 1, 3, 4.5)),
            "received_at": random_timestamp(),
        }
        | random_provider(pick(1, rng.randrange(260), rng.randrange(260)))
        | maybe_inject({"npi": None}, {})
        for i in range(240)
    ]
    date_strings = [
        "04/20/2025",
        "04/27/2025",
        " 05/01/2025 ",
        "01/01/2010",
        "12/31/2099",
        "02/29/2024",
    ]
    date_strings += ["02/30/2025", "5/1/2025", "2025-05-01", "", None]
    notices = [
        notice(
            pick(
                1,
                *[rng.randrange(40)] * 5,
                f" {npi(rng.randrange(40))} ",
                npi(999),
                "12",
                None,
            ),
            pick(*date_strings),
            pick(None, rng.randrange(45), rng.randrange(45), "bad"),
            random_timestamp(),
        )
        for _ in range(120)
    ]

    def random_csv_line(number):
        record = random_provider(number)
        fields = [str(record.get(name) or "") for name in schemas.PROVIDERS.names]
        line = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        malformed_lines = [
            None,
            "",
            line[:-3],
            f'{line},""',
            line.replace(",", ";"),
            f'"NPI"{line[12:]}',
        ]
        return pick(
            line, line, line, pick(*malformed_lines, line.replace('","', '"x","', 1))
        )

    invalid_bodies = [
        None,
        "",
        "[]",
        "<html>",
        '{"error":1}',
        random_census_body()[:-9],
        '[["NAME"],["A County"]]',
    ]
    return {
        "providers": [random_provider(number) for number in range(240)],
        "provider_updates": rng.sample(updates + updates[:40], 280),
        "deactivations": notices + notices[:10],
        "provider_csv_lines": _rows(
            "line_id line_text", *[(n, random_csv_line(n)) for n in range(90)]
        ),
        "taxonomy_codes": _rows(
            "code grouping_name classification specialization definition",
            *[
                (
                    code,
                    f"Group {number % 3}",
                    random_text("A", "B"),
                    random_text(None, "X"),
                    random_text("what it is"),
                )
                for number, code in enumerate(codes[:-2])
            ],
            (codes[-2], None, "A", None, None),
            (codes[-1], "WIDE " * 30, "", None, None),
            ("UNUSED", "Nobody has it", "A", None, None),
        ),
        **{
            name: [
                {
                    "zip": pick(*zips[2:], " 01000", None),
                    "county": pick(*counties),
                    "usps_zip_pref_city": random_text(
                        "TOWN", " town", "ÉVILLE", "éville"
                    ),
                    "usps_zip_pref_state": pick("NO", "no", "SO", "", None),
                    **{column: random_ratio() for column in schemas.RATIO_COLUMNS},
                }
                for _ in range(70)
            ]
            for name in ("zip_county", "zip_county_next")
        },
        "county_names": [
            {
                "fipscounty": pick(*counties[1:]),
                "countyname_fips": random_text("Ash", "ash", "Birch", "Ñu"),
                "state": pick("NO", "SO", "so", " NO", None),
                "cbsa_code": pick("100", "200", " 300", "", None),
                "cbsa_name": random_text("Metro A", "Metro B"),
                "state_name": pick("North", "North", "north", "South", "", None),
            }
            for _ in range(40)
        ],
        "county_population": [
            {
                "population_id": number,
                "population": pick(1_000, 1_000, 2_000, 4_000, 0, -5, None),
                "state_fips": maybe_inject(None, code[:2]),
                "county_fips": code[2:],
                "created_at": random_timestamp(),
            }
            for number, code in enumerate(rng.choices(counties[:14], k=30))
        ],
        "census_payloads": [
            {
                "payload_id": number,
                "fetched_at": datetime(2025, 5, pick(1, 2)),
                "body": content,
            }
            for number, content in enumerate(
                [*(random_census_body() for _ in range(6)), *invalid_bodies]
            )
        ],
    }
