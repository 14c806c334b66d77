import json
import random
from datetime import date, datetime

import pytest

from provider_atlas.schemas import PROVIDER_UPDATES, PROVIDERS
from provider_atlas.sources import census, feeds
from provider_atlas.sources.csv_lines import parse_lines
from tests import samples
from tests.support import assert_rows


def _parse_census_bodies(spark, bodies):
    payloads = [
        {"payload_id": payload_id, "body": body}
        for payload_id, body in enumerate(bodies)
    ]
    return census.parse_responses(
        samples.create_dataframe(spark, "census_payloads", payloads)
    )


def test_invalid_census_responses_have_rejection_reason(spark):
    header = json.dumps(samples.CENSUS_HEADER)
    # Synthetic responses, deliberately malformed.
    reasons = {
        f"[{header}]": None,
        None: "empty_body",
        "\n": "empty_body",
        f"[{header}] trailing": "not_a_json_matrix",
        f'[{header}],"x":1': "not_a_json_matrix",
        f'[{header}],"_complete":true}}': "not_a_json_matrix",
        f"[{header}, [01]]": "not_a_json_matrix",
        f"[{header}, null]": "not_a_json_matrix",
        f"[{header}, 5]": "not_a_json_matrix",
        f"[{header}]".replace('"', "'"): "not_a_json_matrix",
        f"[{header},": "not_a_json_matrix",
        "[]": "missing_header",
        '[["NAME", "state", "county"]]': "missing_header",
    }
    assert (
        dict(_parse_census_bodies(spark, reasons).select("body", "reason").collect())
        == reasons
    )


def test_census_rows_are_trimmed_or_rejected(spark):
    cases = [
        (["Test County, USA", "12345", "47", "001"], None),
        (["\u00a0", -5, " 47\n", "003"], None),
        (["A", "", "47", "003"], "bad_population"),
        (["A", "1", "47"], "wrong_length"),
        ([None, "1", "47", "003"], "missing_value"),
        (["A\tB", "1", "47", "003"], "tab_or_line_break"),
        (["A", "1", "047", "003"], "code_too_long"),
    ]
    body = json.dumps([samples.CENSUS_HEADER, *(row for row, _ in cases)])
    result = census.extract_data_rows(_parse_census_bodies(spark, [body]))
    assert [row.reason for row in result.collect()] == [reason for _, reason in cases]
    assert_rows(
        result.filter("reason IS NULL").select(*census.REQUIRED_HEADERS.values()),
        [("Test County, USA", 12345, "47", "001"), ("", -5, "47", "003")],
    )


def test_json_numbers_are_read_as_literal_text(spark):
    body = f'[{json.dumps(samples.CENSUS_HEADER)}, [1.50, 7, 1, 1E2], ["2 \\" 3", -0, 4, 5]]'
    result = census.extract_data_rows(_parse_census_bodies(spark, [body])).select(
        *census.REQUIRED_HEADERS.values()
    )
    assert_rows(result, [("1.50", 7, "1", "1E2"), ('2 " 3', 0, "4", "5")])


def test_parses_only_lines_with_fifty_quoted_fields(spark):
    valid_line = '"1","a ""b"", c\\"' + ',""' * 47 + f',"{"x" * 100_000}"'
    # Synthetic lines, deliberately malformed.
    texts = [
        valid_line,
        valid_line + ',""',
        valid_line[:-1],
        valid_line + "\n",
        "",
        None,
        '"NPI","Entity Type Code"',
    ]
    lines = [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(texts)
    ]
    parsed = parse_lines(samples.create_dataframe(spark, "provider_csv_lines", lines))
    assert_rows(
        parsed.select("line_id", "reason", "entity_type_code", "provider_city"),
        [
            (0, None, 'a "b", c\\', None),
            *[(line_id, "malformed_line", None, None) for line_id in range(1, 5)],
            (5, "null_line", None, None),
        ],
    )


def test_quoted_fields_round_trip_arbitrary_text(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('""",,\\ \t\r\n#a🌿', k=rng.randrange(6)))
            for _ in PROVIDERS
        ]
        for _ in range(300)
    ]
    texts = [
        ",".join('"' + field.replace('"', '""') + '"' for field in row)
        for row in records
    ]
    lines = samples.create_dataframe(
        spark, "provider_csv_lines", [{"line_text": text} for text in texts]
    )
    expected = [[field or None for field in row] for row in records]
    assert_rows(parse_lines(lines).select(PROVIDERS.names), expected)


def test_reads_deactivation_list_as_notices(spark, tmp_path):
    (tmp_path / "list.csv").write_text("Deactivation Date,NPI\n05/01/2025,0000000001\n")
    notices = feeds.read_notice_list(
        spark, str(tmp_path / "list.csv"), datetime(2025, 5, 2)
    )
    assert_rows(notices, [("0000000001", "05/01/2025", None, datetime(2025, 5, 2))])
