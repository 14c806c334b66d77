"""Read and parse census responses: JSON arrays of arrays with the header row first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    isnull,
    json_array_length,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    size,
    timestamp_millis,
)

from provider_atlas.files import find_empty_files
from provider_atlas.functions.parsing import parse_int
from provider_atlas.functions.text import strip_whitespace
from provider_atlas.operators.constraints import first_violated_rule
from provider_atlas.operators.projection import with_columns_once
from provider_atlas.sources.literals import small_frame

# Required response headers, mapped to their output column names.
REQUIRED_HEADERS = {
    "NAME": "area_name",
    "B01001_001E": "population",
    "state": "state_fips",
    "county": "county_fips",
}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Group 1 captures strings and other text up to the next JSON number; group 2 captures the number.
_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read one response per file under `path` as `payload_id`, `fetched_at`, `body`.

    The ID is parsed from a file name like `17.json` or a directory like `payload_id=17`, and is
    null otherwise. Zero-byte files produce an empty body.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    empty_files_df = small_frame(
        spark, find_empty_files(files_df), "path string, time bigint"
    )
    id_pattern = r"(?<=/payload_id=)[0-9]+(?=/)|[0-9]+(?=\.json\z)"
    return (
        files_df.select(
            "_metadata.file_path", "_metadata.file_modification_time", "value"
        )
        .union(empty_files_df.select("path", timestamp_millis("time"), lit("")))
        .select(
            regexp_substr("file_path", lit(id_pattern))
            .try_cast("long")
            .alias("payload_id"),
            col("file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
            col("value").alias("body"),
        )
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each body into `matrix` and add a rejection `reason` for invalid responses."""
    # Quote numbers first so the parser does not reformat them, e.g. 1.50 to 1.5.
    body = regexp_replace("body", _JSON_NUMBER_PATTERN, '$1"$2"')
    # The parser ignores content after the first value. To ensure the body is exactly one value,
    # parse it both inside an object with a trailing sentinel field and as a single array element.
    envelope = concat(lit('{"matrix":'), body, lit(',"_complete":true}'))
    parsed = from_json(
        envelope, "matrix array<array<string>>, _complete boolean", _STRICT_JSON
    )
    is_single_value = json_array_length(
        concat(lit("["), "body", lit(",0]"))
    ).eqNullSafe(2)
    missing_headers = array_except(lit(list(REQUIRED_HEADERS)), get("matrix", 0))
    reason = first_violated_rule(
        {
            "empty_body": isnull("body") | ~col("body").rlike(r"\S"),
            "not_a_json_matrix": isnull("_complete")
            | ~is_single_value
            | isnull("matrix")
            | exists("matrix", lambda row: row.isNull()),
            "missing_header": (size("matrix") == 0) | (size(missing_headers) > 0),
        }
    )
    return (
        with_columns_once(responses_df, {"_parsed": parsed})
        .select(*responses_df.columns, "_parsed.*")
        .withColumn("reason", reason)
        .drop("_complete")
    )


def skipped_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected responses with their body and `reason`."""
    return parsed_df.filter(col("reason").isNotNull()).drop("matrix")


def get_cell(header: str) -> Column:
    """Return a row's trimmed value for `header`, or null if the response lacks that header."""
    position = array_position("header", header).cast("int")
    return strip_whitespace(get("cells", position - 1))


def extract_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode valid responses into data rows, adding a rejection `reason` for invalid rows.

    Required values are extracted into columns. `header` and `cells` are retained for `get_cell`.
    """
    valid_df = parsed_df.filter(isnull("reason")).select(
        "payload_id",
        "fetched_at",
        get("matrix", 0).alias("header"),
        F.slice("matrix", 2, size("matrix")).alias("cells"),
    )
    required_cols = {
        name: get_cell(header) for header, name in REQUIRED_HEADERS.items()
    }
    rows_df = with_columns_once(
        valid_df.withColumn("cells", explode("cells")), required_cols
    )
    concatenated = concat(*REQUIRED_HEADERS.values())
    reason = first_violated_rule(
        {
            "wrong_length": size("cells") != size("header"),
            "missing_value": concatenated.isNull(),
            "tab_or_line_break": concatenated.rlike(r"[\t\r\n]"),
            "bad_population": parse_int("population").isNull(),
            "code_too_long": (length("state_fips") > 2) | (length("county_fips") > 3),
        }
    )
    return rows_df.withColumns(
        {"reason": reason, "population": parse_int("population")}
    )
