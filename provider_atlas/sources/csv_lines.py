"""Parse raw registry extracts stored as one fully quoted CSV record per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv, isnull, when

from provider_atlas.functions.text import matches
from provider_atlas.operators.constraints import first_violated_rule
from provider_atlas.operators.projection import with_columns_once
from provider_atlas.schemas import PROVIDERS

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_HEADER_LINE_PATTERN = r'\A("NPI"|NPI)(,|\z)'


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header lines and add the 50 provider columns, parsed as strings.

    Empty fields become null. A line that is not exactly 50 quoted fields gets a `reason` and null
    provider columns. Lines are validated with a regex because Spark's CSV parser would silently
    repair malformed ones.
    """
    is_well_formed = matches(
        "line_text",
        f"{_QUOTED_FIELD_PATTERN}(?:,{_QUOTED_FIELD_PATTERN}){{{len(PROVIDERS) - 1}}}",
    )
    string_schema = ", ".join(f"{name} string" for name in PROVIDERS.names)
    fields = from_csv("line_text", string_schema, {"escape": '"'})
    reason = first_violated_rule(
        {"null_line": isnull("line_text"), "malformed_line": isnull("_fields")}
    )
    records_df = lines_df.filter(
        isnull("line_text") | ~col("line_text").rlike(_HEADER_LINE_PATTERN)
    )
    parsed_df = with_columns_once(records_df, {"_fields": when(is_well_formed, fields)})
    return parsed_df.select(*lines_df.columns, reason.alias("reason"), "_fields.*")
