"""Column names, source headers, length limits and table schemas."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_TYPE = StringType()
RATIO_TYPE = DecimalType(15, 10)
SHORT_RATIO_TYPE = DecimalType(5, 4)
TIMESTAMP_TYPE = TimestampNTZType()


@dataclass(frozen=True)
class SourceColumn:
    """A source file column and its staging table constraints."""

    name: str
    header: str
    max_length: int | None = None
    required: bool = False


def header_mapping(layout: list[SourceColumn]) -> dict[str, str]:
    """Map source file headers to table column names."""
    return {column.header: column.name for column in layout}


def field(
    name: str,
    data_type: DataType = TEXT_TYPE,
    comment: str | None = None,
    default: str | None = None,
) -> StructField:
    """Build a nullable field. `default` is the SQL expression used when a write omits it."""
    metadata = {"comment": comment, "default": default}
    return StructField(
        name, data_type, metadata={k: v for k, v in metadata.items() if v}
    )


def _text_fields(*names: str) -> list[StructField]:
    return [field(name) for name in names]


SLOTS = range(1, 16)
SLOT_CODE = {slot: f"healthcare_provider_taxonomy_code_{slot}" for slot in SLOTS}
SLOT_SWITCH = {
    slot: f"healthcare_provider_primary_taxonomy_switch_{slot}" for slot in SLOTS
}
SLOT_COLUMNS = [name for slot in SLOTS for name in (SLOT_CODE[slot], SLOT_SWITCH[slot])]

# Layouts of the four source files: each column's name, source header and maximum length.
_PRACTICE = "Business Practice Location Address"
REGISTRY_FILE = [
    SourceColumn("npi", "NPI", 10),
    SourceColumn("entity_type_code", "Entity Type Code", 10),
    SourceColumn(
        "provider_organization_name",
        "Provider Organization Name (Legal Business Name)",
        100,
    ),
    SourceColumn("provider_last_name", "Provider Last Name (Legal Name)", 100),
    SourceColumn("provider_first_name", "Provider First Name", 100),
    SourceColumn("provider_middle_name", "Provider Middle Name", 100),
    SourceColumn("provider_name_prefix", "Provider Name Prefix Text", 20),
    SourceColumn("provider_name_suffix", "Provider Name Suffix Text", 20),
    SourceColumn("provider_credential", "Provider Credential Text", 100),
    SourceColumn(
        "provider_other_organization_name", "Provider Other Organization Name", 100
    ),
    SourceColumn(
        "provider_location_address_1", f"Provider First Line {_PRACTICE}", 100
    ),
    SourceColumn(
        "provider_location_address_2", f"Provider Second Line {_PRACTICE}", 100
    ),
    SourceColumn("provider_city", f"Provider {_PRACTICE} City Name", 100),
    SourceColumn("provider_state", f"Provider {_PRACTICE} State Name", 50),
    SourceColumn("provider_postal_code", f"Provider {_PRACTICE} Postal Code", 20),
] + [
    column
    for slot in SLOTS
    for column in (
        SourceColumn(SLOT_CODE[slot], f"Healthcare Provider Taxonomy Code_{slot}", 20),
        SourceColumn(
            SLOT_SWITCH[slot], f"Healthcare Provider Primary Taxonomy Switch_{slot}", 10
        ),
    )
]

TAXONOMY_FILE = [
    SourceColumn("code", "Code", 10, required=True),
    SourceColumn("grouping_name", "Grouping", 100, required=True),
    SourceColumn("classification", "Classification", 100, required=True),
    SourceColumn("specialization", "Specialization", 100),
]

RATIO_COLUMNS = ["res_ratio", "bus_ratio", "oth_ratio", "tot_ratio"]
CROSSWALK_FILE = [
    SourceColumn("zip", "ZIP", 7),
    SourceColumn("county", "COUNTY", 7),
    SourceColumn("usps_zip_pref_city", "USPS_ZIP_PREF_CITY", 100),
    SourceColumn("usps_zip_pref_state", "USPS_ZIP_PREF_STATE", 2),
    *[SourceColumn(name, name.upper()) for name in RATIO_COLUMNS],
]

COUNTY_NAMES_FILE = [
    SourceColumn("fipscounty", "fipscounty", 7),
    SourceColumn("countyname_fips", "countyname_fips", 128),
    SourceColumn("state", "state", 2),
    SourceColumn("cbsa_code", "cbsa_code", 10),
    SourceColumn("cbsa_name", "cbsa_name", 100),
    SourceColumn("ssa_code", "ssa_code", 7),
    SourceColumn("state_name", "state_name", 50),
    SourceColumn("countyname_rate", "countyname_rate", 100),
]

REGISTRY_COLUMNS = [column.name for column in REGISTRY_FILE]

# Lengths that name and address columns are truncated to in the clean table.
CLEAN_WIDTHS = {
    "provider_organization_name": 200,
    "provider_last_name": 100,
    "provider_first_name": 100,
    "provider_middle_name": 100,
    "provider_name_prefix": 10,
    "provider_name_suffix": 10,
    "provider_credential": 50,
    "provider_other_organization_name": 200,
    "provider_location_address_1": 100,
    "provider_location_address_2": 100,
    "provider_city": 100,
    "provider_state": 50,
    "provider_postal_code": 10,
}

# Constraints enforced by relational copies of the census and clean tables.
CENSUS_RULES = [
    SourceColumn("state_fips", "state", 2),
    SourceColumn("county_fips", "county", 3),
]
CLEAN_RULES = [
    SourceColumn(
        name, name, width, required=name in ("npi", "entity_type_code", "entity_type")
    )
    for name, width in {
        "npi": 10,
        "entity_type_code": None,
        "entity_type": 20,
        "entity_name": 200,
        **CLEAN_WIDTHS,
        "provider_postal_code_clean": 5,
        "primary_taxonomy_code": 20,
        "primary_taxonomy_switch": 1,
        "taxonomy_grouping": 100,
        "taxonomy_classification": 100,
        "taxonomy_specialization": 100,
        "county_fips": 5,
        "county_name": 100,
        "state_name": 50,
    }.items()
]

STREET_COLUMNS = [
    "provider_location_address_1",
    "provider_location_address_2",
    "provider_city",
    "provider_state",
]
SPECIALTY_NAMES = [
    "taxonomy_grouping",
    "taxonomy_classification",
    "taxonomy_specialization",
]
COUNTY_COLUMNS = ["county_fips", "county_name", "state_name", "zip_county_ratio"]
QUALITY_FLAGS = [
    "has_complete_address",
    "has_valid_zip",
    "has_primary_taxonomy",
    "has_county_info",
]
AUDIT_COLUMNS = ["created_at", "updated_at"]
VERSION_COLUMNS = ["source_file_date", "source_update_id"]
STATUS_COLUMNS = ["is_active", "deactivation_date"]

STANDARD_COLUMNS = [
    "npi",
    "entity_type_code",
    "entity_type",
    "entity_name",
    *CLEAN_WIDTHS,
    "provider_postal_code_clean",
]
CLEAN_COLUMNS = [
    *STANDARD_COLUMNS,
    "primary_taxonomy_code",
    "primary_taxonomy_switch",
    *SPECIALTY_NAMES,
    *COUNTY_COLUMNS,
    *QUALITY_FLAGS,
    "data_quality_score",
]
EXPORT_COLUMNS = [
    "npi",
    "entity_type",
    "entity_name",
    *STREET_COLUMNS,
    "provider_postal_code_clean",
    "county_name",
    "state_name",
    "primary_taxonomy_code",
    *SPECIALTY_NAMES,
    "data_quality_score",
]

# Input tables.

PROVIDERS = StructType(
    [
        *_text_fields(*REGISTRY_COLUMNS),
        *_text_fields("provider_phone", "mailing_address", "mailing_postal_code"),
        field("enumeration_date", DateType()),
        field("last_update_date", DateType()),
    ]
)
PROVIDER_UPDATES = StructType(
    [
        field("update_id", LongType()),
        field("file_date", DateType()),
        field("received_at", TIMESTAMP_TYPE),
        *PROVIDERS,
    ]
)
DEACTIVATIONS = StructType(
    [
        *_text_fields("npi", "deactivation_date", "replacement_npi"),
        field("received_at", TIMESTAMP_TYPE),
    ]
)
PROVIDER_CSV_LINES = StructType([field("line_id", LongType()), field("line_text")])
TAXONOMY_CODES = StructType(
    _text_fields(*header_mapping(TAXONOMY_FILE).values(), "definition")
)
ZIP_COUNTY = StructType(_text_fields(*header_mapping(CROSSWALK_FILE).values()))
COUNTY_NAMES = StructType(_text_fields(*header_mapping(COUNTY_NAMES_FILE).values()))
_CENSUS_FIELDS = [
    field("area_name", comment="County and state in words"),
    field("population", IntegerType()),
    field("state_fips", comment="Two-digit state code"),
    field("county_fips", comment="Three-digit county code within the state"),
]
COUNTY_POPULATION = StructType(
    [
        field("population_id", LongType()),
        *_CENSUS_FIELDS,
        field("created_at", TIMESTAMP_TYPE),
    ]
)
CENSUS_PAYLOADS = StructType(
    [
        field("payload_id", LongType()),
        field("fetched_at", TIMESTAMP_TYPE),
        field("body"),
    ]
)

# Warehouse tables.

_AUDIT_FIELDS = [
    field(
        "created_at",
        TIMESTAMP_TYPE,
        "When the row was first stored",
        default="localtimestamp()",
    ),
    field(
        "updated_at",
        TIMESTAMP_TYPE,
        "When the row was last written",
        default="localtimestamp()",
    ),
]
STAGED_PROVIDERS = StructType(
    [field(column.name, comment=column.header) for column in REGISTRY_FILE]
    + _AUDIT_FIELDS
)
STAGED_TAXONOMY_CODES = StructType(
    [field(column.name, comment=column.header) for column in TAXONOMY_FILE]
    + _AUDIT_FIELDS
)
STAGED_ZIP_COUNTY = StructType(
    [
        field(
            column.name,
            RATIO_TYPE if column.name in RATIO_COLUMNS else TEXT_TYPE,
            column.header,
        )
        for column in CROSSWALK_FILE
    ]
)
STAGED_COUNTY_POPULATION = StructType(
    [
        field(
            "payload_id",
            LongType(),
            "Census response the row came from",
            default="NULL",
        ),
        *_CENSUS_FIELDS,
        *_AUDIT_FIELDS,
    ]
)
PROVIDERS_CLEAN = StructType(
    [
        field("npi", comment="Ten-digit provider identifier, unique in this table"),
        field(
            "entity_type_code", IntegerType(), "1 for a person, 2 for an organization"
        ),
        field("entity_type", comment="Individual or Organization"),
        field("entity_name", comment="Display name"),
        *_text_fields(*CLEAN_WIDTHS),
        field("provider_postal_code_clean", comment="Five-digit ZIP of the practice"),
        field("primary_taxonomy_code", comment="Main specialty, listed or not"),
        field("primary_taxonomy_switch", comment="Reserved, always null"),
        *_text_fields(*SPECIALTY_NAMES),
        field("county_fips", comment="Most populous county that the ZIP touches"),
        *_text_fields("county_name", "state_name"),
        field(
            "zip_county_ratio",
            SHORT_RATIO_TYPE,
            "Share of the addresses of the ZIP in that county",
        ),
        *[field(flag, BooleanType(), default="false") for flag in QUALITY_FLAGS],
        field(
            "data_quality_score", IntegerType(), "0 to 100 in steps of 20", default="0"
        ),
        *_AUDIT_FIELDS,
        field(
            "source_file_date",
            DateType(),
            "Update file of this version",
            default="NULL",
        ),
        field(
            "source_update_id",
            LongType(),
            "Update line of this version",
            default="NULL",
        ),
        field("is_active", BooleanType(), "False once deactivated", default="true"),
        field("deactivation_date", DateType(), "Latest notified date", default="NULL"),
    ]
)
PROVIDER_STATUS = StructType(
    [
        *(PROVIDERS_CLEAN[name] for name in ["npi", *STATUS_COLUMNS]),
        field(
            "first_notice_at",
            TIMESTAMP_TYPE,
            "When its first notice arrived",
            default="NULL",
        ),
    ]
)
COUNTY_PLACEMENTS = StructType(
    [
        *(PROVIDERS_CLEAN[name] for name in ["npi", "county_fips", "entity_type"]),
        field(
            "file_date",
            DateType(),
            "Update file of the counted version",
            default="NULL",
        ),
        field(
            "update_id",
            LongType(),
            "Update line of the counted version",
            default="NULL",
        ),
    ]
)
