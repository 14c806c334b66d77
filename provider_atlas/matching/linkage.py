"""Link and merge NPIs that belong to the same provider, across address and name changes.

`versions` is the union of the standardized rows from the full file and all updates.

Agreement is weighted by the frequency of the shared values. Both records in a pair have those
values, so each record can be scored independently, without generating candidate pairs.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_distinct,
    expr,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    regexp_replace,
    right,
    split,
    struct,
    when,
    xxhash64,
)

from provider_atlas import scratch
from provider_atlas.changes.versions import VERSION, latest_version_order
from provider_atlas.cleaning.geography import ZIP
from provider_atlas.functions.identity import TABLE_LABELS, is_individual
from provider_atlas.functions.places import has_site, phone_key, site_key
from provider_atlas.functions.text import match_key, null_if_empty
from provider_atlas.matching.groups import group_linked_providers
from provider_atlas.matching.match_model import (
    ATTRIBUTES,
    PATTERNS,
    MatchModel,
    count_patterns,
)
from provider_atlas.operators.lookup import Lookup
from provider_atlas.operators.ordering import first_per_key
from provider_atlas.sources.literals import small_frame

NAME_AFFIX_LENGTH = 4
# Each entity type is a stratum with its own model.
STRATA = list(TABLE_LABELS.values())
# Legal entity suffixes, which do not help identify an organization.
LEGAL_FORMS = ["CO", "CORP", "INC", "LLC", "LLP", "LTD", "PA", "PC", "PLLC"]
_MERGED_FIELDS = ["name", "address", "phone", "specialty"]

_MAIN_NAME = frozenset(["name_start", "name_end", "main_name"])
_OTHER_NAME, _PLACE, _SPECIALTY = map(
    frozenset, [["other_name"], ["site", "phone"], ["specialty"]]
)
_FULL_NAME = _MAIN_NAME | _OTHER_NAME
# Attribute sets for which joint value frequencies are computed.
_FREQUENCY_ATTRIBUTE_SETS = sorted(
    {
        pattern & group
        for pattern in PATTERNS
        for group in (_MAIN_NAME, _FULL_NAME, _PLACE, _SPECIALTY)
    }
    - {frozenset()},
    key=sorted,
)
_FREQUENCY_COLUMNS = {
    attributes: f"holders_{i}" for i, attributes in enumerate(_FREQUENCY_ATTRIBUTE_SETS)
}
# Window partition keys per attribute group. Every frequency attribute set is a subset of one
# group and contains at least one of its keys.
_ATTRIBUTE_GROUPS = {
    _FULL_NAME: ["name_start", "name_end", "other_name"],
    _PLACE: ["site", "phone"],
    _SPECIALTY: ["specialty"],
}
_STORED_ATTRIBUTES = frozenset(ATTRIBUTES) - {"name_start", "name_end"}
_PROFILE_COLUMNS = ["npi", "stratum", *sorted(_STORED_ATTRIBUTES)]


def extract_match_attributes(versions: DataFrame) -> DataFrame:
    """Extract the match attributes and the fields used to build merged records.

    For individuals, `main_name` and `other_name` are the last and first name. For organizations,
    they are the first word of the name and the remaining words. A typo leaves either the prefix
    or the suffix of the main name intact.
    """

    def normalize_name(column: str) -> Column:
        return match_key(column, letters=r"\p{L}\p{N}")

    legal_suffix_regex = rf"( ({'|'.join(LEGAL_FORMS)}))+\z"
    trade_name = regexp_replace(
        normalize_name("provider_organization_name"), legal_suffix_regex, ""
    )
    org_names = array_append(split(trade_name, " ", 2), when(trade_name != "", ""))
    person_names = array(
        normalize_name("provider_last_name"),
        null_if_empty(normalize_name("provider_first_name")),
    )
    main_name = null_if_empty(get("names", 0))
    return versions.withColumn(
        "names", when(is_individual(), person_names).otherwise(org_names)
    ).select(
        "npi",
        *VERSION,
        (col("entity_type_code") - 1).alias("stratum"),
        "last_update_date",
        when(main_name.isNotNull(), col("entity_name")).alias("name"),
        when(has_site(), struct("provider_location_address_1", ZIP)).alias("address"),
        main_name.alias("main_name"),
        get("names", 1).alias("other_name"),
        when(has_site(), xxhash64(site_key())).alias("site"),
        phone_key("provider_phone").alias("phone"),
        null_if_empty("primary_taxonomy_code").alias("specialty"),
    )


def _with_name_affixes(df: DataFrame) -> DataFrame:
    """Add the main name's prefix and suffix, which are cheaper to recompute than to store and shuffle."""
    affix_length = lit(NAME_AFFIX_LENGTH)
    return df.withColumns(
        {
            "name_start": left("main_name", affix_length),
            "name_end": right("main_name", affix_length),
        }
    )


def _attribute_hash_sql(attributes: Iterable[str], prefix: str = "") -> str:
    """Return SQL for a null-safe hash of the stratum and the given attributes."""
    hash_args = [
        f"{ATTRIBUTES.index(name)}, {prefix}{name}" for name in sorted(attributes)
    ]
    return f"xxhash64({prefix}stratum, {', '.join(hash_args)})"


def _frequency_sql(attributes: frozenset) -> str:
    return f"coalesce({_FREQUENCY_COLUMNS[attributes]}, 1)"


def split_versions(
    records: DataFrame, store: scratch.Store
) -> tuple[DataFrame, DataFrame]:
    """Return the latest version of each NPI and the past versions whose match attributes differ.

    Each past version carries the latest version's attributes in the `now` struct.
    """

    def with_profile_hash(df: DataFrame) -> DataFrame:
        return df.withColumn("profile", expr(_attribute_hash_sql(_STORED_ATTRIBUTES)))

    with scratch.workspace(records.sparkSession) as temp_store:
        records = temp_store(records)
        current = store(first_per_key(records, ["npi"], latest_version_order()))
        changed = with_profile_hash(records).join(
            with_profile_hash(current), ["npi", "profile"], "anti"
        )
        past = temp_store(changed.select(*_PROFILE_COLUMNS, *VERSION).distinct())
        current_attributes = _with_name_affixes(current).select(
            "npi", struct("stratum", *ATTRIBUTES).alias("now")
        )
        return current, store(past.join(current_attributes.hint("merge"), "npi"))


def with_value_frequencies(
    current: DataFrame, past: DataFrame, store: scratch.Store
) -> DataFrame:
    """Return the match attributes of current and past versions with their value frequencies.

    Each frequency column counts the NPIs in the `stratum` that have ever had the same values for
    its attribute set, and is null unless the count exceeds one. `population` is the number of
    NPIs in the stratum. `now` is null for current versions.
    """
    records = current.select(_PROFILE_COLUMNS).unionByName(
        past.drop(*VERSION), allowMissingColumns=True
    )
    stratum_sizes = dict(
        records.groupBy("stratum").agg(count_distinct("npi")).collect()
    )
    population = get(
        lit([stratum_sizes.get(stratum, 0) for stratum in range(len(STRATA))]),
        "stratum",
    )
    with scratch.workspace(current.sparkSession) as temp_store:
        unit_counts = dict.fromkeys(_FREQUENCY_COLUMNS.values(), lit(1))
        occurrences = (
            current.select(_PROFILE_COLUMNS)
            .withColumns(unit_counts)
            .unionByName(temp_store(_superseded_values(past)))
        )

        def join_frequencies(df: DataFrame, group: frozenset) -> DataFrame:
            frequencies = temp_store(_count_value_frequencies(occurrences, group))
            join_key = expr(_attribute_hash_sql(group & _STORED_ATTRIBUTES))
            return df.join(frequencies, join_key == col("value"), "left").drop("value")

        enriched = temp_store(
            join_frequencies(join_frequencies(records, _SPECIALTY), _FULL_NAME)
        )
        return store(
            join_frequencies(enriched, _PLACE).withColumn("population", population)
        )


def _superseded_values(past: DataFrame) -> DataFrame:
    """Return one row per NPI and superseded value, with a 1 in the corresponding frequency column."""
    changed_hashes = [
        f"nullif({_attribute_hash_sql(attrs)}, {_attribute_hash_sql(attrs, 'now.')})"
        for attrs in _FREQUENCY_ATTRIBUTE_SETS
    ]
    exploded = _with_name_affixes(past).selectExpr(
        *_PROFILE_COLUMNS, f"posexplode(array({', '.join(changed_hashes)}))"
    )
    indicators = {
        name: (col("pos") == i).cast("int")
        for i, name in enumerate(_FREQUENCY_COLUMNS.values())
    }
    deduplicated = first_per_key(exploded.dropna(subset="col"), ["npi", "col"], ["pos"])
    return deduplicated.withColumns(indicators).drop("pos", "col")


def _count_value_frequencies(occurrences: DataFrame, group: frozenset) -> DataFrame:
    """Compute an attribute group's frequency columns for each distinct `value` of the group.

    The windows run over distinct values, so their size does not grow with a value's frequency.
    """
    columns = {
        attributes: name
        for attributes, name in _FREQUENCY_COLUMNS.items()
        if attributes <= group
    }
    value_hash = expr(_attribute_hash_sql(group & _STORED_ATTRIBUTES))
    sums = [F.sum(name).alias(name) for name in columns.values()]
    counts = occurrences.groupBy("stratum", *sorted(group & _STORED_ATTRIBUTES)).agg(
        *sums
    )
    if "main_name" in group:
        counts = _with_name_affixes(counts)
    pending = sorted(
        (attributes for attributes in columns if attributes != group), key=len
    )
    for partition_key in _ATTRIBUTE_GROUPS[group]:
        # Null keys never match, so salt them to avoid a single skewed window partition.
        counts = counts.withColumn("apart", when(isnull(partition_key), value_hash))
        for attributes in [attrs for attrs in pending if partition_key in attrs]:
            window = Window.partitionBy(
                partition_key, "stratum", "apart", *sorted(attributes - {partition_key})
            )
            counts = counts.withColumn(
                columns[attributes], F.sum(columns[attributes]).over(window)
            )
            pending.remove(attributes)

    def frequency_if_shared(attributes: frozenset, name: str) -> Column:
        conditions = [
            f"{name} > 1",
            *(f"{attribute} IS NOT NULL" for attribute in sorted(attributes)),
        ]
        return expr(f"if({' AND '.join(conditions)}, {name}, NULL) AS {name}")

    return counts.select(
        value_hash.alias("value"),
        *(frequency_if_shared(*item) for item in columns.items()),
    )


def train_match_models(records: DataFrame) -> dict[int, MatchModel]:
    """Fit a match model for each stratum with at least two current records."""
    current = _with_name_affixes(records.filter("now.stratum IS NULL"))
    # Values unique to one NPI cannot match, so set them to null to exclude them from grouping.
    attribute_sets = {name: frozenset([name]) for name in ATTRIBUTES} | {
        "main_name": _MAIN_NAME
    }
    shared_values = [
        f"if({_frequency_sql(attribute_sets[name])} > 1, {name}, NULL) AS {name}"
        for name in attribute_sets
    ]
    counts = count_patterns(current.selectExpr("stratum", *shared_values), len(STRATA))
    return {
        stratum: MatchModel.fit(pairs)
        for stratum, pairs in enumerate(counts)
        if pairs.any()
    }


def weight_table(spark: SparkSession, models: Mapping[int, MatchModel]) -> DataFrame:
    """Return the match weight, in bits, for each agreement level."""
    return small_frame(
        spark,
        [
            (STRATA[stratum], *weight)
            for stratum in models
            for weight in models[stratum].weights()
        ],
        "entity_type string, comparison string, agreement string,"
        " share_of_matches double, share_of_others double, match_weight double",
    )


def flag_misfiled_versions(
    records: DataFrame, threshold: float, store: scratch.Store
) -> DataFrame:
    """Add a `misfiled` flag for versions that appear to belong to a different provider.

    A version with a different name is accepted if the values it shares with the current record
    are too rare for any of the NPI's other names to share them by chance.
    """
    same_name = "main_name <=> now.main_name AND other_name <=> now.other_name"
    is_renamed = expr(f"now.stratum IS NOT NULL AND NOT ({same_name})")
    renamed = records.filter(is_renamed)
    name_counts = renamed.groupBy("npi").agg(
        count_distinct(struct("main_name", "other_name")).alias("other_names")
    )

    def chance_agreement_sql(*levels: frozenset) -> str:
        cases = [
            f"WHEN {' AND '.join(f'{name} = now.{name}' for name in level)}"
            f" THEN {_frequency_sql(level)} / population"
            for level in levels
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END"

    probabilities = [
        chance_agreement_sql(
            *sorted(
                (level for level in _FREQUENCY_ATTRIBUTE_SETS if level <= group),
                key=len,
                reverse=True,
            )
        )
        for group in (_MAIN_NAME, _OTHER_NAME, _PLACE)
    ]
    misfiled = expr(
        f"other_names * {' * '.join(probabilities)} > {1 - threshold}"
    ).alias("misfiled")
    candidates = _with_name_affixes(
        Lookup.of(name_counts, "npi", store=store).attach(renamed)
    )
    not_renamed = records.filter(~is_renamed).drop("now")
    candidates = store(candidates.select(*not_renamed.columns, misfiled))
    return not_renamed.withColumn("misfiled", lit(False)).unionByName(candidates)


def link_records(
    records: DataFrame, models: Mapping[int, MatchModel], threshold: float
) -> DataFrame:
    """Group NPIs that have non-misfiled versions matching with probability at least `threshold`.

    A version gets a match key for each pattern where expected matches outweigh expected chance
    agreements enough to meet the threshold. `other_name` must agree, because it is all that
    distinguishes relatives, or departments of the same organization.

    Versions that agree on a pattern also agree on its subsets and score them identically. Only a
    version's minimal qualifying patterns therefore need a key, and omitting the rest loses no links.
    """

    def rounded_product_sql(count: str, factor: str | float) -> str:
        """Return SQL for a product rounded to an integer. Fixed-point doubles are far cheaper than decimals."""
        return f"floor(double({count}) * {factor} + 0.5D)"

    def relative_frequency_sql(attributes: frozenset) -> str:
        """Return SQL for the fraction of NPIs with these values, excluding the pair itself."""
        if not attributes:
            return "1"
        return f"({rounded_product_sql(f'({_FREQUENCY_COLUMNS[attributes]} - 1.5D)', '1e12 / population')} / 1e12)"

    def stratum_value_sql(get_value: Callable[[MatchModel], float]) -> str:
        values = [
            get_value(models[stratum]) if stratum in models else 0
            for stratum in range(len(STRATA))
        ]
        return f"array({', '.join(f'{value:e}' for value in values)})[stratum]"

    def pattern_bit_sql(pattern_index: int, pattern: frozenset) -> str:
        """Return SQL for the pattern's bit if it meets the threshold, else 0.

        Unshared values have null frequencies and never qualify.
        """
        name = pattern & _FULL_NAME
        place = pattern & _PLACE
        specialty = pattern & _SPECIALTY
        # Name collisions are those observed plus those expected from the two names' frequencies.
        # Both name collisions and chance agreements are scaled by 1e6.
        expected_collisions = rounded_product_sql(
            rounded_product_sql(
                "population * 1e6", relative_frequency_sql(name - _OTHER_NAME)
            ),
            relative_frequency_sql(_OTHER_NAME),
        )
        name_collisions = rounded_product_sql(
            f"({_FREQUENCY_COLUMNS[name]} - 2) * 1e6 + {expected_collisions}", threshold
        )
        chance_agreements = rounded_product_sql(
            name_collisions, relative_frequency_sql(place or specialty)
        )
        if place:
            same_specialty_rate = stratum_value_sql(MatchModel.colleagues_alike)
            chance_agreements += f" * greatest({relative_frequency_sql(specialty)}, {same_specialty_rate})"
        matches = f"2 * {stratum_value_sql(lambda model: model.matches[pattern_index])} / population"
        return f"if({1 - threshold} * {matches} >= {chance_agreements} / 1e6, {pattern_bits[pattern]}L, 0)"

    def match_key_sql(pattern: frozenset) -> str:
        subset_mask = sum(
            pattern_bits[candidate]
            for candidate in pattern_bits
            if candidate <= pattern
        )
        return f"if((convincing & {subset_mask}L) = {pattern_bits[pattern]}L, {_attribute_hash_sql(pattern)}, NULL)"

    link_patterns = [pattern for pattern in PATTERNS if _OTHER_NAME <= pattern]
    pattern_bits = {pattern: 1 << i for i, pattern in enumerate(link_patterns)}
    match_mask = " | ".join(
        pattern_bit_sql(PATTERNS.index(pattern), pattern) for pattern in link_patterns
    )
    valid_versions = _with_name_affixes(records.filter("NOT misfiled"))
    match_keys = valid_versions.withColumn("convincing", expr(match_mask)).selectExpr(
        "npi", f"explode(array({', '.join(map(match_key_sql, link_patterns))})) AS key"
    )
    return group_linked_providers(match_keys)


def with_groups(records: DataFrame, current: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each current record to its group, if any, and its `count` of misfiled versions."""
    return (
        current.select("npi", "last_update_date", *_MERGED_FIELDS)
        .join(groups, "npi", "left")
        .join(records.filter("misfiled").groupBy("npi").count(), "npi", "left")
    )


def merge_records(members: DataFrame) -> DataFrame:
    """Return each NPI with its resolved provider and that provider's merged record.

    `provider_npi` is the provider's lowest NPI. Name, address, phone and specialty each take the
    most recently updated non-null value. `misfiled_versions` counts other providers' records
    filed under the NPI; a high count indicates a placeholder NPI.
    """

    def latest_non_null(name: str) -> Column:
        dated_value = when(isnotnull(name), struct("last_update_date", "npi", name))
        return F.max(dated_value)[name].alias(name)

    linked = members.dropna(subset="group_npi")
    latest_values = linked.groupBy("group_npi").agg(
        *map(latest_non_null, _MERGED_FIELDS)
    )
    merged_lookup = Lookup.of(latest_values, "group_npi", store=scratch.save)
    return (
        merged_lookup.attach(linked.drop(*_MERGED_FIELDS))
        .unionByName(members.filter(isnull("group_npi")))
        .select(
            "npi",
            coalesce("group_npi", "npi").alias("provider_npi"),
            coalesce("group_size", lit(1)).alias("record_count"),
            col("name").alias("entity_name"),
            "address.*",
            col("phone").alias("provider_phone"),
            col("specialty").alias("primary_taxonomy_code"),
            coalesce("count", lit(0)).alias("misfiled_versions"),
        )
    )
