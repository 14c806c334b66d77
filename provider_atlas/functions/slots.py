"""Expressions over a registry record's 15 specialty slots, each a code and a primary switch."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from provider_atlas.schemas import SLOT_CODE, SLOT_SWITCH, SLOTS

PRIMARY_FLAG = "Y"
FALLBACK_SLOTS = range(1, 4)


def _primary_slot_value_sql(value_sql: Mapping[int, object]) -> str:
    """Build SQL for the value of the first primary slot, or the first fallback slot with a code."""
    conditions = [(slot, f"{SLOT_SWITCH[slot]} = '{PRIMARY_FLAG}'") for slot in SLOTS]
    conditions += [(slot, f"{SLOT_CODE[slot]} IS NOT NULL") for slot in FALLBACK_SLOTS]
    cases = " ".join(
        f"WHEN {condition} THEN {value_sql[slot]}" for slot, condition in conditions
    )
    return f"CASE {cases} END"


PRIMARY_CODE_SQL = _primary_slot_value_sql(SLOT_CODE)


def primary_code() -> Column:
    """Return the primary specialty code. A flagged slot takes precedence even without a code."""
    return expr(PRIMARY_CODE_SQL)


def primary_slot() -> Column:
    """Return the number of the slot that `primary_code` reads, or null."""
    return expr(_primary_slot_value_sql({slot: slot for slot in SLOTS}))


def slot_structs() -> Column:
    """Return all slots as an array of (slot, taxonomy_code, primary_switch) structs."""
    structs = ", ".join(
        f"named_struct('slot', {slot}, 'taxonomy_code', {SLOT_CODE[slot]},"
        f" 'primary_switch', {SLOT_SWITCH[slot]})"
        for slot in SLOTS
    )
    return expr(f"array({structs})")


def used_codes() -> Column:
    """Return the non-null, non-empty codes in slot order, including duplicates."""
    codes = ", ".join(f"coalesce({code}, '')" for code in SLOT_CODE.values())
    return expr(f"array_remove(array({codes}), '')")


def count_slots(condition: str) -> Column:
    """Count the slots that satisfy a SQL condition with `{code}` and `{switch}` placeholders."""
    checks = [
        condition.format(code=SLOT_CODE[slot], switch=SLOT_SWITCH[slot])
        for slot in SLOTS
    ]
    return expr(" + ".join(f"if({check}, 1, 0)" for check in checks))
