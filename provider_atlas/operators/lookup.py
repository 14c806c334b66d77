"""Many-to-one joins that decide whether to broadcast based on measured size."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from provider_atlas import scratch
from provider_atlas.functions.text import quote_identifier

MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 10_000
HOT_ROWS_BYTES = 64 * 1024 * 1024
NUM_SALTS = 64
_BYTES_PER_FIELD = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def total_bytes(schema: StructType) -> Column:
    """Return an aggregate expression estimating the uncompressed size of rows with this schema."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    length_exprs = [
        f"coalesce(octet_length(CAST({quote_identifier(field.name)} AS STRING)), 0)"
        for field in schema
        if isinstance(field.dataType, variable_length_types)
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(schema)}L", *length_exprs])
    return expr(f"coalesce(sum({row_bytes}), 0)")


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of measured size, with one or a few rows per join key.

    A lookup within the session's broadcast threshold is broadcast, so the fact table is not
    shuffled. Otherwise, the fact table's hot keys (at most `MAX_HOT_KEYS`) use a broadcast join
    and only the remaining rows are shuffled. A shuffled key has fewer than `MIN_HOT_ROWS` rows,
    or less than 1/`MAX_HOT_KEYS` of all rows. If the lookup rows for the hot keys are also too
    large to broadcast, those keys are salted.
    """

    rows: DataFrame
    keys: list[str]
    size_in_bytes: int

    @classmethod
    def of(
        cls, df: DataFrame, *keys: str, store: scratch.Store = scratch.checkpoint
    ) -> "Lookup":
        """Materialize `df` as a lookup table with `keys` as its join keys."""
        materialized, (size,) = scratch.materialize_with_metrics(
            store, df, total_bytes(df.schema)
        )
        return cls(materialized, list(keys), size)

    @property
    def is_small(self) -> bool:
        """Whether the lookup fits within the broadcast threshold."""
        return self.size_in_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def attach(
        self, facts: DataFrame, how: str = "left", unique: bool = False
    ) -> DataFrame:
        """Join `facts` to the lookup. `how` is left, inner, semi or anti.

        Set `unique` when `facts` has no duplicate join keys to skip hot key detection.
        """
        if how not in ("left", "inner", "semi", "anti"):
            raise ValueError(f"A lookup cannot be attached by a {how} join")
        if self.is_small or unique:
            return self._join(
                facts, how, get_broadcast_threshold(self.rows.sparkSession)
            )
        return self._attach_hot_and_cold(facts, how)

    def _join(self, facts: DataFrame, how: str, max_broadcast_bytes: int) -> DataFrame:
        # Always hint the join strategy, because Spark's own size estimate can be far too low.
        strategy = "broadcast" if self.size_in_bytes <= max_broadcast_bytes else "merge"
        return facts.join(self.rows.hint(strategy), self.keys, how)

    def _join_salted(self, facts: DataFrame, how: str) -> DataFrame:
        """Join with each key split across `NUM_SALTS` salts, replicating lookup rows per salt."""
        salted_lookup = self.rows.withColumn(
            "_salt", explode(lit(list(range(NUM_SALTS))))
        )
        salted_facts = facts.withColumn("_salt", pmod(F.hash("*"), lit(NUM_SALTS)))
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _attach_hot_and_cold(self, facts: DataFrame, how: str) -> DataFrame:
        # Identify hot keys by their hash, which has a fixed size and is defined for null keys.
        key_hash = xxhash64(*self.keys)
        key_counts = facts.groupBy(key_hash.alias("_hot_key")).count()
        candidates, (total,) = scratch.materialize_with_metrics(
            scratch.checkpoint,
            key_counts.filter(col("count") >= MIN_HOT_ROWS),
            F.sum("count"),
        )
        if not total:
            return self._join(facts, how, max_broadcast_bytes=0)
        hot_keys = broadcast(
            candidates.filter(col("count") * MAX_HOT_KEYS >= total).select("_hot_key")
        )
        is_hot = key_hash == col("_hot_key")

        hot_lookup = Lookup.of(self.rows.join(hot_keys, is_hot, "semi"), *self.keys)
        hot_facts = facts.join(hot_keys, is_hot, "semi")
        if hot_lookup.size_in_bytes <= HOT_ROWS_BYTES:
            hot_joined = hot_lookup._join(hot_facts, how, HOT_ROWS_BYTES)
        else:
            hot_joined = hot_lookup._join_salted(hot_facts, how)
        cold_joined = self._join(
            facts.join(hot_keys, is_hot, "anti"), how, max_broadcast_bytes=0
        )
        return hot_joined.unionByName(cold_joined)


def filter_by_keys(table: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Semi-join a uniquely keyed table to `changes`. A small change set needs no shuffle."""
    return Lookup.of(changes.select(*keys), *keys).attach(table, "semi", unique=True)


def upsert(table: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Upsert `changes` into `table`, replacing rows that match on `keys` and inserting the rest."""
    unchanged = Lookup.of(changes.select(*keys), *keys).attach(
        table, "anti", unique=True
    )
    return unchanged.unionByName(changes).select(table.columns)
