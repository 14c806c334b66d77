"""Paginate the export in NPI order, using one pruned scan per page."""

import json
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from provider_atlas.schemas import EXPORT_COLUMNS
from provider_atlas.storage.catalog import BUCKET_COLUMN, KeyedTable, sql_string_literal
from provider_atlas.storage.table import Version

PAGE_FUNCTION = "export_page"
MIN_ROWS_PER_STEP = 5_000
# NPIs are unique and have ten digits, so grouping by four-digit prefix gives at most 10,000 blocks
# of at most a million rows each.
_NPI_PREFIX_SQL = "left(npi, 4)"
_NPI_PREFIXES = [f"{prefix:04d}" for prefix in range(10_000)]


class PagedTable(KeyedTable):
    """The clean table, paginated by the SQL function `export_page(page_size, page_offset)`.

    The function embeds the row offset of each NPI prefix, so it can filter on a page's NPI range,
    and the sorted files let the scan skip the rest. Once registered, the function is recreated for
    every new version. Row counts are cached, so only new data directories are counted.
    """

    def register_pages(self) -> None:
        """Create or replace the SQL pagination function."""
        definition = self._page_function(self.current())
        self.spark.sql(f"CREATE OR REPLACE FUNCTION {self._function_name} {definition}")

    @property
    def _function_name(self) -> str:
        return f"{self._database}.{PAGE_FUNCTION}"

    def _install(self, temp_table: str) -> None:
        was_registered = self.spark.catalog.functionExists(self._function_name)
        if was_registered:
            self.spark.sql(f"DROP FUNCTION {self._function_name}")
        super()._install(temp_table)
        if was_registered:
            self.register_pages()

    def _block_sizes(self, version: Version) -> list[tuple[str, int]]:
        sizes_df = self.spark.range(0).selectExpr("'' AS block", "id AS count")
        for name in set(version.folders):
            if self.folder.last_name(f"{name}/{BUCKET_COLUMN}=*"):
                active_buckets = [
                    str(bucket)
                    for bucket, folder in enumerate(version.folders)
                    if folder == name
                ]
                counts_df = self._counts_in(name).filter(
                    f"{BUCKET_COLUMN} IN ({', '.join(active_buckets)})"
                )
                sizes_df = sizes_df.unionByName(counts_df.drop(BUCKET_COLUMN))
        return sizes_df.groupBy("block").agg(F.sum("count")).collect()

    def _counts_in(self, name: str) -> DataFrame:
        """Return a directory's row counts by bucket and NPI prefix, cached there on first use."""
        cache_path = f"{name}/_blocks/counts"
        reader = self.spark.read
        if not self.folder.has(cache_path):
            df = reader.schema(f"npi string, {BUCKET_COLUMN} int").parquet(
                self.folder.path_of(name)
            )
            with self.folder.draft(f"{name}/_blocks/pending") as staging_name:
                counts_df = df.groupBy(
                    BUCKET_COLUMN, expr(_NPI_PREFIX_SQL).alias("block")
                ).count()
                counts_df.write.parquet(self.folder.path_of(staging_name), "append")
                self.folder.move(staging_name, cache_path)
        schema = f"{BUCKET_COLUMN} int, block string, count bigint"
        return reader.schema(schema).parquet(self.folder.path_of(cache_path))

    def _page_function(self, version: Version) -> str:
        block_sizes = dict(self._block_sizes(version))
        offsets = list(
            accumulate(
                (block_sizes.get(prefix, 0) for prefix in _NPI_PREFIXES), initial=0
            )
        )
        total_rows = offsets.pop()
        # Build a sparse index of the NPI prefix every `step` rows, to find a page's range by offset.
        step = max(MIN_ROWS_PER_STEP, -(-total_rows // len(_NPI_PREFIXES)))
        indexed_rows = range(0, total_rows + step + 1, step)
        prefix_index = [
            _NPI_PREFIXES[bisect_right(offsets, row) - 1] for row in indexed_rows
        ]

        def build_array_lookup(values: list, element_type: str, index: str) -> str:
            return f"get(from_json({sql_string_literal(json.dumps(values))}, 'array<{element_type}>'), int({index}))"

        start_sql = f"least(greatest(page_offset, 0), {total_rows})"
        end_sql = f"least({start_sql} + least(greatest(page_size, 0), {total_rows}), {total_rows})"
        return f"""
            (page_size BIGINT, page_offset BIGINT) RETURNS TABLE RETURN
            SELECT * FROM (
                SELECT {build_array_lookup(offsets, "bigint", _NPI_PREFIX_SQL)}
                           + row_number() OVER (PARTITION BY {_NPI_PREFIX_SQL} ORDER BY npi) AS row_position,
                       {", ".join(EXPORT_COLUMNS)}
                FROM {self.sql_name}
                WHERE npi >= {build_array_lookup(prefix_index, "string", f"{start_sql} DIV {step}")}
                  AND npi <= {build_array_lookup(prefix_index, "string", f"{end_sql} DIV {step} + 1")} || '999999'
            )
            WHERE row_position - page_offset BETWEEN 1 AND page_size"""
