"""Reference queries in DuckDB SQL, which the tests use to verify the output of the Spark jobs.

Each package stores one statement per file in its `sql` directory. A statement declares its
dependencies on its first line, e.g. `-- uses: zip_best_county, clean_rows`. The statements rely on
DuckDB's default of sorting nulls last in both ascending and descending order.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class Specifications:
    """Loads reference SQL files from this library and any additional directories."""

    def __init__(self, *folders: Path):
        roots = [Path(__file__).parent, *folders]
        self._files = {
            file.stem: file for root in roots for file in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """Build the named query over the input tables, with its dependencies included as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{query})"
            for cte_name, query in self._texts(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _texts(self, name: str) -> dict[str, str]:
        query = self._files[name].read_text(encoding="utf-8")
        queries = {}
        if query.startswith(_USES_DIRECTIVE):
            for dependency in (
                query.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                queries |= self._texts(dependency.strip())
        return queries | {name: query}
