"""DuckDB reference queries that compute the expected job results from the source tables.

Each package keeps these queries in its `sql` directory, one per result. They favour readability
over performance, and the tests compare the Spark jobs' output against them. A query declares its
dependencies on other queries in a `-- uses:` line.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
STATEMENTS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def build_expected_sql(name: str) -> str:
    """Build a self-contained query for the statement `name`, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = STATEMENTS[cte_name].read_text(encoding="utf-8")
        uses = (
            line.removeprefix(_USES_DIRECTIVE)
            for line in body.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        for dependency in " ".join(uses).replace(",", " ").split():
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = body

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
