"""Reference DuckDB SQL definitions of each job's output.

The queries in the `sql` directories favour clarity over scalability. They document the jobs and
provide the expected results for tests. A query can reference another by name, or inline it as
`{name}` so that any tables it has redefined also apply within the inlined query.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build a single statement over the input tables, with the query's dependencies as CTEs."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = _SQL_FILES[current].read_text(encoding="utf-8").strip()
        referenced_tables = re.findall(r"(?:FROM|JOIN) (\w+)", queries[current])
        dependencies[current] = [table for table in referenced_tables if has_sql(table)]
        pending += [table for table in dependencies[current] if table not in queries]

    def render_query(cte_name: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: f"({build_sql(match[1])})",
            queries[cte_name],
        )

    ctes = [
        f"{cte_name} AS (\n{render_query(cte_name)}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
