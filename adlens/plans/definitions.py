"""Reference implementations of the jobs in DuckDB SQL.

The queries read the input tables by name. They favor clarity over scalability, using exact integer arithmetic for
money and brute force where that is simplest. The tests compare each job's output with its reference query.
"""

import re
from collections.abc import Callable
from importlib.resources import files

# CTEs shared by multiple queries, in topological order (dependencies first).
_SHARED_RELATIONS = (
    "ads",
    "fact_rows",
    "judged_lines",
    "good_lines",
    "standing_restatements",
    "campaign_quadrants",
    "scenario_segments",
    "halo_days",
    "flights",
)


def sql_definition(job: Callable) -> str | None:
    """Return a job's self-contained reference query, or ``None`` if it has no SQL equivalent."""
    sql_path = files(job.__module__) / f"{job.__name__}.sql"
    return (
        with_relations(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_relations(query: str) -> str:
    """Wrap a query in a ``WITH`` clause that defines the shared relations it depends on."""
    ctes = [f"result AS (\n{query})"]
    for name in reversed(_SHARED_RELATIONS):
        if any(re.search(rf"\b(FROM|JOIN) {name}\b", cte) for cte in ctes):
            relation_path = files(__package__) / "relations" / f"{name}.sql"
            ctes.insert(0, f"{name} AS (\n{relation_path.read_text(encoding='utf-8')})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
