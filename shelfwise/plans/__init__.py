"""One job per report. Each takes (spark, root), where root is the folder
holding the tables as `<name>.parquet`, and returns a DataFrame.

Some reports also ship a DuckDB statement of what they compute, as
`<report>.sql` beside the jobs, used to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement of a report over tables registered as views under their names."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
