"""Named analyses over the applicant and municipal charge tables.

Each function takes DataFrames and returns a lazy DataFrame; nothing runs until
the caller acts on the result.  Thresholds and labels that define a report are
keyword arguments with the report's values as defaults.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Reference SQL (DuckDB dialect) that states what query ``name`` returns.

    It reads the tables as views under their own names and is used only to
    test the Spark implementation; ``None`` when there is none.
    """
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
