"""Reference SQL, one file per job, stating in plain SQL what the job returns.

Each file is DuckDB SQL over the input tables registered as views under their
table names (``incident_extract``, ``dim_district_prior``, ...). The tests run
the Spark job and the SQL on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


_OPEN = "without_load_time"


def names_without_load_time() -> list[str]:
    """Jobs whose reference SQL leaves out ``date_load`` (chosen when the job runs)."""
    folder = resources.files(__package__).joinpath(_OPEN)
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql_without_load_time(name: str) -> str:
    """The reference SQL of job ``name``, returning every column but ``date_load``."""
    return resources.files(__package__).joinpath(_OPEN, f"{name}.sql").read_text()
