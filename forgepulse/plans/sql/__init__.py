"""Reference implementations of the jobs in DuckDB SQL over the landing zone tables.

The queries favor readability over scalability, and the tests compare each one with the job of
the same name. A `$name` placeholder expands to the query in `name.sql`; files that start with an
underscore are only used as subqueries in this way.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in filenames if name.endswith(".sql") and name[0] != "_"
    )


def get_job_sql(name: str) -> str:
    """Return a job's reference query with all placeholders recursively expanded."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{get_job_sql(match[1])})", template
    )
