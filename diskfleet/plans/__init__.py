"""Query plans: each module builds lazy DataFrames for one family of jobs.

``sql/`` holds, per job with a fixed answer, a reference statement in DuckDB
SQL over the same tables registered as views under their names. Tests run
both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``. A name in braces stands for
    the text of that file in ``sql/shared``."""
    folder = resources.files(__name__).joinpath("sql")
    text = folder.joinpath(f"{name}.sql").read_text()
    for part in folder.joinpath("shared").iterdir():
        text = text.replace(f"{{{part.name[:-4]}}}", part.read_text().rstrip())
    return text


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
