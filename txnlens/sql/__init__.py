"""SQL statements (DuckDB dialect) of the jobs' results, over the input tables as views.

``message_layers.sql`` states the decode, flag, typing and scoring rules as
common table expressions (``accepted``, ``bronze``, ``typed``, ``silver``); each
other file is one job's result on top of them.  They are an independent
statement of the rules, used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

LAYERS = "message_layers"


def text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The full statement of a job: the shared layers followed by the job's own query."""
    return text(LAYERS).rstrip().rstrip(",") + "\n" + text(name)


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != LAYERS)
