"""Reference SQL, one file per query, named after the query it restates.

Each file is plain SQL over the tables registered as views under their own
names (``star_facts``, ``mock_data`` ...). The tests run it on DuckDB and
compare the result with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
