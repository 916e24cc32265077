"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``.sql`` file in this folder is named for what it computes and reads the
shelter tables as views under their own names. Shared staging logic lives in
``_staging.sql`` and is put in front of the queries that need it as a
common table expression.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out = {}
    prefix = None
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        body = entry.read_text()
        if "-- uses: staging" in body:
            prefix = prefix or _read("_staging.sql")
            body = prefix + ",\n" + body.split("-- uses: staging", 1)[1].lstrip()
        out[name[:-4]] = body
    return out
