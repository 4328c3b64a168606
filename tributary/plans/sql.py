"""Reference SQL for queries whose result plain SQL can state, read from the ``.sql``
files beside the jobs. Each file is named for the query it checks and reads the
landed tables as views named after them."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out: dict[str, str] = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
