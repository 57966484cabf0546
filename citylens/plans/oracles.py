"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file beside the job modules runs over the warehouse tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def all_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
