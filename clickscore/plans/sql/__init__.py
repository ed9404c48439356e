"""DuckDB statements that state what some queries return, one file per query.

Each ``<name>.sql`` reads the tables as views named after them
(``event_history``, ``landing_lines``, ``product_vectors``, ``model_coeffs``)
and returns the same rows as the Spark query of that name. The tests compare
the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
