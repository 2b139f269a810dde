"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file each beside
the plan modules.  The SQL runs over the catalog tables registered as views under
their own names; the tests compare each query's Spark result with it."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
