"""DuckDB SQL stating what a job returns, one ``.sql`` file per job in ``sql/``.

The statements run over the raw input tables registered as views under their
names and are used to cross-check the Spark jobs on small inputs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


ORACLES = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
